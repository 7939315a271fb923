SELECT
    total_orders, total_revenue, avg_order_value, delivered_count, pending_count,
    format('${:,.2f}', total_revenue) AS revenue_text,
    format('${:,.2f}', avg_order_value) AS avg_text
FROM headline
