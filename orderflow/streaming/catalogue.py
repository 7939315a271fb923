"""Registry of streaming views, keyed by name."""

from orderflow.streaming import panels, products, sessions, windows
from orderflow.streaming.view import StreamView

VIEWS: dict[str, type[StreamView]] = {
    view.name: view
    for view in (
        panels.AllPanels,
        panels.KpiTotals,
        panels.ShopTotals,
        panels.PaymentBreakdown,
        panels.TopProducts,
        panels.DeliveryTimeline,
        panels.OrdersByCourier,
        panels.OrdersByWarehouse,
        windows.SlidingRevenue,
        windows.ClosedHours,
        sessions.UserSessions,
        products.StockLevels,
        products.HotProducts,
    )
}
