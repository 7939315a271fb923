"""Customer segmentation and purchase behavior reports."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.operators import accounts, customers, estimates
from orderflow.operators.documents import order_facts
from orderflow.plans.inputs import load_all_orders, archived_orders
from orderflow.sources.store import load_table


def user_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Each score is the buyer's quintile among all buyers, with 5 the best. Useful for customer
    targeting.
    """
    return customers.compute_rfm_scores(load_all_orders(spark, data_dir))


def repeat_order_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's per-user sequence number and the time since the previous order.

    Supports analyses such as time to second purchase. Gaps are in whole seconds.
    """
    return customers.order_gaps(load_all_orders(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each monthly signup cohort that orders in each subsequent month.

    ``months_since`` is 0 in the signup month. ``cohort_size`` includes users who have never
    ordered.
    """
    users = load_table(spark, data_dir, "users")
    return customers.cohort_retention(load_all_orders(spark, data_dir), users)


def revenue_by_location_and_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and revenue by user location and 10-year age bucket.

    Unknown users, locations and ages are grouped under null, so the totals cover all orders.
    """
    users = load_table(spark, data_dir, "users")
    return customers.revenue_by_location_and_age(
        load_all_orders(spark, data_dir), users
    )


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct buyers from the archive.

    Distinct counts aren't additive across days, but their sketches can be merged. The error is
    typically below 1%.
    """
    return estimates.active_buyers(
        order_facts(load_table(spark, data_dir, "archived_orders"))
    )


def link_user_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each account to a person, with that person's accounts and archived orders.

    Accounts match on email address (trimmed, case-insensitive) or on name, location and age.
    Matches are transitive, and each person is identified by their lowest user id.
    """
    users = load_table(spark, data_dir, "users")
    return accounts.link_accounts(users, archived_orders(spark, data_dir))
