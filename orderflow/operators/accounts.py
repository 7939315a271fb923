"""Entity resolution for user accounts that belong to the same person."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    struct,
    to_json,
    translate,
    trim,
    when,
)

from orderflow.functions.amounts import total
from orderflow.functions.nulls import not_null
from orderflow.operators.graph import label_components
from orderflow.operators.joins import lookup_join
from orderflow.session import materialize


def build_account_links(users: DataFrame) -> DataFrame:
    """Return pairs of user ids that match on email address, or on name, location and age.

    Each account is linked only to the lowest user id with the same match key. This gives the same
    connected components as linking all pairs, with only one edge per account and match key.
    """
    match_keys = users.select(
        "user_id",
        explode(array(_email_match_key(), _profile_match_key())).alias("trait"),
    )
    match_keys = match_keys.filter(not_null("trait"))
    shared_keys = materialize(
        match_keys.groupBy("trait")
        .agg(F.min("user_id").alias("first_id"), count("*").alias("accounts"))
        .filter(col("accounts") > 1)
        .drop("accounts")
    )
    return lookup_join(match_keys, shared_keys, ["trait"]).select("user_id", "first_id")


def _email_match_key() -> Column:
    normalized_email = translate(
        trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    return when(col("email").contains("@"), concat(lit("email:"), normalized_email))


def _profile_match_key() -> Column:
    is_complete = (
        (col("name") != "") & col("location").isNotNull() & col("age").isNotNull()
    )
    return when(is_complete, to_json(struct("name", "location", "age")))


def link_accounts(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Map each account to a ``person_id``, with that person's account and order counts."""
    order_counts = orders.groupBy("user_id").agg(count("*").alias("orders"))
    user_order_counts = users.select("user_id").join(order_counts, "user_id", "left")
    accounts = materialize(
        label_components(
            user_order_counts, build_account_links(users), "user_id", "person_id"
        )
    )
    person_totals = accounts.groupBy("person_id").agg(
        count("*").alias("account_count"), total("orders").alias("person_orders")
    )
    linked_accounts = lookup_join(accounts.drop("orders"), person_totals, ["person_id"])
    return linked_accounts.select("user_id", *person_totals.columns)
