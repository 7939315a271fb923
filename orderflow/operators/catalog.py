"""Enrich order lines with product and warehouse attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from orderflow.functions.nulls import not_null
from orderflow.operators.documents import explode_numbered_lines
from orderflow.operators.joins import lookup_join

# Rename catalogue columns to avoid collisions with order line columns.
PRODUCT_COLUMN_RENAMES = {"name": "product_name", "price": "list_price"}


def with_location(
    lines: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
    product_cols: Sequence[str] = (),
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Add ``product_cols``, ``warehouse_id`` and ``location`` to each line, null if unmatched."""
    product_lookup = products.withColumnsRenamed(PRODUCT_COLUMN_RENAMES)
    product_lookup = product_lookup.select("product_id", *product_cols, "warehouse_id")
    product_lines = lookup_join(
        lines, product_lookup, ["product_id"], "left", skewed_like
    )
    return lookup_join(
        product_lines,
        warehouses.select("warehouse_id", "location"),
        ["warehouse_id"],
        "left",
    )


def enrich_lines(
    documents: DataFrame, products: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Return order lines that have a ``product_id``, with product and warehouse attributes.

    ``price`` remains the price charged; the catalogue price is ``list_price``.
    """
    fields = ["product_id", "quantity", "price"]
    lines = explode_numbered_lines(documents, *fields).select(
        "doc_id", "line_no", *fields
    )
    product_cols = ["product_name", "category", "list_price"]
    enriched = with_location(
        lines.filter(not_null("product_id")), products, warehouses, product_cols
    )
    return enriched.select(*lines.columns, *product_cols, "warehouse_id", "location")
