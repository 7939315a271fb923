"""Deduplicate and filter documents by id, to apply an operator's results to the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from orderflow.llm.corpus import quoted_columns
from orderflow.operators.joins import lookup_join, anti_join
from orderflow.session import materialize

_MIN_DERIVED_ID = 2**62


def ensure_unique_doc_ids(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, preserving all columns.

    Null ids are replaced with an id of at least 2**62 derived from a hash of the text. Among rows
    with the same id, the one whose text sorts last is kept. Only those rows are shuffled.
    """
    derived_id = shiftrightunsigned(xxhash64("text"), 2) + _MIN_DERIVED_ID
    if not docs.filter(col("doc_id").isNull()).isEmpty():
        docs = docs.withColumn("doc_id", coalesce("doc_id", derived_id))
    id_counts = docs.groupBy("doc_id").count()
    duplicate_ids = materialize(id_counts.filter(col("count") > 1).select("doc_id"))
    if duplicate_ids.isEmpty():
        return docs
    row_struct = struct(quoted_columns(docs))
    deduplicated = (
        lookup_join(docs, duplicate_ids, ["doc_id"])
        .groupBy("doc_id")
        .agg(max_by(row_struct, struct("text", to_json(row_struct))).alias("row"))
    )
    return exclude_documents(docs, duplicate_ids).unionByName(
        deduplicated.select("row.*")
    )


def exclude_documents(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded_ids`` on ``doc_id``, preserving column order."""
    return anti_join(docs, excluded_ids, "doc_id").select(quoted_columns(docs))
