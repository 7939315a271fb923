"""Five-stage pipeline from raw documents to token shards. Each stage's output feeds the next.

Every stage takes a Spark session, a documents DataFrame and the corpus directory, which also holds
the ``labels`` and ``benchmark`` tables. The first four stages preserve the input columns and
operate on one row per document ID, as defined by ``selection.ensure_unique_doc_ids``. Null and
empty texts pass the three filters but are dropped during mixing, which samples by word count.
Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderflow.llm.corpus import read_table
from orderflow.llm.decontamination import find_contamination
from orderflow.llm.jaccard import find_near_duplicate_groups
from orderflow.llm.mixing import apply_mixture, plan_mixture
from orderflow.llm.queries import MIXTURE_SCALE, SOURCE_WEIGHTS, token_checksums
from orderflow.llm.selection import ensure_unique_doc_ids, exclude_documents
from orderflow.llm.toxicity import score_toxicity, train_toxicity_model
from orderflow.session import build_session, create_scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop any document it flags as toxic."""
    docs = ensure_unique_doc_ids(docs)
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, score_toxicity(docs, model).filter("toxic"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate group.

    Groups are connected components of pairs with at least 80% Jaccard similarity on five-word
    shingles.
    """
    docs = ensure_unique_doc_ids(docs)
    groups = find_near_duplicate_groups(docs, shingle_words=5, min_percent=80)
    return exclude_documents(docs, groups.filter(col("doc_id") != col("component_id")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    docs = ensure_unique_doc_ids(docs)
    overlaps = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return exclude_documents(docs, overlaps.filter("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, returning zero, one or two copies of each."""
    docs = ensure_unique_doc_ids(docs)
    return apply_mixture(docs, plan_mixture(docs, SOURCE_WEIGHTS, MIXTURE_SCALE))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write all rows to token shards, then read back and return their locations and checksums."""
    return token_checksums(docs, path)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_shards", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``<output>/<stage name>`` and read back. Token
    shards are written to ``<output>/tokens``. ``output`` should be a new directory and defaults to
    a scratch directory.
    """
    output = output or create_scratch_folder(spark)
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, stage in STAGES:
        stage_kwargs = {"path": f"{output}/tokens"} if stage is write_tokens else {}
        stage(spark, docs, sf_dir, **stage_kwargs).write.parquet(
            f"{output}/{stage_name}"
        )
        docs = spark.read.parquet(f"{output}/{stage_name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_dir", help="a folder with documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output", help="a new folder for the stages' results and the token shards"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output)
