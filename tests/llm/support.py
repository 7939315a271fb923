"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from orderflow.llm.corpus import arrow_schema
from orderflow.llm.queries import get_reference_sql

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "block shard score label size key words terms count draw bytes original digest component_id "
    "quality copies target tokens total segment end toxic kept n_words row _range _salt"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "\x00 \u00a0\u2028 😀",
    "123 $$$",
    "x" * 100_000,
]


def make_arrow_table(rows, schema):
    """Build an Arrow table from tuples, filling missing trailing fields with null."""
    pa_schema = arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )


def table(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a DataFrame from tuples, with extra columns to expose column name collisions."""
    df = spark.createDataFrame(make_arrow_table(rows, schema), schema)
    extra_cols = [
        lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_cols, create_map(lit(1), lit(2)).alias("page.meta"))


def write_table(data_dir, name, rows, schema):
    pq.write_table(make_arrow_table(rows, schema), f"{data_dir}/{name}.parquet")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(seed, count):
    """Generate random words with a negligible chance of duplicates."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(5, 11)))
        for _ in range(count)
    ]


def run_report_sql(name, data_dir):
    """Run a report's reference SQL in DuckDB and return the sorted rows."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return sorted(connection.sql(get_reference_sql(name)).fetchall())


def assert_no_python_udfs(df):
    """Assert that the physical plan runs no Python code on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
