"""Document collections backed by a database (via its Spark connector) or by files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from orderflow.operators.documents import is_flagged
from orderflow.operators.merge import partial_upsert
from orderflow.schemas import TABLES, TEXT, WIRE_NAMES, struct_type
from orderflow.session import materialize
from orderflow.sources.store import LIVE
from orderflow.sources.table import Table
from orderflow.sources.versions import Mark

DOCUMENT_FIELD_NAMES = WIRE_NAMES | {"summary_id": "_id"}
# Collections whose name differs from the table name.
COLLECTION_NAMES = {LIVE: "orders", "archive_summaries": "orders_archive_summary"}
FILE_FORMATS = {"avro", "csv", "json", "orc", "parquet", "text", "xml"}
# Connector name that selects ``FileCollection``.
FILES = "files"


class DocumentCollection:
    """A named table stored as a collection, with columns mapped by ``DOCUMENT_FIELD_NAMES``.

    The connector must be on Spark's classpath; pass the address and credentials in ``options``.
    A ``{collection}`` placeholder in an option is resolved per table via ``COLLECTION_NAMES``,
    so one instance can serve a whole database. File formats are supported for reading exports.
    """

    schema = TABLES[LIVE]

    def __init__(
        self,
        spark: SparkSession,
        options: Mapping[str, str],
        connector: str = "mongodb",
    ):
        self.spark = spark
        self._connector = connector
        self._options = dict(options)

    def read(self, name: str = LIVE, **extra_fields: DataType) -> DataFrame:
        """Read the whole collection using the named table's schema plus ``extra_fields``."""
        table_schema = struct_type(TABLES[name], **extra_fields)
        doc_schema = _to_collection_schema(table_schema)
        return (
            self._scan(name, doc_schema)
            .select(doc_schema.names)
            .toDF(*table_schema.names)
        )

    def append(self, df: DataFrame, mark: Mark | None = None) -> None:
        """Write orders. ``mark`` is unused because upserting by ``_id`` is idempotent."""
        self.upsert(LIVE, df)

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert documents by ID, updating only the fields present in ``df``."""
        self.require_upserts()
        writer = df.withColumnsRenamed(DOCUMENT_FIELD_NAMES).write.format(
            self._connector
        )
        writer.options(**{"operationType": "update"} | self._leading_to(name)).mode(
            "append"
        ).save()

    def delete_flagged(self) -> int:
        """Delete orders flagged as archived from the database and return the deleted count.

        The Spark connector does not support deletes, so this uses the ``pymongo`` client
        with the ``connection.uri``, ``database`` and ``collection`` options.
        """
        if self._connector != "mongodb":
            raise ValueError(f"Documents can't be deleted through {self._connector}")
        from pymongo import MongoClient

        options = self._leading_to(LIVE)
        with MongoClient(options["connection.uri"]) as client:
            orders = client[options["database"]][options["collection"]]
            return orders.delete_many({"archived": True}).deleted_count

    def require_upserts(self) -> None:
        """Raise if the connector is a file format, where a retried write would add duplicates."""
        if self._connector.lower() in FILE_FORMATS:
            raise ValueError(
                f"{self._connector} files can't replace a document by its id"
            )

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        reader = self.spark.read.format(self._connector).schema(schema)
        return reader.options(**self._leading_to(name)).load()

    def _leading_to(self, name: str) -> dict[str, str]:
        collection = COLLECTION_NAMES.get(name, name)
        return {
            key: value.replace("{collection}", collection)
            for key, value in self._options.items()
        }


class FileCollection(DocumentCollection):
    """File-backed collections, each stored as a table at the ``path`` option.

    Field names and upsert and delete semantics match those of a database-backed collection.
    """

    def __init__(self, spark: SparkSession, options: Mapping[str, str]):
        super().__init__(spark, options, FILES)

    def upsert(self, name: str, df: DataFrame) -> None:
        """Upsert the given fields by ID, rewriting only directories that contain a matching ID."""
        table = self._table(name)
        updates_df = df.withColumnsRenamed(DOCUMENT_FIELD_NAMES)
        target = table.version()
        if target.folders:
            updates_df = materialize(updates_df)
            target = table.part_holding(updates_df.select("_id"), target)
        merged_df = (
            partial_upsert(table.read(target), updates_df, "_id")
            if target.folders
            else updates_df
        )
        table.replace(merged_df, of=target)

    def delete_flagged(self) -> int:
        """Delete orders flagged as archived and return the deleted count."""
        return self._table(LIVE).delete(is_flagged())

    def _scan(self, name: str, schema: StructType) -> DataFrame:
        return Table(self.spark, self._leading_to(name)["path"], schema).read()

    def _table(self, name: str) -> Table:
        schema = (
            struct_type(TABLES[name], counted_in=TEXT) if name == LIVE else TABLES[name]
        )
        return Table(
            self.spark, self._leading_to(name)["path"], _to_collection_schema(schema)
        )


def open_collection(
    spark: SparkSession, options: Mapping[str, str], connector: str = "mongodb"
) -> DocumentCollection:
    """Open a document collection with the given connector and connection options."""
    if connector == FILES:
        return FileCollection(spark, options)
    return DocumentCollection(spark, options, connector)


def _to_collection_schema(schema: StructType) -> StructType:
    return struct_type(
        **{DOCUMENT_FIELD_NAMES.get(f.name, f.name): f.dataType for f in schema}
    )
