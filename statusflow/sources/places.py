"""Where a stored table lives: a folder of files, or a table of a catalog.

Both can be read, appended to, and have some of their partitions replaced. A
catalog table is named by namespace and name and may be kept in any format that
Spark writes; one whose partitions can't be replaced one by one is replaced whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MICROSECONDS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# Options with which text formats give back every value as it was written: NULL
# apart from '', blanks, quotes and line breaks kept, and times to the microsecond.
EXACT_OPTIONS = {
    "json": {**_MICROSECONDS, "ignoreNullFields": "false"},
    "csv": {
        **_MICROSECONDS,
        "multiLine": "true",
        "lineSep": "\n",
        "quoteAll": "true",
        "escape": '"',
        "nullValue": "\x01",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}


class MissingTableError(ValueError):
    """A table that must exist is not there."""


#: Most of a row is ids written as hexadecimal text, which this codec halves.
SMALL_FILES = {"compression": "zstd"}


class FolderTable:
    """A folder of Parquet files."""

    replaces_partitions = True

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.name = self.control = path.rstrip("/")

    def read(self, schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.name)

    def create(self, rows: DataFrame, partition_by: list[str]) -> None:
        self.replace(rows, partition_by)

    def append(self, rows: DataFrame, partition_by: list[str]) -> None:
        rows.write.mode("append").options(**SMALL_FILES).partitionBy(*partition_by).parquet(self.name)

    def replace(self, rows: DataFrame, partition_by: list[str]) -> None:
        """Put ``rows`` in place of the partitions that they belong to."""
        writer = rows.write.mode("overwrite").options(**SMALL_FILES, partitionOverwriteMode="dynamic")
        writer.partitionBy(*partition_by).parquet(self.name)


@dataclass
class CatalogTable:
    """A table by format, namespace, name and options.

    ``options`` go to the format, over :data:`EXACT_OPTIONS`. ``control_folder``
    holds the journal of the table's changes (default: beside the tables, in the
    session's warehouse). Set ``replaces_partitions`` to False for a format or
    catalog that can only be overwritten whole.
    """

    spark: SparkSession
    format: str
    namespace: str
    table: str
    options: dict[str, str] = field(default_factory=dict)
    replaces_partitions: bool = True
    control_folder: str | None = None

    @property
    def name(self) -> str:
        return ".".join(f"`{part}`" for part in (*self.namespace.split("."), self.table))

    @property
    def control(self) -> str:
        base = self.control_folder or f"{self.spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_journals"
        return f"{base}/{self.namespace}.{self.table}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self, schema: T.StructType) -> DataFrame:
        if not self.exists():
            raise MissingTableError(f"no table {self.name}")
        return self.spark.table(self.name).select(*schema.fieldNames())

    def create(self, rows: DataFrame, partition_by: list[str]) -> None:
        """Create the table with its first rows. It must not exist."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.name.rsplit('.', 1)[0]}")
        options = {**EXACT_OPTIONS.get(self.format, {}), **self.options}
        if self.replaces_partitions:
            options["partitionOverwriteMode"] = "dynamic"
            rows = rows.select(*[c for c in rows.columns if c not in partition_by], *partition_by)
        writer = rows.write.format(self.format).options(**options)
        (writer.partitionBy(*partition_by) if self.replaces_partitions else writer).saveAsTable(self.name)

    def append(self, rows: DataFrame, partition_by: list[str]) -> None:
        if self.exists():
            rows.select(*self.spark.table(self.name).columns).write.insertInto(self.name)
        else:
            self.create(rows, partition_by)

    def replace(self, rows: DataFrame, partition_by: list[str]) -> None:
        rows.select(*self.spark.table(self.name).columns).write.insertInto(self.name, overwrite=True)


Place = FolderTable | CatalogTable


def place_of(spark: SparkSession, where: str | Place) -> Place:
    """A place as given, or the folder of a path."""
    return FolderTable(spark, where) if isinstance(where, str) else where
