"""Lossless export and import of CSV files with a header row."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from marketpanel.errors import InputError, StoreError
from marketpanel.sources.files import HadoopFileSystem
from marketpanel.sources.store import Store

# Quotes are doubled per RFC 4180. An explicit line separator preserves carriage returns in values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def sort_rows(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows globally, allowing a skewed sort key to span multiple partitions."""
    tagged_df = df.withColumn("_source", spark_partition_id())
    partitioned_df = tagged_df.repartitionByRange(*order_by, "_source")
    return partitioned_df.sortWithinPartitions(*order_by).drop("_source")


def export_csv(df: DataFrame, folder: str, order_by: Sequence[str]) -> None:
    """Write CSV files with headers, with rows globally sorted when read in file name order.

    Nulls are written as empty fields and empty strings as two quotes. A previous export is
    overwritten; any other content in the folder raises `StoreError`.
    """
    if not HadoopFileSystem(df.sparkSession, folder).holds_only(
        folder, "{part-*.csv,_SUCCESS,_temporary}"
    ):
        raise StoreError(f"{folder} holds something other than an earlier export")
    sort_rows(df, order_by).write.options(**_CSV_OPTIONS).csv(folder, mode="overwrite")


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed value."""
    expected_columns = StructType.fromDDL(schema).names
    first_line = spark.read.text(path, lineSep="\n").first()
    header = first_line.value if first_line else ""
    actual_columns = [
        name.strip('"').lower() for name in header.removesuffix("\r").split(",")
    ]
    if actual_columns != expected_columns:
        raise InputError(
            f"{path} has the columns {actual_columns}, not {expected_columns}"
        )

    # Spark reads quoted empty strings as null unless `nullValue` is set to a different sentinel.
    options = {**_CSV_OPTIONS, "nullValue": uuid.uuid4().hex}
    if header.endswith("\r"):
        options["lineSep"] = "\r\n"
    reader = spark.read.schema(schema).options(**options)
    return reader.csv(path, multiLine=True, enforceSchema=False, mode="FAILFAST")


def import_csv(store: Store, path: str, table: str, schema: str) -> DataFrame:
    """Overwrite a named table from CSV files with headers and return the stored table."""
    return store.replace(table, read_csv(store.spark, path, schema))
