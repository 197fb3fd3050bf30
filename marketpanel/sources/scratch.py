"""Scratch space for intermediate results, on shared storage so they survive executor loss."""

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from marketpanel.errors import StoreError
from marketpanel.sources.files import HadoopFileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{_shared_folder(spark).rstrip('/')}/marketpanel-{uuid.uuid4().hex}"
    HadoopFileSystem(spark, folder).make_temporary_folder(folder)
    return folder


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute a DataFrame once, write it to scratch space and read it back.

    This truncates the lineage and gives the planner file size statistics, so small results are
    broadcast in joins. Highly compressible data also needs `joins.shuffle_if_large`.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    df.write.parquet(f"{folder}/rows", compression=compression)
    materialized_df = spark.read.schema(df.schema).parquet(f"{folder}/rows")
    _folders[materialized_df] = folder
    return materialized_df


def release(*materialized_dfs: DataFrame) -> None:
    """Delete the scratch files of `materialize` results that will not be read again."""
    for df in materialized_dfs:
        folder = _folders.pop(df)
        HadoopFileSystem(df.sparkSession, folder).remove_temporary_folder(folder)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise StoreError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
