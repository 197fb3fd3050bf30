"""Streaming updates to the macro table from incoming downloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from marketpanel.operators.rows import repartition_if_small
from marketpanel.plans.ingest import macro
from marketpanel.sources import schemas
from marketpanel.sources.store import Store
from marketpanel.streaming.arrivals import Consumer

MACRO_TABLE = "live_macro"
FILE_STATE_TABLE = "live_macro_files"
REJECTED_TABLE = "live_rejected_macro_files"


def macro_consumer(store: Store) -> Consumer:
    """Build a consumer that stores each indicator's latest accepted file and rebuilds the table."""

    def merge_latest(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return macro.get_latest_accepted_files(existing.unionByName(updates))

    def on_batch(files: DataFrame, batch_id: int) -> None:
        parsed = macro.parse_files(repartition_if_small(files))
        rejected = macro.get_rejected_files(parsed).withColumn(
            "batch", lit(batch_id).cast("bigint")
        )
        store.replace_partitions(REJECTED_TABLE, rejected, "batch", [batch_id])
        latest = store.merge(
            FILE_STATE_TABLE, macro.filter_indicator_files(parsed), merge_latest
        )
        macro_df = macro.align_series(
            macro.lag_series(macro.extract_series_values(latest))
        )
        store.replace(MACRO_TABLE, macro_df.orderBy("date"))

    return Consumer(store, MACRO_TABLE, schemas.MACRO_FILES, on_batch)
