"""Streaming ingestion from a directory of incoming Parquet files."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from marketpanel.functions.dates import to_utc_date
from marketpanel.operators.asof import broadcast_calendar
from marketpanel.sources.scratch import materialize
from marketpanel.sources.store import Store

FILES_PER_BATCH = 1000
BACKFILL_DELIVERIES = 3
# By default, Spark skips files modified over a week before the newest one, such as restored files.
_MAX_FILE_AGE = "3650000d"


@dataclass(frozen=True)
class Consumer:
    """A streaming job, checkpointed in the store under its name.

    `on_batch` receives each micro-batch and its id. If `aggregate` is set, Spark maintains the
    aggregation over the whole stream, and `on_batch` receives its complete output instead.
    """

    store: Store
    name: str
    schema: str
    on_batch: Callable[[DataFrame, int], None]
    aggregate: Callable[[DataFrame], DataFrame] | None = None

    def catch_up(self, arrivals: str, files_per_batch: int = FILES_PER_BATCH) -> None:
        """Process all files added since the last run, regardless of their age, then stop.

        If no file has ever arrived, the job's table is created empty.
        """
        reader = self.store.spark.readStream.schema(self.schema)
        reader = reader.options(
            maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
        )
        stream_df = reader.parquet(arrivals, recursiveFileLookup=True)
        writer = stream_df.writeStream
        if self.aggregate:
            writer = self.aggregate(stream_df).writeStream.outputMode("complete")
        writer = writer.option(
            "checkpointLocation", self.store.folder(f"streams/{self.name}")
        )
        writer.foreachBatch(self.on_batch).trigger(
            availableNow=True
        ).start().awaitTermination()
        if not self.store.exists(self.name):
            empty_df = self.store.spark.createDataFrame([], self.schema).limit(0)
            self.on_batch(self.aggregate(empty_df) if self.aggregate else empty_df, -1)

    def backfill(
        self, history: DataFrame, n_deliveries: int = BACKFILL_DELIVERIES
    ) -> None:
        """Replay historical rows through the stream as deliveries ordered by `fetched_at`.

        Delivery files are retained. A rerun, after an interruption or after the source has grown,
        processes only the rows not yet delivered, regardless of when they were fetched.
        """
        arrivals = self.store.folder(f"backfills/{self.name}")
        fs = self.store.files
        paths = (f"{arrivals}/delivery-{index}" for index in count())
        committed = list(takewhile(lambda path: fs.exists(f"{path}/_delivered"), paths))
        if committed:
            delivered = self.store.spark.read.schema(history.schema).parquet(*committed)
            history = _find_undelivered_rows(history, delivered)
        for index, df in enumerate(
            _split_into_deliveries(history, n_deliveries), start=len(committed)
        ):
            path = f"{arrivals}/delivery-{index}"
            df.write.parquet(path, mode="overwrite")
            fs.write_json(f"{path}/_delivered", True)
            self.catch_up(arrivals)

    def run(self, arrivals: str | None, load_history: Callable[[], DataFrame]) -> None:
        """Process new files in `arrivals` if given; otherwise backfill from `load_history()`."""
        if arrivals:
            self.catch_up(arrivals)
        else:
            self.backfill(load_history())


def _find_undelivered_rows(history: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the rows of `history` that are missing from `delivered`, preserving duplicates.

    Rows are compared only for fetch dates whose row count or checksum differs.
    """
    fetch_date = to_utc_date("fetched_at")
    aggs = F.count("*"), F.sum(F.hash(*history.columns))
    expected, actual = (
        df.groupBy(fetch_date.alias("day")).agg(*aggs) for df in (history, delivered)
    )
    mismatched_dates = broadcast_calendar(
        materialize(expected.subtract(actual).select("day"))
    )
    history, delivered = (
        df.join(mismatched_dates, fetch_date == col("day"), "left_semi")
        for df in (history, delivered)
    )
    return materialize(history.exceptAll(delivered))


def _split_into_deliveries(df: DataFrame, n_deliveries: int) -> Iterator[DataFrame]:
    """Split rows into equal-width `fetched_at` ranges."""
    fetched_at = col("fetched_at")
    min_ts, max_ts = df.agg(
        unix_micros(F.min(fetched_at)), unix_micros(F.max(fetched_at))
    ).first()
    if min_ts is None:
        yield df
        return
    step = (max_ts - min_ts) // n_deliveries + 1
    for start in range(min_ts, max_ts + 1, step):
        lower, upper = (
            timestamp_micros(lit(micros)) for micros in (start, start + step)
        )
        yield df.where((fetched_at >= lower) & (fetched_at < upper))
