"""Base class for streaming jobs and helpers for stateful deduplication."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spendtrail.operators.cleansing import CleansingRule
from spendtrail.primitives.frames import union_by_name
from spendtrail.session import STREAM_DEFAULTS, apply_defaults
from spendtrail.sources.extracts import stream_extract
from spendtrail.sources.schemas import TableLayout
from spendtrail.storage import scratch_scope


class StreamJob(ABC):
    """A restartable streaming job that reads extracts from ``raw_dir`` and writes to ``folder``.

    When ``files_per_batch`` is set, files are processed in modification time order, which must
    match their arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        raw_dir: str,
        folder: str,
        files_per_batch: int | None = None,
    ):
        self.spark = apply_defaults(spark, STREAM_DEFAULTS)
        self.raw_dir = raw_dir
        self.folder = folder
        self.files_per_batch = files_per_batch

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval (e.g. ``"1 minute"``), else ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self._writer().option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def drain(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start().awaitTermination()

    def _source(self, layout: TableLayout) -> DataFrame:
        return stream_extract(self.spark, self.raw_dir, layout, self.files_per_batch)

    def _each_batch(
        self, stream: DataFrame, write_batch: Callable[[int, DataFrame], None]
    ) -> DataStreamWriter:
        """Build a ``foreachBatch`` sink. ``write_batch`` must tolerate replay of the last batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                write_batch(batch_id, batch_df)

        return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def select_candidates(
    stream: DataFrame, rule: CleansingRule, columns: Sequence[str]
) -> DataFrame:
    """Drop deleted rows and select ``columns`` plus those ``deduplicate_arrivals`` requires."""
    return stream.filter(~rule.is_deleted()).select(
        F.lit(rule.layout.name).alias("extract_name"),
        F.array(*(F.col(name).cast("string") for name in rule.key)).alias("key"),
        rule.is_valid().alias("is_valid"),
        "row_no",
        *columns,
    )


def deduplicate_arrivals(*streams: DataFrame) -> DataFrame:
    """Emit the earliest row per key, if valid, once in the micro-batch in which it arrives.

    The input streams must come from ``select_candidates``.

    ``dropDuplicates`` would keep an arbitrary row per key within a batch and shuffle all duplicates
    of a hot key to one task. An aggregation keeps the earliest row and combines duplicates map-side.
    It emits a key in every batch that contains it, so the batch time identifies the first emission.
    Evaluate each output batch exactly once, because evaluation commits the state.
    """
    candidates = union_by_name(streams)
    key_columns = ["extract_name", "key"]
    payload = F.struct(
        *(name for name in candidates.columns if name not in key_columns)
    )
    return (
        candidates.withColumn("batch_time", F.current_timestamp())
        .groupBy(*key_columns)
        .agg(
            F.min_by(payload, "row_no").alias("row"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
        .filter("is_new AND row.is_valid")
        .select("extract_name", "row.*")
        .drop("is_valid")
    )


def filter_by_extract(arrivals: DataFrame, layout: TableLayout) -> DataFrame:
    """Filter a batch of ``deduplicate_arrivals`` output to the rows from one extract."""
    return arrivals.filter(F.col("extract_name") == layout.name)
