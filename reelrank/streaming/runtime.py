"""Sources, sinks and query lifecycle management shared by all streaming jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from reelrank.sources.schemas import SCHEMAS
from reelrank.sources.tables import get_table_path
from reelrank.sources.text_files import read_lines_stream
from reelrank.storage.outputs import Change, SetMetadata, OutputFolder
from reelrank.storage.scratch import materialize, scratch_scope

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """A job's trigger interval, such as ``"1 minute"``, and maximum input size per micro-batch."""

    interval: str | None = None
    max_batch_bytes: int = 16 * 2**30


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all copies of a row to one task, whereas an aggregation combines
    them before the shuffle. A row is new if it has been seen with only one batch timestamp.
    """
    timestamped_df = stream_df.withColumn("batch_time", F.current_timestamp())
    is_new = F.min("batch_time") == F.max("batch_time")
    return (
        timestamped_df.groupBy(stream_df.columns)
        .agg(is_new.alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class StreamJob:
    """A group of streaming queries that share one folder for their outputs and checkpoints."""

    def __init__(self, spark: SparkSession, output_dir: str | None, pace: Pace):
        self.spark, self.pace = spark, pace
        self.output = OutputFolder(spark, output_dir)
        self._side_outputs: list[DataStreamWriter] = []

    def watch_table(self, data_dir: str, name: str) -> DataFrame:
        """Stream rows from a table's Parquet files as they arrive."""
        # File sources accept only folders and globs; a glob lets the table be a single file too.
        return (
            self._reader()
            .schema(SCHEMAS[name])
            .parquet(get_table_path(data_dir, f"{{{name}}}"))
        )

    def watch_text(self, path: str) -> DataFrame:
        """Stream lines from text files as they arrive in a folder."""
        return read_lines_stream(self._reader(), path)

    def set_aside(self, name: str, stream_df: DataFrame) -> None:
        """Register a side output that appends each row once to the Parquet folder ``name``."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", f"{self.output.root}/{name}"
        )
        self._side_outputs.append(self._paced(name, writer))

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], Mapping[str, Change]],
        after_batch: Callable[[], None] = lambda: None,
    ) -> None:
        """Call ``process_batch`` on each micro-batch's new or updated rows and commit its changes.

        The batch ID is committed with the changes, so replaying a batch after a restart is
        idempotent. ``after_batch`` is called once a batch is committed. If any of the job's
        queries fails, the others are stopped too.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                # Materializing the batch updates the streaming state exactly once. It also moves
                # the rows to the job's own session, where AQE can split skewed partitions.
                materialized_df = materialize(batch_df, self.spark)
                if batch_id > self.output.notes.get("last_batch", -1):
                    self.output.commit(
                        **process_batch(materialized_df),
                        last_batch=SetMetadata(batch_id),
                    )
            after_batch()

        main_writer = self._paced(
            "batches",
            stream_df.writeStream.outputMode("update").foreachBatch(write_batch),
        )
        queries = []
        try:
            with _use_rocksdb_state_store(self.spark):
                for writer in (main_writer, *self._side_outputs):
                    queries.append(writer.start())
            active_queries = queries
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in queries:
                query.stop()

    def _reader(self) -> DataStreamReader:
        # Raise maxFileAge: by default, Spark ignores files over a week older than the newest one.
        options = {
            "maxBytesPerTrigger": self.pace.max_batch_bytes,
            "maxFileAge": "36500d",
        }
        return self.spark.readStream.options(**options)

    def _paced(self, name: str, writer: DataStreamWriter) -> DataStreamWriter:
        interval = self.pace.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_path = f"{self.output.root}/_checkpoints/{name}"
        return writer.trigger(**trigger).option("checkpointLocation", checkpoint_path)


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Use RocksDB for queries started in the block, unless a state store is already configured."""
    if spark.conf.get(_STATE_STORE_PROVIDER_KEY, None):
        yield
        return
    spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_PROVIDER_KEY)
