"""Shared streaming utilities: file source, state store configuration and query execution."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from somasift.schemas import INPUT_TYPES, to_ddl
from somasift.session import map_jobs
from somasift.sources.keyed_table import KeyedTable
from somasift.sources.outputs import STREAM_PROGRESS, Workspace

ADAPTIVE_EXECUTION_CONF = "spark.sql.adaptive.enabled"

# State grows with the number of distinct keys, so keep it on disk. Session config takes precedence.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, batch size and state partitioning settings for a streaming query.

    `every` is the trigger interval, such as "5 minutes"; if unset, the query processes all
    available data and stops. `state_partitions` is fixed by the first run and defaults to the
    session's shuffle partitions.
    """

    every: str | None = None
    files_per_batch: int = 1_000
    state_partitions: int | None = None


class StreamJob(NamedTuple):
    """A started streaming query and a function that reads its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession,
    folder: str,
    table_name: str,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Stream Parquet files from `folder` using the declared schema of an input table."""
    reader = spark.readStream.schema(to_ddl(INPUT_TYPES[table_name]))
    # By default Spark ignores files more than a week older than the newest one.
    options = {"maxFilesPerTrigger": settings.files_per_batch, "maxFileAge": "36500d"}
    return reader.options(**options).parquet(folder)


def deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    A streaming `dropDuplicates` shuffles every row, so without this step first, all copies of a
    heavily duplicated row would go to one task and cause skew.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def start_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    workspace: Workspace,
    name: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of updated rows and its ID to `write_batch`.

    The checkpoint is stored alongside the results, so a restart resumes where the last run stopped.
    The last batch may be replayed, so `write_batch` must be idempotent.
    """
    spark = stream_df.sparkSession
    aqe_options = {ADAPTIVE_EXECUTION_CONF: spark.conf.get(ADAPTIVE_EXECUTION_CONF)}

    def write_with_aqe(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries disable AQE, but joins within the batch need it to handle skewed keys.
        with _session_options(batch_df.sparkSession, aqe_options):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": settings.every} if settings.every else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", str(workspace.root / STREAM_PROGRESS / name))
        .trigger(**trigger)
        .foreachBatch(write_with_aqe)
    )
    options = {
        key: spark.conf.get(key, value) for key, value in STATE_STORE_DEFAULTS.items()
    }
    if settings.state_partitions:
        options["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    with _session_options(spark, options):
        return writer.start()


def start_upsert_stream(
    stream_df: DataFrame,
    key_columns: Sequence[str],
    workspace: Workspace,
    name: str,
    settings: StreamSettings,
) -> StreamJob:
    """Start a query that upserts each micro-batch of updated rows into the table `name`."""
    table = KeyedTable(workspace[name], key_columns)
    query = start_stream(
        stream_df, lambda batch_df, _: table.upsert(batch_df), workspace, name, settings
    )
    return StreamJob(query, table.read)


def write_to_sinks(batch_df: DataFrame, *writers: Callable[[DataFrame], None]) -> None:
    """Write a micro-batch to multiple sinks, persisting it so that it is computed only once."""
    batch_df.persist()
    try:
        map_jobs(batch_df.sparkSession, lambda write: write(batch_df), writers)
    finally:
        batch_df.unpersist()


@contextmanager
def _session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options. A query started in the block keeps its own copy."""
    original_options = {key: spark.conf.get(key, None) for key in options}
    try:
        for key, value in options.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_options.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
