"""Helpers for running this package's array code in Spark tasks, on blocks of bounded size."""

import io
import itertools
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from somasift.llm.arrays import columns_to_numpy, lengths_to_offsets, run_offsets
from somasift.sources.paths import SharedPath
from somasift.sources.scratch import freeing_shuffles, materialize, scratch_path

Batches = Iterable[pa.RecordBatch]

# Sized so that the arrays derived from one block of text fit in the CPU cache.
BLOCK_BYTES = 1 << 19


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this package so executors don't need it installed."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(batches)
        # Spark keeps idle workers alive, so each would otherwise retain its peak memory allocation.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(process_partition, schema)


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Split rows into blocks by `text` size and apply `func` to produce the columns of `schema`."""

    def process_partition(batches: Batches) -> Batches:
        for block in text_blocks(batches):
            yield pa.record_batch(func(block))

    return map_batches(df, process_partition, schema)


def text_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield slices with at most `BLOCK_BYTES` of `text` plus one more row. Texts are never split."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            np.asarray(pc.binary_length(batch["text"]).fill_null(0))
        )[:-1]
        for start, end in itertools.pairwise(run_offsets(byte_offsets // BLOCK_BYTES)):
            yield batch.slice(start, end - start)


def sorted_groups(batches: Batches, *keys: str) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield the key and rows of each group in a sorted partition. Suited to many small groups."""

    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = columns_to_numpy(batch, *keys)
            for start, end in itertools.pairwise(run_offsets(*columns)):
                yield tuple(column[start] for column in columns), batch.slice(
                    start, end - start
                )

    for key, group in itertools.groupby(iter_keyed_slices(), lambda item: item[0]):
        yield key, pa.Table.from_batches([batch_slice for _, batch_slice in group])


def store(df: DataFrame, folder: SharedPath | None = None) -> DataFrame:
    """Materialize `df` to the shared scratch folder and release its upstream shuffle files."""
    with freeing_shuffles(df.sparkSession):
        return materialize(df, folder)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@cache
def ship_package(context: SparkContext) -> None:
    """Add somasift's modules to the executors' import path, once per application."""
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for name, module in _iter_module_files(resources.files("somasift"), "somasift"):
            zip_file.writestr(name, module.read_bytes())
    # Use a unique name: threads may run this concurrently, and Spark rejects duplicate file names.
    path = (
        scratch_path(SparkSession.active(), "code") / f"somasift-{uuid.uuid4().hex}.zip"
    )
    path.write_bytes(archive.getvalue())
    context.addPyFile(path.uri())


def _iter_module_files(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry
