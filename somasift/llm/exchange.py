"""Shuffle word-level records without the overhead of one Spark row per word.

Records are tuples of integers. Each task hash-partitions them into buckets by key and packs each
bucket's records into one row. Spark shuffles these rows, and `group_by_bucket` sends each bucket to
a single task. The bucket count scales with the corpus, so bucket size stays constant. Hot keys that
would skew a bucket are either pre-aggregated before packing, or detected by `estimate_hot_keys` and
partitioned by document.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from somasift.llm.arrays import (
    binary_column,
    flatten_bytes,
    mix64,
    run_offsets,
    hash_to_slot,
)
from somasift.llm.tasks import Batches, map_batches, shuffle_partitions

Records = Sequence[np.ndarray]

# Approximate amount of input text whose records go into one bucket.
BUCKET_TEXT_BYTES = 8 << 20
# Record count at which a key is considered hot.
HOT_KEY_THRESHOLD = 1 << 19
MAX_HOT_KEYS = 1 << 22

_BUFFERED_RECORDS = 1 << 20
_SAMPLES_PER_HOT_KEY = 32


@dataclass(frozen=True)
class Exchange:
    """Serializes records into bucketed binary rows for a shuffle.

    `widths` gives each field's size in bytes. Fields under eight bytes must be non-negative.
    """

    widths: Mapping[str, int]
    n_buckets: int

    @property
    def schema(self) -> str:
        return ", ".join(["bucket int", *(f"{name} binary" for name in self.widths)])

    def pack(self, keys: np.ndarray, records: Records) -> pa.RecordBatch:
        """Hash-partition `records` by `keys` and return one row per non-empty bucket."""
        buckets = hash_to_slot(mix64(keys), self.n_buckets).astype(
            np.min_scalar_type(self.n_buckets)
        )
        order = buckets.argsort(kind="stable")
        buckets = buckets[order]
        offsets = run_offsets(buckets)
        packed = {"bucket": buckets[offsets[:-1]].astype(np.int32)}
        for (name, width), field in zip(self.widths.items(), records, strict=True):
            int64_bytes = (
                field[order].astype("<i8", copy=False).view(np.uint8).reshape(-1, 8)
            )
            packed[name] = binary_column(int64_bytes[:, :width], offsets)
        return pa.record_batch(packed)

    def unpack(self, bucket: pa.Table) -> Records:
        fields = []
        for name, width in self.widths.items():
            packed = flatten_bytes(bucket[name])[0].reshape(-1, width)
            int64_bytes = np.zeros((len(packed), 8), np.uint8)
            int64_bytes[:, :width] = packed
            fields.append(int64_bytes.view("<i8").reshape(-1))
        return fields


def group_by_bucket(packed: DataFrame) -> GroupedData:
    """Group by bucket, assigning partitions round-robin. Hashing so few keys would cause skew."""
    n_partitions = shuffle_partitions(packed.sparkSession)
    return packed.repartitionById(n_partitions, "bucket").groupBy("bucket")


def buffer_records(chunks: Iterable[Records]) -> Iterator[Records]:
    """Coalesce small chunks of records for more efficient pre-aggregation and packing."""
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered >= _BUFFERED_RECORDS:
            merged = concat_records(*buffer)
            buffer = []
            n_buffered = 0
            yield merged
    if n_buffered:
        yield concat_records(*buffer)


def concat_records(*chunks: Records) -> Records:
    return [np.concatenate(field) for field in zip(*chunks, strict=True)]


def estimate_hot_keys(
    docs: DataFrame,
    extract_keys: Callable[[Batches], Iterable[np.ndarray]],
    threshold: int,
) -> np.ndarray:
    """Return the keys estimated to occur at least `threshold` times, in ascending order.

    Counts are estimated from a sample of the documents and only affect partitioning. A hot key must
    also account for at least 1 / `MAX_HOT_KEYS` of all records, which bounds the result size.
    """
    stride = max(1, threshold // _SAMPLES_PER_HOT_KEY)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(stride)) == 0)

    def emit_keys(batches: Batches) -> Batches:
        return (pa.record_batch({"key": keys}) for keys in extract_keys(batches))

    counts = map_batches(sample, emit_keys, "key long").groupBy("key").count()
    min_count = counts.selectExpr(
        f"greatest(sum(count) / {MAX_HOT_KEYS}, {threshold / stride})"
    )
    hot_keys = counts.filter(F.col("count") >= min_count.scalar()).select("key")
    return np.sort(np.asarray(hot_keys.toArrow()["key"]))
