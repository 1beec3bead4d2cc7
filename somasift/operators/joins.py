"""Join helpers for skewed keys.

Germline variants recur in most samples and one sample may be far larger than the rest, so a single
key can account for much of a table. A side is broadcast only if Spark estimates it to be small or
its row count has been checked.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from somasift.functions.contigs import position_block
from somasift.sources.scratch import materialize

# Fraction of rows sampled to detect hot keys.
SKEW_SAMPLE_FRACTION = 0.01
MOST_BROADCAST_GROUPS = 50_000
# An in-memory hash table can be fifty times the size of the same data in Parquet.
MAX_BROADCAST_FILE_BYTES = 1 << 20

# Tables with this column are partitioned by position block. Its metadata holds the bucket count.
BLOCK = "_block"
N_BUCKETS = "n_buckets"

_KEY_HASH = "_key_hash"


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    scout: DataFrame | None = None,
) -> DataFrame:
    """Perform a left, inner, semi or anti join that spreads hot keys in `rows` across tasks.

    `scout` is sampled to detect skew. It should be cheap to scan and have roughly the same key
    distribution as `rows`, and is often `rows` itself. Its hot keys are salted: their rows are
    spread over all partitions, and their few lookup rows are replicated to each.

    Remaining skew is left to adaptive query execution (AQE), which splits a partition only if both
    sides come directly from a shuffle and nothing downstream relies on the join's partitioning.
    These conditions fail when `lookup` or the result is aggregated by the join keys. Adding a hash
    of the keys to the join gives it a distinct partitioning, so both always hold. The hash is also
    the leading sort key and resolves nearly every comparison, which a contig name rarely would.
    """
    key_types = [
        (rows.schema[key].dataType, lookup.schema[key].dataType) for key in keys
    ]
    if any(left_type != right_type for left_type, right_type in key_types):
        raise TypeError(
            f"the keys {list(keys)} differ in type between the sides: {key_types}"
        )
    left_hash = right_hash = key_hash = f"xxhash64({', '.join(keys)})"
    if (
        scout is not None
        and exceeds_broadcast_threshold(scout)
        and exceeds_broadcast_threshold(lookup)
    ):
        n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        if hot_hashes := _find_hot_key_hashes(scout, key_hash, n_salts):
            is_hot = f"{key_hash} IN ({', '.join(f'{value}L' for value in hot_hashes)})"
            # A retried task keeps its partition ID, so the salt is deterministic.
            left_hash = (
                f"{key_hash} ^ if({is_hot}, spark_partition_id() % {n_salts}, 0)"
            )
            salts = F.expr(f"explode(sequence(0, if({is_hot}, {n_salts - 1}, 0)))")
            lookup, right_hash = (
                lookup.withColumn(_KEY_HASH, salts),
                f"{key_hash} ^ {_KEY_HASH}",
            )
    sides = rows.withColumn(_KEY_HASH, F.expr(left_hash)), lookup.withColumn(
        _KEY_HASH, F.expr(right_hash)
    )
    return join_tables(*sides, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def join_tables(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a left, inner, semi or anti join without auto-broadcasting highly compressed data.

    The planner estimates sizes from files. Millions of keys fit in a few megabytes of Parquet but
    would take hundreds on the driver. An explicit broadcast hint on `right` is still respected.
    """
    sizes = map(_estimate_size_bytes, (left, right) if how == "inner" else (right,))
    if MAX_BROADCAST_FILE_BYTES < min(sizes) <= _get_broadcast_threshold(left):
        left = left.hint("merge")
    return left.join(right, list(keys), how)


def join_per_group(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Run `join_lookup` with one lookup row per sample, file or type. `rows` must be cheap to scan.

    Such a lookup is usually small, but the planner estimates it to be as large as its source table
    and would shuffle `rows` before learning otherwise. Materializing it gives an accurate size.
    """
    if exceeds_broadcast_threshold(lookup):
        lookup = materialize(lookup)
        if (
            exceeds_broadcast_threshold(lookup)
            and lookup.count() <= MOST_BROADCAST_GROUPS
        ):
            return join_lookup(rows, F.broadcast(lookup), keys, how)
    return join_lookup(rows, lookup, keys, how, scout=rows)


def join_bucketed(
    sites: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join distinct sites to a bucketed lookup without shuffling the lookup.

    The lookup must have `BLOCK` and one row per key. Sites are repartitioned to match its buckets,
    unless already co-partitioned by an earlier join, and keep their `BLOCK` column. A regular join
    would shuffle both sides, since the bucketing covers only part of the join key. A window accepts
    that partitioning and performs the equivalent sort-merge.
    """
    bucket_spec = lookup.schema[BLOCK].metadata
    if BLOCK not in sites.columns or sites.schema[BLOCK].metadata != bucket_spec:
        with_block = sites.drop(BLOCK).select(
            "*", position_block().alias(BLOCK, metadata=bucket_spec)
        )
        sites = with_block.repartition(bucket_spec[N_BUCKETS], BLOCK)
    lookup_values = F.struct(
        *(name for name in lookup.columns if name not in (BLOCK, *keys))
    )
    combined = sites.withColumn("_is_site", F.lit(True)).unionByName(
        lookup.select(BLOCK, *keys, lookup_values.alias("_found")),
        allowMissingColumns=True,
    )
    matched = F.first("_found", ignorenulls=True).over(Window.partitionBy(BLOCK, *keys))
    return (
        combined.withColumn("_found", matched)
        .filter("_is_site")
        .select(*sites.columns, "_found.*")
    )


def exceeds_broadcast_threshold(table: DataFrame) -> bool:
    """Return whether the table's estimated size exceeds the auto-broadcast threshold."""
    return _estimate_size_bytes(table) > _get_broadcast_threshold(table)


def _estimate_size_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().analyzed().stats().sizeInBytes())


def _get_broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _find_hot_key_hashes(
    scout: DataFrame, key_hash: str, n_partitions: int
) -> list[int]:
    """Return the hashes of keys estimated to have more rows than half an average partition.

    There can be at most `2 * n_partitions` such keys.
    """
    hashes = scout.selectExpr(f"{key_hash} AS hash").sample(
        SKEW_SAMPLE_FRACTION, seed=0
    )
    top_counts = (
        hashes.rollup("hash")
        .count()
        .orderBy(F.desc("count"))
        .take(2 * n_partitions + 1)
    )
    counts = dict(map(tuple, top_counts))
    total = counts.pop(None, 0)
    return [
        value for value, count in counts.items() if 2 * count * n_partitions > total
    ]
