"""Exact deduplication using only Spark's built-in functions.

Rows are grouped by a 128-bit hash of their text and then by the text itself. The hash resolves
nearly every comparison, and comparing bytes handles hash collisions. Duplicates are combined
map-side, so each text is shuffled once per task regardless of how often it occurs.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.errors import ConfigError
from somasift.llm.key_filter import apply_bloom_filter
from somasift.llm.tasks import store
from somasift.operators.joins import join_lookup

Digest = Callable[[Column], Column]

_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def content_hash(content: Column) -> Column:
    """Return the first 128 bits of the content's SHA-256 digest."""
    return F.unhex(F.substring(F.sha2(content, 256), 1, 32))


def mark_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    digest: Digest = content_hash,
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    Among identical texts, the row with the smallest or largest id is kept. Null text is treated as
    empty. Duplicate rows all count toward `group_size` and get the same result. A row with a null
    id is `kept` only if every id in its group is null. Long texts are hashed and compared in full.

    Hashes are counted first. A Bloom filter of the duplicate hashes then drops unique texts before
    the shuffle that compares bytes.
    """
    if keep not in _KEEP_AGGREGATES:
        raise ConfigError(f"keep must be one of {', '.join(_KEEP_AGGREGATES)}")
    texts = docs.select("doc_id", _text_as_binary().alias("content"))
    texts = texts.withColumn("hash", digest(F.col("content")))
    sha256 = F.sha2("content", 256).alias("text_sha256")

    def aggregate_groups(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            _KEEP_AGGREGATES[keep]("doc_id").alias("keep_id"),
            F.count("*").alias("group_size"),
        )

    hashes = store(texts.select("doc_id", "hash", sha256))
    duplicate_groups = store(aggregate_groups(hashes, "hash").filter("group_size > 1"))
    candidates = apply_bloom_filter(texts, duplicate_groups, "xxhash64(hash)")
    texts_per_hash = (
        candidates.select("hash", "content").distinct().groupBy("hash").count()
    )
    collisions = store(texts_per_hash.filter("count > 1").select("hash"))

    by_hash = join_lookup(hashes, duplicate_groups, ["hash"], scout=hashes)
    if collisions.isEmpty():
        return _select_dedup_columns(by_hash)
    non_colliding = join_lookup(
        by_hash, collisions, ["hash"], "left_anti", scout=hashes
    )
    colliding = store(
        join_lookup(candidates, collisions, ["hash"], "left_semi", scout=hashes)
    )
    join_keys = ["hash", "content"]
    by_content = join_lookup(
        colliding, aggregate_groups(colliding, *join_keys), join_keys, scout=colliding
    )
    return _select_dedup_columns(non_colliding).union(
        _select_dedup_columns(by_content.select("*", sha256))
    )


def drop_exact_duplicates(docs: DataFrame, digest: Digest = content_hash) -> DataFrame:
    """Deduplicate by text in a single shuffle, keeping the full row with the smallest id.

    Null text compares equal to empty text, but remains null if its row is kept. Null ids sort last.
    Ties on id are broken by a hash of the row's other values.
    """
    quoted_names = [f"`{name.replace('`', '``')}`" for name in docs.columns]
    # The text is part of the grouping key, so the payload only records whether it is null.
    payload = F.struct(
        *(
            F.isnull(name).alias("text") if name == "`text`" else F.col(name)
            for name in quoted_names
        )
    )
    sort_key = F.struct(
        F.isnull("doc_id"), "doc_id", F.xxhash64(payload.cast("string"))
    )
    groups = docs.groupBy(
        digest(_text_as_binary()).alias("hash"), _text_as_binary().alias("content")
    )
    deduplicated = groups.agg(F.min_by(payload, sort_key).alias("row"))
    text = F.when(~F.col("row.text"), F.col("content").cast("string")).alias("text")
    return deduplicated.select(
        *(text if name == "`text`" else F.col(f"row.{name}") for name in quoted_names)
    )


def _text_as_binary() -> Column:
    """Cast the text to binary so that comparisons are independent of collation."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def _select_dedup_columns(matched: DataFrame) -> DataFrame:
    keep_id = "coalesce(keep_id, doc_id)"
    return matched.selectExpr(
        "doc_id",
        f"{keep_id} AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        f"doc_id <=> {keep_id} AS kept",
        "text_sha256",
    )
