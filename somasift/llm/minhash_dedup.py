"""Cluster near-duplicates by MinHash with tensored banding, verifying each link on the full sets.

1. Compute each document's half keys in one pass, and deduplicate identical sets.
2. Combine only shared half keys into bucket keys, since the others cannot collide.
3. Verify each set against the hub of each of its buckets: the set with the most widely shared half
   keys, which is likely the original. This takes a few pairs per set, regardless of cluster size.
4. For buckets that are still not connected, find the remaining candidates with `rare_shingles`.

The result is equivalent to verifying all pairs in all buckets.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.errors import ConfigError
from somasift.llm.arrays import list_column, lengths_to_offsets
from somasift.llm.components import connected_components
from somasift.llm.corpus import Corpus, might_contain_doc_id, exclude_ids
from somasift.llm.rare_shingles import find_candidate_pairs
from somasift.llm.shingle_sets import iter_hashed_sets
from somasift.llm.tasks import Batches, map_batches, store
from somasift.llm.tensor_bands import Banding
from somasift.operators.joins import join_lookup
from somasift.sources.scratch import scratch_folder, stage_scratch

_SIDES = ("lefts", "rights")
_PAIR_COLUMNS = ["set_id", "other"]


def minhash_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    banding: Banding | None = None,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum id) and `kept`.

    Documents are linked if their shingle sets have a Jaccard similarity of at least `threshold`.
    There are no false positives. By default, the false negative rate is below 1 in 10,000 at the
    threshold and far lower for more similar pairs. Identical sets always match.

    Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. A text with
    fewer than `shingle_words` words is a single shingle. Null texts and texts without words never
    match. See `Corpus` for null and duplicate id handling. Other columns are ignored, and empty
    input returns no rows.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ConfigError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    banding = banding or Banding.for_threshold(threshold)
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    output_dir = scratch_folder(docs.sparkSession)
    with stage_scratch():
        corpus = Corpus.of(docs)
        signatures = _compute_signatures(corpus, shingle_words, banding)
        sets = store(_filter_shared_half_keys(signatures.filter("doc_id = set_id")))
        roots = _find_components(corpus, sets, shingle_words, min_similarity)
        documents = signatures.select("doc_id", "size", "set_id")
        clustered = join_lookup(
            documents, roots, ["set_id"], scout=documents
        ).selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(root, set_id) AS component_id"
        )
        return store(
            clustered.selectExpr("*", "doc_id = component_id AS kept"), output_dir
        )


def drop_minhash_duplicates(
    docs: DataFrame, threshold: float = 0.75, shingle_words: int = 5
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster and all rows with a null id."""
    return exclude_ids(
        docs, minhash_groups(docs, threshold, shingle_words).filter("NOT kept")
    )


def _compute_signatures(
    corpus: Corpus, shingle_words: int, banding: Banding
) -> DataFrame:
    """Compute each document's `size`, half keys and `set_id` (the minimum id with the same set)."""

    def hash_batches(batches: Batches) -> Batches:
        for doc_ids, hashes, offsets in iter_hashed_sets(batches, shingle_words):
            sizes, half_keys = np.diff(offsets), banding.half_keys(hashes, offsets)
            key_offsets = lengths_to_offsets((sizes > 0) * banding.n_halves)
            digests = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(hashes, offsets[1:-1])
            ]
            sides = {
                side: list_column(keys.ravel(), key_offsets)
                for side, keys in zip(_SIDES, half_keys)
            }
            yield pa.record_batch(
                {"doc_id": doc_ids, "size": sizes, "digest": digests, **sides}
            )

    schema = (
        "doc_id long, size long, digest binary, lefts array<long>, rights array<long>"
    )
    output_dir = scratch_folder(corpus.rows.sparkSession)
    with stage_scratch():
        signatures = store(map_batches(corpus.rows, hash_batches, schema))
        by_digest = signatures.filter("size > 0").groupBy("digest")
        duplicates = by_digest.agg(
            F.min("doc_id").alias("first"), F.count("*").alias("n")
        ).filter("n > 1")
        joined = join_lookup(signatures, duplicates, ["digest"], scout=signatures)
        set_id = "coalesce(first, doc_id) AS set_id"
        return store(joined.selectExpr("doc_id", set_id, "size", *_SIDES), output_dir)


def _filter_shared_half_keys(sets: DataFrame) -> DataFrame:
    """Keep only half keys shared between sets, and sets that retain both a left and a right one."""
    half_keys = sets.selectExpr(
        "set_id",
        "size",
        "size(lefts) AS n_left",
        "posexplode(lefts || rights) AS (place, half)",
    ).selectExpr("set_id", "size", "half", "place < n_left AS is_left")
    shared_keys = store(half_keys.groupBy("half").count().filter("count > 1"))
    by_set = join_lookup(
        half_keys, shared_keys, ["half"], "inner", scout=half_keys
    ).groupBy("set_id", "size")
    return by_set.agg(
        F.expr("collect_list(half) FILTER (WHERE is_left) AS lefts"),
        F.expr("collect_list(half) FILTER (WHERE NOT is_left) AS rights"),
        F.expr("sum(count) AS popularity"),
    ).filter("size(lefts) > 0 AND size(rights) > 0")


def _explode_bucket_keys(sets: DataFrame, *columns: str) -> DataFrame:
    """Return one row per set and `key`, which identifies an LSH table and a bucket within it."""
    by_left = sets.selectExpr(
        "set_id", *columns, "rights", "explode(lefts) AS left_half"
    )
    pairs = by_left.withColumn("right_half", F.explode("rights"))
    return pairs.selectExpr(
        "set_id", *columns, "xxhash64(left_half, right_half) AS key"
    )


def _find_components(
    corpus: Corpus, sets: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Map each non-root `set_id` to its `root`, the minimum id in its connected component."""
    hub_pairs = store(_build_hub_pairs(sets))
    shingles = store(_rebuild_shingle_sets(corpus, hub_pairs, shingle_words))
    roots = _components_from_links(_confirmed(hub_pairs, shingles, threshold))

    unresolved = store(
        _find_sets_in_unresolved_buckets(
            store(_with_root(sets, roots, "set_id", "root"))
        )
    )
    if unresolved.isEmpty():
        return roots
    candidates = store(
        find_candidate_pairs(shingles.join(unresolved, "set_id"), threshold)
    )
    shares_bucket = "arrays_overlap(own.lefts, others.lefts) AND arrays_overlap(own.rights, others.rights)"
    pending = store(
        _join_pair_columns(candidates, sets, *_SIDES)
        .filter(shares_bucket)
        .select(*candidates.columns)
    )
    if pending.isEmpty():
        return roots
    # One link connects a set to a whole component, so verify its best candidate in each one first.
    best_candidate = F.expr("max(struct(slack, other)).other AS other")
    best_pairs = store(pending.groupBy("set_id", "other_root").agg(best_candidate))
    roots = _components_from_links(
        roots.union(_confirmed(best_pairs, shingles, threshold))
    )
    unverified = pending.select(_PAIR_COLUMNS).join(
        best_pairs, _PAIR_COLUMNS, "left_anti"
    )
    pairs_with_roots = _with_root(
        _with_root(unverified, roots, "set_id", "root"), roots, "other", "other_root"
    )
    remaining_pairs = store(pairs_with_roots.filter("root <> other_root"))
    if remaining_pairs.isEmpty():
        return roots
    return _components_from_links(
        roots.union(_confirmed(remaining_pairs, shingles, threshold))
    )


def _build_hub_pairs(sets: DataFrame) -> DataFrame:
    """Pair each set with the hub of each of its buckets and return the distinct pairs."""
    keys = _explode_bucket_keys(sets, "size", "popularity")
    hub = F.expr("min(struct(-popularity, size, set_id)).set_id AS other")
    hubs = (
        keys.groupBy("key").agg(hub, F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    members = _explode_bucket_keys(sets)
    pairs = join_lookup(members, hubs, ["key"], "inner", scout=members)
    return pairs.filter("set_id <> other").select(_PAIR_COLUMNS).distinct()


def _rebuild_shingle_sets(
    corpus: Corpus, pairs: DataFrame, shingle_words: int
) -> DataFrame:
    """Return `set_id` and `shingles` for the sets in `pairs`, recomputed from the texts."""

    def shingle_batches(batches: Batches) -> Batches:
        for doc_ids, hashes, offsets in iter_hashed_sets(batches, shingle_words):
            yield pa.record_batch(
                {"set_id": doc_ids, "shingles": list_column(hashes, offsets)}
            )

    id_filter = might_contain_doc_id(
        pairs.selectExpr("explode(array(set_id, other)) AS doc_id")
    )
    return map_batches(
        corpus.rows.filter(id_filter),
        shingle_batches,
        "set_id long, shingles array<long>",
    )


def _confirmed(pairs: DataFrame, shingles: DataFrame, threshold: Fraction) -> DataFrame:
    numerator, denominator = threshold.as_integer_ratio()
    n_common = "size(array_intersect(own.shingles, others.shingles))"
    size_sum = "size(own.shingles) + size(others.shingles)"
    joined = _join_pair_columns(pairs.select(_PAIR_COLUMNS), shingles, "shingles")
    return joined.filter(
        f"{numerator + denominator}L * {n_common} >= {numerator}L * ({size_sum})"
    ).select(_PAIR_COLUMNS)


def _join_pair_columns(pairs: DataFrame, sets: DataFrame, *columns: str) -> DataFrame:
    """Add `columns` from both sets of each pair as the structs `own` and `others`."""
    joined = pairs
    for id_column, struct_name in zip(_PAIR_COLUMNS, ("own", "others")):
        side = sets.select(
            F.col("set_id").alias(id_column), F.struct(*columns).alias(struct_name)
        )
        joined = join_lookup(joined, side, [id_column], "inner", scout=pairs)
    return joined


def _find_sets_in_unresolved_buckets(sets_with_roots: DataFrame) -> DataFrame:
    """Return `set_id` and `root` for sets in multi-component buckets with unverified pairs."""
    keys = _explode_bucket_keys(sets_with_roots, "root")
    buckets = keys.groupBy("key").agg(
        F.expr("count(*) > 2 AND min(root) < max(root) AS divided")
    )
    unresolved = join_lookup(
        keys, buckets.filter("divided"), ["key"], "left_semi", scout=keys
    )
    return unresolved.select("set_id", "root").distinct()


def _with_root(
    rows: DataFrame, roots: DataFrame, member: str, root_column: str
) -> DataFrame:
    joined = join_lookup(rows, roots.toDF(member, root_column), [member])
    return joined.withColumn(root_column, F.coalesce(root_column, member))


def _components_from_links(links: DataFrame) -> DataFrame:
    return connected_components(links).toDF("set_id", "root")
