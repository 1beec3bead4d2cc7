"""Exact Jaccard similarity self-join on word shingles, used to cluster near-duplicate documents.

1. Deduplicate identical sets and drop shingles that occur in only one document (`shingle_sets`).
2. Partition sets by anchor into size-bounded cells, so most near-duplicates share a cell.
3. Apply prefix filtering: two sets can match only if their prefixes (rarest shingles) overlap.
   A pair of cells forms a tile if the overlap is early enough for the sizes of their sets.
   Each tile is joined within one task using a `SkipIndex`.
4. Emit a spanning forest of each tile's links rather than every matching pair.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.errors import ConfigError
from somasift.llm.arrays import flatten_lists, isin_sorted, columns_to_numpy
from somasift.llm.components import connected_components
from somasift.llm.corpus import Corpus, exclude_ids
from somasift.llm.exchange import HOT_KEY_THRESHOLD, Records, buffer_records
from somasift.llm.shingle_sets import compute_set_digests, shared_shingles
from somasift.llm.skip_index import Sets, SkipIndex
from somasift.llm.tasks import Batches, map_batches, sorted_groups, store
from somasift.operators.joins import join_lookup
from somasift.sources.scratch import working_folder

KEYS_PER_CELL = 1 << 18

_TILE_COLUMNS = ["low", "high"]
_SIZE_FILTER = "size <= other_reach AND other_size <= reach"
_OTHER_SIDE_COLUMNS = (
    "key",
    "cell AS other",
    "size AS other_size",
    "reach AS other_reach",
)


def jaccard_groups(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = False,
    sets_per_cell: int = 512,
    hot_count: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the connected component's minimum id).

    Text is split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words is a single shingle. Null texts and texts without words never match. Documents are linked
    if their similarity is at least `threshold`. See `Corpus` for null and duplicate id handling.

    `count_links` adds `n_links`, the number of other documents each document matches. This requires
    comparing all cells of a large cluster pairwise. Otherwise, cells that are already connected
    are skipped, and the runtime is linear in the cluster size.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ConfigError(
            "the threshold must be above 0 and at most 1, and a shingle needs a word"
        )
    min_similarity = Fraction(threshold).limit_denominator(1_000_000)
    corpus = Corpus.of(docs)
    digests = store(compute_set_digests(corpus, shingle_words))
    by_digest = digests.filter("n_shingles > 0").groupBy(
        "digest", F.col("n_shingles").alias("size")
    )
    distinct_sets = store(
        by_digest.agg(F.min("doc_id").alias("set_id"), F.count("*").alias("n_docs"))
    )
    candidates = store(
        shared_shingles(corpus, distinct_sets, shingle_words, min_similarity, hot_count)
    )
    sets = _assign_cells(candidates, sets_per_cell)

    columns = ["doc_id", "n_shingles", "coalesce(root, set_id, doc_id) AS component_id"]
    if count_links:
        links = _join_tiles(sets, _all_tiles(sets, min_similarity), min_similarity)
        roots = connected_components(links.select("set_id", "linked_to"))
        match_counts = links.groupBy("set_id").agg(
            F.sum("n_partners").alias("n_partners")
        )
        distinct_sets = distinct_sets.join(match_counts, "set_id", "left")
        columns.append("coalesce(n_docs - 1, 0) + coalesce(n_partners, 0) AS n_links")
    else:
        roots = _find_components(sets, min_similarity)
    per_set = distinct_sets.join(roots.toDF("set_id", "root"), "set_id", "left")
    return join_lookup(digests, per_set, ["digest"], scout=digests).selectExpr(*columns)


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster and all rows with a null id."""
    return exclude_ids(
        docs, jaccard_groups(docs, threshold).filter("component_id < doc_id")
    )


def _assign_cells(sets: DataFrame, sets_per_cell: int) -> DataFrame:
    load_factor = f"greatest(count(*) / {sets_per_cell}, sum(size) / {KEYS_PER_CELL})"
    hot_anchors = (
        sets.groupBy("anchor")
        .agg(F.expr(f"ceil({load_factor}) AS n_cells"))
        .filter("n_cells > 1")
    )
    cell = F.expr("xxhash64(anchor, pmod(xxhash64(set_id), coalesce(n_cells, 1)))")
    return join_lookup(sets, store(hot_anchors), ["anchor"], scout=sets).withColumn(
        "cell", cell
    )


def _build_prefix_index(
    sets: DataFrame, threshold: Fraction, *extra_aggs: Column
) -> DataFrame:
    """Return one row per `cell` and prefix `key` that could be the first shared key of a match.

    Only keys from that position onward can overlap, which bounds the size of a matching set
    (`reach`). Each row holds the maximum `reach` and minimum `size` of its sets. Boilerplate keys
    have too small a `reach` to match any set and are dropped.
    """
    numerator, denominator = threshold.as_integer_ratio()
    prefix_length = f"int(size(keys) - (size * {numerator} + {denominator - 1}) DIV {denominator} + 1)"
    max_match_size = f"max((n_keys - place) * {numerator + denominator}L DIV {numerator} - size) AS reach"
    prefix = f"posexplode(slice(keys, 1, {prefix_length})) AS (place, key)"
    entries = sets.withColumn("n_keys", F.size("keys")).selectExpr("*", prefix)
    cells = entries.groupBy("key", "cell").agg(
        F.expr("min(size) AS size"), F.expr(max_match_size), *extra_aggs
    )
    with working_folder(sets.sparkSession) as work_dir:
        cells = store(cells, work_dir)
        bound_exprs = (
            "min(size) AS other_size",
            "max(reach) AS other_reach",
            "count(*) AS n",
        )
        key_bounds = cells.groupBy("key").agg(*map(F.expr, bound_exprs)).filter("n > 1")
        candidates = join_lookup(
            cells, key_bounds, ["key"], "inner", scout=cells
        ).filter(_SIZE_FILTER)
        return store(candidates.select(*cells.columns))


def _cross_cell_tiles(pairs: DataFrame) -> DataFrame:
    tile_exprs = "least(cell, other) AS low", "greatest(cell, other) AS high"
    return (
        pairs.filter(_SIZE_FILTER)
        .selectExpr(*tile_exprs)
        .filter("low < high")
        .distinct()
    )


def _intra_cell_tiles(sets: DataFrame) -> DataFrame:
    return (
        sets.groupBy("cell")
        .count()
        .filter("count > 1")
        .selectExpr("cell low", "cell high")
    )


def _all_tiles(sets: DataFrame, threshold: Fraction) -> DataFrame:
    prefixes = _build_prefix_index(sets, threshold)
    pairs = join_lookup(
        prefixes,
        prefixes.selectExpr(*_OTHER_SIDE_COLUMNS),
        ["key"],
        "inner",
        scout=prefixes,
    )
    return store(_cross_cell_tiles(pairs).union(_intra_cell_tiles(sets)))


def _find_components(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute connected components, joining only the tiles that can still change the result.

    The first pass compares each cell with one hub cell per key, which connects most of a cluster.
    The second compares, per key, cells that have sets outside the key's largest component with
    all other cells for that key.
    """
    prefixes = _build_prefix_index(sets, threshold)
    hub = F.expr(f"min(struct({', '.join(_OTHER_SIDE_COLUMNS)})) AS hub")
    hubs = prefixes.groupBy("key").agg(hub).select("hub.*")
    hub_pairs = join_lookup(prefixes, hubs, ["key"], "inner", scout=prefixes)
    initial_tiles = store(_cross_cell_tiles(hub_pairs).union(_intra_cell_tiles(sets)))
    roots = connected_components(
        _join_tiles(sets, initial_tiles, threshold).select("set_id", "linked_to")
    )

    sets_with_roots = sets.join(roots.toDF("set_id", "root"), "set_id", "left")
    root = "coalesce(root, set_id)"
    common_root = F.expr(f"if(min({root}) = max({root}), min({root}), NULL) AS root")
    prefixes = _build_prefix_index(sets_with_roots, threshold, common_root)
    root_counts_by_key = prefixes.groupBy("key", "root").count().groupBy("key")
    unresolved_keys = root_counts_by_key.agg(
        F.expr("max(struct(root IS NOT NULL, count, root)).root AS largest"),
        F.expr("sum(count) > 2 AND (count(*) > 1 OR count(root) = 0) AS is_open"),
    ).filter("is_open")
    outside_largest = join_lookup(
        prefixes, unresolved_keys, ["key"], "inner", scout=prefixes
    )
    outside_largest = outside_largest.filter("(root = largest) IS NOT TRUE")
    other_side = store(
        outside_largest.selectExpr(*_OTHER_SIDE_COLUMNS, "root AS other_root")
    )
    pairs = join_lookup(prefixes, other_side, ["key"], "inner", scout=prefixes)
    unconnected_tiles = _cross_cell_tiles(
        pairs.filter("(root = other_root) IS NOT TRUE")
    )
    remaining_tiles = store(
        unconnected_tiles.join(initial_tiles, _TILE_COLUMNS, "left_anti")
    )
    if remaining_tiles.isEmpty():
        return roots
    new_links = _join_tiles(sets, remaining_tiles, threshold).select(
        "set_id", "linked_to"
    )
    return connected_components(roots.union(new_links))


def _join_tiles(sets: DataFrame, tiles: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each matched set's match count and smallest connected set id within each tile."""
    columns = ["set_id", "linked_to", "n_partners"]

    def join_partition(batches: Batches) -> Batches:
        joined = (
            _join_tile(rows, threshold)
            for _, rows in sorted_groups(batches, *_TILE_COLUMNS)
        )
        return (pa.record_batch(records, columns) for records in buffer_records(joined))

    tile_cells = tiles.selectExpr(
        *_TILE_COLUMNS, "explode(array_distinct(array(low, high))) AS cell"
    )
    members = sets.select("cell", "set_id", "size", "n_docs", "keys")
    tile_sets = join_lookup(tile_cells, members, ["cell"], "inner", scout=tile_cells)
    partitioned = tile_sets.repartition(*_TILE_COLUMNS).sortWithinPartitions(
        *_TILE_COLUMNS, "cell"
    )
    return store(
        map_batches(
            partitioned, join_partition, ", ".join(f"{name} long" for name in columns)
        )
    )


def _join_tile(rows: pa.Table, threshold: Fraction) -> Records:
    cells, set_ids, n_docs = columns_to_numpy(rows, "cell", "set_id", "n_docs")
    # The low cell is the probe side and the high cell is the build side.
    # A single-cell tile is a self-join, so it finds each link twice.
    split = cells.searchsorted(cells[-1])
    probe_sets, build_sets = (
        Sets(*flatten_lists(side["keys"]), np.asarray(side["size"]))
        for side in (rows.slice(0, split or len(rows)), rows.slice(split))
    )
    roots = set_ids.copy()
    n_matches = np.zeros(len(rows), np.int64)
    for probe, matches in SkipIndex(build_sets).matches(probe_sets, threshold):
        matches = matches + split if split else matches[matches != probe]
        if len(matches):
            n_matches[matches] += n_docs[probe]
            if split:
                n_matches[probe] += n_docs[matches].sum()
            merged_roots = np.unique(np.append(roots[matches], roots[probe]))
            roots[isin_sorted(roots, merged_roots)] = merged_roots[0]
    has_match = n_matches > 0
    return set_ids[has_match], roots[has_match], n_matches[has_match]
