"""Probabilistic suffix tree, a variable-order language model (Ron et al., 1996).

A token is a word or the end-of-text marker. The root is a unigram model with add-one smoothing. A
deeper context `s` applies absolute discounting and assigns the freed probability mass to its
parent, which is `s` without its oldest token:

    P(w | s) = (count(s, w) - discount) / count(s) + backoff(s) * P(w | parent)

A context is retained if the divergence of its predictions from its parent's exceeds the Bayesian
information criterion (BIC) penalty, or if it is a suffix of a longer retained context. Each
token is predicted by the longest suffix of its history that is in the tree.

The tree is stored as a table. Each node holds a log probability delta from its parent, so the
sum along a path is the prediction of its deepest node, and a text's score is a sum of lookups.
N-grams are identified by 64-bit hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.errors import ConfigError
from somasift.llm.arrays import (
    binary_column,
    flatten_bytes,
    isin_sorted,
    columns_to_numpy,
    offsets_to_parent_indices,
)
from somasift.llm.corpus import Corpus
from somasift.llm.exchange import (
    BUCKET_TEXT_BYTES,
    HOT_KEY_THRESHOLD,
    Exchange,
    Records,
    buffer_records,
    group_by_bucket,
    concat_records,
    estimate_hot_keys,
)
from somasift.llm.key_filter import BloomFilter
from somasift.llm.ngrams import (
    START,
    count_longer_ngrams,
    count_symbols,
    hash_ngrams_by_position,
    hash_symbols,
)
from somasift.llm.tasks import Batches, map_batches, map_texts, store
from somasift.operators.joins import join_lookup
from somasift.sources.paths import SharedPath
from somasift.sources.scratch import working_folder

# The most frequent nodes are broadcast, at 24 bytes each. The rest are looked up via a shuffle.
MAX_BROADCAST_NODES = 1 << 19
# Documents are split across this many shuffle rounds to limit peak disk usage.
LOOKUP_ROUNDS = 3

_NODE_COLUMNS = ("key", "count", "weight")
_SUMS_SCHEMA = "n_known long, base double, weight double"


@dataclass(frozen=True)
class SuffixTree:
    """A fitted probabilistic suffix tree.

    `nodes` holds each n-gram's `key`, `frequency` and `weight`, plus `count` for unigrams.
    """

    nodes: DataFrame
    max_depth: int
    n_tokens: int
    n_types: int

    def score(
        self,
        docs: DataFrame,
        broadcast_nodes: int = MAX_BROADCAST_NODES,
        hot_count: int = HOT_KEY_THRESHOLD,
    ) -> DataFrame:
        """Score each document, returning `doc_id`, `n_tokens`, `n_known`, `base_score` and `score`.

        `n_known` counts the tokens seen in training. Both scores are log10 probabilities:
        `base_score` uses only the root, and `score` uses the full tree. A null or empty text has
        just the end-of-text token. See `Corpus` for how null and duplicate ids are handled.
        """
        corpus, depth = Corpus.of(docs), self.max_depth
        is_common = F.col("frequency") >= _find_frequency_cutoff(
            self.nodes, broadcast_nodes
        )
        common_nodes = _broadcast_nodes(self.nodes.where(is_common))
        rare_nodes = self.nodes.where(~is_common)
        node_filter = BloomFilter.of(self.nodes, "key")

        def look_up_common(block: pa.RecordBatch) -> dict:
            symbols, offsets = hash_symbols(block["text"])
            ngrams, is_complete = hash_ngrams_by_position(symbols, depth + 1)
            candidate_indices = np.flatnonzero(
                is_complete.ravel() & node_filter.may_hold(ngrams.ravel())
            )
            keys = ngrams.take(candidate_indices)
            key_offsets = candidate_indices.searchsorted(offsets * (depth + 1))
            sums, found = common_nodes.value.sum(
                keys, offsets_to_parent_indices(key_offsets), len(block)
            )
            unmatched_indices = np.flatnonzero(~found)
            unmatched_keys = binary_column(
                keys[unmatched_indices], unmatched_indices.searchsorted(key_offsets)
            )
            n_tokens = np.diff(offsets) - 1
            return {
                "doc_id": block["doc_id"],
                "n_tokens": n_tokens,
                **sums,
                "rest": unmatched_keys,
            }

        schema = f"doc_id long, n_tokens long, {_SUMS_SCHEMA}, rest binary"
        common_sums = store(map_texts(corpus.rows, look_up_common, schema))
        partial_sums = common_sums.drop("rest")
        n_buckets = corpus.n_parts(2 * LOOKUP_ROUNDS * BUCKET_TEXT_BYTES)
        for round_index in range(LOOKUP_ROUNDS):
            round_docs = common_sums.where(
                f"pmod(hash(doc_id), {LOOKUP_ROUNDS}) = {round_index}"
            )
            rare_sums = store(
                _look_up_rare(round_docs, rare_nodes, n_buckets, hot_count)
            )
            partial_sums = partial_sums.unionByName(rare_sums, allowMissingColumns=True)
        base_score_expr = (
            f"sum(base) - sum(n_tokens) * log10({self.n_tokens + self.n_types + 1})"
        )
        return partial_sums.groupBy("doc_id").agg(
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.expr(base_score_expr).alias("base_score"),
            F.expr(f"{base_score_expr} + sum(weight)").alias("score"),
        )


def fit_suffix_tree(
    docs: DataFrame, max_depth: int = 3, min_count: int = 10, discount: float = 0.75
) -> SuffixTree:
    """Fit a suffix tree on all tokens in `docs`, with contexts of up to `max_depth` tokens.

    A context gets its own estimate for a token only if the token followed it at least `min_count`
    times; rarer tokens back off to the parent. Words are split on ASCII whitespace, with A-Z
    lowercased. If `docs` is empty, every token is unknown and has probability 1.
    """
    if max_depth < 0 or min_count < 1 or not 0 < discount < 1:
        raise ConfigError(
            "need max_depth >= 0, min_count >= 1 and a discount between 0 and 1"
        )
    with working_folder(docs.sparkSession) as folder:
        return _fit(Corpus.of(docs), max_depth, min_count, discount, folder)


def _fit(
    corpus: Corpus, max_depth: int, min_count: int, discount: float, folder: SharedPath
) -> SuffixTree:
    symbol_counts = store(count_symbols(corpus), folder)
    token_counts = symbol_counts.where(F.col("key") != START)
    n_tokens, n_types = token_counts.selectExpr(
        "coalesce(sum(count), 0)", "count(*)"
    ).first()
    level = symbol_counts.where(F.col("count") >= min_count).selectExpr(
        "key",
        "count",
        f"count / {max(n_tokens, 1)} AS share",
        f"(count + 1) / {n_tokens + n_types + 1} AS probability",
        "CAST(array() AS array<long>) AS lineage",
    )
    nodes = token_counts.selectExpr(
        "key", "count AS frequency", "count", "0D AS weight"
    )

    weight_deltas, retained_by_depth = [], []
    for depth in range(1, max_depth + 1):
        ngrams = store(
            count_longer_ngrams(corpus, level, depth, min_count, folder), folder
        )
        contexts, level = _grow(level, ngrams, discount, folder)
        weight_deltas.append(
            contexts.selectExpr("context", "context key", "total", "log10(backoff)")
        )
        weight_deltas.append(level.selectExpr("context", "key", "count", "weight"))
        retained_by_depth.append(
            contexts.where("diverges").selectExpr("explode(lineage) AS context")
        )
    if weight_deltas:
        candidate_nodes = reduce(DataFrame.union, weight_deltas).toDF(
            "context", "key", "frequency", "weight"
        )
        retained_contexts = reduce(DataFrame.union, retained_by_depth).distinct()
        retained_nodes = join_lookup(
            candidate_nodes,
            retained_contexts,
            ["context"],
            "inner",
            scout=candidate_nodes,
        )
        nodes = nodes.union(
            retained_nodes.selectExpr("key", "frequency", "0L AS count", "weight")
        )
    merged = nodes.groupBy("key").agg(
        F.max("frequency").alias("frequency"),
        F.sum("count").alias("count"),
        F.sum("weight").alias("weight"),
    )
    return SuffixTree(store(merged), max_depth, n_tokens, n_types)


def _grow(
    parent_level: DataFrame, ngrams: DataFrame, discount: float, folder: SharedPath
) -> tuple[DataFrame, DataFrame]:
    """Return the next level's contexts with their BIC test results, and their smoothed predictions.

    The `lineage` column lists a context and all its ancestors, excluding the root.
    """
    parents = parent_level.selectExpr(
        "key AS suffix",
        "share AS parent_share",
        "probability AS parent_probability",
        "lineage",
    )
    edges = store(
        join_lookup(ngrams, parents, ["suffix"], "inner", scout=ngrams), folder
    )
    context_stats = edges.groupBy("context", "total").agg(
        F.count("*").alias("n_next"),
        F.sum("count").alias("covered"),
        F.sum("parent_share").alias("expected"),
        F.expr("sum(count * ln(count / parent_share)) AS surprise"),
        F.first("lineage").alias("ancestors"),
    )
    residual_count = "(total - covered)"
    divergence = (
        "surprise - covered * ln(total)"
        f" + if({residual_count} > 0, {residual_count} * ln({residual_count} / total / greatest(1 - expected, 1e-15)), 0)"
    )
    contexts = store(
        context_stats.selectExpr(
            "context",
            "total",
            f"({residual_count} + {discount}D * n_next) / total AS backoff",
            f"2 * ({divergence}) > n_next * ln(total) AS diverges",
            "array_append(ancestors, context) AS lineage",
        ),
        folder,
    )
    backoff_probability = "(backoff * parent_probability)"
    probability = f"((count - {discount}D) / total + {backoff_probability})"
    level = join_lookup(
        edges.drop("lineage", "total"), contexts, ["context"], "inner", scout=edges
    )
    return contexts, store(
        level.selectExpr(
            "key",
            "context",
            "count",
            "count / total AS share",
            f"{probability} AS probability",
            f"log10({probability} / {backoff_probability}) AS weight",
            "lineage",
        ),
        folder,
    )


class _NodeHashTable:
    """In-memory hash table over a subset of the tree's nodes."""

    def __init__(
        self, keys: np.ndarray, counts: np.ndarray, weights: np.ndarray
    ) -> None:
        self.columns = keys, counts, weights
        self._index = pd.Index(keys)

    def sum(
        self, keys: np.ndarray, text_indices: np.ndarray, n_texts: int
    ) -> tuple[dict, np.ndarray]:
        """Return per-text sums over the keys found in this table, and a mask of those keys."""
        node_indices = self._index.get_indexer(keys)
        found = node_indices >= 0
        node_indices = node_indices[found]
        text_indices = text_indices[found]
        counts = self.columns[1][node_indices]
        weights = self.columns[2][node_indices]
        sums = {
            "n_known": np.bincount(text_indices[counts > 0], minlength=n_texts),
            "base": np.bincount(text_indices, np.log10(counts + 1), n_texts).astype(
                float
            ),
            "weight": np.bincount(text_indices, weights, n_texts).astype(float),
        }
        return sums, found


def _broadcast_nodes(nodes: DataFrame) -> Broadcast:
    columns = columns_to_numpy(nodes.select(*_NODE_COLUMNS).toArrow(), *_NODE_COLUMNS)
    return nodes.sparkSession.sparkContext.broadcast(_NodeHashTable(*columns))


def _find_frequency_cutoff(nodes: DataFrame, node_budget: int) -> int:
    """Return a minimum frequency that selects at most `node_budget` nodes.

    The cutoff is derived from a histogram of a few hundred bins.
    """
    bins = nodes.groupBy(F.expr("floor(8 * log2(frequency))"))
    histogram = bins.agg(F.max("frequency"), F.count("*")).collect()
    for _, max_frequency, n_nodes in sorted(histogram, reverse=True):
        node_budget -= n_nodes
        if node_budget < 0:
            return max_frequency + 1
    return 0


def _look_up_rare(
    docs: DataFrame, rare_nodes: DataFrame, n_buckets: int, hot_count: int
) -> DataFrame:
    """Shuffle-join the keys in the `rest` column to `rare_nodes` and return per-document sums.

    A key that was rare in training can be hot in the scored texts. To avoid skew, the nodes for
    hot keys are broadcast to every bucket.
    """
    request_exchange = Exchange({"key": 8, "doc_id": 8}, n_buckets)
    node_exchange = Exchange(dict.fromkeys(_NODE_COLUMNS, 8), n_buckets)
    sum_exchange = Exchange(
        {"doc_id": 8, "n_known": 4, "base": 8, "weight": 8}, n_buckets
    )
    pending = docs.select("doc_id", "rest")
    hot_keys = estimate_hot_keys(
        pending,
        lambda batches: (keys for keys, _ in _iter_lookup_requests(batches)),
        hot_count,
    )
    hot_keys_df = rare_nodes.sparkSession.createDataFrame(pa.table({"key": hot_keys}))
    hot_nodes = _broadcast_nodes(rare_nodes.join(hot_keys_df, "key", "left_semi"))
    hot_keys = rare_nodes.sparkSession.sparkContext.broadcast(hot_keys)

    def partition_requests(batches: Batches) -> Batches:
        for keys, doc_ids in buffer_records(_iter_lookup_requests(batches)):
            yield request_exchange.pack(
                np.where(isin_sorted(keys, hot_keys.value), doc_ids, keys),
                (keys, doc_ids),
            )

    def partition_nodes(batches: Batches) -> Batches:
        for keys, counts, weights in buffer_records(
            columns_to_numpy(batch, *_NODE_COLUMNS) for batch in batches
        ):
            is_cold = ~isin_sorted(keys, hot_keys.value)
            yield node_exchange.pack(
                keys[is_cold],
                (keys[is_cold], counts[is_cold], weights[is_cold].view(np.int64)),
            )

    def look_up_nodes(request_bucket: pa.Table, node_bucket: pa.Table) -> pa.Table:
        keys, counts, weights = node_exchange.unpack(node_bucket)
        nodes = _NodeHashTable(
            *concat_records(
                (keys, counts, weights.view(float)), hot_nodes.value.columns
            )
        )
        keys, doc_ids = request_exchange.unpack(request_bucket)
        text_indices, doc_ids = pd.factorize(doc_ids)
        partial_sums = nodes.sum(keys, text_indices, len(doc_ids))[0].values()
        return pa.table(
            sum_exchange.pack(
                doc_ids, (doc_ids, *(column.view(np.int64) for column in partial_sums))
            )
        )

    def sum_by_document(bucket: pa.Table) -> pa.Table:
        doc_ids, n_known, base, weight = sum_exchange.unpack(bucket)
        names = list(sum_exchange.widths)
        partial_sums = pa.table(
            [doc_ids, n_known, base.view(float), weight.view(float)], names
        )
        per_document = partial_sums.group_by("doc_id", use_threads=False)
        return per_document.aggregate(
            [(name, "sum") for name in names[1:]]
        ).rename_columns(names)

    request_buckets = group_by_bucket(
        map_batches(pending, partition_requests, request_exchange.schema)
    )
    node_buckets = group_by_bucket(
        map_batches(
            rare_nodes.select(*_NODE_COLUMNS), partition_nodes, node_exchange.schema
        )
    )
    sum_buckets = group_by_bucket(
        request_buckets.cogroup(node_buckets).applyInArrow(
            look_up_nodes, sum_exchange.schema
        )
    )
    return sum_buckets.applyInArrow(sum_by_document, f"doc_id long, {_SUMS_SCHEMA}")


def _iter_lookup_requests(batches: Batches) -> Iterator[Records]:
    for batch in batches:
        data, offsets = flatten_bytes(batch["rest"])
        yield data.view(np.int64), np.asarray(batch["doc_id"])[
            offsets_to_parent_indices(offsets // 8)
        ]
