import random
from contextlib import ExitStack

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from somasift.llm.arrays import mix64
from somasift.llm.components import connected_components
from somasift.llm.corpus import Corpus
from somasift.llm.exchange import Exchange, estimate_hot_keys
from somasift.llm.key_filter import BloomFilter, apply_bloom_filter
from somasift.llm.tasks import freeing_shuffles
from somasift.llm.words import split_on_punctuation, split_on_space
from tests.llm.support import make_documents_df, tokenize
from tests.support import get_executed_plan, make_df, collect_sorted_rows


@given(
    st.lists(st.none() | st.text("abA \t\n\x0b\x1cé\u00a0\0", max_size=70), max_size=6)
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = [*texts, f"{'a' * 60} {'a' * 59}b {'A' * 60}"]
    words = split_on_space(pa.array(texts, pa.string()))
    expected = [tokenize(text) for text in texts]
    assert np.diff(words.offsets).tolist() == list(map(len, expected))
    tokens = sum(expected, [])
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_word_hashes_ignore_punctuation_and_case():
    plain, punctuated = (
        split_on_punctuation(pa.array([text]))
        for text in ("ñu qué a1 b", "¿Ñu, “QUÉ”—a1_b?")
    )
    assert plain.hashes().tolist() == punctuated.hashes().tolist()
    assert punctuated.characters_before(0, punctuated.starts).tolist() == [1, 6, 11, 14]


def test_packed_records_round_trip_and_equal_keys_share_a_bucket():
    exchange = Exchange({"key": 8, "small": 3}, n_buckets=7)
    keys = mix64(np.arange(500) % 60)
    values = np.arange(500) * 30_000
    packed = pa.table(exchange.pack(keys, (keys, values)))
    buckets = [exchange.unpack(packed.slice(row, 1)) for row in range(len(packed))]
    assert sorted(pair for bucket in buckets for pair in zip(*bucket)) == sorted(
        zip(keys, values)
    )
    assert sum(len(set(bucket[0])) for bucket in buckets) == 60


def test_detects_hot_keys_from_a_sample(spark):
    def extract_keys(batches):
        for batch in batches:
            ids = np.asarray(batch["doc_id"])
            yield np.where(ids % 3, ids, -7)

    assert estimate_hot_keys(
        spark.range(30_000).toDF("doc_id"), extract_keys, 3200
    ).tolist() == [-7]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = mix64(np.arange(40_000))
    bloom_filter = BloomFilter.of(
        spark.createDataFrame(pa.table({"key": keys[:20_000]})), "key"
    )
    assert bloom_filter.may_hold(keys[:20_000]).all()
    assert bloom_filter.may_hold(keys[20_000:]).mean() < 0.01


def test_corpus_has_one_row_per_id(spark):
    corpus = Corpus.of(
        make_documents_df(
            spark, [(1, "a"), (1, "b"), (1, None), (2, None), (None, "c")]
        )
    )
    assert collect_sorted_rows(corpus.rows) == [(1, "b"), (2, "")]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(100, 124), 24)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(-5, 40)), (77, 77)]
    roots = dict(
        collect_sorted_rows(
            connected_components(make_df(spark, "a long, b long", edges * 2))
        )
    )
    assert roots == dict.fromkeys(range(101, 124), 100) | dict.fromkeys(
        [*range(-4, 40), 50], -5
    )


def test_apply_bloom_filter_keeps_all_matches_and_few_false_positives_without_udfs(
    spark, many_partitions
):
    filtered_df = apply_bloom_filter(
        spark.range(300_000), spark.range(0, 300_000, 3), "xxhash64(id)"
    )
    n_matches, n_false_positives = filtered_df.selectExpr(
        "count_if(id % 3 = 0)", "count_if(id % 3 > 0)"
    ).first()
    assert n_matches == 100_000 and n_false_positives < 1000
    plan = get_executed_plan(filtered_df)
    assert "BroadcastHashJoin" in plan and "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize("before", ["true", "false"])
def test_shuffle_cleanup_stays_enabled_until_last_overlapping_context_exits(
    spark, settings, before
):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    settings({config_key: before})
    with ExitStack() as stack:
        with freeing_shuffles(spark):
            stack.enter_context(freeing_shuffles(spark))
        assert spark.conf.get(config_key) == "true"
    assert spark.conf.get(config_key) == before
