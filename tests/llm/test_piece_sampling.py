import math
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from somasift.errors import InputError
from somasift.llm import piece_lattice
from somasift.llm.arrays import mix64
from somasift.llm.piece_lattice import PieceVocabulary
from somasift.llm.piece_sampling import decode_pieces, sample_pieces
from somasift.llm.queries import read_table, sampled_pieces
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, make_documents_df
from tests.support import get_executed_plan, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def pieces(piece_model):
    return PieceVocabulary(Path(piece_model).read_bytes())


@pytest.fixture(scope="module")
def library(piece_model):
    return sentencepiece.SentencePieceProcessor(model_file=piece_model)


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for length in range(1, len(text) + 1):
        if piece_id := processor.piece_to_id(text[:length]):
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[length:])
            )


@pytest.mark.parametrize("alpha", [0.1, 0.5])
def test_sampled_segmentations_follow_the_exact_distribution(pieces, library, alpha):
    weights = {
        ids: math.exp(alpha * pieces.log_probability[list(ids)].sum())
        for ids in enumerate_segmentations(library, "▁été▁▁on")
    }
    n_samples = 40_000
    ids, offsets = pieces.sample(
        pa.array(["été  on"] * n_samples), mix64(np.arange(n_samples)), alpha
    )
    observed_counts = Counter(
        tuple(sample.tolist()) for sample in np.split(ids, offsets[1:-1])
    )
    assert set(observed_counts) <= set(weights)
    for segmentation, weight in weights.items():
        expected = n_samples * weight / sum(weights.values())
        assert (
            abs(observed_counts[segmentation] - expected) < 5 * math.sqrt(expected) + 3
        )


def test_chunked_sampling_of_long_words_matches_full_lattice(pieces, monkeypatch):
    texts = pa.array(
        ["information\n" * 400, "x " + "a" * 5000 + " y", "漢😀é𐍈" * 400] * 10
    )
    seeds = mix64(np.arange(len(texts)))
    monkeypatch.setattr(piece_lattice, "_SLICE_BYTES", 499)
    chunked_result = pieces.sample(texts, seeds, 0.2)
    monkeypatch.setattr(piece_lattice, "LONG_WORD_BYTES", 10_000)
    assert all(map(np.array_equal, chunked_result, pieces.sample(texts, seeds, 0.2)))


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" a▁\n"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(pieces, texts):
    sampled = pieces.sample(pa.array(texts), np.arange(len(texts)), 0.2)
    assert pieces.decode(*sampled).to_pylist() == [text.encode() for text in texts]


def test_sentencepiece_decodes_every_document(spark, small, library):
    texts = collect_by_id(read_table(spark, small, "documents"), "text")
    sampled_df = sampled_pieces(spark, small)
    assert {
        row.doc_id: library.decode(row.piece_ids) for row in sampled_df.collect()
    } == texts
    assert "Exchange" not in get_executed_plan(sampled_df)


def test_sampling_depends_on_id_and_seed_but_not_on_partitioning(spark, piece_model):
    docs_df = make_documents_df(
        spark, [(n, "understanding tokenisation " * 20) for n in range(12)]
    )
    baseline = collect_by_id(sample_pieces(docs_df, piece_model), "piece_ids")
    assert baseline == collect_by_id(
        sample_pieces(docs_df.coalesce(1), piece_model), "piece_ids"
    )
    reseeded = collect_by_id(sample_pieces(docs_df, piece_model, seed=1), "piece_ids")
    assert len({tuple(ids) for ids in [*baseline.values(), *reseeded.values()]}) == 24


def test_edge_case_rows_round_trip(spark, piece_model):
    long_texts = ["long text " * 300_000, "a" * 3_000_000, "漢😀é" * 300_000]
    rows = [*enumerate(EDGE_CASE_TEXTS + long_texts), (None, "no id"), (3, "one")]
    sampled_df = sample_pieces(make_documents_df(spark, rows), piece_model)
    assert sampled_df.filter(
        "round_trip AND n_pieces = size(piece_ids)"
    ).count() == len(rows)
    decoded = collect_sorted_rows(decode_pieces(sampled_df, piece_model))
    assert Counter(decoded) == Counter((doc_id, text or "") for doc_id, text in rows)


def test_decoding_null_special_and_out_of_range_ids(
    spark, piece_model, pieces, library
):
    ids = [library.bos_id(), None, *library.encode("hi"), library.piece_to_id("<0xFF>")]
    encoded_df = make_df(
        spark, "doc_id long, piece_ids array<int>", [(1, None), (2, ids)]
    )
    assert collect_sorted_rows(decode_pieces(encoded_df, piece_model)) == [
        (1, ""),
        (2, "hi\ufffd"),
    ]
    with pytest.raises(InputError):
        pieces.decode(np.array([pieces.size]), np.array([0, 1]))


def test_empty_table(spark, piece_model):
    assert (
        decode_pieces(
            sample_pieces(make_documents_df(spark, []), piece_model), piece_model
        ).count()
        == 0
    )
