import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from somasift.llm import holder_cells
from somasift.llm.hidden_repeats import WORD_CODE_DTYPE
from somasift.llm.passage_rules import EncodedTexts, PassageRules, verify_passages


def coded(words):
    return np.array(words, WORD_CODE_DTYPE).tobytes()


def verify(pairs, rules):
    left, right = (
        EncodedTexts(pa.array(map(coded, side)), rules) for side in zip(*pairs)
    )
    n_words = np.minimum(np.diff(left.offsets), np.diff(right.offsets))
    spans = left.offsets[:-1], right.offsets[:-1], n_words
    return list(zip(*verify_passages(left, right, spans, rules)))


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(*[st.lists(st.integers(0, 2), max_size=30)] * 2),
        min_size=1,
        max_size=6,
    )
)
@pytest.mark.parametrize("shingle_words", [1, 3])
def test_batch_verification_matches_per_pair_verification(shingle_words, pairs):
    rules = PassageRules(min_words=8, threshold=0.4, shingle_words=shingle_words)
    expected = [
        (n, *match[1:])
        for n, pair in enumerate(pairs)
        for match in verify([pair], rules)
    ]
    assert verify(pairs, rules) == expected


@pytest.mark.parametrize(("batch_rows", "per_round"), [(1000, 16), (7, 1), (50, 3)])
def test_each_unresolved_word_is_matched_to_the_first_verified_source(
    monkeypatch, batch_rows, per_round
):
    monkeypatch.setattr(holder_cells, "HOLDERS_PER_ROUND", per_round)
    rng = random.Random(3)
    rules = PassageRules(min_words=12, shingle_words=1)
    rows = []
    for signature, size in enumerate([1, 2, 90, 5, 30]):
        for doc_id in sorted(rng.choices(range(-20, 40), k=size)):
            n_trimmed, start = rng.randrange(8), rng.randrange(500)
            words = [
                n + 100 * rng.choice([0, 0, 0, 0, 0, 0, 1, 2])
                for n in range(n_trimmed, 40)
            ]
            positions = sorted(rng.sample(range(start, start + len(words)), 9))
            row = {"signature": signature, "cell": 0, "doc_id": doc_id, "start": start}
            row |= {"node": 20 - n_trimmed, "open_words": rng.choice([None, positions])}
            rows.append({**row, "words": words, "text": coded(words)})

    expected = []
    for window in rows:
        unresolved = set(window["open_words"] or ())
        for source in rows:
            is_candidate = (
                source["signature"] == window["signature"] and not source["open_words"]
            )
            if unresolved and is_candidate and source["doc_id"] < window["doc_id"]:
                prefix_len = min(window["node"], source["node"])
                pair = [
                    side["words"][side["node"] - prefix_len :]
                    for side in (window, source)
                ]
                window_offset, source_offset = (
                    side["start"] + side["node"] - prefix_len
                    for side in (window, source)
                )
                for _, start, end, n_common in verify([pair], rules):
                    window_span = (
                        window["doc_id"],
                        window_offset + start,
                        window_offset + end,
                    )
                    covered = unresolved & set(range(*window_span[1:]))
                    source_match = source["doc_id"], source_offset + start, n_common
                    expected += [
                        (*window_span, *source_match, position) for position in covered
                    ]
                    unresolved -= covered

    resolved_batches = holder_cells.resolve_windows(
        pa.Table.from_pylist(rows).to_batches(batch_rows), rules
    )
    actual = [
        tuple(row.values()) for batch in resolved_batches for row in batch.to_pylist()
    ]
    assert len(expected) > 100 and sorted(actual) == sorted(expected)
