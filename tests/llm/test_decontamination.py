import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from somasift.llm import decontamination
from somasift.llm.arrays import mix64
from somasift.llm.decontamination import find_contamination, mark_contaminated
from somasift.llm.string_tiling import greedy_tiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_words,
    with_edge_case_ids,
)
from tests.support import make_df, collect_sorted_rows

tokens = st.lists(st.integers(0, 2), max_size=45)


def reference_matches(pattern, text, min_match):
    pattern, text = [*pattern, "end"], [*text, "stop"]

    def match_at(pattern_start, text_start):
        length = 0
        while pattern[pattern_start + length] == text[text_start + length]:
            length += 1
        return -length, pattern_start, text_start

    while True:
        starts = ((i, j) for i in range(len(pattern)) for j in range(len(text)))
        neg_length, pattern_start, text_start = min(match_at(*pair) for pair in starts)
        if -neg_length < min_match:
            return
        yield pattern_start, text_start, -neg_length
        pattern[pattern_start : pattern_start - neg_length] = ["tiled"] * -neg_length
        text[text_start : text_start - neg_length] = ["used"] * -neg_length


def make_benchmark_df(spark, rows):
    return make_df(
        spark, "item_id long, text string, doc_id long", [(*row, 0) for row in rows]
    )


@settings(deadline=None)
@given(tokens, tokens, st.integers(0, 45), st.integers(1, 5))
def test_greedy_tiles_match_reference_implementation(
    pattern, filler, split_index, min_match
):
    text = pattern[split_index:] + filler + pattern[: split_index // 2]
    hashed = (mix64(np.array(sequence, np.int64) + 1) for sequence in (pattern, text))
    assert greedy_tiles(*hashed, min_match) == list(
        reference_matches(pattern, text, min_match)
    )


def test_contamination_matches_brute_force_and_boilerplate_adds_no_candidates(
    spark, monkeypatch
):
    rng = random.Random(15)
    original_seeded_pairs = decontamination._seeded_pairs
    candidate_dfs = []
    boilerplate = "which of the following is the correct answer".split()
    items = [boilerplate + generate_words(rng, rng.randrange(8, 16)) for _ in range(12)]
    texts = [
        apply_random_edits(rng, rng.choice(items), rng.randrange(7)) for _ in range(60)
    ]
    expected = [
        (doc_id, item_id, coverage)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (
            coverage := sum(tile[2] for tile in reference_matches(item, text, 4))
            / len(item)
        )
        >= 0.6
    ]
    texts += [generate_words(rng, 9) + boilerplate for _ in range(500)]
    monkeypatch.setattr(
        decontamination,
        "_seeded_pairs",
        lambda *args: candidate_dfs.append(original_seeded_pairs(*args))
        or candidate_dfs[0],
    )
    doc_rows, benchmark_rows = (
        [*enumerate(map(" ".join, word_lists))] for word_lists in (texts, items)
    )
    leaks_df = find_contamination(
        make_documents_df(spark, doc_rows), make_benchmark_df(spark, benchmark_rows)
    )
    assert collect_sorted_rows(leaks_df, "doc_id", "item_id", "coverage") == expected
    assert 20 < len(expected) <= candidate_dfs[0].count() < 60


def test_detects_full_reordered_and_partial_leaks(spark, many_partitions):
    rng = random.Random(14)
    item = generate_words(rng, 40)
    other_item = generate_words(rng, 20)

    def make_text(*parts, n_filler=30):
        return " ".join(
            word for part in parts for word in generate_words(rng, n_filler) + part
        )

    leaks = {
        1: (make_text(item), 7, 1.0),
        2: (make_text(item[30:], item[:12], item[12:30]), 7, 1.0),
        3: (make_text(item).upper().replace(" ", ", "), 7, 1.0),
        4: (make_text(item[:24]), 7, 0.6),
        5: (make_text(item[20:], item[:20], n_filler=100_000), 7, 1.0),
        6: (make_text(other_item), None, 1.0),
    }
    clean = [
        make_text(item[:23]),
        make_text(*[item[:15]] * 4),
        make_text(*(item[n : n + 3] for n in range(0, 40, 3))),
        *EDGE_CASE_TEXTS,
    ]
    texts = {doc_id: row[0] for doc_id, row in leaks.items()} | dict(
        enumerate(clean, 100)
    )
    items = [(n, " ".join(item)) for n in (8, 7, 7)]
    items += [(None, " ".join(other_item)), (1, None), (2, ""), (3, "one")]
    marked_df = mark_contaminated(
        make_documents_df(spark, with_edge_case_ids(texts)),
        make_benchmark_df(spark, items),
    )
    assert collect_by_id(
        marked_df, "contaminated", "n_items", "item_id", "coverage"
    ) == {
        **dict.fromkeys(texts, (False, 0, None, 0)),
        **{
            doc_id: (True, 2 if row[1] else 1, *row[1:])
            for doc_id, row in leaks.items()
        },
    }


def test_tiles_report_match_offsets_and_lengths(spark):
    docs_df = make_documents_df(spark, [(1, "x f g h i y a b c d e")])
    (leak,) = find_contamination(
        docs_df, make_benchmark_df(spark, [(1, "a b c d e f g h i")])
    ).collect()
    assert list(map(tuple, leak.tiles)) == [(0, 6, 5), (5, 1, 4)]


def test_empty_tables(spark):
    rows = [(1, "a b c d e")]
    assert (
        mark_contaminated(
            make_documents_df(spark, []), make_benchmark_df(spark, rows)
        ).count()
        == 0
    )
    marked_df = mark_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, [])
    )
    assert collect_by_id(marked_df, "contaminated") == {1: False}
