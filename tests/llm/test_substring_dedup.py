import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from somasift.llm.compact_windows import (
    covering_nodes,
    find_candidate_spans,
    find_similar_spans,
    intersect_band_runs,
)
from somasift.llm.passage_rules import PassageRules
from somasift.llm.substring_dedup import (
    find_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.plain_passages import find_near_duplicate_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    apply_random_edits,
    generate_words,
    with_edge_case_ids,
    tokenize,
)
from tests.support import collect_sorted_rows


def find_wide_nodes(values, left, right, span):
    """Yield (node, first start, last start) for Cartesian tree nodes at least `span` wide."""
    if right - left >= span:
        node = min(range(left, right), key=values.__getitem__)
        yield from find_wide_nodes(values, left, node, span)
        yield node, max(left, node - span + 1), min(node, right - span)
        yield from find_wide_nodes(values, node + 1, right, span)


def shingles(words):
    return set(zip(*(words[n:] for n in range(5))))


def find_duplicate_words(words_by_id):
    """Return (doc_id, position) for each word in a 50-word window also found in a lower doc_id."""
    first_seen, duplicates = {}, set()
    for doc_id, words in sorted(words_by_id.items()):
        for start in range(len(words) - 49):
            if (
                first_seen.setdefault(tuple(words[start : start + 50]), doc_id)
                != doc_id
            ):
                duplicates |= {(doc_id, pos) for pos in range(start, start + 50)}
    return duplicates


def get_covered_words(passages):
    return {(row[0], pos) for row in passages for pos in range(*row[1:3])}


@given(st.lists(st.integers(-9, 9), max_size=40), st.integers(1, 9))
def test_covering_nodes_match_cartesian_tree(values, span):
    tree = find_wide_nodes(values, 0, len(values), span)
    expected = [node for node, first, last in tree for _ in range(first, last + 1)]
    assert covering_nodes(np.array(values, np.int64) << 32, span).tolist() == expected


@given(
    st.lists(
        st.sets(st.tuples(st.integers(-1, 1), st.integers(0, 5))),
        min_size=1,
        max_size=3,
    )
)
def test_intersect_band_runs_matches_set_intersection(bands):
    windows = [(doc_id, start, 1) for band in bands for doc_id, start in band]
    runs = intersect_band_runs(
        *np.array(windows, np.int64).reshape(-1, 3).T, len(bands)
    )
    actual = [
        (doc_id, n) for doc_id, start, end in zip(*runs) for n in range(start, end)
    ]
    assert actual == sorted(set.intersection(*bands))


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(2, 7)), min_size=1),
    st.integers(1, 6),
)
def test_candidate_spans_contain_all_similar_spans(pairs, min_matches):
    target, source = np.array(pairs).T
    for min_length in (5, 6):
        starts, ends = find_candidate_spans(
            np.flatnonzero(np.isin(target, source)), 6, min_matches, min_length
        )
        for start, end, _ in find_similar_spans(
            target, source, 6, min_matches, min_length
        ):
            assert ((starts <= start) & (end <= ends)).any()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(7)

    def pad_passage(passage):
        prefix, suffix = (generate_words(rng, rng.randrange(90)) for _ in range(2))
        return " ".join(prefix + passage + suffix)

    corpus = []
    for length, n_copies in [(50, 2), (51, 3), (70, 40), (400, 2), (49, 2), (30, 5)]:
        passage = generate_words(rng, length)
        corpus += [pad_passage(passage) for _ in range(n_copies)]
    long_doc = generate_words(rng, 120_000)
    corpus += [
        " ".join(long_doc),
        pad_passage(long_doc[-60:]),
        pad_passage(generate_words(rng, 60) * 2),
    ]
    corpus += EDGE_CASE_TEXTS * 2
    return dict(zip(rng.sample(range(-500, 500), len(corpus)), corpus))


def test_finds_all_exact_duplicates_without_false_positives(spark, texts):
    words_by_id = {doc_id: tokenize(text) for doc_id, text in texts.items()}
    passages = collect_sorted_rows(
        find_repeated_passages(make_documents_df(spark, with_edge_case_ids(texts)))
    )
    exact_matches = [row for row in passages if row[-1] == 1]
    assert get_covered_words(exact_matches) == find_duplicate_words(words_by_id)
    for doc_id, start, end, source_id, source_start, _ in exact_matches:
        assert source_id < doc_id
        assert (
            words_by_id[doc_id][start:end]
            == words_by_id[source_id][source_start:][: end - start]
        )

    # The only 49-word duplicate matches as a 50-word passage with its last word changed.
    ((doc_id, start, end, source_id, source_start, similarity),) = set(passages) - set(
        exact_matches
    )
    assert (source_id < doc_id, end - start, similarity) == (
        True,
        50,
        pytest.approx(45 / 47),
    )
    assert (
        words_by_id[doc_id][start:][:49] == words_by_id[source_id][source_start:][:49]
    )
    docs_df = make_documents_df(spark, with_edge_case_ids(texts))
    assert (
        collect_sorted_rows(
            find_repeated_passages(docs_df, PassageRules(edited_ends=False))
        )
        == exact_matches
    )

    salted_df = find_repeated_passages(
        make_documents_df(spark, list(texts.items())), hot_count=10
    )
    assert collect_sorted_rows(salted_df) == passages


def test_finds_duplicates_despite_earlier_partial_copies_and_repeated_lines(
    spark, many_partitions
):
    rng, corpus = random.Random(10), []
    for _ in range(20):
        passage = generate_words(rng, 50)
        corpus += [passage[:48] + generate_words(rng, 30)]
        corpus += [generate_words(rng, 9) + passage for _ in range(3)]
    lines = [generate_words(rng, rng.randrange(3, 30)) for _ in range(5)]
    corpus += [sum(rng.choices(lines, k=12), []) for _ in range(60)]
    words_by_id = dict(enumerate(corpus))

    docs_df = make_documents_df(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    )
    passages = collect_sorted_rows(find_repeated_passages(docs_df))
    assert len(find_duplicate_words(words_by_id) - get_covered_words(passages)) == 0
    assert len(set(passages)) == len(passages)
    for doc_id, start, end, source_id, source_start, similarity in passages:
        assert source_id < doc_id and end - start >= 50
        if similarity == 1:
            target = words_by_id[doc_id][start:end]
            source = words_by_id[source_id][source_start:][: end - start]
            assert shingles(target) == shingles(source)


def test_finds_near_duplicate_passages(spark):
    rng, rows = random.Random(8), []
    for n in range(60):
        passage = generate_words(rng, 64)
        edited = passage[:32] + ["new"] * (n % 3) + passage[33:]
        rows += [
            (2 * n, " ".join(passage)),
            (2 * n + 1, " ".join(["a", "b", *edited, "c"])),
        ]
    words_by_id = {doc_id: text.split() for doc_id, text in rows}
    passages = find_repeated_passages(make_documents_df(spark, rows)).collect()
    assert len({row.doc_id for row in passages}) >= 58
    for row in passages:
        target = shingles(words_by_id[row.doc_id][row.start : row.end])
        source = shingles(
            words_by_id[row.source_id][row.source_start :][: row.end - row.start]
        )
        assert row.source_id == row.doc_id - 1
        assert len(target & source) >= 0.75 * len(target | source)


def test_recall_and_precision_against_brute_force(spark):
    rng = random.Random(13)
    corpus = [tokenize(text) for text in EDGE_CASE_TEXTS * 2]
    for _ in range(100):
        passage = generate_words(rng, rng.randint(45, 200))
        for n_edits in (0, 1, 2, 4):
            prefix, suffix = (generate_words(rng, rng.randrange(40)) for _ in range(2))
            corpus.append(prefix + apply_random_edits(rng, passage, n_edits) + suffix)
    words_by_id = dict(enumerate(rng.sample(corpus, len(corpus))))

    docs_df = make_documents_df(
        spark,
        with_edge_case_ids({n: " ".join(words) for n, words in words_by_id.items()}),
    )
    passages = collect_sorted_rows(find_repeated_passages(docs_df))
    actual = get_covered_words(passages)
    expected, allowed = (
        find_near_duplicate_words(words_by_id, same_ends) for same_ends in (True, False)
    )
    assert len(actual & expected) >= 0.99 * len(expected)
    for doc_id, start, end, *_ in passages:
        # A passage under 50 words may be extended across a single edit by up to five words per end.
        margin = 5 * (end - start < 60)
        assert get_covered_words([(doc_id, start + margin, end - margin)]) <= allowed


def test_finds_duplicates_with_edit_near_boundary(spark):
    rng, rows = random.Random(12), []
    for n, pos in enumerate([1, 2, 3, 4, 45, 46, 47, 48] * 3):
        passage = generate_words(rng, 50)
        for doc_id, words in enumerate(
            [passage, [*passage[:pos], "new", *passage[pos + 1 :]]]
        ):
            rows.append(
                (
                    2 * n + doc_id,
                    " ".join([f"a{doc_id}"] * 9 + words + [f"z{doc_id}"] * 9),
                )
            )
    passages = collect_sorted_rows(
        find_repeated_passages(make_documents_df(spark, rows))
    )
    assert [row[:5] for row in passages] == [
        (n, 9, 59, n - 1, 9) for n in range(1, 48, 2)
    ]


def test_tolerates_one_edited_boundary_word_but_ignores_48_word_matches(spark):
    rng, rows, expected = random.Random(14), [], []
    # Each case is (edited positions, padding words before the passage, padding words after it).
    cases = [({49}, 9, 9), ({49}, 0, 0), ({0}, 9, 0), ({0}, 0, 0)]
    cases += [({0, 49}, 9, 9), ({48, 49}, 0, 0)]
    for n, (edit_positions, n_before, n_after) in enumerate(cases * 20):
        passage = generate_words(rng, 50)
        edited = [
            "new" if pos in edit_positions else word for pos, word in enumerate(passage)
        ]
        for doc_id, words in enumerate([passage, edited], 2 * n):
            padded = [f"a{doc_id}"] * n_before + words + [f"z{doc_id}"] * n_after
            rows.append((doc_id, " ".join(padded)))
        if len(edit_positions) == 1:
            expected.append((2 * n + 1, n_before, n_before + 50, 2 * n, n_before))
    passages = collect_sorted_rows(
        find_repeated_passages(make_documents_df(spark, rows))
    )
    assert [row[:5] for row in passages] == expected


@pytest.mark.parametrize("options", [{}, {"hot_count": 4}])
def test_finds_near_duplicates_despite_earlier_excerpts(
    spark, many_partitions, options
):
    # The passages, excerpts and edits are synthetic test data.
    rng, excerpts, full_passages = random.Random(11), [], []
    for _ in range(20):
        passage = generate_words(rng, 56)
        edited = passage[:28] + ["changed"] + passage[29:]
        for start in range(9):
            excerpts += [
                generate_words(rng, 20) + passage[start:][:48] + generate_words(rng, 20)
            ]
        full_passages += [passage, edited]
    rows = [
        (doc_id, " ".join(words))
        for doc_id, words in enumerate(excerpts + full_passages, -len(excerpts))
    ]

    passages = collect_sorted_rows(
        find_repeated_passages(make_documents_df(spark, rows), **options)
    )
    full_passage_matches = [row for row in passages if row[3] >= 0]
    assert get_covered_words(full_passage_matches) == {
        (n, pos) for n in range(1, 40, 2) for pos in range(56)
    }
    for doc_id, start, _, source_id, source_start, similarity in full_passage_matches:
        assert (source_id, source_start) == (
            doc_id - 1,
            start,
        ) and 0.75 <= similarity < 1


def test_removal_preserves_first_occurrence_and_surrounding_text(spark):
    passage = " ".join(generate_words(random.Random(9), 55))
    rows = [
        *enumerate(
            [f"first {passage}", f" Ñ\tx\n{passage.upper()}  end\n", passage, None], 1
        )
    ]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows))
    assert collect_by_id(
        deduped_df, "text", "has_repeats", "n_removed_words", "source_ids"
    ) == {
        1: (rows[0][1], False, 0, []),
        2: (" Ñ\tx\nend\n", True, 55, [1]),
        3: ("", True, 55, [1]),
        4: ("", False, 0, []),
    }


def test_empty_table(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).count() == 0
