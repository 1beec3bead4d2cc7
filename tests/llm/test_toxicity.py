import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from somasift.llm import toxic_lexicon
from somasift.llm.lexicon_lookup import Lexicon, LexiconTable
from somasift.llm.queries import read_table, toxicity_scores
from somasift.llm.segments import ExtremeValues, maximal_segments
from somasift.llm.toxic_lexicon import MAX_BROADCAST_TERMS, fit_lexicon
from somasift.llm.toxicity import fit_toxicity
from tests.llm.plain_toxicity import score_texts, reference_segments
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
)
from tests.support import (
    get_executed_plan,
    make_df,
    collect_sorted_rows,
    sample_data_dir,
)

# Made-up words that stand in for insults.
TOXIC_WORDS = ["grumblewort", "snarlpox", "fizzgrub"]

# Expected lexicon type for each limit on the number of broadcast terms.
LEXICON_TYPE_BY_BROADCAST_LIMIT = {MAX_BROADCAST_TERMS: Lexicon, 2: LexiconTable}


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


@given(st.lists(st.integers(-5, 5), max_size=25))
def test_finds_all_maximal_segments(scores):
    segments = maximal_segments(np.array(scores, float))
    expected = list(reference_segments(scores, 0, len(scores)))
    assert [
        (segment.first, segment.last, segment.score) for segment in segments
    ] == expected


def test_p_values_are_calibrated_on_non_toxic_sequences():
    rng = np.random.default_rng(11)
    sequences = np.where(
        rng.random((600, 800)) < 0.02, rng.exponential(2, (600, 800)), -3
    )
    scores = [
        [segment.score for segment in maximal_segments(sequence)]
        for sequence in sequences
    ]
    distribution = ExtremeValues.fit(
        sequences.size, sum(map(len, scores)), sum(map(sum, scores))
    )
    p_values = np.exp(
        -distribution.surprises([max(segment_scores) for segment_scores in scores], 800)
    )
    assert 0.02 < (p_values <= 0.05).mean() < 0.09
    assert np.isfinite(distribution.surprises([1e9], 1)).all()


@pytest.fixture(scope="module", params=LEXICON_TYPE_BY_BROADCAST_LIMIT)
def model(spark, request):
    rng, rows = random.Random(12), []
    for n in range(500):
        words = generate_words(rng, 80, vocabulary=300)
        for _ in range(3 * (n % 5 == 0)):
            words[rng.randrange(80)] = rng.choice(TOXIC_WORDS)
        rows.append((n, " ".join(words), int(n % 5 == 0)))
    rows += [
        (1000 + n, f"a gentle meadow lies here, you {TOXIC_WORDS[0]}", 1)
        for n in range(60)
    ]
    rows += [(2000 + n, text, 0) for n, text in enumerate(EDGE_CASE_TEXTS)]
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows]
    labels += [(None, 1), (1, None), (0, 0), (-9, 1)]
    docs_df = make_documents_df(spark, [row[:2] for row in rows])
    fitted_model = fit_toxicity(
        docs_df, make_labels_df(spark, labels), 300, most_broadcast_terms=request.param
    )
    assert isinstance(
        fitted_model.lexicon, LEXICON_TYPE_BY_BROADCAST_LIMIT[request.param]
    )
    return fitted_model


def test_finds_all_toxic_passages_in_long_text(spark, model):
    filler = " ".join(generate_words(random.Random(13), 100_000, vocabulary=300))
    toxic_passages = ["SNARLPOX, w1 fizzgrub", "grumbleworts and snarlpox"]
    text = f"Ñandú 漢字 {filler} {toxic_passages[0]}! {filler} {toxic_passages[1]}"
    (row,) = model.score(make_documents_df(spark, [(1, text)])).collect()
    assert row.predicted == 1
    assert [
        text[passage.start : passage.end] for passage in row.passages
    ] == toxic_passages


def test_edge_cases_and_benign_words_from_toxic_duplicates_are_not_flagged(
    spark, model
):
    clean_rows = [
        *enumerate([*EDGE_CASE_TEXTS, "a gentle meadow lies here"]),
        (None, "w1"),
        (3, "one"),
    ]
    docs_df = make_documents_df(
        spark, [*clean_rows, (99, " ".join(TOXIC_WORDS)), (None, " ".join(TOXIC_WORDS))]
    )
    scored_rows = model.score(docs_df).collect()
    assert (
        sum(row.predicted for row in scored_rows) == 2
        and len(scored_rows) == len(clean_rows) + 2
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)
    filtered_df = model.drop_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "doc_id", "text") == collect_sorted_rows(
        make_documents_df(spark, clean_rows), "doc_id", "text"
    )


def test_handles_skewed_texts_and_terms(spark, many_partitions, model):
    texts_expr = f"array('{TOXIC_WORDS[0]} {TOXIC_WORDS[1]}', concat('{TOXIC_WORDS[0]} {TOXIC_WORDS[2]} n', id), concat('w1 n', id))"
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", f"{texts_expr}[int(id % 3)] AS text"
    )
    predictions_df = model.score(docs_df).selectExpr("doc_id % 3 AS kind", "predicted")
    counts = collect_sorted_rows(predictions_df.groupBy("kind", "predicted").count())
    assert counts == [(0, 1, 10_000), (1, 1, 10_000), (2, 0, 10_000)]


def test_fitted_model_handles_empty_input_and_column_name_collisions(spark, model):
    assert model.score(make_documents_df(spark, [])).count() == 0
    assert model.drop_toxic(make_documents_df(spark, [])).count() == 0
    docs_df = make_documents_df(spark, [(1, "w1"), (2, " ".join(TOXIC_WORDS))])
    filtered_df = model.drop_toxic(
        docs_df.selectExpr("*", "7 AS entries", "8 AS text_key", "9 AS _key_hash")
    )
    assert collect_sorted_rows(
        filtered_df, "doc_id", "entries", "text_key", "_key_hash"
    ) == [(1, 7, 8, 9)]


@pytest.mark.parametrize("limit", LEXICON_TYPE_BY_BROADCAST_LIMIT)
def test_scores_and_passages_match_reference_model(spark, many_partitions, limit):
    rng, labelled_rows = random.Random(14), []
    insults = [*TOXIC_WORDS, *(f"Snarl{suffix}!" for suffix in range(40))]
    for n in range(-100, 400):
        words, toxic = (
            generate_words(rng, rng.randint(5, 60), vocabulary=200),
            n % 7 == 0,
        )
        for _ in range(rng.randrange(6) if toxic else rng.random() < 0.05):
            words[rng.randrange(len(words))] = rng.choice(insults)
        labelled_rows.append((n, " ".join(words), int(toxic)))
    labelled_rows += [(1000 + n, text, toxic) for n, text, toxic in labelled_rows[:50]]
    labelled_rows += [(2000 + n, text, n % 2) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows = [row[:2] for row in labelled_rows] + [
        (3000, "é fizzgrubs " + "w1 " * 90 + TOXIC_WORDS[1])
    ]

    docs_df = make_documents_df(spark, rows)
    labels_df = make_labels_df(spark, [row[::2] for row in labelled_rows])
    scored_df = fit_toxicity(docs_df, labels_df, most_broadcast_terms=limit).score(
        docs_df
    )
    actual = collect_by_id(scored_df, "score", "passages")
    expected = score_texts(labelled_rows, [text for _, text in rows])
    assert (
        len(actual) == len(rows) and sum(len(passages) for _, passages in expected) > 50
    )
    for (doc_id, _), (score, passages) in zip(rows, expected):
        assert actual[doc_id][0] == pytest.approx(score)
        assert list(map(tuple, actual[doc_id][1])) == list(map(pytest.approx, passages))


def test_broadcast_and_table_lexicons_include_all_discriminative_terms(
    spark, monkeypatch
):
    count_exprs = (
        f"{prefix}_{fold}"
        for prefix in ("0L AS clean", "9L AS toxic")
        for fold in range(4)
    )
    toxic_terms_df = spark.range(1 << 50, (1 << 50) + 150_000).selectExpr(
        "id AS term", *count_exprs
    )
    benign_terms_df = spark.range(1).selectExpr(
        "id", *["100000000L"] * 4, *["1400000L"] * 4
    )
    monkeypatch.setattr(
        toxic_lexicon, "_count_terms", lambda *_: toxic_terms_df.union(benign_terms_df)
    )
    assert len(fit_lexicon(toxic_terms_df, 1).terms) == 150_000
    assert (
        fit_lexicon(toxic_terms_df, 1, most_broadcast_terms=1000).entries.count()
        == 150_000
    )


def test_held_out_f1_score(spark):
    data_dir = sample_data_dir("sf0.1")
    scored_df = toxicity_scores(spark, data_dir)
    assert "Exchange" not in get_executed_plan(scored_df)
    rows = (
        scored_df.where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (
        2 * (rows.predicted * rows.toxic).sum() / (rows.predicted + rows.toxic).sum()
        > 0.9
    )


def test_empty_tables(spark):
    model = fit_toxicity(make_documents_df(spark, []), make_labels_df(spark, []))
    assert collect_by_id(
        model.score(make_documents_df(spark, [(1, TOXIC_WORDS[0])])), "predicted"
    ) == {1: 0}
    assert model.score(make_documents_df(spark, [])).count() == 0
