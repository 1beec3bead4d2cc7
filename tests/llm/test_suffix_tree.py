import math
import random
from collections import Counter, defaultdict

import pytest

from somasift.llm.queries import language_model_scores
from somasift.llm.suffix_tree import fit_suffix_tree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_edge_case_ids,
    tokenize,
)
from tests.support import sample_data_dir

SCORE_COLUMNS = ("n_tokens", "n_known", "base_score", "score")


class ReferenceSuffixTree:
    """Dictionary-based reference model that predicts from the longest suffix in the tree."""

    def __init__(self, texts, depth, least, discount=0.75):
        self.depth = depth
        self.least = least
        self.discount = discount
        self.next = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for start in range(len(history) + 1):
                    self.next[history[start:]][token] += 1
        diverging = [
            context for context in self.next if context and self.diverges(context)
        ]
        self.nodes = {context[n:] for context in diverging for n in range(len(context))}

    def steps(self, text):
        tokens = ["<start> ", *tokenize(text), "<end> "]
        positions = range(1, len(tokens))
        return [
            (tuple(tokens[max(n - self.depth, 0) : n]), tokens[n]) for n in positions
        ]

    def frequent(self, context):
        return {token: n for token, n in self.next[context].items() if n >= self.least}

    def diverges(self, context):
        child = self.next[context]
        parent = self.next[context[1:]]
        bins = [(n, parent[token]) for token, n in self.frequent(context).items()]
        rare_bin = child.total() - sum(n for n, _ in bins), parent.total() - sum(
            n for _, n in bins
        )
        ratio = parent.total() / child.total()
        divergence = sum(
            n * math.log(n / n_parent * ratio) for n, n_parent in [*bins, rare_bin] if n
        )
        return bins and 2 * divergence > len(bins) * math.log(child.total())

    def probability(self, context, token):
        while context and context not in self.nodes:
            context = context[1:]
        total = self.next[context].total()
        if not context:
            return (self.next[()][token] + 1) / (total + len(self.next[()]) + 1)
        probs = {
            token: (n - self.discount) / total
            for token, n in self.frequent(context).items()
        }
        return probs.get(token, 0) + (1 - sum(probs.values())) * self.probability(
            context[1:], token
        )

    def scores(self, text):
        steps = self.steps(text)
        return (
            len(steps),
            sum(token in self.next[()] for _, token in steps),
            sum(math.log10(self.probability((), token)) for _, token in steps),
            sum(math.log10(self.probability(*step)) for step in steps),
        )


def generate_phrase_texts(rng, n_texts, max_phrases=25):
    phrases = ["a b c d", "e b c f", "x b g", "H i", *"abcxyz"]
    return [
        " ".join(
            [
                *rng.choices(phrases, k=rng.randrange(max_phrases)),
                f"r{rng.randrange(99)}",
            ]
        )
        for _ in range(n_texts)
    ]


def test_scores_match_reference_tree(spark):
    rng = random.Random(10)
    train_texts = dict(enumerate(generate_phrase_texts(rng, 150) + EDGE_CASE_TEXTS))
    eval_texts = dict(
        enumerate(
            generate_phrase_texts(rng, 40)
            + EDGE_CASE_TEXTS
            + ["never seen b c " * 8000]
        )
    )
    reference = ReferenceSuffixTree(train_texts.values(), depth=3, least=3)
    assert {len(node) for node in reference.nodes} == {1, 2, 3}
    assert (
        len(reference.nodes)
        < sum(bool(reference.frequent(context)) for context in reference.next) / 2
    )
    vocabulary = [*reference.next[()], "unknown "]
    assert sum(
        reference.probability(("a", "b", "c"), token) for token in vocabulary
    ) == pytest.approx(1)

    tree = fit_suffix_tree(
        make_documents_df(spark, with_edge_case_ids(train_texts)), min_count=3
    )
    docs_df = make_documents_df(spark, with_edge_case_ids(eval_texts))
    expected = {
        doc_id: pytest.approx(reference.scores(text))
        for doc_id, text in eval_texts.items()
    }
    assert collect_by_id(tree.score(docs_df), *SCORE_COLUMNS) == expected
    assert (
        collect_by_id(
            tree.score(docs_df, broadcast_nodes=3, hot_count=40), *SCORE_COLUMNS
        )
        == expected
    )


def test_model_beats_unigram_baseline_on_held_out_texts(spark):
    scores = language_model_scores(spark, sample_data_dir("sf0.01")).toPandas()
    held_out = scores[scores.held_out]
    training = scores[~scores.held_out]
    assert (
        set(scores.train_tokens)
        == {training.n_tokens.sum()}
        == {training.n_known.sum()}
    )
    assert held_out.n_known.sum() < held_out.n_tokens.sum()
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_empty_tables(spark):
    tree = fit_suffix_tree(make_documents_df(spark, []), max_depth=1)
    assert collect_by_id(
        tree.score(make_documents_df(spark, [(1, "a b")])), *SCORE_COLUMNS
    ) == {1: (3, 0, 0, 0)}
    assert tree.score(make_documents_df(spark, [])).count() == 0
