"""Reference implementation of the full toxicity model on strings, without Spark or somasift."""

import math
import re
from collections import Counter

import numpy as np
import xxhash

WORD = re.compile("[0-9a-zÀ-῿⁀-\U0010ffff]+")


def reference_segments(scores, left, right):
    spans = [
        (a, b)
        for a in range(left, right)
        if scores[a] > 0
        for b in range(a + 1, right + 1)
    ]
    best = max(
        spans,
        key=lambda span: (sum(scores[slice(*span)]), span[0] - span[1]),
        default=None,
    )
    if best:
        yield from reference_segments(scores, left, best[0])
        yield best[0], best[1] - 1, sum(scores[slice(*best)])
        yield from reference_segments(scores, best[1], right)


def tokenize(text):
    return list(WORD.finditer((text or "").lower()))


def extract_terms(word):
    return ("word", word), ("stem", word.encode()[:5])


def assign_fold(doc_id):
    return (
        xxhash.xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), seed=42) % 4
    )


def learn_lexicon(labelled_docs, holdout_fold):
    """Return the log-odds of each lexicon term and the background log-odds for all other terms."""
    min_fold = {}
    for doc_id, text, toxic in labelled_docs:
        padded = [None, None, *(word[0] for word in tokenize(text)), None, None]
        for context in zip(*(padded[n:] for n in range(5))):
            min_fold[context, toxic] = min(
                assign_fold(doc_id), min_fold.get((context, toxic), 4)
            )
    occurrences = [
        (key[0][2], key[1]) for key, fold in min_fold.items() if fold != holdout_fold
    ]
    totals = Counter(toxic for _, toxic in occurrences)
    counts = Counter(
        (term, toxic) for word, toxic in occurrences for term in extract_terms(word)
    )
    priors = [(totals[label] + 1) / (len(occurrences) + 2) for label in (0, 1)]
    term_weights = {}
    for term, _ in counts:
        observed = counts[term, 0], counts[term, 1]
        log_odds = math.log(
            (observed[1] / priors[1] + 2) / (observed[0] / priors[0] + 2)
        )
        log_likelihood_ratio = sum(
            n * math.log(n / sum(observed) / prior)
            for n, prior in zip(observed, priors)
            if n
        )
        if log_odds >= 2 and log_likelihood_ratio >= 10:
            term_weights[term] = log_odds

    def estimate_oov_rate(label):
        term_types = ("word", "stem")
        n_covered = max(
            sum(counts[t, label] for t in term_weights if t[0] == term_type)
            for term_type in term_types
        )
        return (totals[label] - n_covered + 1) / (totals[label] + 1)

    return term_weights, min(
        math.log(estimate_oov_rate(1) / estimate_oov_rate(0)), -1e-6
    )


def scan(text, lexicon):
    """Return the word count, and the character offsets and score of each maximal segment."""
    (term_weights, background), words = lexicon, tokenize(text)
    terms = [extract_terms(word[0]) for word in words]
    scores = [
        term_weights.get(word, term_weights.get(stem, background))
        for word, stem in terms
    ]
    segments = reference_segments(scores, 0, len(scores))
    return len(words), [
        (words[a].start(), words[b].end(), score) for a, b, score in segments
    ]


def score_texts(labelled_docs, texts):
    """Train on (id, text, label) rows and return each text's score and significant passages."""
    lexicons = {fold: learn_lexicon(labelled_docs, fold) for fold in (None, 0, 1, 2, 3)}
    out_of_fold = [
        (scan(text, lexicons[assign_fold(doc_id)]), toxic)
        for doc_id, text, toxic in labelled_docs
    ]
    nontoxic_scores = [
        score
        for (_, segments), toxic in out_of_fold
        if not toxic
        for *_, score in segments
    ]
    rate = (len(nontoxic_scores) + 1) / (
        sum(n for (n, _), toxic in out_of_fold if not toxic) + 1
    )
    decay = (len(nontoxic_scores) + 1) / (sum(nontoxic_scores) + 1)

    def compute_evidence(n_words, segments):
        p_values = [
            -math.expm1(-rate * n_words * math.exp(-decay * segment[2]))
            for segment in segments
        ]
        passages = [
            (*segment, p) for segment, p in zip(segments, p_values) if p <= 0.05
        ]
        selected_p_values = [passage[3] for passage in passages] or [
            min(p_values, default=1)
        ]
        return math.log1p(-sum(map(math.log, selected_p_values))), passages

    points = [
        (1, compute_evidence(*scan_result)[0], toxic)
        for scan_result, toxic in out_of_fold
    ] + [(1, 0, 0)] * 2
    inputs, labels, coefs = np.array(points)[:, :2], np.array(points)[:, 2], np.zeros(2)
    # Using a fixed upper bound on the Hessian converges slowly, but always decreases the loss.
    inv_hessian_bound = np.linalg.inv(inputs.T @ inputs / 4 + 0.1 * np.eye(2))
    for _ in range(5000):
        coefs -= inv_hessian_bound @ (
            inputs.T @ (1 / (1 + np.exp(-inputs @ coefs)) - labels) + 0.1 * coefs
        )
    results = (compute_evidence(*scan(text, lexicons[None])) for text in texts)
    return [
        (1 / (1 + math.exp(-coefs @ (1, evidence))), passages)
        for evidence, passages in results
    ]
