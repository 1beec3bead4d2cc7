"""Classify URLs using site rules and a weighted vocabulary.

An Aho-Corasick automaton finds all terms in a single pass over a URL. A match counts only if it has
no adjacent letter, so `sussex` does not match `sex`, while `casino777` does match `casino`.
No shuffle is needed unless the rule set is large (see `site_rules`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.errors import ConfigError, InputError
from somasift.llm.corpus import sanitize_text
from somasift.llm.site_rules import SiteRules, lower_host, with_best_rule
from somasift.llm.tasks import Batches, map_batches, store

# Terms that are enough on their own to flag an adult, gambling or piracy site.
STRICT_TERMS = (
    "camgirls",
    "hentai",
    "keygen",
    "onlinecasino",
    "porn",
    "porno",
    "warez",
    "xxx",
)

# Terms that also have harmless uses, weighted by signal strength.
SOFT_TERMS = {
    "adult": 0.5,
    "bet": 0.5,
    "betting": 1.0,
    "bonus": 0.5,
    "casino": 1.0,
    "cheap": 0.5,
    "cialis": 1.5,
    "crack": 1.0,
    "dating": 0.5,
    "erotic": 1.5,
    "escort": 1.0,
    "jackpot": 1.0,
    "nude": 1.5,
    "pills": 1.0,
    "poker": 1.0,
    "sex": 1.0,
    "slots": 1.0,
    "torrent": 1.0,
    "viagra": 1.5,
    "webcam": 0.5,
}

# Every task builds the automaton. Term tables over this limit are rejected, never truncated.
MOST_TERM_BYTES = 4 << 20

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_TERM_MATCHES_TYPE = pa.struct(
    {
        "strict_terms": pa.list_(pa.string()),
        "soft_terms": pa.list_(pa.string()),
        "soft_weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class Vocabulary:
    """Terms and thresholds for blocking URLs.

    A URL is blocked if it matches any strict term, or if its distinct soft terms reach both
    `min_soft_terms` and `min_soft_weight`.
    """

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    min_soft_weight: float = 2.0

    def __post_init__(self) -> None:
        terms = [*self.strict, *self.soft]
        if not terms or any(not term or term != term.lower() for term in terms):
            raise ConfigError(
                "a vocabulary needs terms, all in lower case and none empty"
            )

    @classmethod
    def from_table(cls, terms_df: DataFrame, **thresholds: float) -> Vocabulary:
        """Build a vocabulary from rows of `term`, `strict` (boolean) and `weight`.

        Terms are lowercased and deduplicated. A term is strict if any of its rows is. Otherwise it
        takes its maximum weight, defaulting to 1. Null and empty terms are ignored.
        """
        grouped_terms = terms_df.filter("term <> ''").groupBy(
            F.lower(sanitize_text("term")).alias("term")
        )
        deduplicated_df = store(
            grouped_terms.agg(
                F.expr("bool_or(`strict`) IS TRUE AS is_strict"),
                F.expr("coalesce(max(nanvl(double(weight), NULL)), 1D) AS weight"),
            )
        )
        (n_bytes,) = deduplicated_df.selectExpr(
            "coalesce(sum(octet_length(term)), 0)"
        ).first()
        if n_bytes > MOST_TERM_BYTES:
            raise InputError(f"terms of {n_bytes} bytes are too many for one automaton")
        rows = sorted(deduplicated_df.collect())
        soft_terms = {row.term: row.weight for row in rows if not row.is_strict}
        return cls(
            tuple(row.term for row in rows if row.is_strict), soft_terms, **thresholds
        )


def classify_urls(
    pages_df: DataFrame, rules: SiteRules = (), vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Return an allow or block verdict for each row of `pages_df` (`page_id`, `url`).

    The output has `page_id`, `host`, `path`, `rule`, `verdict`, the distinct matched `strict_terms`
    and `soft_terms`, and `soft_weight`. The longest matching rule applies, and block wins ties.
    If no rule matches, the vocabulary is applied to the full percent-decoded, lowercased URL.
    A null URL, or one without `://`, has an empty host and path. Null and duplicate ids are
    preserved. Long URLs are not truncated. `rules` is a list of `SiteRule` or a table of any size
    (see `with_best_rule`).
    """
    vocabulary = vocabulary or Vocabulary()

    def add_term_matches(batches: Batches) -> Batches:
        automaton = ahocorasick.Automaton()
        for term in {*vocabulary.strict, *vocabulary.soft}:
            automaton.add_word(term, term)
        automaton.make_automaton()
        strict_terms = frozenset(vocabulary.strict)

        def match_url(url: str) -> tuple[list[str], list[str], float]:
            matches = _match_whole_terms(automaton, unquote(url).lower())
            soft_matches = sorted(matches - strict_terms)
            return (
                sorted(matches & strict_terms),
                soft_matches,
                sum(vocabulary.soft[term] for term in soft_matches),
            )

        for batch in batches:
            yield batch.append_column(
                "hits",
                pa.array(map(match_url, batch["url"].to_pylist()), _TERM_MATCHES_TYPE),
            )

    urls_df = pages_df.select(
        F.col("page_id").cast("long"), sanitize_text("url").alias("url")
    )
    matches_df = map_batches(
        urls_df,
        add_term_matches,
        "page_id long, url string, "
        "hits struct<strict_terms: array<string>, soft_terms: array<string>, soft_weight: double>",
    )
    host_path_columns = (
        lower_host(F.regexp_extract("url", _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract("url", _HOST_AND_PATH, 2).alias("path"),
    )
    parsed_df = matches_df.select("page_id", *host_path_columns, "hits.*")
    is_blocked_by_terms = (F.size("strict_terms") > 0) | (
        (F.size("soft_terms") >= vocabulary.min_soft_terms)
        & (F.col("soft_weight") >= vocabulary.min_soft_weight)
    )
    verdict = F.coalesce(
        "best.verdict", F.when(is_blocked_by_terms, "block").otherwise("allow")
    )
    return with_best_rule(parsed_df, urls_df.select(*host_path_columns), rules).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        verdict.alias("verdict"),
        *_TERM_MATCHES_TYPE.names,
    )


def _match_whole_terms(automaton: ahocorasick.Automaton, url: str) -> set[str]:
    padded = f"\0{url}\0"
    return {
        term
        for end_index, term in automaton.iter(padded, 1, len(padded) - 1)
        if not (
            padded[end_index - len(term)].isalpha() or padded[end_index + 1].isalpha()
        )
    }
