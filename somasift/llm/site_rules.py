"""Find the longest matching allow or block rule for each URL, scaling to millions of rules.

Small rule lists are inlined as one expression, which avoids a shuffle. Larger ones use two
equi-joins: the first joins on host suffix to get each site's rule path lengths, and the second
joins on path prefixes of just those lengths. This avoids joining a URL to every rule for its site.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.errors import ConfigError, InputError
from somasift.llm.tasks import store
from somasift.operators.joins import join_lookup

VERDICTS = ("allow", "block")
MAX_INLINE_RULES = 32

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@dataclass(frozen=True)
class SiteRule:
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ConfigError(f"a verdict must be allow or block, not {self.verdict}")
        object.__setattr__(self, "host", self.host.translate(_TO_LOWER))

    def __str__(self) -> str:
        return self.host + self.path


SiteRules = Sequence[SiteRule] | DataFrame


def lower_host(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def with_best_rule(df: DataFrame, urls: DataFrame, rules: SiteRules) -> DataFrame:
    """Add `best`: the longest `rule` matching a row's `host` and `path` and its `verdict`, or null.

    `urls` has the same hosts and paths as `df`, but is cheaper to scan. Ties on rule length go to
    block rules, then to the first rule in code point order.

    A rules DataFrame has `verdict`, `host` and `path`. A null path defaults to `/`. Rules with a
    null verdict or host are ignored, as are duplicates and extra columns. An unknown verdict raises
    an error.
    """
    if not isinstance(rules, DataFrame):
        if len(rules) <= MAX_INLINE_RULES:
            return df.withColumn("best", _first_matching_rule(rules))
        rules = df.sparkSession.createDataFrame(
            pa.Table.from_pylist(list(map(vars, rules)))
        )
    best_matches = store(_match_rules(urls, _validate_rules(rules)))
    return join_lookup(df, best_matches, ["host", "path"], scout=urls)


def _first_matching_rule(rules: Sequence[SiteRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    sorted_rules = sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict != "block", str(rule))
    )
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(str(rule)).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted_rules
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _validate_rules(rules: DataFrame) -> DataFrame:
    """Validate rules and deduplicate by `site` and `prefix`; `blocks` is true if any blocks."""
    non_null_rules = rules.filter("verdict IS NOT NULL AND host IS NOT NULL")
    if (
        invalid_row := non_null_rules.filter(~F.col("verdict").isin(*VERDICTS))
        .select("verdict")
        .first()
    ):
        raise InputError(f"a verdict must be allow or block, not {invalid_row.verdict}")
    grouped_rules = non_null_rules.groupBy(
        lower_host(F.col("host")).alias("site"),
        F.coalesce("path", F.lit("/")).alias("prefix"),
    )
    return store(grouped_rules.agg(F.expr("bool_or(verdict = 'block') AS blocks")))


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return `host`, `path` and `best` for each distinct host and path that matches a rule."""
    prefix_lengths = store(
        rules.groupBy("site").agg(F.expr("collect_set(length(prefix)) AS lengths"))
    )
    (max_dots,) = prefix_lengths.selectExpr(
        "coalesce(max(regexp_count(site, '[.]')), 0)"
    ).first()
    depths_expr = f"sequence(1, least(regexp_count(host, '[.]'), {max_dots}) + 1)"
    host_suffixes = (
        store(urls.select("host", "path").distinct())
        .withColumn("depth", F.explode(F.expr(depths_expr)))
        .selectExpr("host", "path", "substring_index(host, '.', -depth) AS site")
    )
    path_prefixes = (
        store(
            join_lookup(
                host_suffixes, prefix_lengths, ["site"], "inner", scout=host_suffixes
            )
        )
        .withColumn("n_chars", F.explode("lengths"))
        .filter("n_chars <= length(path)")
        .selectExpr("host", "path", "site", "left(path, n_chars) AS prefix")
    )
    matches = join_lookup(
        path_prefixes, rules, ["site", "prefix"], "inner", scout=path_prefixes
    ).selectExpr(
        "host",
        "path",
        "concat(site, prefix) AS rule",
        "if(blocks, 'block', 'allow') AS verdict",
    )
    best_expr = "min_by(struct(rule, verdict), struct(-length(rule), verdict <> 'block', rule)) AS best"
    return matches.groupBy("host", "path").agg(F.expr(best_expr))
