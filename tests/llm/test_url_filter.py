import random
import re

import pytest

from somasift.errors import ConfigError, InputError
from somasift.llm import url_filter
from somasift.llm.queries import SITE_RULES
from somasift.llm.site_rules import MAX_INLINE_RULES, VERDICTS, SiteRule
from somasift.llm.url_filter import Vocabulary, classify_urls
from tests.support import get_executed_plan, make_df, collect_sorted_rows

# All URLs in this module are synthetic test data.
RULE_CASES = {
    "http://Example.COM/en/1?x#y": ("example.com", "/en/1", "example.com/en/", "block"),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/porn": ("example.com", "/EN/porn", "com/", "allow"),
    "http://example.com": ("example.com", "", None, "allow"),
    "http://example.net?/es/": ("example.net", "", None, "allow"),
    "x://net/fr/\nb://c": ("net", "/fr/\nb://c", "net/fr/", "block"),
    "http://É.example.net:80/es/": ("É.example.net:80", "/es/", None, "allow"),
    "example.net/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}
KEYWORD_CASES = {
    "http://xxx.example.org/": "block",
    "http://example.org/%50orn": "block",
    "http://example.org/sussex/alphabet/unpornlike": "allow",
    "http://example.org/casino/casino?casino": "allow",
    "http://casino777.example.org/poker_night": "block",
    "http://example.org/cheap-webcam": "allow",
    "http://example.org/" + "a/" * 200_000 + "warez": "block",
}


def make_pages_df(spark, urls):
    rows = [(page_id, url, "extra", "extra") for page_id, url in enumerate(urls)]
    return make_df(spark, "page_id long, url string, host string, hits string", rows)


def make_rules_df(spark, rows):
    df = make_df(spark, "verdict string, host string, path string", rows)
    return df.selectExpr("*", "'extra' AS site", "'extra' AS rule")


def test_longest_matching_rule_takes_precedence(spark):
    classified_df = classify_urls(make_pages_df(spark, RULE_CASES), SITE_RULES)
    actual = collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == list(RULE_CASES.values())
    assert "Exchange" not in get_executed_plan(classified_df)


def test_rules_table_with_edge_case_rows_matches_inline_rules(spark, many_partitions):
    rows = [(rule.verdict, rule.host.upper(), rule.path) for rule in SITE_RULES[1:]] * 2
    rows += [("allow", "com", None), (None, "example.com", "/"), ("block", None, "/")]
    classified_df = classify_urls(
        make_pages_df(spark, [*RULE_CASES] * 2), make_rules_df(spark, rows)
    )
    actual = collect_sorted_rows(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    )
    assert [row[1:] for row in actual] == [*RULE_CASES.values()] * 2


@pytest.mark.parametrize("n_rules", [MAX_INLINE_RULES, 120])
def test_verdicts_match_brute_force(spark, many_partitions, n_rules):
    rng = random.Random(n_rules)

    def generate_host_and_path(max_length):
        host = ".".join(rng.choices(["a", "b", "ab", ""], k=rng.randint(1, max_length)))
        return host, "/" + "".join(rng.choices("q😀/", k=rng.randrange(max_length + 1)))

    rules = [
        SiteRule(rng.choice(VERDICTS), *generate_host_and_path(3))
        for _ in range(n_rules)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(500)]
    expected = []
    for host, path in url_parts:
        matches = [
            (-len(str(rule)), rule.verdict == "allow", str(rule), rule.verdict)
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        expected.append(min(matches)[2:] if matches else (None, "allow"))
    classified_df = classify_urls(
        make_pages_df(spark, [f"http://{host}{path}" for host, path in url_parts]),
        rules,
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(classified_df, "page_id", "rule", "verdict")
    ] == expected


def test_handles_host_skew_in_pages_and_rules(spark, many_partitions):
    host_expr = "if(id % 3 = 0, 'hot.example', concat('site', id, '.example'))"
    rules_df = spark.range(0, 200_000, 2).selectExpr(
        "'block' AS verdict", f"{host_expr} AS host", "concat('/', id, '/') AS path"
    )
    urls_df = spark.range(200_000).selectExpr(
        "id AS page_id", f"concat('http://www.', {host_expr}, '/', id, '/index') AS url"
    )
    verdicts_df = classify_urls(urls_df, rules_df).selectExpr(
        "page_id % 2 AS odd", "verdict"
    )
    assert collect_sorted_rows(verdicts_df.groupBy("odd", "verdict").count()) == [
        (0, "block", 100_000),
        (1, "allow", 100_000),
    ]


def test_accepts_empty_rules_table_and_rejects_unknown_verdict(spark):
    classified_df = classify_urls(
        make_pages_df(spark, KEYWORD_CASES), make_rules_df(spark, [])
    )
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == list(
        enumerate(KEYWORD_CASES.values())
    )
    with pytest.raises(InputError, match="deny"):
        classify_urls(
            make_pages_df(spark, []), make_rules_df(spark, [("deny", "org", "/")])
        )
    with pytest.raises(ConfigError, match="deny"):
        SiteRule("deny", "org")


def test_vocabulary_loads_from_table_and_enforces_size_limit(spark, monkeypatch):
    rows = [("Dice", False, 0.5), ("dice", None, 1.5), ("cards", None, float("nan"))]
    rows += [
        ("loot", True, None),
        ("loot", False, 2.0),
        ("", True, 1.0),
        (None, True, 1.0),
    ]
    terms_df = make_df(spark, "term string, strict boolean, weight double", rows)
    expected = Vocabulary(("loot",), {"cards": 1.0, "dice": 1.5}, min_soft_weight=2.5)
    assert Vocabulary.from_table(terms_df, min_soft_weight=2.5) == expected
    monkeypatch.setattr(url_filter, "MOST_TERM_BYTES", 12)
    with pytest.raises(InputError, match="too many"):
        Vocabulary.from_table(terms_df)


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    actual = collect_sorted_rows(
        classify_urls(make_pages_df(spark, KEYWORD_CASES)), "page_id", "verdict"
    )
    assert actual == list(enumerate(KEYWORD_CASES.values()))


def test_soft_term_hits_match_regex_search(spark):
    rng = random.Random(1)
    urls = ["".join(rng.choices("ab-1", k=rng.randrange(12))) for _ in range(400)]
    soft_weights = {"a": 1.0, "ab": 0.5, "a-b": 2.0, "bab": 1.0}
    classified_df = classify_urls(
        make_pages_df(spark, urls), vocabulary=Vocabulary((), soft_weights)
    )
    for url, row in zip(urls, classified_df.orderBy("page_id").collect(), strict=True):
        terms = sorted(
            term
            for term in soft_weights
            if re.search(f"(?<![a-z]){term}(?![a-z])", url)
        )
        assert (row.soft_terms, row.soft_weight) == (
            terms,
            sum(map(soft_weights.get, terms)),
        )


def test_blocks_on_tie_and_preserves_null_and_duplicate_ids(spark):
    rules = [SiteRule("allow", "a.org", "/"), SiteRule("block", "org", "/ab")]
    pages_df = make_df(
        spark,
        "page_id long, url string",
        [(n, "http://a.org/ab") for n in (None, 1, 1)],
    )
    expected = [(None, "block"), (1, "block"), (1, "block")]
    assert (
        collect_sorted_rows(classify_urls(pages_df, rules), "page_id", "verdict")
        == expected
    )


def test_empty_table_and_invalid_vocabulary(spark):
    assert classify_urls(make_pages_df(spark, [])).count() == 0
    with pytest.raises(ConfigError):
        Vocabulary(strict=("Upper",))
