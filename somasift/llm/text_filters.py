"""Five common text quality filters, evaluated independently as input to a filter audit."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.llm.corpus import sanitize_text
from somasift.llm.tasks import store
from somasift.operators.joins import join_lookup

FILTERS = ("short", "repetitive", "shouting", "symbols", "copy")


@dataclass(frozen=True)
class TextFilterThresholds:
    """Thresholds for the text filters. A text exactly at a threshold passes."""

    min_words: int = 50
    min_distinct_percent: int = 65
    max_capitals_percent: int = 5
    symbols: str = "[#$%&*|]"


def evaluate_text_filters(
    docs: DataFrame,
    part: str,
    thresholds: TextFilterThresholds = TextFilterThresholds(),
) -> DataFrame:
    """Return each row's `doc_id`, `part` column as a string, and a failure flag for each filter.

    short         too few words, split on ASCII whitespace
    repetitive    too few distinct words (case-sensitive)
    shouting      too high a share of uppercase characters (A-Z)
    symbols       contains a match for the `symbols` pattern
    copy          exact duplicate of the text of a row with a lower id, in any part

    Texts are read once without truncation, and only their SHA-256 digests are shuffled. A null text
    or part is treated as empty. Rows with the same id are all kept and do not count as copies of
    each other. A row with a null id is neither a copy nor an original. Other columns are ignored.
    """
    texts = docs.select(
        F.col("doc_id").cast("long"),
        sanitize_text(part).alias("part"),
        sanitize_text().alias("text"),
    )
    tokenized = texts.withColumn(
        "words", F.array_remove(F.split("text", r"[ \t-\r]+"), "")
    )
    n_distinct = "size(array_distinct(words))"
    n_capitals = "regexp_count(text, '[A-Z]')"
    failure_conditions = {
        "short": f"size(words) < {thresholds.min_words}",
        "repetitive": f"100L * {n_distinct} < {thresholds.min_distinct_percent}L * size(words)",
        "shouting": f"100L * {n_capitals} > {thresholds.max_capitals_percent}L * length(text)",
    }
    filter_results = store(
        tokenized.select(
            "doc_id",
            "part",
            *(
                F.expr(condition).alias(name)
                for name, condition in failure_conditions.items()
            ),
            F.col("text").rlike(thresholds.symbols).alias("symbols"),
            F.expr("unhex(sha2(text, 256)) AS digest"),
        )
    )
    id_ranges = filter_results.groupBy("digest").agg(
        F.expr("min(doc_id) first"), F.expr("max(doc_id) last")
    )
    originals = store(id_ranges.filter("first < last").drop("last"))
    return join_lookup(
        filter_results, originals, ["digest"], scout=filter_results
    ).selectExpr("doc_id", "part", *FILTERS[:-1], "(first < doc_id) IS TRUE AS copy")


def with_labels(
    filter_results: DataFrame, labels: DataFrame, **conditions: str
) -> DataFrame:
    """Add a boolean column per condition, true if any `labels` row for the `doc_id` satisfies it."""
    aggregations = (
        F.expr(f"any({condition})").alias(name)
        for name, condition in conditions.items()
    )
    labels_by_doc = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        *aggregations
    )
    return join_lookup(filter_results, labels_by_doc, ["doc_id"]).fillna(
        False, list(conditions)
    )
