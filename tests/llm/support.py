"""Test helpers for synthetic text and the edge-case rows that every operator must handle."""

import random
import re
import string
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somasift.llm.sql import expected_sql
from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "hash",
    "content",
    "row",
    "key",
    "count",
    "bucket",
    "score",
    "seed",
    "start",
    "a.b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "ONE",
    "  Ünïcode ñandú 漢字 😀 a▁b\u00a0 \u3000 x\0y <|endoftext|> it's  \n\n 12.5%",
    "x" * 3000,
    "la " * 300,
]

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_TO_LOWER))


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5000
) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(rng: random.Random, words: list[str], n_edits: int) -> list[str]:
    """Return a copy of `words` with random substitutions, insertions and deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(2)] = generate_words(rng, rng.randrange(2))
    return words


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns to test name collisions."""
    df = make_df(spark, "doc_id long, text string", rows).repartition(3)
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict of `doc_id` to value (or tuple of values), asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def with_edge_case_ids(
    texts: dict[int, str | None],
) -> list[tuple[int | None, str | None]]:
    """Return the documents as rows, plus three that should not affect the result.

    The extra rows are a null ID, an exact duplicate and a duplicate ID with null text.
    """
    doc_id, text = next(row for row in texts.items() if row[1])
    return [*texts.items(), (None, text), (doc_id, text), (doc_id, None)]


def expected_rows(query_name: str, data_dir: str) -> pa.Table:
    """Run the named DuckDB reference query on the `documents` and `labels` in `data_dir`."""
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for table in ("documents", "labels"):
        if Path(data_dir, f"{table}.parquet").exists():
            connection.register(
                table, pq.read_table(Path(data_dir, f"{table}.parquet"))
            )
    return connection.sql(expected_sql(query_name)).to_arrow_table()
