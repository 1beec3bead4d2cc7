"""Normalization of the `doc_id` and `text` input columns, and handling of null or duplicate ids."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.llm.key_filter import BloomFilter
from somasift.llm.tasks import ship_package, shuffle_partitions, store


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


@dataclass(frozen=True)
class Corpus:
    """Documents deduplicated by id, for operators that compare documents with each other.

    Rows with a null id are dropped. Rows that share an id are reduced to the lexicographically
    greatest text. The text column is shuffled only if duplicate ids exist.
    """

    rows: DataFrame
    n_docs: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame) -> Corpus:
        rows = select_id_and_text(docs).filter("doc_id IS NOT NULL")
        stats_by_id = rows.groupBy("doc_id").agg(
            F.count("*").alias("n_rows"), F.max(F.octet_length("text")).alias("n_bytes")
        )
        totals = stats_by_id.selectExpr("count(*)", "sum(n_rows)", "sum(n_bytes)")
        n_docs, n_rows, n_bytes = totals.first()
        if n_docs and n_rows > n_docs:
            rows = store(rows.groupBy("doc_id").agg(F.max("text").alias("text")))
        return cls(rows, n_docs, n_bytes or 0)

    def n_parts(self, max_part_bytes: int) -> int:
        """Return the number of parts needed for at most `max_part_bytes` of text per part.

        The result is a multiple of the shuffle partition count.
        """
        n_partitions = shuffle_partitions(self.rows.sparkSession)
        return n_partitions * (
            1 + (self.n_bytes + self.n_docs) // (max_part_bytes * n_partitions)
        )


def might_contain_doc_id(materialized_df: DataFrame) -> Column:
    """Build a Bloom filter predicate that tests whether `doc_id` is in a materialized table.

    False positives are rare and there are no false negatives, so a join with the table only needs
    to shuffle the texts that pass the filter.
    """
    ship_package(materialized_df.sparkSession.sparkContext)
    bloom_filter = BloomFilter.of(
        materialized_df.selectExpr("xxhash64(doc_id) AS key"), "key"
    )

    @F.arrow_udf("boolean")
    def might_contain(keys: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.may_hold(keys.to_numpy()))

    return might_contain(F.xxhash64(F.col("doc_id").cast("long")))


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is null or not in `ids`, preserving all columns."""
    excluded_ids = store(ids.select("doc_id").distinct())
    is_candidate = might_contain_doc_id(excluded_ids)
    false_positives = docs.filter(is_candidate).join(
        excluded_ids, docs["doc_id"] == excluded_ids["doc_id"], "left_anti"
    )
    return docs.filter(~is_candidate).union(false_positives)
