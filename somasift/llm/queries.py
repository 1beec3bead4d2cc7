"""Queries that run each operator on its full input table with production settings.

`data_dir` contains the Parquet tables `documents`, `labels`, `benchmark`, `pages` and
`embeddings`.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somasift.llm.decontamination import mark_contaminated
from somasift.llm.exact_dedup import mark_exact_duplicates
from somasift.llm.filter_audit import audit_filters
from somasift.llm.jaccard_join import jaccard_groups
from somasift.llm.minhash_dedup import minhash_groups
from somasift.llm.piece_sampling import sample_pieces
from somasift.llm.site_rules import SiteRule
from somasift.llm.substring_dedup import remove_repeated_passages
from somasift.llm.suffix_tree import fit_suffix_tree
from somasift.llm.text_filters import FILTERS, evaluate_text_filters, with_labels
from somasift.llm.token_store import write_token_store
from somasift.llm.tokenizer_files import tokenizer_path
from somasift.llm.toxicity import ToxicityModel, fit_toxicity
from somasift.llm.url_filter import classify_urls
from somasift.llm.vector_codes import compress_vectors
from somasift.operators.joins import join_lookup
from somasift.sources.scratch import scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"

# Documents held out from training for model evaluation.
TOXICITY_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"
LANGUAGE_MODEL_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 7 = 2"

SITE_RULES = (
    SiteRule("allow", "com"),
    SiteRule("block", "example.com", "/en/"),
    SiteRule("allow", "www.example.com", "/en/"),
    SiteRule("block", "net", "/es/"),
    SiteRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_toxicity(docs, labels.filter(f"NOT ({TOXICITY_HOLDOUT_PREDICATE})"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with the benchmark item it overlaps most, if any."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contaminated(docs, benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and toxic passages."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity_model(docs, data_dir).score(docs)
    return scored.selectExpr(
        "doc_id",
        f"{TOXICITY_HOLDOUT_PREDICATE} AS held_out",
        "score",
        "predicted",
        "passages",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a suffix tree trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    tree = fit_suffix_tree(docs.filter(f"NOT ({LANGUAGE_MODEL_HOLDOUT_PREDICATE})"))
    return tree.score(docs).selectExpr(
        "doc_id",
        f"{LANGUAGE_MODEL_HOLDOUT_PREDICATE} AS held_out",
        "n_tokens",
        "n_known",
        f"{tree.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def sampled_pieces(
    spark: SparkSession, data_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Sample a segmentation for each document, with a round-trip decoding check."""
    docs = read_table(spark, data_dir, "documents")
    return sample_pieces(docs, tokenizer_path(PIECE_MODEL, tokenizers))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the site rules, falling back to its words."""
    return classify_urls(read_table(spark, data_dir, "pages"), SITE_RULES)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its exact-duplicate group, marking the largest id to keep."""
    return mark_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its near-duplicate group."""
    return jaccard_groups(read_table(spark, data_dir, "documents"))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages from each document that already appear in an earlier document."""
    return remove_repeated_passages(read_table(spark, data_dir, "documents"))


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, and read each one back through its index."""
    docs = read_table(spark, data_dir, "documents")
    store_path = out_dir or str(scratch_path(spark, "tokens"))
    token_store = write_token_store(
        docs, tokenizer_path(BYTE_TOKENIZER, tokenizers), store_path, end_id=0
    )
    return token_store.fetch(docs).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the five text filters (A to E) remove per source, for every filter order."""
    filter_results = evaluate_text_filters(
        read_table(spark, data_dir, "documents"), part="source"
    )
    renamed_results = filter_results.withColumnsRenamed(dict(zip(FILTERS, "ABCDE")))
    labels = read_table(spark, data_dir, "labels")
    labelled_results = with_labels(
        renamed_results, labels, good="quality = 1", toxic="toxic = 1"
    )
    return audit_filters(
        labelled_results, list("ABCDE"), "part", ["good", "toxic"], separator=""
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's code and error, its label's total error and a codebook hash."""
    compressed = compress_vectors(
        read_table(spark, data_dir, "embeddings"), carry=["label"]
    )
    digest = hashlib.sha256(",".join(map(str, compressed.codebooks.ravel())).encode())
    # The join key is a struct, so null labels compare equal.
    codes = compressed.codes
    label_errors = codes.groupBy("carried").agg(F.sum("error").alias("label_error"))
    return join_lookup(codes, label_errors, ["carried"], scout=codes).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest.hexdigest()}' AS codebooks_sha256",
    )


def minhash_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its near-duplicate group (4-word shingles, threshold 0.8)."""
    return minhash_groups(
        read_table(spark, data_dir, "documents"), threshold=0.8, shingle_words=4
    )
