"""Pipeline that converts raw documents into token ids for language model training.

Each stage consumes the output of the previous one. `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. Filter stages preserve all columns and values. Null
and empty texts are treated as non-toxic and as duplicates of each other, so one of them reaches
the encoder. Rows with a null id can only be dropped by the toxicity filter or exact deduplication.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from somasift.llm.decontamination import drop_contaminated
from somasift.llm.exact_dedup import drop_exact_duplicates
from somasift.llm.jaccard_join import drop_near_duplicates
from somasift.llm.piece_sampling import sample_pieces
from somasift.llm.queries import PIECE_MODEL, read_table, toxicity_model
from somasift.llm.tasks import store
from somasift.llm.tokenizer_files import tokenizer_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop any document with toxicity probability above 0.5."""
    return toxicity_model(docs, sf_dir).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample a SentencePiece segmentation of each document."""
    return sample_pieces(docs, tokenizer_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_join", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
