"""Sample and decode SentencePiece segmentations for subword regularisation (Kudo, 2018).

Encoding and decoding are both map-only. Random numbers are derived from the row id and the seed,
so results are deterministic regardless of partitioning or task retries.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.errors import ConfigError
from somasift.llm.arrays import flatten_lists, list_column
from somasift.llm.corpus import select_id_and_text, sanitize_text
from somasift.llm.piece_lattice import PieceVocabulary
from somasift.llm.tasks import Batches, map_batches, map_texts
from somasift.llm.tokenizer_files import broadcast_tokenizer


def sample_pieces(
    docs: DataFrame, model_path: str, alpha: float = 0.2, seed: int = 0
) -> DataFrame:
    """Return `doc_id`, sampled `piece_ids`, `n_pieces` and `round_trip` for each input row.

    Uses forward filtering and backward sampling to draw from all possible segmentations, each
    weighted by its probability to the power `alpha`. Use a different `seed` for each epoch.
    `round_trip` is true if decoding the ids reproduces the text byte for byte.

    Null and empty texts produce no pieces, and texts and words may be of any length. Duplicate rows
    get the same pieces. Rows with a null id are kept and share one random number stream.
    """
    if alpha <= 0:
        raise ConfigError("alpha must be above 0")
    model = broadcast_tokenizer(docs.sparkSession, model_path)

    def encode(batch: pa.RecordBatch) -> dict:
        vocab = _load_vocabulary(model.value)
        ids, offsets = vocab.sample(batch["text"], np.asarray(batch["seed"]), alpha)
        return {
            "doc_id": batch["doc_id"],
            "piece_ids": list_column(ids, offsets),
            "n_pieces": np.diff(offsets),
            "round_trip": pc.equal(
                vocab.decode(ids, offsets), batch["text"].cast(pa.binary())
            ),
        }

    seeded_docs = select_id_and_text(docs).withColumn(
        "seed", F.xxhash64(F.lit(seed).cast("long"), "doc_id")
    )
    schema = "doc_id long, piece_ids array<int>, n_pieces long, round_trip boolean"
    return map_texts(seeded_docs, encode, schema)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's `piece_ids`, returning `doc_id` and `text`.

    A null list decodes to an empty text. Null ids and control pieces are skipped, invalid UTF-8 is
    replaced with U+FFFD, and an id outside the vocabulary raises an error.
    """
    model = broadcast_tokenizer(encoded.sparkSession, model_path)

    def decode(batches: Batches) -> Batches:
        vocab = _load_vocabulary(model.value)
        for batch in batches:
            text_bytes = vocab.decode(*flatten_lists(batch["piece_ids"]))
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": text_bytes})

    compacted = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "array_compact(piece_ids) AS piece_ids"
    )
    decoded = map_batches(compacted, decode, "doc_id long, text binary")
    return decoded.select("doc_id", sanitize_text().alias("text"))


@lru_cache(maxsize=1)
def _load_vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)
