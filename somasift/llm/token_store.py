"""Store token ids in binary shards, with an index for constant-time document lookup.

    shards/00000000.bin   little-endian token ids, with documents in ascending `doc_id` order
    index/00000000.idx    minimal perfect hash pilots, then one `INDEX_ENTRY_DTYPE` record per slot
    store.json            metadata (token id dtype and counts); written last

The index is partitioned by key fingerprint, so partitions are built and read independently. Each
slot also stores its key's fingerprint to detect missing keys. The fingerprint is a bijective hash
of the id, so this membership check is exact.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somasift.errors import ConfigError
from somasift.llm.arrays import (
    binary_column,
    mix64,
    columns_to_numpy,
    lengths_to_offsets,
    run_offsets,
    hash_to_slot,
)
from somasift.llm.byte_bpe import encoder_for, id_type
from somasift.llm.corpus import Corpus
from somasift.llm.perfect_hash import (
    PILOT_DTYPE,
    fingerprint_to_bucket,
    find_pilots,
    slot_by_pilot,
)
from somasift.llm.raw_files import create_file, open_file, read_items
from somasift.llm.tasks import (
    Batches,
    map_batches,
    shuffle_partitions,
    store,
    text_blocks,
)
from somasift.llm.tokenizer_files import broadcast_tokenizer
from somasift.operators.joins import join_per_group
from somasift.operators.ordering import with_running_totals
from somasift.sources.paths import SharedPath

# `offset` is a document's token offset within its shard; `start` is its global token offset.
INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("fingerprint", "<i8"),
        ("start", "<i8"),
        ("offset", "<i8"),
        ("shard", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_LOCATION_FIELDS = INDEX_ENTRY_DTYPE.names[1:]
_IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    uri: str
    id_type: str
    end_id: int
    n_docs: int
    n_index_parts: int

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> TokenStore:
        store_dir = SharedPath(spark, location)
        return cls(store_dir.uri(), **(store_dir / "store.json").read_json())

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if missing. Uses three small reads, not Spark."""
        fingerprint = mix64(np.array([doc_id], np.int64))
        with open_file(
            self.index_uri(hash_to_slot(fingerprint, self.n_index_parts)[0])
        ) as index_file:
            if not (n_keys := _n_keys(index_file)):
                return None
            pilot = read_items(
                index_file,
                PILOT_DTYPE,
                PILOT_DTYPE.itemsize * fingerprint_to_bucket(fingerprint, n_keys)[0],
                1,
            )
            (slot,) = slot_by_pilot(fingerprint, pilot, n_keys)
            (entry,) = read_items(
                index_file,
                INDEX_ENTRY_DTYPE,
                PILOT_DTYPE.itemsize * n_keys + INDEX_ENTRY_DTYPE.itemsize * slot,
                1,
            )
        if entry["fingerprint"] != fingerprint[0]:
            return None
        with open_file(self.shard_uri(entry["shard"])) as shard_file:
            return self._read_ids(shard_file, entry["offset"], entry["n_tokens"])

    def fetch(self, keys_df: DataFrame) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` for each distinct `doc_id` in `keys_df`.

        `ids` holds little-endian unsigned 32-bit integers, regardless of the shard dtype. Null and
        unmatched keys are dropped. Only keys and locations are shuffled.
        """
        distinct_keys_df = (
            keys_df.selectExpr("bigint(doc_id) AS doc_id").dropna().distinct()
        )
        partitioned_keys_df = (
            self.with_index_part(distinct_keys_df)
            .repartition("part")
            .sortWithinPartitions("part")
        )
        locations_df = map_batches(
            partitioned_keys_df,
            self._locate,
            ", ".join(f"{name} long" for name in ("doc_id", *_LOCATION_FIELDS)),
        )
        # Small location rows expand to large payloads, so Spark must not coalesce these partitions.
        n_partitions = shuffle_partitions(keys_df.sparkSession)
        partitioned_locations_df = locations_df.repartition(
            n_partitions, F.expr(f"start DIV {_IDS_PER_READ}")
        )
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return map_batches(
            partitioned_locations_df.sortWithinPartitions("start"),
            self._read_documents,
            schema,
        )

    def shard_uri(self, shard: int) -> str:
        return f"{self.uri}/shards/{shard:08d}.bin"

    def index_uri(self, part: int) -> str:
        return f"{self.uri}/index/{part:08d}.idx"

    def with_index_part(self, df: DataFrame) -> DataFrame:
        """Add the `fingerprint` and index partition (`part`) of each row's `doc_id`."""

        def add_index_columns(batches: Batches) -> Batches:
            for batch in batches:
                fingerprints = mix64(np.asarray(batch["doc_id"]))
                batch = batch.append_column("fingerprint", pa.array(fingerprints))
                parts = hash_to_slot(fingerprints, self.n_index_parts)
                yield batch.append_column("part", pa.array(parts))

        return map_batches(
            df, add_index_columns, f"{df.schema.toDDL()}, fingerprint long, part long"
        )

    def _locate(self, batches: Batches) -> Batches:
        for batch in batches:
            for keys in _split_by_key(batch, np.asarray(batch["part"])):
                doc_ids, fingerprints, parts = columns_to_numpy(
                    keys, "doc_id", "fingerprint", "part"
                )
                with open_file(self.index_uri(parts[0])) as index_file:
                    if not (n_keys := _n_keys(index_file)):
                        continue
                    pilots = read_items(index_file, PILOT_DTYPE, 0, n_keys)
                    entries = read_items(
                        index_file, INDEX_ENTRY_DTYPE, pilots.nbytes, n_keys
                    )
                pilots = pilots[fingerprint_to_bucket(fingerprints, n_keys)]
                entries = entries[slot_by_pilot(fingerprints, pilots, n_keys)]
                is_match = entries["fingerprint"] == fingerprints
                location_columns = {
                    name: entries[name][is_match].astype(np.int64)
                    for name in _LOCATION_FIELDS
                }
                yield pa.record_batch({"doc_id": doc_ids[is_match], **location_columns})

    def _read_documents(self, batches: Batches) -> Batches:
        """Read token ids, coalescing reads of documents that are contiguous in a shard."""
        for batch in batches:
            shards, starts, token_counts = columns_to_numpy(
                batch, "shard", "start", "n_tokens"
            )
            skipped_tokens = starts - lengths_to_offsets(token_counts)[:-1]
            for run in _split_by_key(
                batch, shards, skipped_tokens, starts // _IDS_PER_READ
            ):
                offsets = lengths_to_offsets(np.asarray(run["n_tokens"]))
                with open_file(self.shard_uri(run["shard"][0].as_py())) as shard_file:
                    token_ids = self._read_ids(
                        shard_file, run["offset"][0].as_py(), offsets[-1]
                    )
                payload = binary_column(token_ids.astype("<u4"), offsets)
                yield run.select(["doc_id", "start", "n_tokens"]).append_column(
                    "ids", payload
                )

    def _read_ids(
        self, shard_file: pa.NativeFile, offset: int, count: int
    ) -> np.ndarray:
        dtype = np.dtype(self.id_type)
        return read_items(shard_file, dtype, dtype.itemsize * offset, count)


def write_token_store(
    docs_df: DataFrame,
    tokenizer_path: str,
    location: str,
    end_id: int,
    shard_text_bytes: int = 512 << 20,
    keys_per_index_part: int = 1 << 16,
) -> TokenStore:
    """Tokenize each document, append `end_id`, and write the shards and index to a new directory.

    A null or empty text is stored as `end_id` alone. See `Corpus` for how null and duplicate ids
    are handled. Writes are idempotent across task retries, because a file's content depends only
    on its shard or partition number.
    """
    spark = docs_df.sparkSession
    store_dir = SharedPath(spark, location)
    if store_dir.names():
        raise ConfigError(f"{location} is not empty")
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    dtype = id_type(tokenizer_bc.value)
    if not 0 <= end_id <= np.iinfo(dtype).max:
        raise ConfigError(f"the end id {end_id} does not fit the tokenizer's ids")
    corpus = Corpus.of(docs_df)
    metadata = {
        "id_type": dtype.str,
        "end_id": end_id,
        "n_docs": corpus.n_docs,
        "n_index_parts": max(
            math.ceil(corpus.n_docs / keys_per_index_part), shuffle_partitions(spark)
        ),
    }
    token_store = TokenStore(store_dir.uri(), **metadata)

    def write_shard(batches: Batches) -> Batches:
        encoder = encoder_for(tokenizer_bc.value)
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        with create_file(token_store.shard_uri(shard)) as shard_file:
            for block in text_blocks(batches):
                token_ids, offsets = encoder.encode(block["text"], end_id)
                shard_file.write(token_ids)
                yield pa.record_batch(
                    {
                        "doc_id": block["doc_id"],
                        "shard": np.full(len(block), shard),
                        "offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                )
                tokens_written += len(token_ids)

    sharded_df = corpus.rows.repartitionByRange(
        corpus.n_parts(shard_text_bytes), "doc_id"
    )
    schema = "doc_id long, shard long, offset long, n_tokens long"
    locations_df = store(
        map_batches(sharded_df.sortWithinPartitions("doc_id"), write_shard, schema)
    )
    _write_index(token_store, locations_df)
    (store_dir / "store.json").write_json(metadata)
    return token_store


def _write_index(token_store: TokenStore, locations_df: DataFrame) -> None:
    shard_sizes_df = locations_df.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    shard_offsets_df = with_running_totals(
        shard_sizes_df, ["shard"], {"base": "size"}
    ).select("shard", "base")
    entries_df = join_per_group(locations_df, shard_offsets_df, ["shard"]).selectExpr(
        *locations_df.columns, "base + offset AS start"
    )

    def write_index_part(part: pa.Table, rows: pa.Table) -> pa.Table:
        with create_file(token_store.index_uri(part["part"][0].as_py())) as index_file:
            if n_keys := len(rows):
                fingerprints = np.asarray(rows["fingerprint"])
                pilots = find_pilots(fingerprints)
                slots = slot_by_pilot(
                    fingerprints,
                    pilots[fingerprint_to_bucket(fingerprints, n_keys)],
                    n_keys,
                )
                entries = np.empty(n_keys, INDEX_ENTRY_DTYPE)
                for name in INDEX_ENTRY_DTYPE.names:
                    entries[name][slots] = np.asarray(rows[name])
                index_file.write(pilots.tobytes() + entries.tobytes())
        return part

    grouped_parts = (
        locations_df.sparkSession.range(token_store.n_index_parts)
        .toDF("part")
        .groupBy("part")
    )
    grouped_entries = token_store.with_index_part(entries_df).groupBy("part")
    grouped_parts.cogroup(grouped_entries).applyInArrow(
        write_index_part, "part long"
    ).count()


def _n_keys(index_file: pa.NativeFile) -> int:
    return index_file.size() // (PILOT_DTYPE.itemsize + INDEX_ENTRY_DTYPE.itemsize)


def _split_by_key(batch: pa.RecordBatch, *keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    for start, end in itertools.pairwise(run_offsets(*keys)):
        yield batch.slice(start, end - start)
