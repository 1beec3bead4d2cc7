"""Compress vectors to one byte per subvector by product quantization with exact Lloyd iterations.

Each task builds cover trees over its own vectors once, and the trees are materialized. Each
iteration broadcasts the codebooks and aggregates the trees' partial sums per centroid. Vectors are
never shuffled and all arithmetic is on integers, so results are independent of partitioning and
retries.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.errors import ConfigError, InputError
from somasift.llm.arrays import (
    binary_column,
    flatten_bytes,
    flatten_lists,
    list_column,
    columns_to_numpy,
    ranges,
)
from somasift.llm.cover_tree import PACKED_TREE, CoverTree
from somasift.llm.tasks import Batches, map_batches, store
from somasift.sources.scratch import scratch_folder, stage_scratch

# Approximate number of vector components in one block's trees.
BLOCK_COMPONENTS = 1 << 20
MAX_CODEBOOK_COMPONENTS = 1 << 22


@dataclass(frozen=True)
class QuantizationSettings:
    """Product quantization settings. Each component `x` becomes the integer `floor(scale * x)`."""

    n_parts: int = 8
    n_entries: int = 16
    n_rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.n_parts, self.scale) < 1
            or self.n_rounds < 0
            or not 1 <= self.n_entries <= 256
        ):
            raise ConfigError(
                "codes need parts, a positive scale, and 1 to 256 entries"
            )


@dataclass(frozen=True)
class CompressedVectors:
    """Quantized vectors, where `codebooks[part, entry]` holds a centroid's integer components.

    `codes` has `vec_id`, the `code` with one byte per subvector, its squared `error` on the integer
    scale, and a `carried` struct with the requested passthrough columns.
    """

    codebooks: np.ndarray
    codes: DataFrame
    scale: int

    def restore(self) -> DataFrame:
        """Return `vec_id` and the reconstructed `embedding` for each code, including padding."""
        codebooks_bc = self.codes.sparkSession.sparkContext.broadcast(
            self.codebooks / self.scale
        )

        def decode(batches: Batches) -> Batches:
            for batch in batches:
                codes = flatten_bytes(batch["code"])[0].reshape(len(batch), -1)
                values = codebooks_bc.value[np.arange(codes.shape[1]), codes].astype(
                    np.float32
                )
                embeddings = list_column(
                    values.ravel(), np.arange(0, values.size + 1, values[0].size)
                )
                yield pa.record_batch(
                    {"vec_id": batch["vec_id"], "embedding": embeddings}
                )

        codes_df = self.codes.select("vec_id", "code")
        return map_batches(codes_df, decode, "vec_id long, embedding array<float>")


def compress_vectors(
    vectors_df: DataFrame,
    settings: QuantizationSettings = QuantizationSettings(),
    carry: Sequence[str] = (),
) -> CompressedVectors:
    """Train a codebook per subspace on all rows of `vec_id` and `embedding`, and encode each row.

    Codebooks are initialized from the vectors with the smallest ids. Each iteration moves every
    centroid to the mean of its assigned subvectors, rounded down. Ties go to the lower centroid
    index, and the centroid of an empty cluster is unchanged.

    Null vectors and vectors with a null, NaN or infinite component are dropped. The rest, including
    empty ones, are zero-padded to the maximum length, rounded up to a multiple of `n_parts`. Rows
    are not deduplicated. Null ids sort last, and equal ids are ordered by vector. With fewer than
    `n_entries` vectors the codebooks are shorter, and empty input gives empty codebooks. Extra
    columns are ignored unless listed in `carry`. Raises `InputError` if the vectors are so large
    that squared errors could overflow 64 bits.
    """
    scaled_expr = (
        f"transform(embedding, x -> floor({settings.scale} * double(x))) AS vector"
    )
    passthrough_struct = F.struct(*carry or ["vec_id"]).alias("carried")
    finite_df = vectors_df.filter(
        "forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    scaled_df = finite_df.select(
        F.col("vec_id").cast("long"), F.expr(scaled_expr), passthrough_struct
    )
    width = _padded_width(scaled_df, settings)
    seeds_df = scaled_df.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(
        settings.n_entries
    )
    codebooks = _split_subvectors(
        seeds_df.select("vector").toArrow()["vector"], width, settings.n_parts
    )
    output_dir = scratch_folder(vectors_df.sparkSession)
    with stage_scratch():
        blocks_df = store(_build_cover_trees(scaled_df, width, settings.n_parts))
        for _ in range(settings.n_rounds):
            codebooks = _run_lloyd_iteration(blocks_df, codebooks)
        codes_df = store(_encode(blocks_df, codebooks), output_dir)
    return CompressedVectors(codebooks, codes_df, settings.scale)


def _padded_width(scaled_df: DataFrame, settings: QuantizationSettings) -> int:
    squared_norm_expr = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    max_length, max_squared_norm = scaled_df.selectExpr(
        "max(size(vector))", f"max({squared_norm_expr})"
    ).first()
    width = -(-(max_length or 1) // settings.n_parts) * settings.n_parts
    if 4 * settings.n_parts * (max_squared_norm or 0) >= 2**63:
        raise InputError(f"the vectors are too large for the scale {settings.scale}")
    if width * settings.n_entries > MAX_CODEBOOK_COMPONENTS:
        raise InputError(
            f"codebooks for {width} components are too large to send to the tasks"
        )
    return width


def _split_subvectors(vectors: pa.ChunkedArray, width: int, n_parts: int) -> np.ndarray:
    """Zero-pad the vectors and split them into an array indexed by subspace, row and component."""
    values, offsets = flatten_lists(vectors)
    padded = np.zeros(len(vectors) * width, np.int64)
    padded[ranges(np.arange(len(vectors)) * width, np.diff(offsets))] = values
    return padded.reshape(len(vectors), n_parts, width // n_parts).transpose(1, 0, 2)


def _build_cover_trees(scaled_df: DataFrame, width: int, n_parts: int) -> DataFrame:
    """Return one row per block: `members` (ids and passthrough columns) and a tree per subspace."""

    def build_trees(batches: Batches) -> Batches:
        for block in _blocks(batches, max(BLOCK_COMPONENTS // width, 1)):
            trees = [
                CoverTree.build(subvectors).pack()
                for subvectors in _split_subvectors(block["vector"], width, n_parts)
            ]
            members = list_column(
                block["member"].combine_chunks(), np.array([0, len(block)])
            )
            packed_trees = pa.array([trees], pa.list_(PACKED_TREE))
            yield pa.record_batch({"members": members, "trees": packed_trees})

    members_df = scaled_df.selectExpr("struct(vec_id, carried) AS member", "vector")
    member_ddl = members_df.select("member.*").schema.toDDL()
    tree_ddl = ", ".join(f"{name} binary" for name in PACKED_TREE.names)
    return map_batches(
        members_df,
        build_trees,
        f"members array<struct<{member_ddl}>>, trees array<struct<{tree_ddl}>>",
    )


def _blocks(batches: Batches, n_rows: int) -> Iterator[pa.Table]:
    buffered_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered_batches, batch])
        while len(table) >= n_rows:
            yield table.slice(0, n_rows)
            table = table.slice(n_rows)
        buffered_batches = table.to_batches() if len(table) else []
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _unpack_trees(packed_trees: pa.Scalar) -> Iterator[CoverTree]:
    return map(CoverTree.unpack, packed_trees.as_py())


def _run_lloyd_iteration(blocks_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    codebooks_bc = blocks_df.sparkSession.sparkContext.broadcast(codebooks)
    shape = (*codebooks.shape[:2], codebooks.shape[2] + 1)

    def compute_partial_sums(batches: Batches) -> Batches:
        totals = np.zeros(shape, np.int64)
        for packed_trees in (
            packed_trees for batch in batches for packed_trees in batch["trees"]
        ):
            totals += list(
                map(CoverTree.totals, _unpack_trees(packed_trees), codebooks_bc.value)
            )
        flat_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": flat_indices, "total": totals.ravel()[flat_indices]}
        )

    partial_sums_df = map_batches(
        blocks_df.select("trees"), compute_partial_sums, "cell long, total long"
    )
    totals_table = (
        partial_sums_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    codebooks_bc.destroy()
    totals = np.zeros(shape, np.int64)
    totals.put(*columns_to_numpy(totals_table, "cell", "total"))
    sums, counts = totals[..., :-1], totals[..., -1:]
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _encode(blocks_df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    codebooks_bc = blocks_df.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Batches) -> Batches:
        for batch in batches:
            for members, packed_trees in zip(batch["members"], batch["trees"]):
                assignments, errors = zip(
                    *map(
                        CoverTree.encode,
                        _unpack_trees(packed_trees),
                        codebooks_bc.value,
                    )
                )
                codes = np.stack(assignments, axis=1).astype(np.uint8)
                code_column = binary_column(codes, np.arange(len(codes) + 1))
                error_column = sum(errors)
                yield pa.record_batch(
                    {
                        "member": members.values,
                        "code": code_column,
                        "error": error_column,
                    }
                )

    member_ddl = blocks_df.schema["members"].dataType.elementType.toDDL()
    encoded_df = map_batches(
        blocks_df, encode, f"member struct<{member_ddl}>, code binary, error long"
    )
    return encoded_df.select("member.vec_id", "code", "error", "member.carried")
