"""Prefilter a large resource table to a cohort's loci at scan time, before any shuffle."""

import threading

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.functions.contigs import BLOCK_BITS
from somasift.operators.joins import exceeds_broadcast_threshold
from somasift.sources.scratch import materialize, scratch_folder

# Each block is broadcast as one bit of a bitmask. Each mask uses about 130 bytes on the driver.
MAX_BROADCAST_BLOCKS = 2_000_000
MOST_BROADCAST_MASKS = 250_000

_BITS_PER_STEP = 3
_BITS_PER_MASK = 6


class Selection:
    """Genomic prefilter for a lookup. False positives are allowed, false negatives are not.

    The base class keeps all rows.
    """

    def __call__(self, rows: DataFrame, chrom: Column | str = "chrom") -> DataFrame:
        """Return the selected rows. `chrom` must give each row's normalized contig name."""
        return rows

    def overlapping(self, ranges: DataFrame) -> DataFrame | None:
        """Return the stored key ranges that may contain a selected row, or None to keep all.

        Each range has `chrom`, `first_pos` and `last_pos`, and lies within one position block.
        """
        return None


all_loci = Selection()


class LocusFilter(Selection):
    """Prefilter that keeps rows at or near the loci of `calls`.

    The loci are broadcast as bitmasks of 64 adjacent positions. If there are too many loci or
    masks, positions are coarsened into blocks of 8, 64, 512, ... bases. Tables within the
    broadcast threshold are returned unfiltered.
    """

    def __init__(
        self, calls: DataFrame, most_blocks: int = MAX_BROADCAST_BLOCKS
    ) -> None:
        self._calls = calls
        self._folder = scratch_folder(calls.sparkSession)
        self._most_blocks = most_blocks
        self._lock = threading.RLock()
        self._loci: DataFrame | None = None
        self._blocks: tuple[int, DataFrame] | None = None

    def __call__(self, rows: DataFrame, chrom: Column | str = "chrom") -> DataFrame:
        if not exceeds_broadcast_threshold(rows):
            return rows
        with self._lock:
            shift, masks = self._blocks = self._blocks or self._find_blocks()
        key, bit = _mask_key_and_bit(chrom, F.shiftright("pos", shift))
        join_condition = (key == F.col("_called")) & (
            bit.bitwiseAND(F.col("_mask")) != 0
        )
        return rows.join(masks, join_condition, "left_semi")

    def overlapping(self, ranges: DataFrame) -> DataFrame:
        block = F.shiftright("pos", BLOCK_BITS).alias("block_no")
        loci_by_block = self._stored_loci().groupBy("chrom", block)
        block_bounds = loci_by_block.agg(
            F.expr("min(pos) AS low"), F.expr("max(pos) AS high")
        )
        ranges_with_block = ranges.withColumn(
            "block_no", F.shiftright("first_pos", BLOCK_BITS)
        )
        joined = ranges_with_block.join(block_bounds, ["chrom", "block_no"])
        return joined.filter("low <= last_pos AND first_pos <= high").select(
            *ranges.columns
        )

    def _stored_loci(self) -> DataFrame:
        with self._lock:
            if self._loci is None:
                loci = self._calls.select("chrom", "pos").distinct()
                self._loci = materialize(loci, self._folder)
        return self._loci

    def _find_blocks(self) -> tuple[int, DataFrame]:
        loci = self._stored_loci()
        shifts = range(0, 32 + _BITS_PER_STEP, _BITS_PER_STEP)
        for shift in shifts:
            key, bit = _mask_key_and_bit("chrom", F.shiftright("pos", shift))
            masks = loci.groupBy(key.alias("_called")).agg(F.bit_or(bit).alias("_mask"))
            n_masks, n_blocks = masks.selectExpr(
                "count(*)", "sum(bit_count(_mask))"
            ).first()
            if n_masks <= MOST_BROADCAST_MASKS and (n_blocks or 0) <= self._most_blocks:
                return shift, F.broadcast(materialize(masks, self._folder))
        return shifts[-1], materialize(masks, self._folder).hint("merge")


def _mask_key_and_bit(chrom: Column | str, block: Column) -> tuple[Column, Column]:
    """Return the join key of the mask containing `block`, and the block's bit in that mask."""
    bit_index = (
        F.coalesce(block, F.lit(0)).bitwiseAND((1 << _BITS_PER_MASK) - 1).cast("int")
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    return F.xxhash64(chrom, F.shiftright(block, _BITS_PER_MASK)), bit
