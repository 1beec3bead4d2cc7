"""A size-bounded Bloom filter for dropping non-matching records before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.llm.arrays import columns_to_numpy, hash_to_slot
from somasift.sources.scratch import freeing_shuffles

# Cells are 64 bits, so a filter takes 512 kB to 64 MB. Beyond that limit, additional keys
# only raise the false positive rate.
MIN_CELLS = 1 << 16
MAX_CELLS = 1 << 23
KEYS_PER_CELL = 4
# A cell uses about eight times as much memory when stored as a row of a broadcast table.
MAX_JOINED_CELLS = MAX_CELLS // 8

_BIT_SHIFTS = (0, 6, 12)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter over 64-bit hashes.

    The upper 32 bits of a key select a cell, and the lower 32 select three bits within it.
    """

    cells: Broadcast
    n_keys: int

    @classmethod
    def of(cls, stored_keys: DataFrame, column: str) -> BloomFilter:
        n_keys = stored_keys.count()
        n_cells = int(np.clip(n_keys // KEYS_PER_CELL, MIN_CELLS, MAX_CELLS))
        nonzero_cells = _build_filter_cells(stored_keys, column, n_cells)
        with freeing_shuffles(stored_keys.sparkSession):
            indices, values = columns_to_numpy(nonzero_cells.toArrow(), "cell", "bits")
        cells = np.zeros(n_cells, np.int64)
        cells[indices] = values
        return cls(stored_keys.sparkSession.sparkContext.broadcast(cells), n_keys)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells.value.take(hash_to_slot(keys, len(self.cells.value)))
        all_bits_set = np.ones(len(keys), np.int64)
        for shift in _BIT_SHIFTS:
            all_bits_set &= cells >> (keys >> shift & 63)
        return all_bits_set.astype(bool)


def apply_bloom_filter(df: DataFrame, stored_keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose `key` occurs in the materialized `stored_keys`, plus some false positives.

    `key` is a SQL expression for a 64-bit hash. This is the same filter as `BloomFilter`, but
    avoids Python by broadcast joining the cells as a size-bounded table.
    """
    n_cells = int(
        np.clip(stored_keys.count() // KEYS_PER_CELL, MIN_CELLS, MAX_JOINED_CELLS)
    )
    cells = _build_filter_cells(stored_keys, key, n_cells).toDF("_cell", "_bits")
    join_condition = F.expr(
        f"{_cell_index_sql(key, n_cells)} = _cell AND ({_bit_mask_sql(key)}) & ~_bits = 0"
    )
    return df.join(F.broadcast(cells), join_condition, "left_semi")


def _build_filter_cells(stored_keys: DataFrame, key: str, n_cells: int) -> DataFrame:
    by_cell = stored_keys.groupBy(F.expr(f"{_cell_index_sql(key, n_cells)} AS cell"))
    return by_cell.agg(F.expr(f"bit_or({_bit_mask_sql(key)}) AS bits"))


def _cell_index_sql(key: str, n_cells: int) -> str:
    return f"shiftrightunsigned(shiftrightunsigned({key}, 32) * {n_cells}, 32)"


def _bit_mask_sql(key: str) -> str:
    return " | ".join(f"(1L << int(({key} >> {shift}) & 63))" for shift in _BIT_SHIFTS)
