"""Parquet tables bucketed by genomic position, for read-heavy resources.

The genome is divided into position blocks. Rows are bucketed by block and sorted by position,
and a small index table records each file's key ranges. This supports two access patterns:

- Lookups of a few loci or regions open only the files with overlapping ranges. A block predicate
  is pushed down to the scan to skip the other row groups.
- For cohort-wide joins, `join_bucketed` matches the bucketing, so the resource is not shuffled.

Blocks are hashed to buckets to avoid skew from long contigs or dense regions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from somasift.functions.contigs import position_block
from somasift.operators.joins import BLOCK, N_BUCKETS
from somasift.operators.loci import Selection, all_loci
from somasift.sources.outputs import (
    TABLE_METADATA_FILE,
    VersionedOutput,
    write_table_metadata,
)
from somasift.sources.paths import SharedPath
from somasift.sources.scratch import stage_scratch

FEWEST_BUCKETS = 32
ROW_GROUP_BYTES = 4 << 20
# Pushdown limit: Parquet would copy a longer block list for every file and skip few row groups.
MOST_PUSHED_BLOCKS = 20_000

_STORED_BLOCK = "position_block"
_RANGES_PATH = "_ranges/table"
_RANGES_SCHEMA = "file string, block long, chrom string, first_pos long, last_pos long"


class PositionFiles:
    """A table bucketed by position. `read_table` can also read it as plain Parquet."""

    def __init__(self, folder: SharedPath) -> None:
        metadata = (folder / TABLE_METADATA_FILE).read_json()
        self.folder = folder
        self.n_buckets: int = metadata[N_BUCKETS]
        self._schema = StructType.fromJson(metadata["schema"])

    @classmethod
    def write(
        cls,
        rows: DataFrame,
        folder: SharedPath,
        chrom: Column | str = "chrom",
        n_buckets: int | None = None,
    ) -> PositionFiles:
        """Write `rows` to a new directory, by default with one bucket per shuffle partition.

        `chrom` is the column or expression holding the normalized contig name.
        """
        spark = rows.sparkSession
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = n_buckets or max(n_partitions, FEWEST_BUCKETS)
        with_block_df = rows.withColumn(_STORED_BLOCK, position_block(chrom))
        # Unlike repartition, rebalance lets multiple tasks write a bucket skewed by a hot locus.
        writer = with_block_df.hint("rebalance", n_buckets, _STORED_BLOCK).write
        bucketed_writer = writer.bucketBy(n_buckets, _STORED_BLOCK).sortBy(
            _STORED_BLOCK, "pos"
        )
        with _temporary_table_name(spark) as name:
            parquet_writer = bucketed_writer.option(
                "parquet.block.size", ROW_GROUP_BYTES
            )
            parquet_writer.saveAsTable(name, "parquet", path=folder.absolute())

        written_df = spark.read.schema(with_block_df.schema).parquet(str(folder))
        keys = written_df.select("_metadata.file_name", _STORED_BLOCK, chrom, "pos")
        per_file = keys.toDF("file", "block", "chrom", "pos").groupBy(
            "file", "block", "chrom"
        )
        ranges = per_file.agg(
            F.expr("min(pos) AS first_pos"), F.expr("max(pos) AS last_pos")
        )
        ranges.write.parquet(str(folder / _RANGES_PATH))
        write_table_metadata(folder, rows.schema, **{N_BUCKETS: n_buckets})
        return cls(folder)

    def read(self, selection: Selection = all_loci) -> DataFrame:
        """Return the selected rows with their `BLOCK`. The contig column must be `chrom`."""
        (df,) = read_selected([self], selection)
        return df

    def scan(self, predicate: str = "true") -> DataFrame:
        """Return the rows matching a SQL predicate on the stored columns, with their `BLOCK`."""
        block_col = F.col(_STORED_BLOCK).alias(
            BLOCK, metadata={N_BUCKETS: self.n_buckets}
        )
        return self._bucketed.filter(predicate).select(*self._schema.names, block_col)

    @cached_property
    def _bucketed(self) -> DataFrame:
        spark = self.folder.spark
        with _temporary_table_name(spark) as name:
            spark.sql(
                f"""CREATE TABLE {name} ({self._schema.toNullable().toDDL()}, {_STORED_BLOCK} long)
                    USING parquet CLUSTERED BY ({_STORED_BLOCK}) INTO {self.n_buckets} BUCKETS
                    OPTIONS (path :path)""",
                {"path": self.folder.absolute()},
            )
            return spark.table(name)


def write_by_position(
    output: VersionedOutput, dependencies: object, rows: Callable[[], DataFrame]
) -> PositionFiles:
    """Publish the result of `rows()`, unless the current version has the same dependencies."""

    @stage_scratch()
    def write_version(tag: str) -> None:
        with output.publish(tag) as folder:
            PositionFiles.write(rows(), folder)

    output.resume(dependencies, write_version)
    return PositionFiles(output.current())


def read_selected(
    tables: Sequence[PositionFiles], selection: Selection, chrom: Column | str = "chrom"
) -> list[DataFrame]:
    """Return the selected rows of each table, pruning files for all tables in one Spark job.

    Each block is read from all tables or none, so a superseded row is never read without its
    update. The file and block lists are inlined in the query plan and bounded by the genome length.
    """
    reader = tables[0].folder.spark.read.schema(_RANGES_SCHEMA)
    ranges = reader.parquet(*(str(table.folder / _RANGES_PATH) for table in tables))
    predicate, matched_blocks = "true", selection.overlapping(ranges)
    if matched_blocks is not None:
        file_blocks = (
            ranges.join(matched_blocks, "block", "left_semi")
            .select("file", "block")
            .toArrow()
        )
        files, blocks = (column.unique().to_pylist() for column in file_blocks.columns)
        # The no-op `| 0` disables Parquet pushdown, as Spark filters on computed values itself.
        block_expr = (
            _STORED_BLOCK
            if len(blocks) <= MOST_PUSHED_BLOCKS
            else f"({_STORED_BLOCK} | 0)"
        )
        predicate = f"{_build_in_predicate('_metadata.file_name', files)} AND {_build_in_predicate(block_expr, blocks)}"
    return [selection(table.scan(predicate), chrom) for table in tables]


def _build_in_predicate(column: str, values: list) -> str:
    return f"{column} IN ({', '.join(map(repr, values))})" if values else "false"


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit. Bucketing requires a catalog table.

    The table is external, so dropping it keeps its files and existing DataFrames remain valid.
    """
    name = f"somasift_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
