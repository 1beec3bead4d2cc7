"""A table that supports upserts on a key that includes the locus."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from somasift.operators.cleaning import union_sample_tables
from somasift.operators.joins import BLOCK
from somasift.operators.loci import Selection, all_loci
from somasift.sources.keyed_table import KEY_ONLY, UPDATES_BEFORE_COMPACTION, KeyedTable
from somasift.sources.outputs import DELTA_TAG, VersionedOutput, Version
from somasift.sources.position_files import PositionFiles, read_selected


class LocusTable(KeyedTable):
    """A `KeyedTable` with one row per key, whose versions are stored as `PositionFiles`.

    Each version records its own key ranges, so file pruning applies to deltas as well as the base
    version. Deltas use the same bucketing as the base, so merging them requires no shuffle.
    """

    def __init__(
        self,
        output: VersionedOutput,
        key: Sequence[str],
        chrom: Column | str = "chrom",
        compact_after: int = UPDATES_BEFORE_COMPACTION,
    ) -> None:
        super().__init__(output, key, compact_after=compact_after)
        self._chrom = chrom
        self._opened: dict[int, PositionFiles] = {}

    def read(self, key_filter: Selection = all_loci) -> DataFrame:
        """Return the current rows matching `key_filter`, possibly with additional rows."""
        return self.read_in_blocks(key_filter).drop(BLOCK)

    def read_in_blocks(self, selection: Selection = all_loci) -> DataFrame:
        """Like `read`, but include the `BLOCK` partitioning column."""
        base, deltas = self._needed_versions()
        return (
            self._newest([base, *deltas], selection)
            .filter(f"NOT {KEY_ONLY}")
            .drop(KEY_ONLY)
        )

    def _folded(self, deltas: Sequence[Version]) -> DataFrame:
        return self._newest(deltas, all_loci).drop(BLOCK)

    def _newest(self, versions: Sequence[Version], selection: Selection) -> DataFrame:
        version_dfs = read_selected(
            list(map(self._open, versions)), selection, self._chrom
        )
        if len(version_dfs) == 1:
            return version_dfs[0]
        combined_df = union_sample_tables(
            df.withColumn("_age", F.lit(age))
            for age, df in enumerate(reversed(version_dfs))
        )
        min_age = F.min("_age").over(Window.partitionBy(BLOCK, *self.key))
        flagged_df = combined_df.withColumn("_is_newest", F.col("_age") == min_age)
        return flagged_df.filter("_is_newest").select(*version_dfs[0].columns)

    def _open(self, version: Version) -> PositionFiles:
        if version.number not in self._opened:
            self._opened[version.number] = PositionFiles(version.folder)
        return self._opened[version.number]

    def _publish(self, df: DataFrame, tag: str) -> None:
        base_versions = (
            self.output.live_versions()[:1] if tag.startswith(DELTA_TAG) else []
        )
        n_buckets = next(
            (self._open(version).n_buckets for version in base_versions), None
        )
        with self.output.publish(tag) as folder:
            PositionFiles.write(df, folder, self._chrom, n_buckets)
