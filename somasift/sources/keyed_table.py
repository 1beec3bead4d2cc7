"""A merge-on-read table that supports upserts by key.

Each upsert is committed atomically as a delta version containing only the changed keys, so its
cost scales with the size of the change rather than the table. Reads return each key's rows from
the latest version that contains the key.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.errors import MissingOutputError
from somasift.operators.joins import join_per_group
from somasift.sources.outputs import (
    DELTA_TAG,
    VersionedOutput,
    Version,
    make_tag,
    read_table,
)

UPDATES_BEFORE_COMPACTION = 32

# Tombstone flag: the row only records that earlier rows for its key were deleted.
KEY_ONLY = "_key_only"

_FRESH = "fresh"
_COMPACTED = "compacted"
_FOLDED_DELTA_TAG = f"{DELTA_TAG}-folded"
_VERSION = "_version"


class KeyedTable:
    """A versioned table with non-null keys. A key may have many rows, e.g. a sample's calls."""

    def __init__(
        self,
        output: VersionedOutput,
        key: Sequence[str],
        partition_by: Sequence[str] = (),
        compact_after: int = UPDATES_BEFORE_COMPACTION,
    ) -> None:
        self.output = output
        self.key = list(key)
        self._partition_by = partition_by
        self._compact_after = compact_after

    def exists(self) -> bool:
        return bool(self.output.versions())

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df` and reset the history of applied updates."""
        self._publish(df.withColumn(KEY_ONLY, F.lit(False)), _FRESH)

    def has_applied(self, update_id: str) -> bool:
        tags_desc = (version.tag for version in reversed(self.output.versions()))
        return _make_update_tag(update_id) in takewhile(
            lambda tag: tag != _FRESH, tags_desc
        )

    def upsert(
        self, df: DataFrame, keys: DataFrame | None = None, update_id: str | None = None
    ) -> None:
        """Upsert `df`, replacing all existing rows for the keys it contains.

        Existing rows for `keys` are deleted even if `df` has no replacement. Passing `update_id`
        makes the upsert idempotent: each ID is applied at most once.
        """
        if update_id and self.has_applied(update_id):
            return
        delta_df = df.withColumn(KEY_ONLY, F.lit(False))
        if keys is not None:
            tombstones = keys.select(*self.key, F.lit(True).alias(KEY_ONLY))
            delta_df = delta_df.unionByName(tombstones, allowMissingColumns=True)
        self._publish(delta_df, _make_update_tag(update_id))
        base, deltas = self._needed_versions()
        if len(deltas) >= self._compact_after:
            changes_df = self._folded(deltas)
            # Only rewrite the full table once the deltas reach half the base row count.
            if 2 * changes_df.count() < read_table(base.folder).count():
                self._publish(changes_df, _FOLDED_DELTA_TAG)
            else:
                self.compact()

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Return the current rows. `key_filter` filters each version by key before the merge."""
        base, deltas = self._needed_versions()
        df = key_filter(read_table(base.folder))
        if deltas:
            changes_df, keys = self._changes(deltas, key_filter)
            unchanged_df = join_per_group(df, keys, self.key, "left_anti")
            df = unchanged_df.select(*df.columns).unionByName(changes_df)
        return df.filter(f"NOT {KEY_ONLY}").drop(KEY_ONLY)

    def compact(self) -> None:
        """Merge the base and all deltas into a single version to keep reads fast."""
        self._publish(self.read().withColumn(KEY_ONLY, F.lit(False)), _COMPACTED)

    def _needed_versions(self) -> tuple[Version, list[Version]]:
        versions = self.output.live_versions()
        if not versions:
            raise MissingOutputError(f"{self.output.path} holds no finished table")
        merged_indices = [
            i for i, version in enumerate(versions) if version.tag == _FOLDED_DELTA_TAG
        ]
        return versions[0], versions[max(merged_indices, default=1) :]

    def _folded(self, deltas: Sequence[Version]) -> DataFrame:
        changes_df, _ = self._changes(deltas, lambda df: df)
        return changes_df

    def _changes(
        self, deltas: Sequence[Version], key_filter: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Return each updated key's rows from its latest delta, and the distinct updated keys."""
        changes_df = reduce(
            lambda acc, df: acc.unionByName(df),
            (
                key_filter(read_table(v.folder)).withColumn(_VERSION, F.lit(v.number))
                for v in deltas
            ),
        )
        latest_df = changes_df.groupBy(*self.key).agg(F.max(_VERSION).alias(_VERSION))
        if len(deltas) > 1:
            changes_df = join_per_group(
                changes_df, latest_df, [*self.key, _VERSION], "left_semi"
            )
        return changes_df.drop(_VERSION), latest_df.drop(_VERSION)

    def _publish(self, df: DataFrame, tag: str) -> None:
        self.output.write(df, tag, self._partition_by)


def _make_update_tag(update_id: str | None) -> str:
    return f"{DELTA_TAG}-{make_tag(update_id)}" if update_id else DELTA_TAG
