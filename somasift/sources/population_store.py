"""Storage for population databases, bucketed by genomic position."""

from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame

from somasift.errors import MissingOutputError
from somasift.operators.cleaning import union_sample_tables
from somasift.operators.joins import BLOCK
from somasift.operators.loci import Selection, all_loci
from somasift.operators.population import frequencies_by_variant
from somasift.sources.outputs import VersionedOutput, Workspace, make_tag
from somasift.sources.position_files import (
    PositionFiles,
    read_selected,
    write_by_position,
)


class PopulationStore:
    """Stores each source's full records in the output `population/source-<name>`.

    The derived `population_frequencies` table has one narrow row per variant. Lookups use it to
    avoid scanning and parsing the INFO field, which accounts for most of a database's size.
    """

    def __init__(self, workspace: Workspace) -> None:
        self._records = workspace.child("population")
        self._frequencies = workspace["population_frequencies"]

    def source(self, name: str) -> VersionedOutput:
        return self._records[f"source-{quote(name, safe='')}"]

    def sources(self) -> list[VersionedOutput]:
        return list(self._records.outputs())

    def store_source(
        self, name: str, dependencies: object, load_records: Callable[[], DataFrame]
    ) -> None:
        """Overwrite a source's records, unless its input files are unchanged."""
        write_by_position(self.source(name), dependencies, load_records)

    def read(self, selection: Selection = all_loci) -> DataFrame:
        """Return records from all sources matching `selection`, possibly with additional rows."""
        tables = [PositionFiles(source.current()) for source in self.sources()]
        if not tables:
            raise MissingOutputError(f"{self._records.root} holds no finished table")
        return union_sample_tables(read_selected(tables, selection)).drop(BLOCK)

    def update_frequencies(self) -> None:
        """Recompute the frequencies if any source has changed."""
        write_by_position(
            self._frequencies,
            self._versions(),
            lambda: frequencies_by_variant(self.read()),
        )

    def frequencies(self) -> PositionFiles | None:
        """Return the stored `frequencies_by_variant` table, or None if it is missing or stale."""
        if [v.tag for v in self._frequencies.versions()[-1:]] == [
            make_tag(self._versions())
        ]:
            return PositionFiles(self._frequencies.current())
        return None

    def _versions(self) -> list[list[str]]:
        return [str(source.current()).split("/")[-2:] for source in self.sources()]
