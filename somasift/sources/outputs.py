"""Versioned outputs with atomic commits.

An output is replaced by writing its next numbered version, followed by an empty commit marker:

    labelled_calls/v000001/        superseded
    labelled_calls/v000001.done
    labelled_calls/v000002/        current: the highest version with a marker
    labelled_calls/v000002.done
    labelled_calls/v000003/        uncommitted, ignored by readers

Readers see either the old or the new version, never a mix, without relying on renames. A failed
run cannot corrupt the last committed version. This module never deletes data.
"""

from __future__ import annotations

import hashlib
import logging
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from somasift.errors import ConfigError, MissingOutputError
from somasift.sources.paths import SharedPath
from somasift.sources.scratch import scratch_path
from somasift.sources.text import STORED_CSV_OPTIONS

log = logging.getLogger(__name__)

STREAM_PROGRESS = "stream_progress"
TABLE_METADATA_FILE = "_table.json"
FORMAT_OPTIONS = {"parquet": {}, "csv": STORED_CSV_OPTIONS}

# Tag prefix for delta versions, which apply on top of earlier versions.
DELTA_TAG = "plus"

_VERSION_PATTERN = re.compile(r"v(\d+)")
_COMMIT_MARKER_PATTERN = re.compile(r"(v\d+)(?:\.([\w-]+))?\.done")


class Version(NamedTuple):
    """A committed version. The tag identifies what it was built from."""

    number: int
    tag: str
    folder: SharedPath


class VersionedOutput:
    """A named, versioned output. Concurrent writers are not supported."""

    def __init__(self, path: SharedPath) -> None:
        self.path = path

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        markers = filter(None, map(_COMMIT_MARKER_PATTERN.fullmatch, self.path.names()))
        committed = [
            Version(int(m[1][1:]), m[2] or "", self.path / m[1]) for m in markers
        ]
        return sorted(committed, key=lambda version: version.number)

    def live_versions(self) -> list[Version]:
        """Return the latest base version and the deltas that follow it."""
        versions = self.versions()
        base_indices = [
            i for i, v in enumerate(versions) if not v.tag.startswith(DELTA_TAG)
        ]
        return versions[max(base_indices, default=0) :]

    def current(self) -> SharedPath:
        """Return the directory of the latest committed version."""
        versions = self.versions()
        if not versions:
            raise MissingOutputError(
                f"{self.path} holds no finished result; run the job that writes it first"
            )
        return versions[-1].folder

    def resume(self, dependencies: object, write_fn: Callable[[str], object]) -> str:
        """Call `write_fn` with the tag to publish under, unless the current version has that tag.

        `dependencies` describes the output's inputs and settings. Returns the current version's
        identifier, which downstream outputs should include in their own `dependencies`.
        """
        tag = make_tag(dependencies)
        if [version.tag for version in self.versions()[-1:]] == [tag]:
            log.info("%s is up to date", self.path)
        else:
            log.info("building %s", self.path)
            write_fn(tag)
        return f"{self.versions()[-1].number}.{tag}"

    @contextmanager
    def publish(self, tag: str = "") -> Iterator[SharedPath]:
        """Yield an unused directory path and commit it as the current version on success."""
        existing_numbers = [
            int(m[1]) for m in map(_VERSION_PATTERN.match, self.path.names()) if m
        ]
        name = f"v{max(existing_numbers, default=0) + 1:06d}"
        yield self.path / name
        (self.path / ".".join(filter(None, (name, tag, "done")))).write_text("")

    def write(
        self, df: DataFrame, tag: str = "", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Publish `df` as Parquet and return the stored table."""
        with self.publish(tag) as folder:
            return write_table(df, folder, partition_by)

    def read(self) -> DataFrame:
        return read_table(self.current())


class AppendLog:
    """An append-only table that stores each batch as a separate version."""

    def __init__(self, output: VersionedOutput) -> None:
        self.output = output

    def append(self, df: DataFrame, batch_no: int) -> None:
        """Append a batch, superseding any earlier write with the same `batch_no`."""
        self.output.write(df, f"{DELTA_TAG}-{batch_no}")

    def read(self, without_batch: int | None = None) -> DataFrame:
        schema = self.output.read().schema
        batch_paths = {
            version.tag: str(version.folder) for version in self.output.versions()
        }
        batch_paths.pop(f"{DELTA_TAG}-{without_batch}", None)
        return self.output.path.spark.read.schema(schema).parquet(*batch_paths.values())


class Workspace:
    """The root directory for a job's outputs. Defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        if root == "":
            raise ConfigError("the folder for the results is not set")
        self.spark = spark
        self.root = SharedPath(spark, root) if root else scratch_path(spark, "results")

    def __getitem__(self, name: str) -> VersionedOutput:
        return VersionedOutput(self.root / name)

    def child(self, name: str) -> Workspace:
        return Workspace(self.spark, str(self.root / name))

    def outputs(self) -> Iterator[VersionedOutput]:
        """Recursively yield all outputs in this workspace."""
        for name in self.root.names():
            if self[name].versions():
                yield self[name]
            elif name != STREAM_PROGRESS and self[name].path.is_folder():
                yield from self.child(name).outputs()


def make_tag(*parts: object) -> str:
    """Return a short, filename-safe hash of a version's inputs and settings."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:20]


def write_table(
    df: DataFrame,
    folder: SharedPath,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> DataFrame:
    """Write `df` and its schema to a new directory and return the stored table.

    Partition columns must be non-null strings. They are URL-encoded in directory names so that
    any value round-trips on any file system. In CSV, null is written as a backslash followed by N,
    and strings that could collide with that marker are escaped with an extra N.
    """
    if file_format not in FORMAT_OPTIONS:
        raise ConfigError(
            f"tables are stored as {' or '.join(FORMAT_OPTIONS)}, not {file_format}"
        )
    encoded_df = df.withColumns({name: F.url_encode(name) for name in partition_by})
    if file_format == "csv":
        encoded_df = _replace_in_string_columns(encoded_df, r"\A(\\N+)\z", "$1N")
    writer = encoded_df.write.options(**FORMAT_OPTIONS[file_format]).partitionBy(
        *partition_by
    )
    writer.save(str(folder), file_format)
    layout = {"format": file_format, "partition_by": list(partition_by)}
    return _open_table(folder, write_table_metadata(folder, df.schema, **layout))


def write_table_metadata(
    folder: SharedPath, schema: StructType, **layout: Any
) -> dict[str, Any]:
    """Write the metadata file used by `read_table`. Defaults to unpartitioned Parquet."""
    metadata = {
        "format": "parquet",
        "partition_by": [],
        **layout,
        "schema": schema.jsonValue(),
    }
    (folder / TABLE_METADATA_FILE).write_json(metadata)
    return metadata


def read_table(folder: SharedPath) -> DataFrame:
    """Read a table written by `write_table`."""
    return _open_table(folder, (folder / TABLE_METADATA_FILE).read_json())


def _open_table(folder: SharedPath, metadata: Mapping[str, Any]) -> DataFrame:
    schema = StructType.fromJson(metadata["schema"])
    file_format = metadata["format"]
    reader = folder.spark.read.options(**FORMAT_OPTIONS[file_format])
    df = reader.load(str(folder), file_format, schema)
    if file_format == "csv":
        df = _replace_in_string_columns(df, r"\A(\\N+)N\z", "$1")
    decoded_cols = {
        c: F.expr(f"url_decode(coalesce({c}, ''))") for c in metadata["partition_by"]
    }
    return df.withColumns(decoded_cols).select(*schema.names) if decoded_cols else df


def _replace_in_string_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    return df.withColumns(
        {c: F.regexp_replace(c, pattern, replacement) for c in string_cols}
    )
