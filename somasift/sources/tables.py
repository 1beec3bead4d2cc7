"""Read input tables and enforce their declared schemas."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from somasift.errors import ConfigError, InputError
from somasift.schemas import INPUT_TYPES
from somasift.sources.outputs import VersionedOutput, make_tag
from somasift.sources.paths import SharedPath

# A directory containing the tables by name, or a mapping from table name to path.
DataLocation = str | Mapping[str, str]


class Tables:
    """Loads input tables by name, each at most once.

    Within a directory, table `name` resolves to `name.parquet`, falling back to the versioned
    output `name` written by the import job.
    """

    def __init__(self, spark: SparkSession, data: DataLocation) -> None:
        if not data:
            raise ConfigError("the location of the input tables is not set")
        self.spark = spark
        self._data = data
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            raw_df = self.spark.read.parquet(self.path(name))
            self._opened[name] = conform_to_schema(raw_df, INPUT_TYPES[name], name)
        return self._opened[name]

    def path(self, name: str) -> str:
        if isinstance(self._data, Mapping):
            if not self._data.get(name):
                raise ConfigError(f"the path of {name} is not set")
            return str(self._data[name])
        folder = SharedPath(self.spark, self._data)
        if (folder / f"{name}.parquet").exists():
            return str(folder / f"{name}.parquet")
        if (folder / name).exists():
            return str(VersionedOutput(folder / name).current())
        raise InputError(f"{folder} holds no table {name}")

    def fingerprint(self, *names: str) -> str:
        """Return `fingerprint_files` for the named tables. Fails fast if a path is unset."""
        return fingerprint_files(self.spark, [self.path(name) for name in names])


def fingerprint_files(spark: SparkSession, paths: list[str]) -> str:
    """Return a hash that changes when a file under `paths` is added, removed or rewritten.

    Only file metadata is read, not file contents.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    summary = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    )
    return make_tag(*summary.first())


def conform_to_schema(
    rows: DataFrame, expected_types: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select the declared columns and cast them to their declared types.

    Raises `InputError` on missing columns, which the Parquet reader would silently fill with nulls
    if given the schema.
    """
    actual_types = dict(rows.dtypes)
    missing = [name for name in expected_types if name not in actual_types]
    if missing:
        raise InputError(f"{table_name} lacks the columns {', '.join(missing)}")
    if list(actual_types.items()) == list(expected_types.items()):
        return rows
    return rows.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in expected_types.items())
    )


def literal_rows(
    spark: SparkSession, schema: str, rows: Iterable[Iterable]
) -> DataFrame:
    """Create a small DataFrame from literals, using Arrow so reads need no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
