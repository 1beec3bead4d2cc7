"""Test helpers for comparing tables and running reference SQL in DuckDB."""

import math
import os
from collections.abc import Iterator
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from somasift.schemas import INPUT_TYPES
from somasift.sources.tables import literal_rows

make_df = literal_rows

TOLERANCE = 1e-9

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<bigint>": pa.list_(pa.int64()),
}


def sample_data_dir(scale: str) -> str:
    """Return the directory of the shared sample tables for the given scale factor."""
    data_root = os.environ.get("TEST_DATA_DIR")
    if not data_root or not Path(data_root, scale).is_dir():
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return str(Path(data_root, scale))


def write_input(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write rows to one Parquet file with the input table's schema; missing fields become null."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in INPUT_TYPES[table_name].items()
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def read_input(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def override_inputs(
    folder: str, tmp_dir: Path, **overrides: list[dict]
) -> dict[str, str]:
    """Return input paths by table name, replacing overridden tables with new files in `tmp_dir`."""
    paths = {name: Path(folder) / f"{name}.parquet" for name in INPUT_TYPES}
    for name, rows in overrides.items():
        paths[name] = tmp_dir / f"{name}.parquet"
        write_input(paths[name], name, rows)
    return {name: str(path) for name, path in paths.items()}


def read_output_lines(folder: object) -> list[str]:
    """Read the lines of all part files in a directory, in filename order."""
    part_files = sorted(
        p for p in Path(str(folder)).iterdir() if not p.name.startswith((".", "_"))
    )
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def iter_executed_nodes(df: DataFrame) -> Iterator[tuple[object, bool]]:
    """Execute the DataFrame and yield each plan node with whether it is upstream of a shuffle."""
    df.collect()
    stack = [(df._jdf.queryExecution().executedPlan(), False)]
    while stack:
        node, is_shuffled = stack.pop()
        yield node, is_shuffled
        children = [node.children().apply(n) for n in range(node.children().size())]
        if node.nodeName() == "AdaptiveSparkPlan":
            children.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            children.append(node.plan())
        stack += [
            (child, is_shuffled or node.nodeName() == "Exchange") for child in children
        ]


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute the DataFrame and return the number of records written by each shuffle."""
    shuffles = (
        node for node, _ in iter_executed_nodes(df) if node.nodeName() == "Exchange"
    )
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the input tables in `folder` registered as views.

    Spilling is disabled so that a runaway query fails instead of filling the disk.
    """
    connection = duckdb.connect(config={"memory_limit": "4GB", "temp_directory": ""})
    for name in INPUT_TYPES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(str(path)).create_view(name)
    return connection


def collect_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by their values."""
    if isinstance(table, DataFrame):
        table = table.select(*(columns or ["*"])).toArrow()
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and small floating-point errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), (actual_row, expected_row)


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=TOLERANCE, abs_tol=TOLERANCE)
    return ours == theirs


def _sort_key(row: tuple) -> list[tuple]:
    """Build a sort key with non-float values first, so rounding error rarely affects row order."""
    exact_key = [(0,) if v is None or isinstance(v, float) else (1, v) for v in row]
    return exact_key + [
        (1, float(f"{v:.7g}")) if isinstance(v, float) else (0,) for v in row
    ]
