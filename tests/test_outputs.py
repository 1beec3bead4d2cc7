from pathlib import Path
from types import SimpleNamespace

import pytest

from somasift.errors import ConfigError, InputError, MissingOutputError
from somasift.sources.keyed_table import KeyedTable
from somasift.sources.outputs import AppendLog, Workspace, read_table, write_table
from somasift.sources.scratch import materialize, get_checkpoint_dir, working_folder
from somasift.sources.tables import Tables
from tests.support import make_df, collect_sorted_rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def output(spark, out):
    return Workspace(spark, out)["result"]


def test_new_version_supersedes_previous_without_deleting_it(spark, output):
    first_version_df = output.write(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    output.write(make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)]))
    assert collect_sorted_rows(output.read()) == [("b", 2)]
    assert collect_sorted_rows(first_version_df) == [("a", 1)]


def test_interrupted_write_is_not_visible_to_readers(spark, output):
    with pytest.raises(InterruptedError), output.publish() as version_dir:
        write_table(make_df(spark, KEY_VALUE_SCHEMA, [("half", 1)]), version_dir)
        raise InterruptedError
    with pytest.raises(MissingOutputError):
        output.read()
    output.write(make_df(spark, KEY_VALUE_SCHEMA, [("whole", 2)]))
    assert collect_sorted_rows(output.read()) == [("whole", 2)]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_special_strings_round_trip_as_partition_values(spark, output, file_format):
    rows = [
        (key, i)
        for i, key in enumerate(sorted(["", "007", "a/b", "a b+%", "é", "x=y"]))
    ]
    with output.publish() as version_dir:
        write_table(
            make_df(spark, KEY_VALUE_SCHEMA, rows), version_dir, ["key"], file_format
        )
    assert collect_sorted_rows(read_table(version_dir)) == rows


def test_csv_round_trips_nulls_and_special_strings(spark, output):
    keys = [
        None,
        "",
        " ",
        "\\N",
        "\\NN",
        '""',
        'a,"b"',
        "two\nlines",
        "cr\r\nlf\r",
        "\\",
        "#",
    ]
    df = make_df(
        spark, KEY_VALUE_SCHEMA, [(key, i or None) for i, key in enumerate(keys)]
    )
    with output.publish() as version_dir:
        assert collect_sorted_rows(
            write_table(df, version_dir, file_format="csv")
        ) == collect_sorted_rows(df)


def test_small_upserts_are_compacted_without_rewriting_base_version(spark, output):
    table = KeyedTable(output, ["key"], compact_after=2)
    expected = {str(i): i for i in range(50)}
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, expected.items()))
    for i in range(3):
        deleted_keys_df = make_df(spark, "key string", [[f"2{i}"]])
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [("1", -i)]),
            deleted_keys_df,
            update_id=str(i),
        )
        expected["1"] = -i
        del expected[f"2{i}"]
    assert collect_sorted_rows(table.read()) == sorted(expected.items())
    assert output.live_versions()[0].number == 1 and table.has_applied("0")


def test_empty_partitioned_table_preserves_schema(spark, output):
    output.write(make_df(spark, KEY_VALUE_SCHEMA, []), partition_by=["key"])
    assert output.read().dtypes == [("key", "string"), ("value", "int")]


def test_append_is_idempotent_per_batch(spark, output):
    log = AppendLog(output)
    for batch_id in (0, 1, 1):
        log.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", batch_id)]), batch_id)
    assert collect_sorted_rows(log.read()) == [("a", 0), ("a", 1)]


@pytest.mark.parametrize("compact_after", [2, 32])
def test_upsert_replaces_all_rows_for_a_key(spark, output, compact_after):
    table = KeyedTable(output, ["key"], compact_after=compact_after)
    table.replace(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("a", 2), ("b", 1), ("c", 1)])
    )
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("a", 3), ("d", 1)]), update_id="first"
    )
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("d", 2), ("d", 2)]),
        keys=make_df(spark, "key string", ["b"]),
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 9)]), update_id="first")
    assert collect_sorted_rows(table.read()) == [("a", 3), ("c", 1), ("d", 2), ("d", 2)]
    assert len(output.live_versions()) <= compact_after


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_working_folder_cleanup_preserves_other_scratch_tables(spark):
    with working_folder(spark) as work_dir:
        retained_df = materialize(materialize(spark.range(3), work_dir))
        assert work_dir.names()
    assert not work_dir.exists() and retained_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_missing_input_column_raises_input_error(spark, tmp_path):
    make_df(spark, "chrom string, tile bigint", []).write.parquet(
        str(tmp_path / "ref_tiles.parquet")
    )
    with pytest.raises(InputError, match="ref_tiles lacks the columns seq"):
        Tables(spark, str(tmp_path))["ref_tiles"]


@pytest.mark.parametrize(
    "data", ["", None, {"call_stats": ""}, {"curated_maf": "somewhere"}]
)
def test_unset_input_path_raises_config_error(spark, data):
    with pytest.raises(ConfigError, match="not set"):
        Tables(spark, data)["call_stats"]


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path: Path):
    tables = Tables(spark, {"call_stats": str(tmp_path)})
    (tmp_path / "one").write_text("1")
    initial_fingerprint = tables.fingerprint("call_stats")
    assert tables.fingerprint("call_stats") == initial_fingerprint
    (tmp_path / "two").write_text("2")
    assert tables.fingerprint("call_stats") != initial_fingerprint
