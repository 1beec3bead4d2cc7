"""Read text files as DataFrames of lines, and read and write delimited reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from somasift.operators.joins import join_per_group
from somasift.sources.paths import SharedPath
from somasift.sources.scratch import materialize

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

# Every part file has a header, quotes are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "enforceSchema": False,
    "mode": "FAILFAST",
}

# Tables stored as CSV must round-trip, so nulls and empty strings are encoded differently.
STORED_CSV_OPTIONS = {
    **{name: value for name, value in CSV_OPTIONS.items() if name != "emptyValue"},
    "nullValue": "\\N",
    "multiLine": True,
    "lineSep": "\n",
}


def scan_lines(
    spark: SparkSession, paths: str | list[str], encoding: str = UTF_8
) -> DataFrame:
    """Read the plain or gzip files under `paths` as one row per line, without the line feed.

    Each row includes `file_path`, `file_name`, `file_size`, and the file's UTC modification time as
    `arrived_at`. Line order within a file is given by `block`, then `place`.
    """
    text_df = spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)
    line_expr = (
        "make_valid_utf8(value)"
        if encoding == UTF_8
        else f"decode(binary(value), '{encoding}')"
    )
    mtime_micros = "unix_micros(_metadata.file_modification_time)"
    url_decode_template = (
        "if(contains({0}, '%'), url_decode(replace({0}, '+', '%2B')), {0})"
    )
    return text_df.selectExpr(
        f"{url_decode_template.format('_metadata.file_path')} AS file_path",
        f"{url_decode_template.format('_metadata.file_name')} AS file_name",
        f"timestampadd(MICROSECOND, {mtime_micros}, TIMESTAMP_NTZ '1970-01-01') AS arrived_at",
        "_metadata.file_size",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        f"{line_expr} AS line",
    )


def scan_numbered_lines(
    spark: SparkSession, path: str, encoding: str = UTF_8
) -> DataFrame:
    """Like `scan_lines`, with a 1-based `line_no` within each file.

    Large files are still read in parallel. Each task numbers the lines in its own split, then the
    numbers are offset by the line counts of the file's preceding splits.
    """
    lines = materialize(scan_lines(spark, path, encoding))
    blocks = lines.groupBy("file_path", "block").agg(
        F.expr("min(place) AS first_place"), F.expr("count(*) AS n_lines")
    )
    lines_before = "sum(n_lines) OVER (PARTITION BY file_path ORDER BY block) - n_lines"
    offsets = blocks.selectExpr(
        "file_path", "block", f"{lines_before} - first_place + 1 AS shift"
    )
    return join_per_group(lines, offsets, ["file_path", "block"]).selectExpr(
        "* EXCEPT (place, shift)", "place + shift AS line_no"
    )


def drop_carriage_return(lines: DataFrame) -> DataFrame:
    """Strip the single trailing carriage return that a CRLF line ending leaves on `line`."""
    trim_expr = r"CASE WHEN endswith(line, '\r') THEN left(line, length(line) - 1) ELSE line END"
    return lines.withColumn("line", F.expr(trim_expr))


def write_delimited(df: DataFrame, folder: SharedPath, separator: str = ",") -> None:
    """Write `df` to a new directory as a delimited report."""
    df.write.options(**CSV_OPTIONS, sep=separator).csv(str(folder))


def read_delimited(
    folder: SharedPath, schema: StructType, separator: str = ","
) -> DataFrame:
    """Read a report written by `write_delimited`. Fails if the header does not match `schema`."""
    return folder.spark.read.options(**CSV_OPTIONS, sep=separator).csv(
        str(folder), schema
    )
