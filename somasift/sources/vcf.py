"""Read and write VCF text files.

A VCF is either a single plain or gzip file, or a directory named `*.vcf` whose part files are
concatenated in name order. Gzip files are not splittable in Spark, so large databases should be
provided as plain text or as multiple part files.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from somasift.errors import InputError
from somasift.functions.contigs import PRIMARY_CONTIGS, contig_number
from somasift.functions.numbers import parse_number
from somasift.operators.ordering import with_row_number, sort_for_files
from somasift.schemas import VCF_TYPES
from somasift.sources.paths import SharedPath
from somasift.sources.tables import literal_rows
from somasift.sources.text import UTF_8, drop_carriage_return, scan_lines

# Constants for the VCF 4.0 sites-only format.
FORMAT_LINE = "##fileformat=VCFv4.0"
COLUMN_LINE = "#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO"
MISSING_VALUE = "."

OPTIONAL_FIELDS = ("id", "qual", "filter_status", "info")
INDEX_SUFFIXES = (".tbi", ".csi", ".idx")

# This name sorts before Spark's part file names.
HEADER_FILE = "header.txt"


def list_vcfs(folder: SharedPath) -> list[str]:
    """List a directory's entries, skipping hidden and index files, or the path itself if a VCF."""
    if str(folder).endswith((".vcf", ".vcf.gz")):
        return [str(folder)]
    names = (name for name in folder.names() if not name.startswith(("_", ".")))
    vcf_paths = [
        str(folder / name) for name in names if not name.endswith(INDEX_SUFFIXES)
    ]
    if not vcf_paths:
        raise InputError(f"{folder} holds no VCF")
    return vcf_paths


def scan_vcf(
    spark: SparkSession, paths: str | list[str], encoding: str = UTF_8
) -> DataFrame:
    """Read each record's eight fixed fields and VCF name. A malformed record fails the job."""
    lines = _scan_vcf_lines(spark, paths, encoding).filter(
        "line <> '' AND NOT startswith(line, '#')"
    )
    if any(path.endswith(".gz") for path in lines.inputFiles()):
        # A gzip file is decompressed by a single task; rebalance to parse it in parallel.
        lines = lines.hint("rebalance")
    split_lines = lines.withColumn("fields", F.split("line", "\t", len(VCF_TYPES) + 1))
    raw_records = split_lines.selectExpr(
        "file_name",
        "line",
        *(f"get(fields, {i}) AS {name}" for i, name in enumerate(VCF_TYPES)),
    )
    parse_error = F.expr(
        "raise_error(concat('not a VCF record in ', file_name, ': ', line))"
    )
    position = F.coalesce(
        F.when(F.isnotnull("info"), parse_number("pos", "bigint")), parse_error
    )
    return raw_records.withColumn("pos", position).drop("line")


def scan_vcf_headers(
    spark: SparkSession, paths: str | list[str], encoding: str = UTF_8
) -> DataFrame:
    """Read the header lines of each VCF, numbered from 1."""
    lines = _scan_vcf_lines(spark, paths, encoding).filter("startswith(line, '#')")
    line_no = (
        "row_number() OVER (PARTITION BY file_name ORDER BY file_path, block, place)"
    )
    return lines.selectExpr("file_name", f"bigint({line_no}) AS line_no", "line")


def nullify_empty_fields(records: DataFrame) -> DataFrame:
    """Replace optional fields that are exactly `.` or empty with null."""
    return records.withColumns(
        {
            name: F.expr(
                f"CASE WHEN {name} NOT IN ('{MISSING_VALUE}', '') THEN {name} END"
            )
            for name in OPTIONAL_FIELDS
        }
    )


def build_header_lines(meta: Sequence[str] = ()) -> list[str]:
    contig_lines = (f"##contig=<ID={contig}>" for contig in PRIMARY_CONTIGS)
    return [FORMAT_LINE, *meta, *contig_lines, COLUMN_LINE]


def write_sites_vcf(
    sites: DataFrame,
    folder: SharedPath,
    info: Column | None = None,
    meta: Sequence[str] = (),
) -> None:
    """Write distinct sites in genomic order, as part files that concatenate into one valid VCF."""
    sort_for_files(sites, _site_sort_keys()).select(_format_record(info)).write.text(
        str(folder)
    )
    (folder / HEADER_FILE).write_text(
        "".join(f"{line}\n" for line in build_header_lines(meta))
    )


def build_numbered_vcf_lines(sites: DataFrame) -> DataFrame:
    """Return the lines that `write_sites_vcf` writes, with a 1-based `line_no`."""
    header = build_header_lines()
    header_df = literal_rows(
        sites.sparkSession, "line_no bigint, line string", enumerate(header, 1)
    )
    records_df = with_row_number(sites, _site_sort_keys(), "place").select(
        F.expr(f"place + {len(header) + 1} AS line_no"), _format_record().alias("line")
    )
    return header_df.unionByName(records_df)


def _site_sort_keys() -> list[Column | str]:
    return [contig_number(), "pos", "alt"]


def _format_record(info: Column | None = None) -> Column:
    missing = F.lit(MISSING_VALUE)
    position = F.expr("string(pos)")
    info = missing if info is None else info
    return F.concat_ws(
        "\t", "chrom", position, missing, "ref", "alt", missing, F.lit("PASS"), info
    )


def _scan_vcf_lines(
    spark: SparkSession, paths: str | list[str], encoding: str
) -> DataFrame:
    lines = scan_lines(spark, paths, encoding)
    bgz_paths = [path for path in lines.inputFiles() if path.endswith(".bgz")]
    if bgz_paths:
        raise InputError(
            f"Spark knows gzip only by the ending .gz; rename {bgz_paths[0]}"
        )
    folder_name = "nullif(regexp_extract(file_path, '/([^/]+[.]vcf)/[^/]+$', 1), '')"
    multipart_name = f"CASE WHEN contains(file_path, '.vcf/') THEN {folder_name} END"
    return drop_carriage_return(lines).withColumn(
        "file_name", F.expr(f"coalesce({multipart_name}, file_name)")
    )
