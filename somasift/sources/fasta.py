"""Read a genome from plain-text FASTA.

FASTA lines have no coordinates, so each line's offset is the running total of the preceding bases.
A contig does not need to fit in a single task, and no index file is required.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somasift.errors import InputError
from somasift.functions.contigs import normalize_contig
from somasift.operators.genome import TILE_WIDTH
from somasift.operators.joins import join_per_group
from somasift.operators.ordering import with_running_totals
from somasift.sources.scratch import materialize
from somasift.sources.text import LATIN_1, scan_numbered_lines

# Size of the byte order mark (BOM), which the line reader skips.
_MARK_BYTES = 3


def scan_fasta(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a genome into tiles (`chrom`, `tile`, `seq`) and contigs (`chrom`, `contig_length`).

    `path` is a file, or a directory of part files concatenated in name order. Parts may be split
    at any byte. The contig name is the first word of its header, normalized. Raises `InputError`
    on bases before the first header, non-letter sequence characters, or duplicate contig names.
    """
    # Latin-1 uses one byte per character, so line lengths can be compared with file sizes.
    lines = _merge_split_headers(scan_numbered_lines(spark, path, LATIN_1)).selectExpr(
        "file_path",
        "line_no",
        r"replace(line, '\r') AS line",
        "startswith(line, '>') AS is_header",
    )
    totals = {
        "headers_before": "int(is_header)",
        "bases_before": "if(is_header, 0, length(line))",
    }
    indexed_df = materialize(
        with_running_totals(
            lines.filter("line <> ''"), ["file_path", "line_no"], totals
        ).withColumn("contig_no", F.expr("headers_before + int(is_header)"))
    )
    invalid_df = indexed_df.filter(
        "contig_no = 0 OR NOT is_header AND line RLIKE '[^A-Za-z]'"
    )
    if row := invalid_df.select("file_path", "line_no", "contig_no").first():
        reason = (
            "holds more than letters"
            if row.contig_no
            else "comes before the first header"
        )
        raise InputError(f"{row.file_path} line {row.line_no} {reason}")

    contigs = _parse_contigs(indexed_df)
    bases = join_per_group(indexed_df.filter("NOT is_header"), contigs, ["contig_no"])
    return _build_tiles(bases), contigs.select("chrom", "contig_length")


def _merge_split_headers(lines: DataFrame) -> DataFrame:
    """Merge header lines that are split across part files.

    Sequence lines of any length can stay split, because offsets count bases rather than lines.
    """
    file_stats = materialize(
        lines.groupBy("file_path").agg(
            F.expr("count(*) AS n_lines"),
            F.expr("sum(length(line) + 1) - max(file_size) AS surplus"),
            F.expr("max_by(startswith(line, '>'), line_no) AS ends_in_header"),
        )
    )
    ends_mid_line, ends_with_newline = (
        f"surplus IN ({n}, {n - _MARK_BYTES})" for n in (1, 0)
    )
    split_candidates = file_stats.filter(f"ends_in_header AND NOT {ends_with_newline}")
    if split_candidates.isEmpty() or file_stats.count() == 1:
        return lines
    if compressed := split_candidates.filter(f"NOT {ends_mid_line}").first():
        raise InputError(
            f"{compressed.file_path} is compressed and may end within a header"
        )

    offsets = with_running_totals(
        file_stats, ["file_path"], {"ends_before": f"n_lines - int({ends_mid_line})"}
    )
    numbered_df = join_per_group(lines, offsets, ["file_path"]).selectExpr(
        "file_path", "line_no", "line", "ends_before + line_no AS whole_no"
    )
    headers = numbered_df.filter("startswith(line, '>')").groupBy("whole_no")
    annotated_df = join_per_group(
        numbered_df, headers.agg(F.expr("min(file_path) begins")), ["whole_no"]
    )
    in_header = F.expr("(file_path >= begins) IS TRUE")
    header_parts = annotated_df.filter(in_header).groupBy("begins", "whole_no")
    merged_headers = header_parts.agg(
        F.expr("min_by(line_no, file_path)"),
        F.expr(
            "array_join(sort_array(collect_list(struct(file_path, line))).line, '')"
        ),
    )
    sequence_lines = annotated_df.filter(~in_header).select(
        "file_path", "line_no", "line"
    )
    return sequence_lines.union(merged_headers.drop("whole_no"))


def _parse_contigs(lines: DataFrame) -> DataFrame:
    name_expr = rf"make_valid_utf8(string(encode(regexp_extract(line, r'^>(\S*)', 1), '{LATIN_1}')))"
    contig_stats = lines.groupBy("contig_no").agg(
        F.expr(f"max(if(is_header, {name_expr}, NULL)) AS chrom"),
        F.expr("min(bases_before) AS first_base"),
        F.expr("sum(if(is_header, 0, length(line))) AS contig_length"),
    )
    contigs = materialize(contig_stats.withColumn("chrom", normalize_contig("chrom")))
    if duplicate := contigs.groupBy("chrom").count().filter("count > 1").first():
        raise InputError(f"the contig {duplicate.chrom} is named twice")
    return contigs


def _build_tiles(lines: DataFrame) -> DataFrame:
    """Build fixed-width tiles. Slice as binary, since string slicing slows as the offset grows."""
    spans = lines.selectExpr(
        "chrom", "bases_before - first_base AS start", "binary(line) AS bases"
    )
    tiles = f"sequence(start DIV {TILE_WIDTH}, (start + length(bases) - 1) DIV {TILE_WIDTH})"
    offset = f"greatest(tile * {TILE_WIDTH} - start, 0)"
    length = f"(tile + 1) * {TILE_WIDTH} - start - {offset}"
    parts = spans.selectExpr("*", f"explode({tiles}) AS tile").selectExpr(
        "chrom",
        "tile",
        "start",
        f"string(substring(bases, int({offset} + 1), int({length}))) part",
    )
    sorted_parts = "sort_array(collect_list(struct(start, part)))"
    return parts.groupBy("chrom", "tile").agg(
        F.expr(f"array_join({sorted_parts}.part, '') AS seq")
    )
