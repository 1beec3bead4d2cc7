"""Tests for reading files from disk. All data is synthetic and any corruption is intentional."""

import csv
import gzip
import io
import random
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from somasift.errors import InputError
from somasift.operators.annotation import FIELD_NAMES, flag_noncoding
from somasift.plans import ingest
from somasift.schemas import CALLER_TYPES, FEATURES
from somasift.sources import vcf
from somasift.sources.keyed_table import KeyedTable
from somasift.sources.outputs import Workspace
from somasift.sources.tables import Tables
from somasift.sources.text import scan_numbered_lines
from tests.support import collect_sorted_rows

VCF_HEADER = f"##fileformat=VCFv4.2\n{vcf.COLUMN_LINE}\n"
CONTIG_SIZES = {"2": 2345, "X": 300, "GL1": 1201, "empty": 0}


@pytest.fixture
def folder(tmp_path) -> Path:
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def make_call_file_text(columns: list[str], *calls: dict) -> str:
    lines = ["\t".join(call.get(name, "1") for name in columns) for call in calls]
    return "\n".join(["a banner", "\t".join(columns), *lines]) + "\n"


def test_line_numbers_are_preserved_across_partitions(spark, folder, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    lines = [f"line\r{n}" if n % 7 else "" for n in range(1, 1001)]
    (folder / "a b+c.txt").write_bytes("\n".join(lines).encode())
    (folder / "z.txt.gz").write_bytes(gzip.compress(b"only\n"))
    actual = collect_sorted_rows(
        scan_numbered_lines(spark, str(folder)), "file_name", "line_no", "line"
    )
    numbered_lines = [
        ("a b+c.txt", line_no, line) for line_no, line in enumerate(lines, 1)
    ]
    assert actual == [*numbered_lines, ("z.txt.gz", 1, "only")]


def test_call_ingestion_resolves_columns_by_name_and_is_idempotent(spark, folder, out):
    columns = list(CALLER_TYPES)
    (folder / "a.txt").write_text(
        make_call_file_text(columns, {"position": "10"}, {"position": "1x"})
    )
    (folder / "b.txt").write_text(
        make_call_file_text(["extra", *columns[::-1]], {"position": "20"})
    )
    (folder / "c.txt").write_text(make_call_file_text(columns[1:]))
    for _ in range(2):
        calls_df = ingest.ingest_call_folder(spark, str(folder), out)
        assert collect_sorted_rows(calls_df, "file_name", "line_no", "pos") == [
            ("a.txt", 3, 10),
            ("b.txt", 3, 20),
        ]
    quarantine_df = KeyedTable(
        Workspace(spark, out)["call_stats_quarantine"], ["file_name"]
    ).read()
    assert collect_sorted_rows(
        quarantine_df, "file_name", "line_no", "reason", "missing_columns"
    ) == [
        ("a.txt", 4, "bad_number", None),
        ("c.txt", None, "missing_columns", "contig"),
    ]


def test_maf_ingestion_deduplicates_loci(spark, folder):
    header = "Tumor_Sample_Barcode\tStart_position\tChromosome"
    (folder / "a.maf").write_text(
        f"{header}\r\ns\t5\tchr23\r\ns\t5\tX\r\nNA\t6\tX\r\n", newline=""
    )
    assert collect_sorted_rows(ingest.ingest_curated_folder(spark, str(folder))) == [
        ("X", 5, "s", 2)
    ]


def test_population_files_are_converted_once_per_source(spark, folder, out):
    record = 'chr1\t5\t.\tA\tC\t\tPASS\tAF=0.1;X="#\tGT\t0/1\n'
    (folder / "gnomad_1.vcf.gz").write_bytes(
        gzip.compress((VCF_HEADER + record).encode())
    )
    (folder / "gnomad_1.vcf.gz.tbi").write_text("an index")
    (folder / "gnomad_parsed.vcf").write_text("a leftover")
    (folder / "esp_empty.vcf").write_text("")
    (folder / "thousand_header.vcf").write_text(VCF_HEADER)
    expected = ("1", 5, None, "A", "C", None, "PASS", 'AF=0.1;X="#')
    assert collect_sorted_rows(
        ingest.ingest_population_vcf(spark, str(folder), out)
    ) == [("gnomad", *expected)]

    (folder / "esp_late.vcf").write_text(record)
    rerun_df = ingest.ingest_population_vcf(spark, str(folder), out)
    assert collect_sorted_rows(rerun_df) == [("esp", *expected), ("gnomad", *expected)]
    workspace = Workspace(spark, out).child("population")
    assert [
        len(workspace[f"source-{name}"].versions()) for name in ("gnomad", "esp")
    ] == [1, 2]


def test_malformed_vcf_record_fails_the_job(spark, folder):
    (folder / "a.vcf").write_text(VCF_HEADER + "1\t5\t.\tA\n")
    with pytest.raises(SparkRuntimeException, match="not a VCF record in a.vcf"):
        vcf.scan_vcf(spark, str(folder)).collect()


def test_annotated_vcf_is_decoded_as_latin_1(spark, folder):
    field_names = f"{FIELD_NAMES['variant_class']}|{FIELD_NAMES['gene']}"
    record = "chr2\t9\t.\tA\tC\t.\t.\tFUNCOTATION=[INTRON|Gé]"
    text = f'##INFO=<Description="Fields: {field_names}">\n{record}\n'
    (folder / "run.vcf").write_bytes(text.encode("latin-1"))
    annotations_df = ingest.ingest_annotated_folder(spark, str(folder))
    assert collect_sorted_rows(annotations_df) == [
        ("2", 9, "C", "Gé", "INTRON", None, None, None, 0)
    ]
    assert collect_sorted_rows(
        flag_noncoding(annotations_df, ignore_case=True), "classification_to_remove"
    ) == [(1,)]


def test_both_feature_layouts_parse_to_the_same_row(spark, folder):
    values = {name: str(n / 4) for n, name in enumerate(FEATURES)}
    values |= {"tumor_f": "", "is_somatic": "1"}
    csv_values = dict(sorted((values | {"": "0"}).items()))
    (folder / "train_1.txt").write_text(
        "any\t" * 31 + "label\n" + "\t".join(values.values())
    )
    (folder / "test.csv").write_text(
        f"{','.join(csv_values).upper()}\n{','.join(csv_values.values())}\n"
    )
    expected_row = [float(value) if value else None for value in values.values()]
    actual = collect_sorted_rows(ingest.ingest_feature_matrix(spark, str(folder)))
    assert actual == [("test", *expected_row), ("train_1", *expected_row)]


@pytest.mark.parametrize("piece_bytes", [1, 5, 13])
def test_fasta_can_be_split_at_any_byte_offset(spark, folder, piece_bytes):
    fasta_bytes = ">chr1 test genome\nACGT\r\nac\n\n>chré2 a>b\r\nNN\n>empty".encode()
    for start in range(0, len(fasta_bytes), piece_bytes):
        (folder / f"{start:03d}.fa").write_bytes(
            fasta_bytes[start : start + piece_bytes]
        )
    tiles_df = ingest.ingest_reference_fasta(spark, str(folder))
    assert collect_sorted_rows(tiles_df) == [("1", 0, "ACGTac", 6), ("é2", 0, "NN", 2)]


def test_compressed_fasta_part_ending_mid_header_is_rejected(spark, folder):
    (folder / "a.fa.gz").write_bytes(gzip.compress(b">chr1 test ge"))
    (folder / "b.fa").write_text("nome\nACGT")
    with pytest.raises(InputError, match="within a header"):
        ingest.ingest_reference_fasta(spark, str(folder))


def test_fasta_parts_are_tiled_regardless_of_line_width(spark, folder, out, settings):
    settings({"spark.sql.files.maxPartitionBytes": "700"})
    rng = random.Random(6)
    genome = {
        name: "".join(rng.choices("ACGTNacgt", k=n)) for name, n in CONTIG_SIZES.items()
    }
    text = "\n"
    for (name, bases), width in zip(genome.items(), [7, 60, 10_000, 1]):
        lines = (bases[start : start + width] for start in range(0, len(bases), width))
        text += (
            f">chr{name.replace('X', '23')} made up\r\n" + "\r\n".join(lines) + "\n\n"
        )
    (folder / "a.fa").write_bytes(text[:1500].encode())
    (folder / "b.fa").write_bytes(text[1500:].encode())
    assert collect_sorted_rows(
        ingest.ingest_reference_fasta(spark, str(folder), out)
    ) == sorted(
        (name, start // 100, bases[start : start + 100], len(bases))
        for name, bases in genome.items()
        for start in range(0, len(bases), 100)
    )
    assert (
        dict(collect_sorted_rows(Workspace(spark, out)["ref_contigs"].read()))
        == CONTIG_SIZES
    )
    assert Tables(spark, out)["ref_tiles"].count() == 24 + 3 + 13


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("AC\n>1\nA", "first header"),
        (">1\nA\n>chr1 b\nC", "twice"),
        (">1\nA-C", "letters"),
    ],
)
def test_malformed_fasta_fails_the_job(spark, folder, text, message):
    (folder / "genome.fa").write_text(text)
    with pytest.raises(InputError, match=message):
        ingest.ingest_reference_fasta(spark, str(folder / "genome.fa"))
