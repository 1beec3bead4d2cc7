"""Generate a small cohort in which nearly every row is an edge case.

All data is synthetic, including the deliberately malformed text.
"""

import math
import random
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

from somasift.operators.annotation import FIELD_NAMES
from somasift.schemas import CALLER_TYPES, FEATURES, LEGACY_FEATURES
from tests.support import write_input

CONTIG_ALIASES = {
    "1": ["1", "chr1"],
    "2": ["2"],
    "10": ["10"],
    "X": ["X", "23", "chr23"],
    "Y": ["24"],
}
CONTIG_NUMBERS = {"1": 1, "2": 2, "10": 10, "X": 23, "Y": 24}
NONSTANDARD_CONTIGS = [
    "MT",
    "chrMT",
    "GL000192.1",
    "Un_gl1",
    "M",
    "chrchr1",
    "01",
    "25",
    "chr",
    "x",
]
SAMPLES = [f"S{n:03d}" for n in range(108)] + ["s001", "S001 ", "Ünï", 'a,"b"']
CANCER_TYPES = ["lung", "lung", "skin", "skin", "head/neck", "", "côlon"]
ALTS = ["A", "C", "G", "T", "T", "TG", "t", "C,T", "ACGTA"]
NON_ARTIFACT_REASONS = [
    None,
    None,
    "",
    "normal_lod",
    "normal_lod, germline_risk,,normal_lod",
    "STRAND_ARTIFACT",
]
ARTIFACT_REASONS = [
    "strand_artifact",
    "normal_lod,xfstar_tumor_lodx",
    " triallelic_site",
]
NUMERIC_STRINGS = [
    "0",
    "0.25",
    "3e-04",
    "1E+0",
    "-0.5",
    ".",
    "",
    ".5",
    "5.",
    " 1",
    "1d",
    "NaN",
    "٣",
]
VARIANT_CLASSES = [
    "IGR",
    "Intron",
    "INTRON",
    "RNA",
    "lincRNA",
    "Silent",
    "",
    'say "é"; [x]',
]
SPLIT_NAMES = [
    *(f"{kind}_{n}" for kind in ("train", "val") for n in range(1, 6)),
    "test",
]

# The generated timestamps span the start of daylight saving time in New York.
START_TIME = datetime(2025, 3, 8, 2, 30)


def write_edge_case_cohort(folder: Path, seed: int = 7) -> None:
    generator = _CohortGenerator(seed)
    tables = {
        "call_stats": generator.calls,
        "curated_maf": generator.curated(),
        "delivery_lines": generator.delivery(),
        "population_vcf": generator.population(),
        "annotated_vcf": generator.annotated(),
        "vcf_headers": generator.headers(),
        "panel_histogram": generator.histograms(),
        "panel_tokens": generator.tokens(),
        "gene_features": generator.regions(),
        "ref_tiles": generator.tiles(),
        "feature_matrix": generator.ready_rows(),
        "saved_forests": generator.forests(),
        "transcripts": generator.transcripts(),
        "read_recounts": generator.recounts(),
        "rna_editing_sites": [generator.variant() for _ in range(20)] * 2 + [{}],
        "pseudogenes": [{"gene": gene} for gene in ("g2 ", "G2", "G7")],
    }
    for name, rows in tables.items():
        write_input(folder / f"{name}.parquet", name, rows)


class _CohortGenerator(random.Random):
    def __init__(self, seed: int) -> None:
        super().__init__(seed)
        self.genome = {
            c: "".join(self.choices("ACGTACGTacgtN", k=900)) for c in CONTIG_ALIASES
        }
        positions = [1, 2, 99, 100, 101, 256, 899, 900, 901, 1500, 70_000]
        self.loci = [
            (chrom, pos)
            for chrom in CONTIG_ALIASES
            for pos in {*positions, *self.sample(range(3, 898), 9)}
        ]
        self.calls = [self.call() for _ in range(1200)]
        for column in (
            "file_name",
            "total_reads",
            "n_ref_count",
            "t_alt_count",
            "cancer_type",
        ):
            self.calls += [
                c | {column: self.call()[column]} for c in self.sample(self.calls, 40)
            ]

    def maybe(self, default: object, *edge_cases: object) -> object:
        return self.choice(edge_cases or [None]) if self.random() < 0.12 else default

    def variant(self) -> dict:
        chrom, pos = self.choice(self.loci)
        base, long_ref = (
            self.genome[chrom][pos - 1 : pos + n].upper() or "A" for n in (0, 130)
        )
        return {
            "chrom": self.maybe(
                self.choice(CONTIG_ALIASES[chrom]), *NONSTANDARD_CONTIGS
            ),
            "pos": pos,
            "ref": self.maybe(base, long_ref, long_ref[:2], base.lower(), "G", "", "ſ"),
            "alt": self.choice(ALTS),
        }

    def moment(self) -> datetime:
        return START_TIME + timedelta(
            hours=self.randrange(72), microseconds=self.maybe(0, 1, 999_999)
        )

    def call(self) -> dict:
        counts = {
            name: self.maybe(self.randrange(9), None, 0, 40, 3000)
            for name in CALLER_TYPES
        }
        scores = {
            name: self.maybe(self.randrange(9) / 8, None, math.nan, -0.0)
            for name, dtype in CALLER_TYPES.items()
            if dtype == "double"
        }
        site, called_at = self.variant(), self.moment()
        return (
            counts
            | scores
            | {
                "contig": site["chrom"],
                "position": site["pos"],
                "ref_allele": site["ref"],
                "alt_allele": site["alt"],
                "tumor_name": self.maybe(self.choice(SAMPLES), SAMPLES[0]),
                "judgement": self.maybe(self.choice(["KEEP", "REJECT"]), None, "keep"),
                "failure_reasons": self.maybe(
                    self.choice(NON_ARTIFACT_REASONS), *ARTIFACT_REASONS
                ),
                "context": self.maybe("ACxGT"),
                "cancer_type": self.choice(CANCER_TYPES),
                "file_name": f"calls{self.randrange(9)}.txt",
                "called_at": called_at,
                "arrived_at": called_at
                + timedelta(hours=24, microseconds=self.choice([-1, 0, 1])),
            }
        )

    def curated(self) -> list[dict]:
        return [
            {
                "chromosome": self.maybe(call["contig"], None, f"chr{call['contig']}"),
                "start_position": self.maybe(call["position"], None, 7),
                "tumor_sample_barcode": self.maybe(call["tumor_name"], None, "nobody"),
                "file_name": "curated.maf",
                "arrived_at": self.moment(),
            }
            for call in self.choices(self.calls, k=600)
        ]

    def delivery(self) -> list[dict]:
        rows = []
        for file_no in range(40):
            file_type = self.choice(["call_stats", "maf"])
            arrived_at = self.choice([START_TIME, self.moment()])
            lines = self.delivered_text(file_type)
            line_ending = self.choice(["", "", "\r"])
            rows += [
                {
                    "file_name": f"delivered{file_no}.txt",
                    "kind": file_type,
                    "line_no": line_no,
                    "line": line
                    + self.maybe(line_ending, line_ending, line_ending, "\r\r"),
                    "arrived_at": arrived_at,
                }
                for line_no, line in enumerate(lines[: self.maybe(len(lines), 1, 2)], 1)
            ]
        return rows

    def delivered_text(self, file_type: str) -> list[str]:
        maf_columns = {
            "Chromosome": "contig",
            "Start_position": "position",
            "Tumor_Sample_Barcode": "tumor_name",
        }
        columns = (
            maf_columns if file_type == "maf" else {name: name for name in CALLER_TYPES}
        )
        header = [*columns, "remark", self.choice(list(columns))]
        header = self.sample(header, self.maybe(len(header), len(header) - 3))
        sample = self.choice(SAMPLES[:12])
        sample_calls = [call for call in self.calls if call["tumor_name"] == sample]
        lines = ["\t".join(header)]
        for call in self.choices(
            [*sample_calls, self.call() | {"tumor_name": "new"}], k=14
        ):
            values = (call.get(columns.get(name)) for name in header)
            fields = ["NA" if value is None else str(value) for value in values]
            if self.random() < 0.4:
                fields[self.randrange(len(fields))] = self.choice(
                    [*NUMERIC_STRINGS, "9" * 19, '"#']
                )
            line = "\t".join(fields)
            lines.append(self.maybe(line, "", line + "\t", "# a remark"))
        return lines if file_type == "maf" else ["banner", *lines]

    def population(self) -> list[dict]:
        files = [
            "dbsnp_a.vcf",
            "dbsnp_b",
            "esp",
            "thousand_g_1.vcf",
            "gnomad_x",
            "gnomad_parsed",
        ]
        keys = [
            "AF",
            "CAF",
            "MAF",
            "AF_afr",
            "af",
            "AC",
            "AN",
            "DP",
            "COMMON",
            "",
            "X=AF",
        ]

        def make_info_entry() -> str:
            value = ",".join(
                self.choices(
                    NUMERIC_STRINGS[:3] * 6 + NUMERIC_STRINGS,
                    k=self.choice([1, 1, 3, 4]),
                )
            )
            return self.maybe(f"{self.choice(keys[:3] + keys)}={value}", *keys)

        return [
            self.variant()
            | {
                "file_name": self.maybe(self.choice(files), "other.vcf"),
                "alt": self.maybe(
                    self.choice(ALTS), "A,C,A", "G,", "*,T", ".", "T,G,C"
                ),
                "id": self.choice([None, ".", "", "rs1", "rs#2"]),
                "qual": self.choice([None, ".", " 9"]),
                "filter_status": self.choice([None, "PASS", '"q']),
                "info": self.maybe(
                    ";".join(make_info_entry() for _ in range(5)), None, ".", "", ";"
                ),
            }
            for _ in range(1500)
        ]

    def annotated(self) -> list[dict]:
        def make_info() -> str:
            gene = self.choice(["G1", "G2", "g1", "Unknown", "", "IGHV1"])
            fields = [
                gene,
                self.choice(VARIANT_CLASSES),
                "SNP",
                "ATTTACGTA",
                self.choice(NUMERIC_STRINGS),
                "G9",
            ]
            text = f"FUNCOTATION=[{'|'.join(fields[: self.maybe(6, 0, 2)])}]"
            return self.maybe(text, None, ".", text[:-1], f"DP=1;{text}")

        files = ["a.vcf", "a.vcf", "a.vcf", "b.vcf", "B.vcf", "0_no_header.vcf"]
        return [
            self.variant() | {"file_name": self.choice(files), "info": make_info()}
            for _ in range(1200)
        ]

    def headers(self) -> list[dict]:
        gene, *other_fields = FIELD_NAMES.values()
        fields_by_file = {
            "a.vcf": [gene, *other_fields, gene],
            "b.vcf": ["x: y", *other_fields, gene],
            "B.vcf": [gene],
        }
        return [
            {"file_name": file_name, "line_no": line_no, "line": line}
            for file_name, fields in fields_by_file.items()
            for line_no, line in {
                2: f'##INFO=<ID=OLD,Description="Old: x|{gene}">',
                10: f'##INFO=<ID=FUNCOTATION,Description="Fields: {"|".join(fields)}">',
                11: "#CHROM",
            }.items()
        ]

    def histograms(self) -> list[dict]:
        return [
            {
                "panel": panel,
                "chrom_no": CONTIG_NUMBERS[chrom],
                "pos": pos,
                "bins": self.maybe(
                    [*self.sample(range(1, 9), 6), 0, 0], [0] * 8, [4, 4, *[0] * 6]
                ),
            }
            for panel in ("RNA", "DNA")
            for chrom, pos in self.sample(self.loci, 85)
        ]

    def tokens(self) -> list[dict]:
        return [
            {
                "normal_id": self.randrange(5),
                "panel": self.choice(["RNA", "DNA"]),
                "chrom_no": CONTIG_NUMBERS[chrom],
                "pos": pos,
                "token": self.maybe(self.randint(1, 8), None, 0, 9, -1),
            }
            for chrom, pos in self.choices(self.loci[::2], k=600)
        ]

    def regions(self) -> list[dict]:
        return [
            {
                "chrom": self.choice(["1", "2", "10", "X", "MT"]),
                "start_pos": start,
                "end_pos": start + self.maybe(self.randrange(90), 0, 255, 1000),
                "gene": self.choice(["G1", "G2", "g1", "G3", "É"]),
                "variant_class": self.choice(
                    ["Exon", "Exon", "Intron", "5'UTR", "3'UTR", "RNA"]
                ),
                "priority": self.randrange(3),
            }
            for start in [1, 1, 256, 69_990, *self.choices(range(1, 900), k=70)]
        ]

    def tiles(self) -> list[dict]:
        return [
            {
                "chrom": chrom,
                "tile": n,
                "seq": bases[100 * n :][: self.maybe(100, 1, 99)],
            }
            for chrom, bases in self.genome.items()
            for n in self.sample(range(9), 8)
        ]

    def transcripts(self) -> list[dict]:
        def make_transcript(transcript_id: int) -> dict:
            bounds = sorted(self.sample(range(1, 960, 2), 2 * self.randint(1, 4)))
            return {
                "transcript_id": transcript_id,
                "gene": self.choice(["G1", "G2", "É"]),
                "chrom": self.choice(list(CONTIG_ALIASES)),
                "strand": self.choice("+-"),
                "exon_starts": bounds[::2],
                "exon_ends": bounds[1::2],
                "cds_start": self.maybe(bounds[0] + 1),
                "cds_end": self.maybe(bounds[-1] - 1),
            }

        return [make_transcript(transcript_id) for transcript_id in range(12)]

    def recounts(self) -> list[dict]:
        return [
            {
                "sample_id": call["tumor_name"],
                "chrom": call["contig"],
                "pos": call["position"],
                "alt": call["alt_allele"],
                "realigned_alt_count": self.maybe(self.randrange(12)),
                "dedup_alt_count": self.maybe(self.randrange(12)),
            }
            for call in self.choices(self.calls, k=1000)
        ]

    def ready_rows(self) -> list[dict]:
        def make_feature_value() -> float | None:
            return (
                self.choice([None, math.nan])
                if self.random() < 0.01
                else self.randrange(9) / 4
            )

        return [
            {name: make_feature_value() for name in LEGACY_FEATURES}
            | {
                "row_id": 3 * n - 9,
                "set_name": self.choice(SPLIT_NAMES),
                "esp": self.choice([0.0, -0.0]),
            }
            | {"is_somatic": self.maybe(self.randrange(2))}
            for n in range(400)
        ]

    def forests(self) -> list[dict]:
        nodes, node_ids = [], count(900, -1)

        def build_subtree(model_no: int, tree_no: int, depth: int) -> int:
            node_id = next(node_ids)
            is_leaf = self.random() < 0.1 + depth / 4
            left, right = (
                node_id if is_leaf else build_subtree(model_no, tree_no, depth + 1)
                for _ in "lr"
            )
            nodes.append(
                {
                    "node_id": node_id,
                    "model_no": model_no,
                    "tree_no": tree_no,
                    "depth": depth,
                    "feature_no": 0 if is_leaf else self.randint(1, len(FEATURES)),
                    "threshold": self.choice([-5.0, 0.0, 0.5, 1.0, 4.0]),
                    "left_id": left,
                    "right_id": right,
                    "p_somatic": self.randrange(5) / 4,
                }
            )
            return node_id

        for model_no in range(1, 6):
            for tree_no in range(model_no + 1):
                build_subtree(model_no, tree_no, 0)
        return nodes
