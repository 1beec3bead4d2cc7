"""Column names and schemas for the input and derived tables."""

from collections.abc import Mapping

LOCUS_KEY = ("chrom", "pos")
SITE_KEY = ("chrom", "pos", "alt")
VARIANT_KEY = ("chrom", "pos", "ref", "alt")
SAMPLE_LOCUS_KEY = ("chrom", "pos", "sample_id")
SAMPLE_SITE_KEY = ("chrom", "pos", "alt", "sample_id")
PANEL_LOCUS_KEY = ("panel", "chrom_no", "pos")

LABEL = "is_real_keep"
MATRIX_LABEL = "is_somatic"

# The 21 columns read from the variant caller's output, under their original names.
CALLER_TYPES = {
    "contig": "string",
    "position": "bigint",
    "ref_allele": "string",
    "alt_allele": "string",
    "tumor_name": "string",
    "total_reads": "bigint",
    "tumor_power": "double",
    "contaminant_lod": "double",
    "t_ref_count": "bigint",
    "t_alt_count": "bigint",
    "t_ref_sum": "bigint",
    "t_alt_sum": "bigint",
    "n_ref_count": "bigint",
    "n_alt_count": "bigint",
    "n_ref_sum": "bigint",
    "n_alt_sum": "bigint",
    "t_lod_fstar": "double",
    "tumor_f": "double",
    "judgement": "string",
    "failure_reasons": "string",
    "context": "string",
}
CALLER_RENAMES = {
    "contig": "chrom",
    "position": "pos",
    "ref_allele": "ref",
    "alt_allele": "alt",
    "tumor_name": "sample_id",
}
CALL_COLUMNS = tuple(CALLER_RENAMES.get(name, name) for name in CALLER_TYPES)
LABELLED_COLUMNS = (*CALL_COLUMNS, LABEL)

POPULATION_SOURCES = ("dbsnp", "esp", "thousand", "gnomad")
FREQUENCY_COLUMNS = tuple(f"{source}_af" for source in POPULATION_SOURCES)
POPULATION_FEATURES = tuple(
    name for source in POPULATION_SOURCES for name in (f"{source}_af", source)
)

ANNOTATION_FIELDS = (
    "gene",
    "variant_class",
    "variant_type",
    "ref_context",
    "gc_content",
)
NONCODING_FLAG = "classification_to_remove"

PANELS = ("RNA", "DNA")
BIN_NUMBERS = range(1, 9)
BIN_COLUMNS = tuple(f"bin_{number}" for number in BIN_NUMBERS)
PANEL_SCORE = {panel: f"log_like_{panel.lower()}" for panel in PANELS}
PANEL_BINS = {
    panel: tuple(f"pon_{panel.lower()}_{number}" for number in BIN_NUMBERS)
    for panel in PANELS
}
PANEL_FEATURES = (*PANEL_SCORE.values(), *PANEL_BINS["RNA"], *PANEL_BINS["DNA"])

# The model's 31 features. Order matters: saved forests reference features by index.
READ_FEATURES = ("t_ref_count", "t_alt_count", "t_lod_fstar", "tumor_f")
FEATURES = (*READ_FEATURES, *POPULATION_FEATURES, NONCODING_FLAG, *PANEL_FEATURES)

CALL_ID_COLUMNS = (*VARIANT_KEY, "sample_id", "judgement", LABEL)
ENRICHED_COLUMNS = (
    *LABELLED_COLUMNS,
    *POPULATION_FEATURES,
    *ANNOTATION_FIELDS,
    NONCODING_FLAG,
    *PANEL_FEATURES,
)

# Prepared feature files from older studies use different names for three features.
LEGACY_FEATURE_NAMES = {
    "thousand_af": "genome1000_af",
    "thousand": "genome1000",
    NONCODING_FLAG: "variant_classification",
}
LEGACY_FEATURES = tuple(LEGACY_FEATURE_NAMES.get(name, name) for name in FEATURES)

VCF_TYPES = {
    "chrom": "string",
    "pos": "bigint",
    "id": "string",
    "ref": "string",
    "alt": "string",
    "qual": "string",
    "filter_status": "string",
    "info": "string",
}

INPUT_TYPES = {
    "call_stats": {
        **CALLER_TYPES,
        "cancer_type": "string",
        "file_name": "string",
        "called_at": "timestamp_ntz",
        "arrived_at": "timestamp_ntz",
    },
    "curated_maf": {
        "chromosome": "string",
        "start_position": "bigint",
        "tumor_sample_barcode": "string",
        "file_name": "string",
        "arrived_at": "timestamp_ntz",
    },
    "delivery_lines": {
        "file_name": "string",
        "kind": "string",
        "line_no": "bigint",
        "line": "string",
        "arrived_at": "timestamp_ntz",
    },
    "population_vcf": {"file_name": "string", **VCF_TYPES},
    "annotated_vcf": {"file_name": "string", **VCF_TYPES},
    "vcf_headers": {"file_name": "string", "line_no": "bigint", "line": "string"},
    "panel_histogram": {
        "panel": "string",
        "chrom_no": "int",
        "pos": "bigint",
        "bins": "array<bigint>",
    },
    "panel_tokens": {
        "normal_id": "bigint",
        "panel": "string",
        "chrom_no": "int",
        "pos": "bigint",
        "token": "int",
    },
    "gene_features": {
        "chrom": "string",
        "start_pos": "bigint",
        "end_pos": "bigint",
        "gene": "string",
        "variant_class": "string",
        "priority": "int",
    },
    "ref_tiles": {"chrom": "string", "tile": "bigint", "seq": "string"},
    "transcripts": {
        "transcript_id": "bigint",
        "gene": "string",
        "chrom": "string",
        "strand": "string",
        "exon_starts": "array<bigint>",
        "exon_ends": "array<bigint>",
        "cds_start": "bigint",
        "cds_end": "bigint",
    },
    "rna_editing_sites": {"chrom": "string", "pos": "bigint"},
    "pseudogenes": {"gene": "string"},
    "read_recounts": {
        "sample_id": "string",
        "chrom": "string",
        "pos": "bigint",
        "alt": "string",
        "realigned_alt_count": "bigint",
        "dedup_alt_count": "bigint",
    },
    "feature_matrix": {
        "row_id": "bigint",
        "set_name": "string",
        **dict.fromkeys(LEGACY_FEATURES, "double"),
        MATRIX_LABEL: "int",
    },
    "saved_forests": {
        "node_id": "bigint",
        "model_no": "int",
        "tree_no": "int",
        "depth": "int",
        "feature_no": "int",
        "threshold": "double",
        "left_id": "bigint",
        "right_id": "bigint",
        "p_somatic": "double",
    },
}


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )
