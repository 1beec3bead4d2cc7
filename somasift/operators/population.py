"""Allele frequencies from the population databases."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from somasift.functions.alleles import variant_type
from somasift.functions.contigs import normalize_contig
from somasift.functions.info import info_keys, info_value, list_item
from somasift.functions.numbers import parse_number
from somasift.operators.joins import join_lookup
from somasift.schemas import POPULATION_SOURCES, VARIANT_KEY, VCF_TYPES


class FrequencyRule(NamedTuple):
    """Rule for extracting the allele frequency from a database's INFO field.

    `item` is the position in the key's comma-separated value, or None to use the whole value.
    `first_alt` is the position of the first alternate allele's frequency in a multiallelic
    record, or None if the value is not listed per allele.
    """

    key: str
    item: int | None
    first_alt: int | None


# INFO field conventions per database. ESP reports a percentage, which is not rescaled.
FREQUENCY_RULES = {
    "dbsnp": FrequencyRule("CAF", item=2, first_alt=2),
    "esp": FrequencyRule("MAF", item=3, first_alt=None),
}
DEFAULT_RULE = FrequencyRule("AF", item=None, first_alt=1)

# Files whose name contains this marker are left over from earlier processing.
LEFTOVER_FILE_MARKER = "parsed"

PIVOTED_KEYS = ("AF", "CAF", "MAF", "AC", "AN", "DP")
NO_ALLELE = ("", ".", "*")


def population_records(vcf: DataFrame) -> DataFrame:
    """Drop records from leftover files, normalize contigs and derive `source` from the file name."""
    return (
        vcf.filter(f"NOT contains(file_name, '{LEFTOVER_FILE_MARKER}')")
        .withColumn("chrom", normalize_contig("chrom"))
        .selectExpr("substring_index(file_name, '_', 1) AS source", *VCF_TYPES)
    )


def intersect_population_sites(records: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the records that match a site on contig, position, ref and the unsplit alt."""
    return join_lookup(
        records, sites.select(*VARIANT_KEY), VARIANT_KEY, "left_semi", scout=records
    )


def pivot_info_fields(
    records: DataFrame, keys: Sequence[str] = PIVOTED_KEYS
) -> DataFrame:
    """Extract one column per requested INFO key, plus the COMMON flag and the INFO key count."""
    info_cols = {f"info_{key.lower()}": info_value(f"'{key}'") for key in keys}
    return records.withColumns({**info_cols, "keys": info_keys()}).selectExpr(
        "source",
        *VARIANT_KEY,
        *info_cols,
        "array_contains(keys, 'COMMON') AS is_common",
        "size(keys) AS n_keys",
    )


def record_frequencies(
    records: DataFrame, rules: Mapping[str, FrequencyRule] = FREQUENCY_RULES
) -> DataFrame:
    """Parse each record's frequency as `af`. `present` is 1 if a value exists, numeric or not."""
    with_value = _with_frequency_value(records, rules)
    raw_af = F.when(F.isnull("item"), F.col("value")).otherwise(
        list_item("value", "item")
    )
    return with_value.withColumn("text", raw_af).select(
        "source",
        *VARIANT_KEY,
        F.expr("int(text IS NOT NULL) AS present"),
        parse_number("text").alias("af"),
    )


def extract_population_af(
    records: DataFrame, rules: Mapping[str, FrequencyRule] = FREQUENCY_RULES
) -> DataFrame:
    """Return one row per source and variant, keeping the highest frequency among duplicates."""
    return (
        record_frequencies(records, rules)
        .groupBy("source", *VARIANT_KEY)
        .agg(
            F.expr("max(present) AS present"),
            F.expr("max(af) AS af"),
            F.expr("count(*) AS n_records"),
        )
    )


def frequencies_by_variant(records: DataFrame) -> DataFrame:
    """Pivot to one row per variant, with `<source>_af` and a `<source>` flag for each source.

    A single join then covers all sources. INFO is reduced to two numbers before the shuffle.
    """
    agg_exprs = [
        F.expr(f"max(CASE WHEN source = '{source}' THEN {value_col} END) AS {alias}")
        for source in POPULATION_SOURCES
        for value_col, alias in (("af", f"{source}_af"), ("present", source))
    ]
    return record_frequencies(records).groupBy(*VARIANT_KEY).agg(*agg_exprs)


def join_population_af(sites: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Left join distinct sites to `frequencies_by_variant`; unmatched get 0 flags and null AFs."""
    return sites.join(frequencies, list(VARIANT_KEY), "left").fillna(
        0, list(POPULATION_SOURCES)
    )


def catalog_alleles(records: DataFrame) -> DataFrame:
    """Return one row per alternate allele, with its variant type and distinct source count."""
    alleles = records.withColumn("alt", F.expr("explode(split(alt, ','))"))
    return (
        alleles.filter(F.expr(f"alt NOT IN {NO_ALLELE}"))
        .groupBy(*VARIANT_KEY)
        .agg(F.expr("count(DISTINCT source) AS n_sources"))
        .select(
            *VARIANT_KEY,
            variant_type().alias("variant_type"),
            F.expr("length(alt) - length(ref) AS length_change"),
            "n_sources",
        )
    )


def multiallelic_only_variants(
    records: DataFrame, rules: Mapping[str, FrequencyRule] = FREQUENCY_RULES
) -> DataFrame:
    """Return variants that a source lists only in multiallelic records, with their frequencies."""
    alleles = (
        _with_frequency_value(records, rules)
        .withColumn("alleles", F.split("alt", ","))
        .withColumn("alt", F.explode(F.array_distinct("alleles")))
        .withColumn(
            "text", list_item("value", "first_alt + array_position(alleles, alt) - 1")
        )
    )
    variant_stats = alleles.groupBy("source", *VARIANT_KEY).agg(
        F.expr("min(size(alleles)) AS fewest_alleles"),
        F.expr("count(*) AS n_records"),
        F.max(parse_number("text")).alias("af"),
    )
    return variant_stats.filter("fewest_alleles > 1").drop("fewest_alleles")


def _with_frequency_value(
    records: DataFrame, rules: Mapping[str, FrequencyRule]
) -> DataFrame:
    """Add the fields of each source's rule as columns, plus the `value` of the rule's INFO key."""

    def build_rule_col(field: str) -> Column:
        expr = F.lit(getattr(DEFAULT_RULE, field))
        for source, rule in rules.items():
            expr = F.when(F.col("source") == source, getattr(rule, field)).otherwise(
                expr
            )
        return expr

    with_rule = records.withColumns(
        {field: build_rule_col(field) for field in FrequencyRule._fields}
    )
    return with_rule.withColumn("value", info_value("key"))
