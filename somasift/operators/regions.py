"""Parse named genomic regions and select the records within them."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from somasift.errors import ConfigError
from somasift.functions.contigs import BLOCK_BITS
from somasift.operators.cleaning import normalize_contigs
from somasift.operators.intervals import containing_regions
from somasift.operators.joins import join_lookup
from somasift.operators.loci import Selection
from somasift.schemas import LOCUS_KEY
from somasift.sources.scratch import materialize
from somasift.sources.tables import literal_rows

# Sentinel end position, larger than any contig length.
CONTIG_END = 1 << 40

_REGION_PATTERN = re.compile(
    r"((?P<name>[^=]+)=)?(?P<chrom>[^:=]+)(:(?P<start>\d+)(-(?P<end>\d+))?)?"
)


def parse_regions(spark: SparkSession, region_specs: Iterable[str]) -> DataFrame:
    """Parse region strings such as `chr7:100-200`, `chr7:100` or `chr7`. Bounds are inclusive.

    An optional `NAME=` prefix sets the `gene` column, which defaults to the region string.
    """

    def parse_region(spec: str) -> tuple[str, str, int, int]:
        if not (match := _REGION_PATTERN.fullmatch(spec)):
            raise ConfigError(f"{spec} is not a region such as chr7:100-200")
        start = int(match["start"] or 1)
        end = int(match["end"] or match["start"] or CONTIG_END)
        if start > end:
            raise ConfigError(f"the region {spec} ends before it starts")
        return match["name"] or spec, match["chrom"], start, end

    schema = "gene string, chrom string, start_pos bigint, end_pos bigint"
    return literal_rows(spark, schema, map(parse_region, region_specs))


class RegionList(Selection):
    """Selects the position blocks that overlap regions (`gene`, `chrom`, `start_pos`, `end_pos`).

    Supports any number of regions of any size. A region with a null contig or bound, or one that
    ends before it starts, matches nothing.
    """

    def __init__(self, regions: DataFrame) -> None:
        bound_exprs = (f"bigint({name}) AS {name}" for name in ("start_pos", "end_pos"))
        normalized = normalize_contigs(
            regions.selectExpr("gene", "chrom", *bound_exprs)
        )
        self._regions = materialize(
            normalized.filter("start_pos <= end_pos").distinct()
        )

    def overlapping(self, ranges: DataFrame) -> DataFrame:
        region_blocks = self._regions.withColumns(
            {name: F.shiftright(name, BLOCK_BITS) for name in ("start_pos", "end_pos")}
        )
        blocks = ranges.withColumn("pos", F.shiftright("first_pos", BLOCK_BITS))
        matched = blocks.join(
            containing_regions(blocks, region_blocks), list(LOCUS_KEY), "left_semi"
        )
        return matched.select(*ranges.columns)

    def fetch(self, records: DataFrame) -> DataFrame:
        """Return each record once per `gene` with a region containing its locus."""
        records = materialize(records)
        genes = containing_regions(records, self._regions, keep=["gene"])
        matched = join_lookup(records, genes, LOCUS_KEY, "inner", scout=records)
        return matched.select("gene", *records.columns)
