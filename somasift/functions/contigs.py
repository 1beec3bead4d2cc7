"""Contig name normalization and genomic sort order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PRIMARY_CONTIGS = (*(str(number) for number in range(1, 23)), "X", "Y")

# A position block spans 2 ** 14 bases, giving about 190,000 blocks for a human genome.
BLOCK_BITS = 14


def normalize_contig(column: str) -> Column:
    """Strip one leading `chr` prefix and map 23 to X and 24 to Y."""
    return F.expr(f"""
        CASE WHEN {column} IN ('23', 'chr23') THEN 'X'
             WHEN {column} IN ('24', 'chr24') THEN 'Y'
             WHEN startswith({column}, 'chr') THEN substring({column}, 4)
             ELSE {column} END""")


def is_primary(column: str = "chrom") -> Column:
    """Check whether a normalized contig is one of 1 to 22, X or Y."""
    return F.expr(f"{column} IN {PRIMARY_CONTIGS}")


def is_excluded(column: str = "chrom") -> Column:
    """Check whether a normalized contig is an unplaced scaffold or mitochondrial."""
    return F.expr(f"contains({column}, 'GL') OR {column} = 'MT'")


def contig_number(column: str = "chrom") -> Column:
    """Map a primary contig to its ordinal in genomic order, from 1 to 24."""
    return F.expr(
        f"CASE {column} WHEN 'X' THEN 23 WHEN 'Y' THEN 24 ELSE try_cast({column} AS int) END"
    )


def contig_name(column: str = "chrom_no") -> Column:
    """Map a contig's ordinal in genomic order to its normalized name."""
    return F.expr(
        f"CASE {column} WHEN 23 THEN 'X' WHEN 24 THEN 'Y' ELSE string({column}) END"
    )


def position_block(chrom: Column | str = "chrom") -> Column:
    """Pack the contig and the block of `pos` into one key that increases along each contig."""
    contig_bits = F.shiftleft(F.hash(chrom).cast("long"), 32)
    return contig_bits.bitwiseXOR(F.shiftright("pos", BLOCK_BITS))
