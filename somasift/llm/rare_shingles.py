"""Generate candidate pairs among heavily overlapping sets without an all-pairs comparison.

Texts built from one template fill a MinHash bucket even though few are near-duplicates. Prefix
filtering prunes them: with each set ordered from its rarest shingle to its most frequent, two sets
can only overlap from their first shared shingle onward (Xiao et al., 2008). Each shingle of a set
therefore has a `reach`: the maximum size of a set that could still match from that position.
Template shingles sort last, where the reach is too small for any match.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from somasift.llm.tasks import store
from somasift.operators.joins import join_lookup


def find_candidate_pairs(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a superset of the matching pairs whose sets are in different components.

    `sets` has `set_id`, `shingles` and the `root` of the set's current component. The output has
    `set_id`, `other`, `other_root` and `slack`, the margin by which the pair meets the size bound.
    """
    entries = store(_build_prefix_entries(sets, threshold))
    roots_by_key = entries.groupBy("key", "root").count().groupBy("key")
    largest_roots = roots_by_key.agg(
        F.expr("max(struct(count, root)).root AS largest"), F.expr("count(*) n")
    )
    # Every cross-component edge has an endpoint outside the key's largest component, so only the
    # other components need to probe.
    multi_root_entries = join_lookup(
        entries, largest_roots.filter("n > 1"), ["key"], "inner", scout=entries
    )
    probes = multi_root_entries.filter("root <> largest")

    other_entries = entries.toDF(
        "key", "other", "other_root", "other_size", "other_reach"
    )
    size_filter = "other_size <= reach AND size <= other_reach"
    # Prune candidates by key and set size before joining to individual sets.
    reach_by_size = other_entries.groupBy("key", "other_size").agg(
        F.max("other_reach").alias("other_reach")
    )
    viable_probes = join_lookup(
        probes, reach_by_size, ["key"], "inner", scout=entries
    ).filter(size_filter)
    viable_probes = store(viable_probes.select(*entries.columns, "other_size"))
    pairs = join_lookup(
        other_entries,
        viable_probes,
        ["key", "other_size"],
        "inner",
        scout=other_entries,
    )
    return (
        pairs.filter(f"root <> other_root AND {size_filter}")
        .groupBy("set_id", "other", "other_root")
        .agg(F.expr("max(least(reach - other_size, other_reach - size)) AS slack"))
    )


def _build_prefix_entries(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's shingles that also occur in another set and whose reach allows a match."""
    numerator, denominator = threshold.as_integer_ratio()
    set_shingles = store(sets).selectExpr(
        "set_id", "root", "size(shingles) size", "explode(shingles) key"
    )
    shared_counts = store(set_shingles.groupBy("key").count().filter("count > 1"))
    remaining_expr = (
        "row_number() OVER (PARTITION BY set_id ORDER BY count DESC, key DESC)"
    )
    reach_expr = (
        f"{remaining_expr} * {numerator + denominator}L DIV {numerator} - size AS reach"
    )
    shared_shingles = join_lookup(
        set_shingles, shared_counts, ["key"], "inner", scout=set_shingles
    )
    return shared_shingles.selectExpr(
        "key", "set_id", "root", "size", reach_expr
    ).filter(f"reach * {denominator} >= size * {numerator}L")
