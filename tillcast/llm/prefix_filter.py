"""Exact prefix filtering of candidate pairs for set similarity joins (Xiao, Wang, Lin and Yu 2008).

Pages built from the same template collide in many LSH bands without being near duplicates. When each set's elements
are sorted from rarest to most common, the overlap of two sets is bounded by the shorter of their suffixes starting
at the first common element. A similar pair must therefore share an element in both prefixes. The prefixes of
templated pages contain page-specific words rather than boilerplate, so they produce no candidate pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    explode,
    least,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    when,
)

from tillcast.llm.expressions import aggregate_for_skew_join
from tillcast.operators.joins import join_lookup, salted_join
from tillcast.sources.scratch import materialize

# Expand a posting list into pairs only if that cuts the candidates per set by this factor relative to the hot bucket.
MIN_SAVING = 16


@dataclass(frozen=True)
class PrefixFilterResult:
    """Prefix index entries on which sets from different clusters may match.

    Every similar cross-cluster pair either appears in ``pairs`` or has both of its sets in ``unsettled``.
    """

    entries: DataFrame
    threshold: Fraction

    def pairs(self) -> DataFrame:
        """Return ``centre``, ``id`` and its ``weight`` for pairs on short posting lists that pass the positional filter."""
        short_postings = self.entries.filter("NOT is_long")
        centre_cols = [
            col(name).alias(f"centre_{name}") for name in ("cluster", "size", "rest")
        ]
        probes = short_postings.filter("leads").select(
            "element", col("id").alias("centre"), *centre_cols
        )
        candidates = salted_join(short_postings, probes, ["element"]).filter(
            "cluster <> centre_cluster AND (NOT leads OR centre < id)"
        )
        can_match = _meets_overlap_threshold(
            least("rest", "centre_rest"),
            col("size") + col("centre_size"),
            self.threshold,
        )
        return candidates.filter(can_match).select("centre", "id", "weight")

    def unsettled(self) -> DataFrame:
        """Return ``id``, ``cluster``, ``centre`` and ``weight`` for each set on a long posting list.

        ``centre`` is the ``hub`` of the set's longest list. If the set matches any list member solely on elements
        common to the whole list, it also matches the hub.
        """
        longest_list_hub = F.max(struct("n_members", "hub"))["hub"].alias("centre")
        return (
            self.entries.filter("is_long")
            .groupBy("id", "cluster")
            .agg(longest_list_hub, F.max("weight").alias("weight"))
        )


def build_prefix_index(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Build an inverted index with a row per set and ``element`` that could be its first overlap with a similar set.

    Each set's ``elements`` must be distinct. A row has the set's other columns, its ``size``, the suffix length from
    that element (``rest``) and the ``id`` of the smallest set on the element's posting list (``hub``). ``is_early``
    marks entries where the set could be the smaller one of a similar pair.
    """
    indexed_sets = materialize(
        sets.withColumns(
            {"row": monotonically_increasing_id(), "size": size("elements")}
        )
    )
    occurrences = indexed_sets.select("row", explode("elements").alias("element"))
    shared_elements = materialize(
        occurrences.groupBy("element").agg(F.count("*").alias("n")).filter("n > 1")
    )
    suffix_length = row_number().over(
        Window.partitionBy("row").orderBy(desc("n"), "element")
    )
    ranked = join_lookup(occurrences, shared_elements, "element", counts="n").select(
        "row", "element", suffix_length.alias("rest")
    )
    is_in_prefix = _multiply_exact(
        col("rest"), threshold.denominator
    ) >= _multiply_exact(col("size"), threshold.numerator)
    prefixes = (
        ranked.join(indexed_sets.drop("elements"), "row")
        .drop("row")
        .filter(is_in_prefix)
    )
    prefixes = materialize(
        prefixes.withColumn(
            "is_early",
            _meets_overlap_threshold(col("rest"), 2 * col("size"), threshold),
        )
    )

    hubs = aggregate_for_skew_join(
        prefixes.filter("is_early"), "element", F.min(struct("size", "id")).alias("hub")
    )
    can_match_hub = _meets_overlap_threshold(
        col("rest"), col("size") + col("hub.size"), threshold
    )
    return (
        prefixes.join(hubs, "element")
        .filter(can_match_hub)
        .withColumn("hub", col("hub.id"))
    )


def apply_prefix_filter(entries: DataFrame, threshold: Fraction) -> PrefixFilterResult:
    """Classify the posting lists from ``build_prefix_index`` as short or long and choose each list's probe side.

    Entries must include their set's ``cluster``, ``weight`` and hot bucket size (``crowd``). Every relevant pair has
    a set marked ``is_early`` and a set outside the list's largest cluster. The smaller of those two groups is the
    probe side (``leads``) and is paired with all other members. A list is long if even its probe side is large.
    """
    entries = materialize(entries)
    cluster_stats = entries.groupBy("element", "cluster").agg(
        F.count("*").alias("n"),
        count_if("is_early").alias("n_early"),
        F.max("crowd").alias("crowd"),
    )
    n_minor = F.sum("n") - F.max("n")
    n_early = F.sum("n_early")
    posting_list_stats = cluster_stats.groupBy("element").agg(
        F.max(struct("n", "cluster"))["cluster"].alias("major"),
        F.sum("n").alias("n_members"),
        n_minor.alias("n_minor"),
        (n_early < n_minor).alias("early_ones_lead"),
        (least(n_minor, n_early) * MIN_SAVING > F.max("crowd")).alias("is_long"),
    )
    multi_cluster_entries = join_lookup(
        entries,
        materialize(posting_list_stats.filter("n_minor > 0")),
        "element",
        counts="n_members",
    )
    is_probe = when(col("early_ones_lead"), col("is_early")).otherwise(
        col("cluster") != col("major")
    )
    return PrefixFilterResult(
        materialize(multi_cluster_entries.withColumn("leads", is_probe)), threshold
    )


def _multiply_exact(count: Column, factor: int) -> Column:
    """Multiply using decimal arithmetic so that the product stays exact for high-precision thresholds."""
    return count.cast("decimal(12, 0)") * factor


def _meets_overlap_threshold(
    overlap: Column, total_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with ``overlap`` common elements would meet the Jaccard threshold."""
    return _multiply_exact(
        overlap, threshold.numerator + threshold.denominator
    ) >= _multiply_exact(total_size, threshold.numerator)
