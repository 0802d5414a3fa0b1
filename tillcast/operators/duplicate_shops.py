"""Entity resolution for shops: detect ids that refer to the same shop, to keep the merge list current.

An alias id has the shop's name, often with a word added or changed, such as "kiosk" or a pavilion number.
Name similarity alone is not sufficient, since one mall can house two shops. Sales history provides the evidence: an
alias either takes over from the other id, or receives postings long before or after its own trading period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    min_by,
    size,
    struct,
    try_divide,
    when,
)

from tillcast.functions.mappings import replace_ids
from tillcast.functions.text import word_set
from tillcast.operators.joins import join_lookup
from tillcast.operators.ordering import max_before, min_after, with_scans
from tillcast.rules import RetailRules
from tillcast.schemas import MONTH
from tillcast.sources.retail_data import RetailData
from tillcast.sources.scratch import materialize

# An id's trading period spans its first to last month with at least this fraction of its peak monthly postings.
TRADING_SHARE = 0.1

# Tolerance around the trading period, since postings may be booked late or early.
BOOKING_SLACK_MONTHS = 1

# Heuristic weights for ranking pairs; they are not calibrated probabilities.
WORD_COINCIDENCE = 0.25
NAME_EVIDENCE = 0.25
EXTENDED_NAME_EVIDENCE = 0.4
OUT_OF_PERIOD_EVIDENCE = 0.25
HALF_CONFIDENCE_POSTINGS = 10
MERGE_SCORE_THRESHOLD = 0.5


def name_similarity(left: Column, right: Column) -> Column:
    """Score the similarity of two word sets from 0 to 1, based on the fraction of matching words.

    Non-matching words get partial credit by normalized Levenshtein similarity. If one set is a subset of the other,
    each shared word lowers the chance of a coincidental match.
    """
    left_only = array_except(left, right)
    right_only = array_except(right, left)
    unmatched_texts = [array_join(words, " ") for words in (left_only, right_only)]
    n_common = size(left) - size(left_only)
    n_changed = least(size(left_only), size(right_only))
    edit_similarity = 1 - try_divide(
        levenshtein(*unmatched_texts), greatest(*map(length, unmatched_texts))
    )
    return (
        when(left == right, 1.0)
        .when(n_changed == 0, 1 - F.pow(WORD_COINCIDENCE, n_common))
        .otherwise((n_common + n_changed * edit_similarity) / (n_common + n_changed))
    )


def summarize_trading_history(sales: DataFrame) -> DataFrame:
    """Return each id's posting count, trading period (``opened`` to ``closed``) and out-of-period months (``strays``)."""
    month = col(MONTH).cast("bigint")
    n_postings = col("count")
    shop_window = Window.partitionBy("shop_id")
    months = sales.dropna(subset=["shop_id", MONTH]).groupBy("shop_id", MONTH).count()
    months = months.withColumn(
        "enough", TRADING_SHARE * F.max(n_postings).over(shop_window)
    )
    active_month = when(n_postings >= col("enough"), month)
    months = months.withColumns(
        {
            "opened": F.min(active_month).over(shop_window),
            "closed": F.max(active_month).over(shop_window),
        }
    )
    in_period = month.between(
        col("opened") - BOOKING_SLACK_MONTHS, col("closed") + BOOKING_SLACK_MONTHS
    )
    return months.groupBy("shop_id", "opened", "closed").agg(
        F.sum(n_postings).alias("n_rows"),
        collect_list(when(~in_period, month)).alias("strays"),
    )


def build_shop_profiles(data: RetailData) -> DataFrame:
    """Materialize each shop's tokenized name (``words``) and trading history, skipping names with no words."""
    tokenized = data.shops.withColumn("words", word_set(col("shop_name"))).filter(
        size("words") > 0
    )
    return materialize(
        tokenized.join(summarize_trading_history(data.sales), "shop_id", "left").fillna(
            0, "n_rows"
        )
    )


def generate_blocking_keys(shops: DataFrame) -> DataFrame:
    """Return (``words``, ``block``) rows. Two names share a block if one contains the other or they differ in one word.

    A name's blocking keys are its word set, that set with any one word removed, and the names that it contains.
    Containment is checked only against names that include a name's rarest word, which cannot miss a superset.
    """
    word_index = materialize(
        shops.select("words").distinct().withColumn("word", explode("words"))
    )
    word_counts = join_lookup(word_index, word_index.groupBy("word").count(), "word")
    rarest_words = (
        word_counts.groupBy("words")
        .agg(min_by("word", struct("count", "word")))
        .toDF("block", "word")
    )
    subset_keys = join_lookup(word_index, rarest_words, "word").filter(
        size(array_except("block", "words")) == 0
    )
    leave_one_out_keys = word_index.select("words", array_remove("words", col("word")))
    return subset_keys.select("words", "block").union(leave_one_out_keys).distinct()


def generate_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Generate a bounded number of pairs (``left_id`` < ``right_id``) per shop and block, regardless of block size.

    Within a block, each shop is paired with the representative (fewest words, then most postings), its neighbours
    in name order, and the shops that closed nearest to its opening or opened nearest to its closing. A large block,
    such as that of all one-word names, is range-partitioned across many tasks.
    """
    members = materialize(
        join_lookup(
            profiles.drop("shop_name", "strays"),
            generate_blocking_keys(profiles),
            "words",
        )
    )
    representative = F.min(struct(size("words"), -col("n_rows"), "shop_id")).alias(
        "leader"
    )
    with_representative = join_lookup(
        members,
        members.groupBy("block").agg(representative, count("*").alias("n")),
        "block",
        counts="n",
    )
    with_previous = with_scans(
        with_representative,
        ["block"],
        ["words", "shop_id"],
        previous=max_before(struct("words", "shop_id")),
    )
    name_candidates = with_previous.select(
        "shop_id", array("leader.shop_id", "previous.shop_id")
    )

    events = members.dropna().selectExpr(
        "*", "stack(2, opened, true, closed + 1, false) AS (time, opens)"
    )
    order_cols = ["time", "words", "opens", "shop_id"]
    is_opening = col("opens")
    opening = when(is_opening, struct(*order_cols))
    closing = when(~is_opening, struct(*order_cols))
    timeline = with_scans(
        events,
        ["block"],
        order_cols,
        last_opening=max_before(opening),
        next_opening=min_after(opening),
        last_closing=max_before(closing),
        next_closing=min_after(closing),
    )
    closings, openings = (
        array(f"last_{event}.shop_id", f"next_{event}.shop_id")
        for event in ("closing", "opening")
    )
    period_candidates = timeline.select(
        "shop_id", when(is_opening, closings).otherwise(openings)
    )
    pairs = (
        name_candidates.union(period_candidates)
        .toDF("one", "others")
        .select("one", explode("others").alias("other"))
    )
    return (
        pairs.filter("one <> other")
        .selectExpr("least(one, other) left_id", "greatest(one, other) right_id")
        .distinct()
    )


def propose_shop_merges(data: RetailData) -> DataFrame:
    """Return the evidence, ``score`` and ``proposal`` for each pair of ids with names similar enough to merge.

    The id with more postings is the canonical one. ``months_together`` is the overlap of the two trading periods,
    or null if either id has no sales. ``stray_months`` counts the months in which one id received out-of-period
    postings while the other was trading. Handover evidence is discounted for long gaps and low posting counts.
    ``already_merged`` indicates whether the rules already treat the two ids as one shop.
    """
    profiles = build_shop_profiles(data)
    return score_shop_pairs(generate_candidate_pairs(profiles), profiles, data.rules)


def score_shop_pairs(
    pairs: DataFrame, profiles: DataFrame, rules: RetailRules
) -> DataFrame:
    """Score generated or manually chosen pairs (``left_id`` < ``right_id``) as described in ``propose_shop_merges``."""
    for side in ("left", "right"):
        pairs = pairs.join(
            profiles.select("shop_id", struct("*")).toDF(f"{side}_id", side),
            f"{side}_id",
        )
    left, right = col("left"), col("right")
    left_is_canonical = left.n_rows >= right.n_rows
    pairs = pairs.withColumns(
        {
            "main": when(left_is_canonical, left).otherwise(right),
            "second": when(left_is_canonical, right).otherwise(left),
            "name_similarity": F.round(name_similarity(left.words, right.words), 4),
        }
    )

    canonical = col("main")
    alias_shop = col("second")
    overlap = (
        least(canonical.closed, alias_shop.closed)
        - greatest(canonical.opened, alias_shop.opened)
        + 1
    )
    shared_months = when(alias_shop.n_rows > 0, greatest(overlap, lit(0)))
    shorter_period = (
        least(
            canonical.closed - canonical.opened, alias_shop.closed - alias_shop.opened
        )
        + 1
    )
    confidence = alias_shop.n_rows / (alias_shop.n_rows + HALF_CONFIDENCE_POSTINGS)
    gap_penalty = greatest(-overlap - BOOKING_SLACK_MONTHS, lit(1))
    handover_evidence = coalesce(
        confidence * (1 - shared_months / shorter_period) / gap_penalty, lit(0)
    )
    out_of_period_months = _count_out_of_period_overlap(
        canonical, alias_shop
    ) + _count_out_of_period_overlap(alias_shop, canonical)
    is_extended = (size(array_except(canonical.words, alias_shop.words)) == 0) & (
        canonical.words != alias_shop.words
    )
    name_evidence = when(is_extended, EXTENDED_NAME_EVIDENCE).otherwise(NAME_EVIDENCE)
    evidence = 1 - (1 - name_evidence) * (1 - handover_evidence) * F.pow(
        1 - OUT_OF_PERIOD_EVIDENCE, out_of_period_months
    )
    max_score = F.pow("name_similarity", 2)
    score = F.round(max_score * evidence, 4)
    merges = rules.shop_merges
    return pairs.filter(max_score >= MERGE_SCORE_THRESHOLD).select(
        alias_shop.shop_id.alias("shop_id"),
        alias_shop.shop_name.alias("shop_name"),
        canonical.shop_id.alias("merge_into_id"),
        canonical.shop_name.alias("merge_into_name"),
        "name_similarity",
        shared_months.alias("months_together"),
        out_of_period_months.alias("stray_months"),
        score.alias("score"),
        when(score >= MERGE_SCORE_THRESHOLD, "merge")
        .otherwise("check")
        .alias("proposal"),
        (
            replace_ids(alias_shop.shop_id, merges)
            == replace_ids(canonical.shop_id, merges)
        ).alias("already_merged"),
    )


def _count_out_of_period_overlap(inactive_shop: Column, active_shop: Column) -> Column:
    overlapping_months = F.filter(
        inactive_shop.strays,
        lambda month: month.between(active_shop.opened, active_shop.closed),
    )
    return coalesce(array_size(overlapping_months), lit(0))
