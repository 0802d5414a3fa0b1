import random
from itertools import combinations

from tests.helpers import make_retail_data, collect_sorted_rows
from tillcast.operators.duplicate_shops import (
    score_shop_pairs,
    generate_blocking_keys,
    propose_shop_merges,
    build_shop_profiles,
)
from tillcast.queries.audits import find_duplicate_shops
from tillcast.rules import SHOP_MERGES
from tillcast.session import create_local_dataframe
from tillcast.sources.retail_data import RetailData


def make_shop_data(spark, monthly_sales_counts):
    sales = [
        (0, None, month, shop_id, 1, 1.0, 1)
        for (shop_id, _), counts in monthly_sales_counts.items()
        for month, count in enumerate(counts)
        for _ in range(count)
    ]
    return make_retail_data(spark, shops=list(monthly_sales_counts), sales_train=sales)


def get_merge_proposals(spark, monthly_sales_counts):
    return propose_shop_merges(make_shop_data(spark, monthly_sales_counts))


def get_brute_force_proposals(spark, data):
    pairs = combinations(sorted(shop.shop_id for shop in data.shops.collect()), 2)
    return score_shop_pairs(
        create_local_dataframe(spark, pairs, "left_id long, right_id long"),
        build_shop_profiles(data),
        data.rules,
    )


def collect_merges(proposals):
    return collect_sorted_rows(
        proposals.filter("proposal = 'merge'").select("shop_id", "merge_into_id")
    )


def test_names_share_blocking_key_when_subset_or_one_word_differs(spark):
    rng = random.Random(8)
    names = {frozenset(rng.sample("abcdefghi", rng.randint(1, 6))) for _ in range(150)}
    blocking_keys = {name: set() for name in names}
    for words, blocking_key in generate_blocking_keys(
        create_local_dataframe(spark, zip(map(sorted, names)), "words array<string>")
    ).collect():
        blocking_keys[frozenset(words)].add(tuple(blocking_key))
    for left, right in combinations(names, 2):
        if left < right or right < left or len(left - right) == len(right - left) == 1:
            assert blocking_keys[left] & blocking_keys[right]


def test_finds_successor_among_same_name_shops_without_comparing_all_pairs(spark):
    shops = {
        (n, "Тверь, ТЦ «Юг»" if n % 2 else 'ТВЕРЬ тц "Юг"'): [1] * 12
        for n in range(500)
    }
    shops |= {(600, "Тверь ТЦ Юг"): [0] * 2 + [9] * 3, (601, "Тверь ТЦ Юг"): [9] * 12}
    shops |= {
        (602, "Тверь ТЦ Юг"): [0] * 5 + [9] * 4,
        (1000, None): [],
        (1001, "?!"): [],
        (1002, ""): [],
    }
    proposals = get_merge_proposals(spark, shops)
    assert 502 <= proposals.count() < 6 * 503
    assert collect_merges(proposals) == [(600, 602)]


def test_successors_match_brute_force_when_block_spans_many_tasks(spark, no_broadcasts):
    # Synthetic single-word names all share one block. Every fifth shop has a successor with a misspelled name.
    rng = random.Random(3)
    shops = {}
    expected_merges = []
    for n in range(150):
        name = "".join(rng.choices("абвгдежзиклмнопрстуф", k=12))
        months = rng.randint(3, 8)
        shops[n, name] = [20] * months
        if n % 5 == 0:
            shops[1000 + n, name[:-1] + "я"] = [0] * months + [20] * 9
            expected_merges.append((n, 1000 + n))
    data = make_shop_data(spark, shops)
    assert (
        collect_merges(propose_shop_merges(data))
        == collect_merges(get_brute_force_proposals(spark, data))
        == expected_merges
    )


def test_short_names_differing_by_one_word_merge_only_with_similarly_spelled_successor(
    spark,
):
    predecessor_counts = [8] * 5
    successor_counts = [0] * 5 + [8] * 7
    always_open_counts = [40] * 12
    shops = {
        (1, "Омск ТЦ Мега"): predecessor_counts,
        (2, "Омск ТРЦ Мега"): successor_counts,
        (3, "Якутск Орджоникидзе, 56"): predecessor_counts,
        (4, "Якутск Орджоникидзе, 56а"): successor_counts,
        (5, "Сочи ТЦ Север"): predecessor_counts,
        (6, "Сочи ТЦ Юг"): successor_counts,
        (7, "Тула ТЦ Парк"): always_open_counts,
        (8, "Тула ТРЦ Парк"): always_open_counts,
    }
    assert collect_merges(get_merge_proposals(spark, shops)) == [(1, 2), (3, 4)]


def test_sales_history_determines_proposal_for_matching_names(spark):
    monthly_sales_counts = {
        (1, "Омск ТЦ Север"): [0] * 5 + [40] * 7,
        (2, "Омск ТЦ Север (старый зал)"): [40] * 5 + [0] * 7,
        (3, "Сочи ТЦ Юг"): [50] * 12,
        (4, "Сочи ТЦ Юг киоск"): [1, 0, 2, 1, 1, 0, 1, 40, 40, 40, 1, 1],
        (5, "Тверь ТЦ Запад"): [50] * 12,
        (6, "Тверь ТЦ Запад"): [30] * 12,
        (7, "Тверь ТЦ Восток"): [30] * 12,
        (8, "Тверь ТЦ Восток 2"): [],
        (9, "Тула ТЦ Малый"): [1, 0, 2, 1],
        (10, "Тула ТЦ Малый"): [0] * 8 + [1, 3, 0, 1],
    }
    proposals = get_merge_proposals(spark, monthly_sales_counts)
    assert collect_sorted_rows(
        proposals.select(
            "shop_id", "merge_into_id", "months_together", "stray_months", "proposal"
        )
    ) == [
        (2, 1, 0, 0, "merge"),
        (4, 3, 3, 5, "merge"),
        (6, 5, 12, 0, "check"),
        (8, 7, None, 0, "check"),
        (9, 10, 0, 0, "check"),
    ]


def test_finds_known_merges_in_sample_data(spark, training_snapshot):
    proposals = find_duplicate_shops(spark, training_snapshot).collect()
    assert {
        row.shop_id: row.merge_into_id for row in proposals if row.proposal == "merge"
    } == SHOP_MERGES
    assert all(row.already_merged == (row.proposal == "merge") for row in proposals)


def test_brute_force_finds_no_additional_merges_in_sample_data(
    spark, training_snapshot
):
    data = RetailData.from_snapshot(spark, training_snapshot)
    assert collect_merges(get_brute_force_proposals(spark, data)) == sorted(
        SHOP_MERGES.items()
    )


def test_handles_edge_case_and_empty_snapshots(spark, odd_snapshot, empty_snapshot):
    proposals = find_duplicate_shops(spark, odd_snapshot)
    assert collect_sorted_rows(proposals.select("shop_id", "merge_into_id")) == [
        (11, 10),
        (62, 63),
    ]
    assert find_duplicate_shops(spark, empty_snapshot).isEmpty()
