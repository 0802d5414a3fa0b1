import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    posexplode,
    raise_error,
    repeat,
    size,
    spark_partition_id,
    when,
    xxhash64,
)

from tests.helpers import (
    assert_tables_equal,
    get_executed_plan,
    collect_sorted_rows,
    session_settings,
)
from tillcast.operators import joins
from tillcast.operators.keys import keep_matched
from tillcast.operators.ordering import (
    collect_ordered_chunks,
    with_position,
    with_running_total,
)
from tillcast.session import create_local_dataframe


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 7 and another third have a null key."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id") % 500)
    return spark.range(30_000, numPartitions=8).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    return create_local_dataframe(
        spark, [(key, f"name {key}") for key in range(400)], "key int, name string"
    )


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, lookup, how):
    joined_df = joins.join_lookup(skewed, lookup, "key", how)
    assert "_salt" in get_executed_plan(joined_df)
    assert_tables_equal(joined_df.toArrow(), skewed.join(lookup, "key", how).toArrow())


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_and_null_keys_are_distributed_across_partitions(spark, skewed, lookup):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        assert largest_task_share(skewed.join(lookup, "key", "left")) > 1 / 3
        assert (
            largest_task_share(joins.join_lookup(skewed, lookup, "key", "left")) < 1 / 6
        )


@pytest.mark.usefixtures("no_broadcasts")
def test_precomputed_key_counts_determine_salt_counts_without_scanning_input(
    spark, skewed
):
    key_counts_df = create_local_dataframe(
        spark,
        [(1, 5000), (2, 2000), *((key, 30) for key in range(3, 103))],
        "key long, n long",
    )
    assert joins._get_hot_key_salt_counts(key_counts_df.toDF("_hash", "size")) == {
        1: 4,
        2: 2,
    }
    failing_df = skewed.filter(raise_error("made-up failure").isNull())
    assert "_salt" in get_executed_plan(
        joins.join_lookup(failing_df, key_counts_df, "key", counts="n")
    )


def test_aggregated_lookup_is_computed_once(spark, skewed):
    totals_df = spark.range(500_000).groupBy((col("id") % 9).alias("key")).count()
    assert "Aggregate" not in get_executed_plan(
        joins.join_lookup(skewed, totals_df, "key")
    )


def test_small_lookup_is_broadcast(skewed, lookup):
    plan = get_executed_plan(joins.join_lookup(skewed, lookup, "key"))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_lookup_size_is_measured_when_estimate_exceeds_threshold(
    spark, lookup, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert joins.fits_in_broadcast(lookup)
        assert not joins.fits_in_broadcast(
            lookup.withColumn("name", repeat("name", 100))
        )


def test_keep_matched_avoids_shuffle_with_large_parent_table(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    parent_df = spark.range(100, 500_000).toDF("key")
    matched_df = keep_matched(skewed, parent_df, "key")
    assert "LeftAnti" in get_executed_plan(
        matched_df
    ) and "hashpartitioning" not in get_executed_plan(matched_df)
    assert_tables_equal(
        matched_df.toArrow(), skewed.join(parent_df, "key", "left_semi").toArrow()
    )


def test_join_group_aggregates_is_null_safe(spark):
    df = create_local_dataframe(spark, [(1, "a"), (None, "b")], "key int, label string")
    aggregates_df = create_local_dataframe(
        spark, [(1, 10), (None, 20)], "key int, figure int"
    )
    assert collect_sorted_rows(
        joins.join_group_aggregates(df, aggregates_df, ["key"])
    ) == [(None, "b", 20), (1, "a", 10)]


@pytest.mark.usefixtures("no_broadcasts")
def test_positions_match_window_function(skewed):
    df = skewed.withColumn("order", xxhash64("id"))
    window = Window.partitionBy("key")
    expected_df = df.withColumns(
        {
            "position": count("*").over(window.orderBy("order")) - 1,
            "group_size": count("*").over(window),
        }
    )
    assert_tables_equal(
        with_position(df, ["key"], ["order"]).toArrow(), expected_df.toArrow()
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_running_totals_match_window_function(skewed):
    df = skewed.withColumns({"order": xxhash64("id"), "weight": col("id") % 11})
    window = Window.partitionBy("key")
    weight_before = F.sum("weight").over(window.orderBy("order")) - col("weight")
    expected_df = df.withColumns(
        {"weight_before": weight_before, "group_weight": F.sum("weight").over(window)}
    )
    assert_tables_equal(
        with_running_total(df, ["key"], ["order"], "weight").toArrow(),
        expected_df.toArrow(),
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_ordered_chunks_respect_batch_size_and_preserve_positions(spark, skewed):
    df = skewed.withColumn("order", xxhash64("id"))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "97"}
    ):
        chunks_df = collect_ordered_chunks(df, "id", ["key"], ["order"])
    exploded_df = chunks_df.select("*", posexplode("values")).selectExpr(
        "col AS id", "key", "position + pos AS position"
    )
    assert chunks_df.agg(F.max(size("values"))).first()[0] == 97
    assert_tables_equal(
        exploded_df.toArrow(),
        with_position(df, ["key"], ["order"]).select(exploded_df.columns).toArrow(),
    )


@pytest.mark.parametrize(
    "value", ["text", "binary(text)", "array(text)", "map(id, text)"]
)
def test_variable_length_values_count_toward_broadcast_limit(spark, monkeypatch, value):
    monkeypatch.setattr(joins, "TRUSTED_ESTIMATE_BYTES", 0)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5000)
    assert not joins.fits_in_broadcast(
        spark.range(10).selectExpr("id", "repeat('x', 1000) text").selectExpr(value)
    )
