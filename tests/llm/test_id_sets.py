import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from tests.helpers import get_executed_plan, collect_sorted_rows, session_settings
from tillcast.llm.id_sets import IdSet
from tillcast.operators import joins
from tillcast.session import create_local_dataframe

BOUNDARY_IDS = [None, -(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 127, 2**63 - 1]


@pytest.mark.parametrize("shuffled", [False, True])
@pytest.mark.parametrize(
    "kind, keys", [("long", BOUNDARY_IDS), ("string", [None, "", "a", "b"])]
)
def test_keeps_drops_and_repeats_rows_by_membership(
    spark, request, shuffled, kind, keys
):
    if shuffled:
        request.getfixturevalue("no_broadcasts")
    members = keys[1::2]
    id_rows = [(key, 0) for key in [None, *members, *members]] + [(members[0], 1)]
    id_set = IdSet(
        create_local_dataframe(spark, id_rows, f"id {kind}, epoch int"), "id"
    )
    df = create_local_dataframe(spark, zip(keys), f"key {kind}").withColumns(
        dict.fromkeys(["_block", "_mask"], lit(7))
    )
    assert collect_sorted_rows(id_set.keep(df, "key")) == [
        (key, 7, 7) for key in members
    ]
    assert collect_sorted_rows(id_set.drop(df, "key")) == [
        (key, 7, 7) for key in keys[::2]
    ]
    assert collect_sorted_rows(id_set.repeat(df, "key")) == [
        (key, 7, 7) for key in [members[0], *members]
    ]


def test_dense_ids_are_broadcast_when_raw_list_exceeds_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100_000)
    even_ids = spark.range(0, 100_000, 2)
    all_ids = spark.range(100_000)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert not joins.fits_in_broadcast(even_ids)
        odd_ids = IdSet(even_ids, "id").drop(all_ids, "id")
        assert "hashpartitioning" not in get_executed_plan(odd_ids)
        assert odd_ids.agg(count("*"), F.sum("id")).first() == (50_000, 50_000**2)
