import numpy as np
import pytest

from tests.helpers import get_executed_plan, collect_sorted_rows
from tillcast.operators import neighbours
from tillcast.operators.neighbours import nearest_neighbours
from tillcast.session import create_local_dataframe

RANDOM = np.random.default_rng(5)

POINT_CLOUDS = {
    "even": RANDOM.uniform(-1, 1, (1500, 3)),
    "dense core, far outliers": np.vstack(
        [RANDOM.normal(0, 1e-3, (800, 3)), RANDOM.standard_cauchy((60, 3)) * 50]
    ),
    "a third identical": np.vstack(
        [np.zeros((200, 3)), -np.zeros((100, 3)), RANDOM.normal(size=(600, 3))]
    ),
    "lattice of ties": np.array(list(np.ndindex(7, 7, 7))) * 0.1,
    "one axis": RANDOM.normal(size=(300, 1)),
    "five axes": RANDOM.normal(size=(300, 5)),
    "all identical": np.ones((9, 3)),
    "fewer than k": RANDOM.normal(size=(4, 3)),
    "alone": np.ones((1, 3)),
    "none": np.ones((0, 3)),
}


def brute_force_knn(ids, vectors, k):
    for point_id, vector in sorted(zip(ids, vectors.tolist())):
        distances = np.sqrt(sum(np.square(vectors - vector).T))
        nearest_indices = [
            index
            for index in np.lexsort((ids, distances))[: k + 1]
            if ids[index] != point_id
        ][:k]
        yield from (
            (point_id, rank, ids[index], distances[index])
            for rank, index in enumerate(nearest_indices, start=1)
        )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_nearest_neighbours_match_brute_force(spark, cloud):
    vectors = POINT_CLOUDS[cloud]
    ids = (np.random.default_rng(6).permutation(len(vectors)) * 2**40).tolist()
    vector_cols = [f"e{dim}" for dim in range(vectors.shape[1])]
    schema = ", ".join(
        ["id bigint", *(f"{col_name} double" for col_name in vector_cols)]
    )
    points_df = create_local_dataframe(
        spark, [(point_id, *vector) for point_id, vector in zip(ids, vectors)], schema
    )

    neighbours_df = nearest_neighbours(points_df, "id", vector_cols, k=5)
    assert collect_sorted_rows(neighbours_df.drop(*vector_cols)) == list(
        brute_force_knn(ids, vectors, 5)
    )
    assert "Cartesian" not in get_executed_plan(neighbours_df)


def make_points_df(spark, ids, vectors):
    rows = [(point_id, *vector) for point_id, vector in zip(ids, vectors)]
    return create_local_dataframe(
        spark, rows, "id string, e1 double, e2 double, e3 double"
    )


def test_points_are_not_replicated_per_cell_or_cell_size(spark, stored_plans):
    points_df = make_points_df(spark, map(str, range(1500)), POINT_CLOUDS["even"])
    assert (
        nearest_neighbours(points_df, "id", ["e1", "e2", "e3"], k=5).count() == 5 * 1500
    )
    assert stored_plans and not any("explode" in plan for plan in stored_plans)


def test_search_spans_curve_segments_even_when_curve_keys_collide(spark, monkeypatch):
    for name, value in {
        "POINTS_PER_STRETCH": 60,
        "CHUNK_SEARCHES": 50,
        "CHUNK_PAIRS": 500,
    }.items():
        monkeypatch.setattr(neighbours, name, value)
    dense_cluster = 3 + np.random.default_rng(7).normal(0, 1e-9, (300, 3))
    vectors = np.vstack(
        [
            dense_cluster,
            *(POINT_CLOUDS[name] for name in ("a third identical", "lattice of ties")),
            [[90, -70, 0]],
        ]
    )
    ids = [str(number) for number in np.random.default_rng(6).permutation(len(vectors))]

    neighbours_df = nearest_neighbours(
        make_points_df(spark, ids, vectors), "id", ["e1", "e2", "e3"], k=5
    )
    assert collect_sorted_rows(neighbours_df.drop("e1", "e2", "e3")) == list(
        brute_force_knn(ids, vectors, 5)
    )
