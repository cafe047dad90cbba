import math
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chatlens.llm import queries
from chatlens.llm.codebooks import nearest_cells
from chatlens.llm.neighbours import MultiIndex, _rerank, nearest_neighbours
from chatlens.llm.words import to_list_array
from tests.comparison import assert_rows
from tests.llm.corpora import make_df

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def cosine(left, right) -> float:
    return math.fsum(a * b for a, b in zip(left, right)) / (
        math.hypot(*left) * math.hypot(*right)
    )


def exact_neighbours(vectors: dict, query_ids, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        ranked = sorted(
            (-cosine(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def test_query_meets_recall_target_with_exact_scores(spark, data_root):
    table = pq.read_table(data_root / "sf0.1" / "embeddings.parquet")
    vectors = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    expected = exact_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    actual = queries.embedding_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert sorted(row[:2] for row in actual) == sorted(row[:2] for row in expected)
    assert all(
        row.score
        == pytest.approx(cosine(vectors[row.query_id], vectors[row.vec_id]), abs=1e-14)
        for row in actual
    )
    assert len(
        {(row.query_id, row.vec_id) for row in actual}
        & {(row[0], row[2]) for row in expected}
    ) >= 0.95 * len(expected)


def test_clustered_vectors_calibrate_to_low_depth_that_holds_for_unseen_queries(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(30, 16))[rng.integers(30, size=3000)] + rng.normal(
        0, 0.3, (3000, 16)
    )
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, list(vectors.items()), VECTOR_SCHEMA)
    index = MultiIndex.build(vectors_df, max_sample=1000)
    depth = index.calibrate(vectors_df.where("vec_id >= 100"), 5).depth
    retrieved = {
        (row.query_id, row.vec_id)
        for row in index.search(vectors_df.where("vec_id < 100"), 5, depth).collect()
    }
    assert index.cell_sizes.sum() == 3000 and depth < 300
    assert (
        len(
            retrieved
            & {(row[0], row[2]) for row in exact_neighbours(vectors, range(100), 5)}
        )
        >= 450
    )


def test_search_breaks_ties_by_id_with_many_duplicate_vectors(
    spark, without_broadcasts
):
    points = np.random.default_rng(1).normal(size=(240, 7))
    points[::3] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(spark, list(vectors.items()), VECTOR_SCHEMA)
    assert_rows(
        MultiIndex.build(vectors_df, block_rows=32).search(vectors_df, 3, depth=240),
        exact_neighbours(vectors, vectors, 3),
    )


def test_calibration_finds_minimum_depth_for_recall_without_shuffling_vectors(
    spark, monkeypatch, capsys
):
    points = np.random.default_rng(3).normal(size=(150, 6))
    points[::5] = points[0]
    vectors = dict(enumerate(points.tolist()))
    vectors_df = make_df(
        spark,
        [*vectors.items(), (7, vectors[7]), (None, vectors[8]), (200, None), (201, [])],
        VECTOR_SCHEMA,
    )
    index = MultiIndex.build(vectors_df, block_rows=32)
    original_to_arrow = type(vectors_df).toArrow
    monkeypatch.setattr(
        type(vectors_df), "toArrow", lambda df: df.explain() or original_to_arrow(df)
    )
    depth, recall = index.calibrate(vectors_df, 3, recall=0.9)
    last_plan = capsys.readouterr().out.split("== Physical Plan ==")[-1]

    ground_truth = {(row[0], row[2]) for row in exact_neighbours(vectors, vectors, 3)}
    retrieved = [
        {(row.query_id, row.vec_id) for row in index.search(vectors_df, 3, n).collect()}
        for n in (depth - 1, depth)
    ]
    assert (
        len(retrieved[0] & ground_truth) / len(ground_truth)
        < len(retrieved[1] & ground_truth) / len(ground_truth)
        == recall
        >= 0.9
    )
    assert re.findall(r"Exchange \w+\((\w+)", last_plan) == ["query_id"]


def make_vector_block(points: np.ndarray) -> pa.Table:
    ids = np.arange(len(points))
    return pa.table(
        {"vec_id": ids, "embedding": to_list_array(points), "cell": ids % 50}
    )


@pytest.mark.parametrize(
    ("size", "k"), [(0, 3), (1, 3), (4, 3), (25, 3), (130, 1), (130, 5), (130, 200)]
)
def test_rerank_matches_exact_search_for_any_block_size(size, k):
    points = np.random.default_rng(4).normal(size=(size, 5))
    points[::8] = 1
    vectors = dict(enumerate(points.tolist()))
    block = make_vector_block(points)
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in exact_neighbours(vectors, vectors, k)
    ]
    assert_rows(_rerank(block, block, 5, k).drop_columns("cell"), expected)


def test_rerank_does_not_copy_score_matrix():
    block = make_vector_block(np.random.default_rng(5).normal(size=(1000, 8)))
    query_block = block.append_column(
        "cells", to_list_array(np.tile(np.arange(25), (1000, 1)))
    )
    _rerank(query_block, block, 8, 5)
    tracemalloc.start()
    _rerank(query_block, block, 8, 5)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 1.5 * np.empty((1000, 1000)).nbytes


def test_invalid_vectors_are_ignored(spark):
    valid_rows = [(1, [1e200, 0.0]), (2, [1e-200, 1e-200]), (3, [-1.0, 0.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    vectors_df = make_df(
        spark,
        [
            *valid_rows,
            valid_rows[2],
            (None, [1.0, 1.0]),
            *enumerate(invalid_vectors, 10),
        ],
        VECTOR_SCHEMA,
    )
    vectors_df = vectors_df.selectExpr("*", "'extra' AS cell", "'extra' AS score")
    expected = exact_neighbours({1: [1, 0], 2: [1, 1], 3: [-1, 0]}, [1, 2, 3], 5)
    assert_rows(
        nearest_neighbours(vectors_df, vectors_df).drop("sample_recall"), expected
    )


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]])
def test_returns_no_neighbours_for_fewer_than_two_vectors(spark, rows):
    assert (
        nearest_neighbours(
            make_df(spark, rows, VECTOR_SCHEMA), make_df(spark, rows, VECTOR_SCHEMA)
        ).count()
        == 0
    )


def test_returns_no_neighbours_without_valid_queries(spark):
    vectors_df = make_df(spark, [(1, [2.0]), (2, [1.0])], VECTOR_SCHEMA)
    assert (
        nearest_neighbours(
            vectors_df, make_df(spark, [(3, None)], VECTOR_SCHEMA)
        ).count()
        == 0
    )


def test_nearest_cells_yields_all_cells_ordered_by_summed_distance():
    first_distances, second_distances = np.random.default_rng(2).random((2, 9))
    assert (
        list(nearest_cells(first_distances, second_distances))
        == np.argsort(np.add.outer(first_distances, second_distances).ravel()).tolist()
    )
