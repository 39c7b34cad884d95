import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from caseledger.llm import queries
from caseledger.llm.hilbert import hilbert_keys
from caseledger.llm.neighbours import nearest_neighbours
from caseledger.schemas import DOUBLE, LONG, build_schema
from tests.llm import plain
from tests.llm.support import with_conflicting_columns
from tests.support import (
    make_df,
    collect_rows,
    settings,
    read_table_rows,
    collect_tuples,
)

VECTOR = build_schema(vec_id=LONG, embedding=ArrayType(DOUBLE))


def make_vectors_df(spark, pairs):
    return make_df(
        spark, VECTOR, [{"vec_id": n, "embedding": vector} for n, vector in pairs]
    )


def compute_recall(results, embeddings, query_ids, k):
    ground_truth = plain.find_exact_neighbours(embeddings, query_ids, k)
    assert len(results) == k * len(ground_truth)
    for row in results:
        assert row["score"] == pytest.approx(
            np.dot(embeddings[row["query_id"]], embeddings[row["vec_id"]])
        )
    return np.mean([row["vec_id"] in ground_truth[row["query_id"]] for row in results])


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(1 << bits), repeat=axes)))
    keys = [key.tobytes() for key in hilbert_keys(cells, bits)]
    ordered_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_use_narrow_window_regardless_of_block_size(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(100, 32))
    points = np.repeat(centres, 30, axis=0) + rng.normal(0, 0.05, (3000, 32))
    embeddings = dict(
        enumerate((points / np.linalg.norm(points, axis=1)[:, None]).tolist())
    )
    vectors_df = make_vectors_df(spark, embeddings.items())
    search_args = (vectors_df.filter("vec_id % 10 = 0"), vectors_df, 10)
    results = collect_rows(nearest_neighbours(*search_args, calibration_queries=60))
    assert results[0]["window"] < 60
    assert compute_recall(results, embeddings, range(0, 3000, 10), 10) >= 0.9
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        small_block_results = collect_rows(
            nearest_neighbours(*search_args, calibration_queries=60, block_size=16)
        )
    assert collect_tuples(small_block_results, *results[0]) == collect_tuples(
        results, *results[0]
    )


def test_ranks_by_inner_product_rather_than_cosine_similarity(spark):
    rng = np.random.default_rng(1)
    embeddings = dict(
        enumerate((rng.normal(size=(1500, 6)) * rng.lognormal(size=(1500, 1))).tolist())
    )
    vectors_df = make_vectors_df(spark, embeddings.items())
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 5, calibration_queries=99
    )
    assert (
        compute_recall(collect_rows(result_df), embeddings, range(0, 1500, 5), 5) >= 0.9
    )


def test_handles_edge_case_rows_and_ties(spark):
    valid_pairs = [
        (0, [1, 0]),
        (5, [2, 7]),
        (3, [2, -1]),
        (3, [2, -1]),
        (4, [-1]),
        (4, [0.5, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1]]
    pairs = [*valid_pairs, (None, [9, 9]), *enumerate(invalid_vectors, 10)]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, pairs), "id", "score", "vector"
    )
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id in (0, 10, 12)"), vectors_df, k=20
    )
    expected = [(0, 1, 3, 2), (0, 2, 5, 2), (0, 3, 4, 0.5)]
    assert collect_tuples(result_df, "query_id", "rank", "vec_id", "score") == expected
    single_row_df = vectors_df.filter("vec_id = 0")
    empty_df = vectors_df.limit(0)
    for query_df, corpus_df in [
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, vectors_df),
    ]:
        assert collect_rows(nearest_neighbours(query_df, corpus_df, k=3)) == []


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    vectors_df = make_vectors_df(spark, [(n, [0, 1, 0]) for n in range(300)])
    result_df = nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df, 3, block_size=32
    )
    assert collect_tuples(result_df, "rank", "vec_id", "window") == [
        (1, 0, 4),
        (2, 2, 4),
        (3, 3, 4),
    ]


def test_corpus_recall_meets_target(spark, data_dir):
    embeddings = dict(
        collect_tuples(read_table_rows(data_dir, "embeddings"), "vec_id", "embedding")
    )
    results = collect_rows(queries.embedding_neighbours(spark, data_dir))
    assert (
        compute_recall(results, embeddings, [n for n in embeddings if n % 20 == 0], 20)
        >= 0.9
    )
