import math
from itertools import product

import numpy as np
import pytest

from castmart.llm.curves import hilbert_keys
from castmart.llm.neighbours import CurveSettings, find_nearest_neighbours
from tests.support import assert_same_rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@pytest.mark.parametrize("axes, bits", [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def sample_vectors(distribution):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(6_000, 24))
    if distribution == "clustered":
        vectors = (
            9 + 0.3 * vectors + rng.normal(size=(60, 24))[rng.integers(60, size=6_000)]
        )
    if distribution == "hot":
        vectors[::3] = vectors[0]
        vectors[1::6] = vectors[1] + 1e-4 * rng.normal(size=(1_000, 24))
    return vectors


@pytest.mark.parametrize("kind", ["uniform", "clustered", "hot"])
def test_recall_against_brute_force_with_exact_scores(frame, kind):
    vectors = sample_vectors(kind)
    vectors_df = frame(VECTOR_SCHEMA, enumerate(vectors.tolist()))
    settings = CurveSettings(sample_rows=1_500, sample_queries=120, segment_rows=300)
    actual = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 7 = 0"), 5, settings=settings
    ).collect()

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = set()
    for query_id in range(0, len(unit_vectors), 7):
        ranked_ids = np.argsort(
            -(unit_vectors * unit_vectors[query_id]).sum(axis=1), kind="stable"
        )
        expected |= {
            (query_id, vec_id) for vec_id in ranked_ids[ranked_ids != query_id][:5]
        }
    assert len(actual) == len(expected)
    assert len({(row.query_id, row.vec_id) for row in actual} & expected) >= 0.9 * len(
        expected
    )
    assert all(
        math.isclose(r.score, unit_vectors[r.query_id] @ unit_vectors[r.vec_id])
        for r in actual
    )
    assert sorted(actual) == sorted(
        actual, key=lambda r: (r.query_id, -r.score, r.vec_id)
    )


def test_segments_and_tiles_do_not_change_the_result(frame):
    vectors_df = frame(
        VECTOR_SCHEMA, enumerate(sample_vectors("uniform")[:400].tolist())
    )
    untiled_df, tiled_df = (
        find_nearest_neighbours(
            vectors_df,
            vectors_df,
            3,
            settings=CurveSettings(3, 0.7, 10, segment_rows=size),
        )
        for size in (4_096, 30)
    )
    assert_same_rows(tiled_df, untiled_df)


def test_handles_invalid_vectors_ties_duplicates_and_fewer_than_k_rows(frame):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [0.0, 1.0]),
        (2, [0.0, 2.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows = [
        (*row, "mine")
        for row in [*enumerate(invalid_vectors, 10), (None, [1.0, 0.0]), *valid_rows]
    ]
    vectors_df = frame(f"{VECTOR_SCHEMA}, score string", rows)
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id NOT IN (2, 3, 4)"), 5
    )
    assert_same_rows(neighbours_df, [(1, 1, 2, 0.0), (1, 2, 3, 0.0), (1, 3, 4, -1.0)])
    assert find_nearest_neighbours(vectors_df, vectors_df.limit(0), 5).isEmpty()
    assert find_nearest_neighbours(*[vectors_df.filter("vec_id = 1")] * 2, 5).isEmpty()
