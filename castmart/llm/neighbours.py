"""Approximate nearest neighbour search by cosine similarity, using shifted Hilbert curves.

Each curve projects the unit vectors onto a few axes, shifts them and orders them along a Hilbert
curve (Liao, Lopez and Leutenegger, "High dimensional similarity search with space filling curves",
2001). The orderings are range-partitioned into segments. A query probes a window around its own key
and around the keys of a few shifted copies, and is routed to the segments those windows overlap.
Candidates are reranked by exact cosine similarity, and the results from all curves are merged.

The number and width of the windows are tuned on a bounded sample of the queries, by choosing the
cheapest configuration that reaches the target recall against brute force. For clustered vectors
only a tiny fraction of the rows is scanned. Unstructured vectors require a large fraction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    dense_rank,
    desc,
    explode,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from castmart.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    expand_ranges,
    find_runs,
)
from castmart.llm.batches import (
    ddl_to_arrow_schema,
    to_record_batch,
    map_groups,
    map_slices,
)
from castmart.llm.curves import HilbertCurves, l2_normalise
from castmart.llm.sampling import bounded_sample
from castmart.operators.frames import create_empty_df
from castmart.operators.skew import LookupTable

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_PROBE_COUNTS = (1, 4, 16, 64, 128)
# Computing one more probe costs about as much as comparing this many rows.
_ROWS_PER_PROBE = 8
_VECTOR_BATCH_SIZE = 256


@dataclass(frozen=True)
class CurveSettings:
    """The number of ``curves``, each of which shuffles the rows once, and the target ``recall``.

    The axes and the key ranges are fitted on at most ``sample_rows`` rows, and recall is measured
    on at most ``sample_queries`` queries. Every row is indexed. A task holds about ``segment_rows``
    rows at a time.
    """

    curves: int = 5
    recall: float = 0.96
    sample_rows: int = 16_384
    sample_queries: int = 256
    segment_rows: int = 4_096
    seed: int = 0


def find_nearest_neighbours(
    rows: DataFrame,
    queries: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: CurveSettings = CurveSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact cosine similarity in double precision. Ties go to the smaller id, rows
    with the query's own id are excluded, and duplicate ids count once, with their best score.
    Null ids are ignored, as are vectors that are null, zero, contain a null or non-finite value, or
    differ from the most common dimension in ``rows``. If either input is empty, so is the result.
    """
    rows = _filter_valid_vectors(rows, id_col, vector_col)
    queries = _filter_valid_vectors(queries, id_col, vector_col)
    length_counts = rows.groupBy(size("vector").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return _ranked(create_empty_df(rows.sparkSession, _RESULT_SCHEMA), k)

    has_valid_dim = size("vector") == most_common.length
    rows = _drop_excess_duplicates(rows.filter(has_valid_dim), k)
    queries = queries.filter(has_valid_dim)
    sample = _to_matrix(bounded_sample(rows, settings.sample_rows).toArrow())
    curves = HilbertCurves(sample, settings.curves, settings.seed)
    radii = _estimate_probe_radii(
        rows, queries, curves, k, most_common["count"], settings
    )
    tiled_df = _place(
        rows, queries, curves, radii, most_common["count"], settings.segment_rows
    )
    tile_keys = ["curve", "segment", "row_lane", "query_lane"]
    candidates = map_groups(
        tiled_df, tile_keys, partial(_search_tile, k), _RESULT_SCHEMA
    )
    return _ranked(
        candidates.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")), k
    )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = df.select(
        col(id_col).cast("long").alias("id"), col(vector_col).alias("vector")
    )
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.filter(col("id").isNotNull() & (log(squared_norm) < float("inf")))


def _drop_excess_duplicates(rows: DataFrame, k: int) -> DataFrame:
    """Keep the ``k + 1`` smallest ids per distinct vector, as the rest always lose the tie-break.

    Duplicates are detected by 128-bit hash to avoid shuffling the vectors.
    """
    hashed = rows.withColumn(
        "hash", array(xxhash64("vector"), xxhash64(lit(1), "vector"))
    )
    rank = dense_rank().over(Window.partitionBy("hash").orderBy("id")).alias("place")
    ranked = hashed.select("hash", col("id").alias("last_id"), rank)
    cutoff_ids = LookupTable(ranked.filter(col("place") == k + 1).distinct(), ["hash"])
    return (
        cutoff_ids.attach(hashed)
        .filter("last_id IS NULL OR id <= last_id")
        .select(rows.columns)
    )


def _estimate_probe_radii(
    rows: DataFrame,
    queries: DataFrame,
    curves: HilbertCurves,
    k: int,
    n_rows: int,
    settings: CurveSettings,
) -> np.ndarray:
    """Return the window radius, in curve marks, of each probe needed to reach the target recall."""
    sample = bounded_sample(queries, settings.sample_queries).toArrow()
    if not sample.num_rows:
        return np.array([k + 1])
    query_ids = sample["id"].to_numpy()
    query_vectors = _to_matrix(sample)
    first, last = curves.probes(query_vectors, _PROBE_COUNTS[-1])
    probe_counts = np.minimum(_PROBE_COUNTS, first.shape[2])

    def search_exact(batch: pa.RecordBatch) -> list:
        ids = batch["id"].to_numpy()
        vectors = _to_matrix(batch)
        query_idx, row_idx, scores = _rerank(
            query_ids, query_vectors, ids, vectors, repeat(slice(None)), k
        )
        positions = curves.places(ids[row_idx], vectors[row_idx])[:, :, None]
        probe_distances = np.maximum(
            first[:, query_idx] - positions, positions - last[:, query_idx]
        ).min(axis=0)
        min_distances = np.minimum.accumulate(probe_distances, axis=1)[
            :, probe_counts - 1
        ]
        return [query_ids[query_idx], ids[row_idx], scores, min_distances.tolist()]

    ground_truth = _ranked(
        map_slices(rows, "vector", search_exact, f"{_RESULT_SCHEMA}, away array<long>"),
        k,
    )
    distances = ground_truth.select("away").toArrow()["away"].to_pylist() or [
        [0] * len(probe_counts)
    ]
    radii = np.maximum(
        np.quantile(distances, settings.recall, axis=0, method="higher"), 0
    )
    window_rows = (2 * radii + 1) * n_rows / curves.marks.shape[1]
    best = np.argmin(probe_counts * (window_rows + _ROWS_PER_PROBE))
    # Keep the query's own window wide enough to return k results.
    return np.array(
        [max(radii[best], k + 1), *[radii[best]] * (probe_counts[best] - 1)]
    )


def _place(
    rows: DataFrame,
    queries: DataFrame,
    curves: HilbertCurves,
    reaches: np.ndarray,
    n_rows: int,
    tile_size: int,
) -> DataFrame:
    """Assign rows to one segment per curve, and queries to every segment their windows overlap.

    A segment is a range of curve positions. If it would exceed ``tile_size`` rows or queries, it is
    split into tiles: each side is salted by id and replicated across the other side's salt values.
    """
    n_marks = curves.marks.shape[1]
    span = max(1, n_marks * tile_size // n_rows)
    query_fraction = min(1, (span + 2 * reaches).sum() / n_marks)
    loads = {
        "row_lane": n_rows * span // n_marks,
        "query_lane": queries.count() * query_fraction,
    }
    salt_counts = {
        name: max(1, int(-(-load // tile_size))) for name, load in loads.items()
    }

    def assign_tiles(df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        schema = "curve int, segment int, firsts array<int>, lasts array<int>"
        schema += f", {df.schema.toDDL()}"
        assign_fn = partial(
            _assign_windows, curves, reaches if df is queries else None, span
        )
        return df.mapInArrow(
            partial(assign_fn, ddl_to_arrow_schema(schema)), schema
        ).withColumns(
            {
                "is_query": lit(df is queries),
                salt_col: pmod(F.hash("id"), lit(salt_counts[salt_col])),
                other_salt_col: explode(
                    sequence(lit(0), lit(salt_counts[other_salt_col] - 1))
                ),
            }
        )

    return assign_tiles(rows, *salt_counts).unionByName(
        assign_tiles(queries, *reversed(salt_counts))
    )


def _assign_windows(
    curves: HilbertCurves,
    reaches: np.ndarray | None,
    span: int,
    layout: pa.Schema,
    batches: Iterable,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per vector, curve and segment, with the windows that overlap that segment.

    ``reaches`` holds the probe radii. If it is None, the window is the vector's own curve position.
    """
    n_segments = curves.marks.shape[1] // span + 1
    for batch in batches:
        for start in range(0, len(batch), _VECTOR_BATCH_SIZE):
            chunk = batch[start : start + _VECTOR_BATCH_SIZE]
            if reaches is None:
                first = last = curves.places(chunk["id"].to_numpy(), _to_matrix(chunk))[
                    :, :, None
                ]
            else:
                first, last = curves.windows(_to_matrix(chunk), reaches)
            windows_per_vector = first.shape[2]
            first = first.ravel()
            last = last.ravel()
            window_idx, segment = expand_ranges(
                first // span, last // span - first // span + 1
            )
            window_keys = window_idx // windows_per_vector * n_segments + segment
            window_idx = window_idx[np.argsort(window_keys)]
            group_keys, offsets = find_runs(np.sort(window_keys))
            curve, row_idx = np.divmod(group_keys // n_segments, len(chunk))
            windows = to_list_array(offsets, first[window_idx]), to_list_array(
                offsets, last[window_idx]
            )
            yield to_record_batch(
                [
                    curve,
                    group_keys % n_segments,
                    *windows,
                    *chunk.take(row_idx).columns,
                ],
                layout,
            )


def _search_tile(k: int, tile: pa.RecordBatch) -> list:
    """Return the top ``k`` candidates in a tile for each query assigned to it."""
    is_query = tile["is_query"]
    rows = tile.filter(pc.invert(is_query))
    queries = tile.filter(is_query)
    if not (len(rows) and len(queries)):
        return [[], [], []]
    rows = rows.take(pc.sort_indices(rows["firsts"].flatten()))
    positions = rows["firsts"].flatten().to_numpy()
    starts = np.searchsorted(positions, queries["firsts"].flatten(), "left")
    lengths = np.searchsorted(positions, queries["lasts"].flatten(), "right") - starts
    candidates = (
        np.unique(expand_ranges(starts[a:b], lengths[a:b])[1])
        for a, b in pairwise(lengths_to_offsets(queries["firsts"].value_lengths()))
    )
    query_ids = queries["id"].to_numpy()
    ids = rows["id"].to_numpy()
    query_idx, row_idx, scores = _rerank(
        query_ids, _to_matrix(queries), ids, _to_matrix(rows), candidates, k
    )
    return [query_ids[query_idx], ids[row_idx], scores]


def _rerank(
    query_ids: np.ndarray,
    query_vectors: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    candidates: Iterable[np.ndarray | slice],
    k: int,
) -> list[np.ndarray]:
    """Return the query index, row index and cosine score of each query's top ``k`` candidates."""
    unit_vectors = l2_normalise(vectors)
    row_indices = np.arange(len(ids))
    results = []
    for query_idx, (unit_query, selection) in enumerate(
        zip(l2_normalise(query_vectors), candidates)
    ):
        # Matmul rounding depends on row position; einsum gives identical vectors identical scores.
        scores = np.einsum("ij,j->i", unit_vectors[selection], unit_query)
        top_k = []
        seen_ids = {query_ids[query_idx]}
        candidate_ids = ids[selection]
        for idx in np.lexsort([candidate_ids, -scores]):
            if candidate_ids[idx] not in seen_ids:
                seen_ids.add(candidate_ids[idx])
                top_k.append(idx)
                if len(top_k) == k:
                    break
        results.append(
            (
                np.full(len(top_k), query_idx),
                row_indices[selection][top_k],
                scores[top_k],
            )
        )
    return [np.concatenate(column) for column in zip(*results)]


def _ranked(df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return df.select("query_id", rank.alias("rank"), *df.columns[1:]).filter(
        f"rank <= {k:d}"
    )


def _to_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
