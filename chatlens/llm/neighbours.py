"""Approximate nearest neighbour search by cosine similarity, using an inverted multi-index.

Each query probes cells in order of distance until it has enough candidates, which are then reranked exactly.
Adjacent cells are stored together in blocks of bounded size. To handle skew, large cells are split across blocks and
a hot block's queries are salted across tiles, so every task compares a bounded number of vectors.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.codebooks import (
    Codebooks,
    nearest_cells,
    rescale_vectors,
    l2_normalize,
)
from chatlens.llm.frames import Workspace, bounded_sample, lean_write, deduplicate_by_id
from chatlens.llm.words import to_matrix, concat_ranges, run_starts

# Caps the cell table, which is sent to every task, at 262,144 rows.
MAX_CENTROIDS = 512

_ENTRIES_PER_CELL = 16
_BATCH_ROWS = 256
_LANES_PER_NEIGHBOUR = 8
_RESULT_SCHEMA = "query_id long, vec_id long, score double, cell long"


class Calibration(NamedTuple):
    """The number of entries to scan per query, and the resulting ``recall`` against brute force on a sample."""

    depth: int
    recall: float


@dataclass(frozen=True)
class MultiIndex:
    """An inverted multi-index. ``entries`` holds each valid vector with its ``cell``; ``cell_sizes`` counts them.

    Input tables have ``vec_id`` and ``embedding`` columns. A vector is excluded from both entries and queries if it
    has no id, is null or all zeros, contains a null or non-finite value, or differs from the most common entry length.
    Rows with the same id are deduplicated, keeping the greatest vector.
    """

    entries: DataFrame
    dimensions: int
    codebooks: Codebooks
    cell_sizes: np.ndarray
    block_rows: int

    @classmethod
    def build(
        cls, vectors: DataFrame, max_sample: int = 20_000, block_rows: int = 1024
    ) -> "MultiIndex":
        """Fit the codebooks on at most ``max_sample`` vectors, then index all valid vectors."""
        valid_vectors = _clean_vectors(vectors)
        length_counts = valid_vectors.groupBy(
            F.size("embedding").alias("length")
        ).count()
        dimensions, n_vectors = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid_vectors = valid_vectors.where(F.size("embedding") == dimensions)
        sample = to_matrix(
            bounded_sample(valid_vectors, "vec_id", max_sample).toArrow()["embedding"],
            dimensions,
        )
        codebooks = Codebooks.fit(
            sample, min(math.isqrt(n_vectors // _ENTRIES_PER_CELL) + 1, MAX_CENTROIDS)
        )

        def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _slice_batches(batches):
                yield batch.append_column(
                    "cell",
                    pa.array(
                        codebooks.cells(to_matrix(batch["embedding"], dimensions))
                    ),
                )

        quantised = valid_vectors.mapInArrow(
            quantise, "vec_id long, embedding array<double>, cell long"
        )
        entries = Workspace(vectors.sparkSession).store(quantised).rows
        counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(codebooks.size**2, np.int64)
        cell_sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
        return cls(entries, dimensions, codebooks, cell_sizes, block_rows)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float = 0.97, max_sample: int = 200
    ) -> Calibration:
        """Find the minimum depth that reaches ``recall`` against brute force on up to ``max_sample`` queries."""
        sample = bounded_sample(
            self._usable_queries(queries), "vec_id", max_sample
        ).toArrow()
        ground_truth = self._brute_force(sample, k)
        if not len(ground_truth):
            return Calibration(1, 1.0)
        query_ids = ground_truth["query_id"].to_numpy()
        cells = ground_truth["cell"].to_numpy()
        depths = []
        distances = self.codebooks.distances(
            to_matrix(sample["embedding"], self.dimensions)
        )
        for query_id, first_dists, second_dists in zip(
            sample["vec_id"].to_pylist(), *distances
        ):
            cell_dists = np.add.outer(first_dists, second_dists).ravel()
            depths += [
                self.cell_sizes[cell_dists < cell_dists[cell]].sum() + 1
                for cell in cells[query_ids == query_id]
            ]
        depth = int(np.quantile(depths, recall, method="higher"))
        return Calibration(depth, float(np.mean(np.array(depths) <= depth)))

    def search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        """Find each query's top ``k`` neighbours in the cells holding its first ``depth`` entries, excluding its own id.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the exact cosine. Ties go to the smaller id.
        A query gets fewer than ``k`` rows only if the index has too few entries.
        """
        return self._search(self._usable_queries(queries), k, depth).drop("cell")

    def _usable_queries(self, queries: DataFrame) -> DataFrame:
        return _clean_vectors(queries).where(F.size("embedding") == self.dimensions)

    def _brute_force(self, sample: pa.Table, k: int) -> pa.Table:
        """Find exact neighbours for a bounded query sample, which is sent to every task to avoid shuffling entries."""
        dimensions = self.dimensions
        block_rows = self.block_rows

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entries in _slice_batches(batches, block_rows):
                for queries in _slice_batches([sample], block_rows):
                    yield from _rerank(
                        queries, pa.table(entries), dimensions, k
                    ).to_batches()

        with lean_write(self.entries.sparkSession):
            return _rank_top_k(
                self.entries.mapInArrow(score_batches, _RESULT_SCHEMA), k
            ).toArrow()

    def _search(self, queries: DataFrame, k: int, depth: int) -> DataFrame:
        spark = queries.sparkSession
        dimensions = self.dimensions
        workspace = Workspace(queries.sparkSession)
        layout = _Layout.of(self.cell_sizes, self.block_rows)
        probes = workspace.store(
            _plan_probes(queries, self.codebooks, layout, dimensions, max(depth, k + 1))
        ).rows
        n_tiles = F.ceil(F.count("*") / self.block_rows).alias("n_tiles")
        tile_counts = workspace.store(probes.groupBy("block").agg(n_tiles)).lookup()
        salted_queries = probes.join(tile_counts, "block").withColumn(
            "tile", F.pmod(F.xxhash64("vec_id"), "n_tiles")
        )

        cells = pa.table(
            {
                "cell": np.arange(len(layout.sizes)),
                "first_block": layout.firsts,
                "n_blocks": layout.spans,
            }
        )
        replicated_entries = (
            self.entries.join(F.broadcast(spark.createDataFrame(cells)), "cell")
            .withColumn(
                "block", F.col("first_block") + F.pmod(F.xxhash64("vec_id"), "n_blocks")
            )
            .join(tile_counts, "block")
            .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("n_tiles") - 1)))
        )

        def rerank(tile_queries: pa.Table, entries: pa.Table) -> pa.Table:
            return _rerank(tile_queries, entries, dimensions, k)

        groups = [
            df.toDF(*df.columns).groupBy("block", "tile")
            for df in (salted_queries, replicated_entries)
        ]
        return _rank_top_k(
            groups[0].cogroup(groups[1]).applyInArrow(rerank, _RESULT_SCHEMA), k
        )


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = 0.97
) -> DataFrame:
    """Index the vectors and search at a depth calibrated for ``recall``. ``sample_recall`` is the measured recall."""
    index = MultiIndex.build(vectors)
    calibration = index.calibrate(queries, k, recall)
    return index.search(queries, k, calibration.depth).withColumn(
        "sample_recall", F.lit(calibration.recall)
    )


class _Layout(NamedTuple):
    """The entry count, first block and number of blocks for each cell."""

    sizes: np.ndarray
    firsts: np.ndarray
    spans: np.ndarray

    @classmethod
    def of(cls, sizes: np.ndarray, block_rows: int) -> "_Layout":
        return cls(
            sizes, (np.cumsum(sizes) - sizes) // block_rows, sizes // block_rows + 1
        )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return deduplicate_by_id(df, "vec_id", "embedding").where(
        is_finite & F.exists("embedding", lambda x: x != 0)
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch | pa.Table], max_rows: int = _BATCH_ROWS
) -> Iterator:
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score", "cell"
    ).where(F.col("rank") <= k)


def _plan_probes(
    queries: DataFrame,
    codebooks: Codebooks,
    layout: _Layout,
    dimensions: int,
    depth: int,
) -> DataFrame:
    """Return one row per query and ``block`` to probe, with the ``cells`` to scan in that block."""

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = layout.sizes.tolist()
        for batch in _slice_batches(batches):
            for query_idx, distances in enumerate(
                zip(*codebooks.distances(to_matrix(batch["embedding"], dimensions)))
            ):
                n_candidates, probed_cells = 0, []
                for cell in nearest_cells(*distances):
                    if sizes[cell]:
                        probed_cells.append(cell)
                        if (n_candidates := n_candidates + sizes[cell]) >= depth:
                            break
                cells = np.sort(np.array(probed_cells, np.int64))
                blocks = concat_ranges(layout.firsts[cells], layout.spans[cells])
                cells = np.repeat(cells, layout.spans[cells])
                starts = np.flatnonzero(run_starts(blocks))
                cells_per_block = pa.ListArray.from_arrays(
                    np.append(starts, len(cells)).astype(np.int32), cells
                )
                query = batch.take(np.full(len(starts), query_idx))
                yield query.append_column(
                    "block", pa.array(blocks[starts])
                ).append_column("cells", cells_per_block)

    return queries.mapInArrow(
        generate_probes,
        "vec_id long, embedding array<double>, block long, cells array<long>",
    )


def _rerank(queries: pa.Table, entries: pa.Table, dimensions: int, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries in one block, restricted to its ``cells`` if that column exists."""
    entries = entries.sort_by("cell")
    query_ids = queries["vec_id"].to_numpy()
    vec_ids = entries["vec_id"].to_numpy()
    cells = entries["cell"].to_numpy()
    query_vecs, entry_vecs = (
        rescale_vectors(to_matrix(table["embedding"], dimensions))
        for table in (queries, entries)
    )
    query_unit_vecs = l2_normalize(query_vecs)
    entry_unit_vecs = l2_normalize(entry_vecs)

    approx_scores = np.full((len(queries), len(entries) + k), -np.inf)
    if "cells" in queries.column_names:
        probed_cells = pc.list_flatten(queries["cells"]).to_numpy()
        query_indices = np.repeat(
            np.arange(len(queries)), pc.list_value_length(queries["cells"]).to_numpy()
        )
        for cell, start, count in zip(
            *np.unique(cells, return_index=True, return_counts=True)
        ):
            rows = query_indices[probed_cells == cell]
            approx_scores[rows, start : start + count] = (
                query_unit_vecs[rows] @ entry_unit_vecs[start : start + count].T
            )
    else:
        approx_scores[:, : len(entries)] = query_unit_vecs @ entry_unit_vecs.T
    _, self_match_rows, self_match_columns = np.intersect1d(
        query_ids, vec_ids, return_indices=True
    )
    approx_scores[self_match_rows, self_match_columns] = -np.inf

    # Floating-point rounding in a matrix product varies by row. Rescore candidates near or above the top-k cutoff in a
    # fixed order, so that identical vectors get identical scores and ties are broken by id.
    rows, columns = np.divmod(
        np.flatnonzero(approx_scores > _top_k_lower_bound(approx_scores, k) - 1e-9),
        approx_scores.shape[1],
    )
    scores = np.empty(len(rows))
    for chunk in np.array_split(np.arange(len(rows)), len(rows) // 4096 + 1):
        scores[chunk] = (query_vecs[rows[chunk]] * entry_vecs[columns[chunk]]).sum(
            axis=1
        )
    scores /= (
        np.linalg.norm(query_vecs, axis=1)[rows]
        * np.linalg.norm(entry_vecs, axis=1)[columns]
    )
    top_k = np.lexsort((vec_ids[columns], -scores, rows))[
        concat_ranges(0, np.bincount(rows)) < k
    ]
    rows, columns = rows[top_k], columns[top_k]
    return pa.table(
        {
            "query_id": query_ids[rows],
            "vec_id": vec_ids[columns],
            "score": scores[top_k],
            "cell": cells[columns],
        }
    )


def _top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's top ``k`` scores that few other scores reach.

    The bound is the ``k``-th largest of the maxima of interleaved lanes, which avoids partitioning a copy of the row.
    """
    n_lanes = min(_LANES_PER_NEIGHBOUR * max(k, 1), scores.shape[1])
    lane_length = scores.shape[1] // n_lanes
    maxima = (
        scores[:, : lane_length * n_lanes]
        .reshape(len(scores), lane_length, n_lanes)
        .max(axis=1)
    )
    maxima.partition(-k, axis=1)
    return maxima[:, [-k]]
