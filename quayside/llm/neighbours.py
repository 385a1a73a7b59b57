"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with adaptive pruning.

Vectors are clustered by direction into inverted lists, which are stored in segments of bounded size. A query first
scans its nearest lists, then uses its k-th best score as the threshold for pruning candidates in its remaining lists.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from quayside.frames import aggregate, with_columns
from quayside.llm.dimension_scan import Matches, Rotation, Segment
from quayside.llm.documents import bounded_sample, deduplicate_by_id
from quayside.llm.tasks import Batches, map_batches, counts_to_offsets
from quayside.operators.sizing import coalesce_by_size
from quayside.session import ScratchFolder, materialize

_SEGMENT_SCHEMA = "list int, segment int, vec_ids binary, vectors binary, scale double, columns binary"
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROWS_PER_BATCH = 512
_KMEANS_ITERATIONS = 8


@dataclass
class _IndexMetadata:
    """Index metadata that is broadcast to the executors."""

    centroids: np.ndarray
    rotation: Rotation
    stored_type: type

    def matrix(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return _matrix(embeddings, self.centroids.shape[1])

    def lists_in_order(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        return np.argsort(
            -self.matrix(embeddings) @ self.centroids.T, axis=1, kind="stable"
        )

    def segments(self, rows: pa.Table | pa.RecordBatch) -> Iterable[Segment]:
        for i in range(len(rows)):
            row = rows.slice(i, 1).to_pylist()[0]
            vec_ids = np.frombuffer(row["vec_ids"], np.int64)
            vectors = np.frombuffer(row["vectors"], self.stored_type).reshape(
                len(vec_ids), -1
            )
            columns = np.frombuffer(row["columns"], np.float32).reshape(
                self.rotation.blocks, len(vec_ids), -1
            )
            yield Segment(vec_ids, vectors, row["scale"], columns)


class VectorIndex:
    """An index of all rows of `vectors` (`vec_id`, `embedding`), stored below `spark.checkpoint.dir`.

    The centroids, at most `max_lists`, are fitted to a sample of at most `max_sample` vectors; they are all that is
    broadcast. A task scans about `tile` vectors for about `tile` queries at most, however crowded their list is.

    As vectors and as queries, rows take no part if their id is null or their embedding is null, zero, or holds a null
    or non-finite component. Of rows that share an id, the one with the greatest embedding counts. Shorter embeddings
    are padded with zeros.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        max_lists: int = 4096,
        max_sample: int = 65_536,
        tile: int = 4096,
        seed: int = 0,
    ):
        spark = vectors.sparkSession
        vectors = _filter_valid_vectors(vectors)
        count, dimensions = vectors.selectExpr(
            "count(*)", "coalesce(max(size(embedding)), 1)"
        ).first()
        sample = (
            bounded_sample(vectors, max_sample, "vec_id").toArrow().sort_by("vec_id")
        )
        centroids = _fit_centroids(
            _matrix(sample["embedding"], dimensions),
            min(math.isqrt(count), max_lists),
            seed,
        )
        is_float32 = vectors.schema["embedding"].dataType.elementType == FloatType()
        layout = _IndexMetadata(
            centroids,
            Rotation(dimensions, seed),
            np.float32 if is_float32 else np.float64,
        )
        self._layout = layout_bc = spark.sparkContext.broadcast(layout)
        self._tile = tile

        def serialize_group(rows: pa.Table) -> pa.Table:
            return _serialize_segment(rows, layout_bc.value)

        with ScratchFolder(spark) as scratch:
            assigned = scratch.table(
                map_batches(
                    vectors,
                    f"{vectors.schema.toDDL()}, list int",
                    _assign_to_lists,
                    layout_bc,
                )
            )
            self._sizes = self._per_list(assigned)
            self._segment_counts = self._parts(self._sizes)
            segmented = with_columns(
                assigned,
                segment=f"CAST(pmod(xxhash64(vec_id), {self._segment_counts}) AS INT)",
            )
            serialized = segmented.groupBy("list", "segment").applyInArrow(
                serialize_group, _SEGMENT_SCHEMA
            )
            self._segments = materialize(coalesce_by_size(serialized, like=assigned))

    def search(
        self,
        queries: DataFrame,
        k: int,
        *,
        recall: float = 0.97,
        trial_queries: int = 256,
        deviations: float = 2.5,
    ) -> DataFrame:
        """Find the approximate k nearest neighbours of each query (`vec_id`, `embedding`), excluding its own id.

        Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the exact inner product in double precision. Ties
        go to the smaller id. Each query has k rows unless the index contains fewer candidates.

        The number of lists to probe is tuned to reach the target `recall` on a sample of `trial_queries` queries,
        using brute-force search as ground truth. A candidate is pruned when its partial distance exceeds the threshold
        by `deviations` standard deviations, which costs a fraction of a percent of recall by default.
        """
        queries = _filter_valid_vectors(queries)
        probes = self._probes_for(
            recall, bounded_sample(queries, trial_queries, "vec_id").toArrow(), k
        )
        initial_probes = math.ceil(probes / 16)
        with ScratchFolder(queries.sparkSession) as scratch:
            unbounded = with_columns(queries, floor="double('-inf')")
            first_pass = _rank_top_k(
                self._scan(unbounded, 0, initial_probes, k, deviations, scratch), k
            )
            first_pass = scratch.table(
                coalesce_by_size(first_pass, like=self._segments)
            )
            thresholds = first_pass.filter(f"rank = {k}").selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            second_pass = self._scan(
                queries.join(thresholds, "vec_id"),
                initial_probes,
                probes,
                k,
                deviations,
                scratch,
            )
            return materialize(
                _rank_top_k(first_pass.drop("rank").unionByName(second_pass), k)
            )

    def measured_recall(
        self, queries: DataFrame, results: DataFrame, k: int, trial_queries: int = 256
    ) -> float:
        """Estimate recall@k of `results` on a sample of `queries` drawn independently of the one `search` tunes on."""
        sample = bounded_sample(
            _filter_valid_vectors(queries), trial_queries, "vec_id, 'audit'"
        ).toArrow()
        ground_truth = queries.sparkSession.createDataFrame(
            self._brute_force(sample, k)
        )
        hits = results.join(
            F.broadcast(ground_truth), ["query_id", "vec_id"], "left_semi"
        ).count()
        return hits / total if (total := ground_truth.count()) else 1.0

    def _brute_force(self, queries: pa.Table, k: int) -> pa.Table:
        """Return the exact k nearest neighbours of a small set of queries, with each neighbour's list id."""
        queries_bc = self._segments.sparkSession.sparkContext.broadcast(queries)
        candidates = map_batches(
            self._segments,
            f"{_MATCH_SCHEMA}, list int",
            _brute_force_search,
            self._layout,
            queries_bc,
            k,
        )
        return _rank_top_k(candidates, k).toArrow()

    def _probes_for(self, recall: float, trial: pa.Table, k: int) -> int:
        trial = trial.sort_by("vec_id")
        ground_truth = self._brute_force(trial, k)
        if not len(ground_truth):
            return 1
        probe_ranks = np.argsort(
            self._layout.value.lists_in_order(trial["embedding"]), axis=1
        )
        query_indices = np.searchsorted(
            trial["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        return 1 + int(
            np.quantile(
                probe_ranks[query_indices, ground_truth["list"].to_numpy()],
                recall,
                method="higher",
            )
        )

    def _scan(
        self,
        queries: DataFrame,
        done: int,
        probes: int,
        k: int,
        deviations: float,
        scratch: ScratchFolder,
    ) -> DataFrame:
        """Return matches scoring above each query's `floor` in its nearest `probes` lists, skipping the first `done`."""
        layout = self._layout
        schema = f"{queries.schema.toDDL()}, lists array<int>"
        routed = map_batches(
            queries, schema, _route_queries, layout, self._sizes, done, probes, k
        )
        routed = scratch.table(coalesce_by_size(routed, like=self._segments))
        query_probes = routed.selectExpr(
            "vec_id", "embedding", "floor", "explode(lists) AS list"
        )
        num_tiles = self._parts(self._per_list(query_probes))
        query_probes = query_probes.selectExpr(
            "*",
            f"explode(sequence(0, {self._segment_counts} - 1)) AS segment",
            f"CAST(pmod(xxhash64(vec_id), {num_tiles}) AS INT) AS tile",
        )
        segments = self._segments.filter(f"{num_tiles} > 0").selectExpr(
            "*", f"explode(sequence(0, {num_tiles} - 1)) AS tile"
        )

        def scan_group(segment_rows: pa.Table, query_rows: pa.Table) -> pa.Table:
            return _scan_tile(segment_rows, query_rows, layout.value, k, deviations)

        keys = ["list", "segment", "tile"]
        return (
            segments.groupBy(*keys)
            .cogroup(query_probes.groupBy(*keys))
            .applyInArrow(scan_group, _MATCH_SCHEMA)
        )

    def _per_list(self, df: DataFrame) -> np.ndarray:
        counts = aggregate(df, ["list"], rows="count(*)").toArrow()
        return np.bincount(
            counts["list"].to_numpy(),
            counts["rows"].to_numpy(),
            len(self._layout.value.centroids),
        )

    def _parts(self, counts: np.ndarray) -> str:
        """Return a SQL expression for the number of tile-sized buckets that each `list` needs."""
        return f"array({', '.join(str(math.ceil(count / self._tile)) for count in counts)})[list]"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    df = vectors.selectExpr("CAST(vec_id AS BIGINT) AS vec_id", "embedding")
    return deduplicate_by_id(
        df.filter(f"{is_finite} AND exists(embedding, x -> x <> 0)"),
        "vec_id",
        "embedding",
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return matches.selectExpr("query_id", rank, "* EXCEPT (query_id)").filter(
        f"rank <= {k}"
    )


def _matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix, zero-padding or truncating each row to `dimensions`.

    Truncation does not affect scores, because all indexed vectors are zero beyond `dimensions`.
    """
    embeddings = (
        embeddings.combine_chunks()
        if isinstance(embeddings, pa.ChunkedArray)
        else embeddings
    )
    sizes = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), sizes.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :dimensions]


def _nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors, len(vectors) // _ROWS_PER_BATCH + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(1) for chunk in chunks])


def _fit_centroids(sample: np.ndarray, num_lists: int, seed: int) -> np.ndarray:
    """Fit centroids with spherical k-means, dropping empty clusters."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    sample = (sample / np.linalg.norm(sample, axis=1, keepdims=True)).astype(np.float32)
    centroids = sample[np.random.default_rng(seed).permutation(len(sample))[:num_lists]]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = np.unique(
            _nearest_centroids(sample, centroids), return_inverse=True
        )[1]
        sums = np.column_stack(
            [np.bincount(assignments, values) for values in sample.T]
        )
        centroids = (
            sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-30)
        ).astype(np.float32)
    return centroids.astype(np.float64)


def _assign_to_lists(batches: Batches, layout: Broadcast) -> Batches:
    for batch in batches:
        list_ids = _nearest_centroids(
            layout.value.matrix(batch["embedding"]), layout.value.centroids
        )
        yield batch.append_column("list", pa.array(list_ids.astype(np.int32)))


def _serialize_segment(rows: pa.Table, layout: _IndexMetadata) -> pa.Table:
    rows = rows.sort_by("vec_id")
    segment = Segment.of(
        rows["vec_id"].to_numpy(), layout.matrix(rows["embedding"]), layout.rotation
    )
    return pa.table(
        {
            "list": rows["list"][:1],
            "segment": rows["segment"][:1],
            "vec_ids": [segment.vec_ids.tobytes()],
            "vectors": [segment.vectors.astype(layout.stored_type).tobytes()],
            "scale": [segment.scale],
            "columns": [segment.columns.tobytes()],
        }
    )


def _route_queries(
    batches: Batches,
    layout: Broadcast,
    sizes: np.ndarray,
    done: int,
    probes: int,
    k: int,
) -> Batches:
    """Append the `lists` to probe for each query, going beyond `probes` if needed to cover more than k vectors."""
    for input_batch in batches:
        for batch in pa.table(input_batch).to_batches(_ROWS_PER_BATCH):
            order = layout.value.lists_in_order(batch["embedding"])
            probe_ranks = np.arange(order.shape[1])
            needs_candidates = np.cumsum(sizes[order], axis=1) - sizes[order] <= k
            already_probed = ((probe_ranks < done) | needs_candidates) & (done > 0)
            to_probe = (
                ((probe_ranks < probes) | needs_candidates)
                & ~already_probed
                & (sizes[order] > 0)
            )
            offsets = counts_to_offsets(to_probe.sum(1)).astype(np.int32)
            yield batch.append_column(
                "lists",
                pa.ListArray.from_arrays(offsets, order[to_probe].astype(np.int32)),
            )


def _scan_tile(
    segment_rows: pa.Table,
    query_rows: pa.Table,
    layout: _IndexMetadata,
    k: int,
    deviations: float,
) -> pa.Table:
    results = [_matches_to_batch(Matches.none(), np.empty(0, np.int64))]
    for segment in layout.segments(segment_rows):
        for batch in filter(len, query_rows.to_batches(_ROWS_PER_BATCH)):
            query_ids = batch["vec_id"].to_numpy()
            queries = layout.matrix(batch["embedding"])
            matches = segment.scan(
                query_ids,
                queries,
                batch["floor"].to_numpy(),
                k,
                layout.rotation,
                deviations,
            )
            results.append(_matches_to_batch(matches, query_ids))
    return pa.Table.from_batches(results)


def _brute_force_search(
    batches: Batches, layout: Broadcast, trial: Broadcast, k: int
) -> Batches:
    """Yield a superset of each trial query's top k matches in this partition."""
    query_ids = trial.value["vec_id"].to_numpy()
    queries = layout.value.matrix(trial.value["embedding"])
    top_scores = np.full((len(query_ids), k), -np.inf)
    for batch in batches:
        for segment, list_id in zip(layout.value.segments(batch), batch["list"]):
            scores = np.where(
                query_ids[:, None] == segment.vec_ids,
                -np.inf,
                queries @ segment.vectors.T,
            )
            indices = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            scores = np.take_along_axis(scores, indices, 1)
            top_scores = np.sort(np.hstack([top_scores, scores]))[:, -k:]
            in_top_k = (scores >= top_scores[:, :1]) & (scores > -np.inf)
            rows = _matches_to_batch(
                Matches(
                    np.nonzero(in_top_k)[0],
                    segment.vec_ids[indices[in_top_k]],
                    scores[in_top_k],
                ),
                query_ids,
            )
            yield rows.append_column("list", pa.repeat(list_id, len(rows)))


def _matches_to_batch(matches: Matches, query_ids: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "query_id": query_ids[matches.queries],
            "vec_id": matches.vec_ids,
            "score": matches.scores,
        }
    )
