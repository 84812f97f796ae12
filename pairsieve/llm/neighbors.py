"""Approximate nearest neighbor search by cosine similarity, using learned partitions.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search": the k-NN
graph of a sample is split into balanced partitions, and a small classifier extends them to the whole space. Every row
is indexed in its most probable partition. A query probes several of its most probable partitions and reranks their
rows by exact cosine similarity. The probe count is calibrated against brute-force search to reach a target recall.

Queries and rows are compared in tiles of bounded size, so partitions may be arbitrarily skewed on either side.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    sequence,
    size,
    xxhash64,
)

from pairsieve.llm.routing import Router, balanced_partition, train_router
from pairsieve.llm.rows import (
    bounded_sample,
    deduplicate_by_key,
    pack_rows,
    unpack_rows,
)
from pairsieve.operators.skew import first_per_group
from pairsieve.session import checkpoint

GRAPH_DEGREE = 10
SAMPLE_ROWS_PER_PARTITION = 16
TILE_ROWS = 4096
TILE_QUERIES = 4096
# Batch sizes for processing vectors and vector pairs within a task.
VECTOR_BATCH_SIZE = 256
PAIR_BATCH_SIZE = 8192

_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, partition bigint"


class PartitionIndex:
    """A nearest neighbor index over the valid rows of ``embeddings``, which has ``vec_id`` and ``embedding`` columns.

    k              number of neighbors returned per query
    target_recall  queries probe the fewest partitions needed for the calibration queries to reach this recall
    sample_size    maximum number of rows used to build the graph and train the classifier
    calibration    maximum number of rows used as brute-force queries, against all rows, to measure recall

    Only vectors of the same dimension are compared. The most common dimension, and any dimension with more rows than
    fit in a tile, gets its own learned partitions. The remaining rare dimensions use exact search.

    ``partitions`` and ``probes`` are the partition count and per-query probe count for the most common dimension.
    ``recall`` is the lowest recall measured for any dimension.

    A row is skipped if its id is null, or its vector is null, zero or has a null or non-finite component. Duplicate ids
    resolve to the first row in text order. Other columns are ignored, and an empty index returns no results.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        k: int = 5,
        target_recall: float = 0.97,
        sample_size: int = 16_384,
        calibration: int = 512,
        seed: int = 0,
    ):
        if min(k, sample_size, calibration) < 1 or not 0 < target_recall <= 1:
            raise ValueError(
                "k, sample_size and calibration must be positive, and target_recall in (0, 1]"
            )
        self.k = k
        vectors_df = _select_valid_vectors(embeddings)
        dim_counts = (
            vectors_df.groupBy(size("embedding").alias("length")).count().collect()
        )
        dim_counts = sorted(dim_counts, key=lambda row: (-row[1], row[0])) or [(1, 0)]
        self._learned = [
            _FixedDimensionIndex(
                vectors_df,
                length,
                row_count,
                k,
                target_recall,
                sample_size,
                calibration,
                seed,
            )
            for rank, (length, row_count) in enumerate(dim_counts)
            if rank == 0 or row_count > TILE_ROWS
        ]
        self._rare = dict(dim_counts[len(self._learned) :])
        self._rare_rows = self._by_rare_length(vectors_df)
        self.partitions, self.probes = (
            self._learned[0].partitions,
            self._learned[0].probes,
        )
        self.recall = min(index.recall for index in self._learned)

    def search(self, queries: DataFrame) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for the ``k`` nearest neighbors found for each valid query.

        The score is the cosine similarity in double precision. Ties go to the smaller id, and a query never matches its
        own id. A query probes extra partitions if needed to get ``k`` candidates, so it returns fewer only when the
        index has too few rows of its dimension.
        """
        queries = _select_valid_vectors(queries)
        candidate_dfs = [index.candidates(queries) for index in self._learned]
        if self._rare:
            probes_df = self._by_rare_length(queries)
            sizes = np.array(list(self._rare.values()))
            candidate_dfs.append(
                _tiled_top_k(
                    probes_df,
                    _partition_sizes(probes_df, len(sizes)),
                    self._rare_rows,
                    sizes,
                    self.k,
                )
            )
        top_k_df = _top_k_per_query(reduce(DataFrame.union, candidate_dfs), self.k)
        return top_k_df.select("query_id", col("rank").cast("int"), "vec_id", "score")

    def _by_rare_length(self, vectors_df: DataFrame) -> DataFrame:
        position = expr(
            f"array_position(array({', '.join(map(str, self._rare))}), size(embedding))"
        )
        return vectors_df.withColumn("partition", position - 1).filter("partition >= 0")


class _FixedDimensionIndex:
    """A learned partition index over the vectors of a single dimension."""

    def __init__(
        self,
        vectors_df: DataFrame,
        length: int,
        row_count: int,
        k: int,
        target_recall: float,
        sample_size: int,
        calibration: int,
        seed: int,
    ):
        self.k, self._length = k, length
        same_dim_df = vectors_df.filter(size("embedding") == length)

        def collect_sample(max_rows: int, salt: str) -> pa.Table:
            sample_hash = xxhash64(lit(f"{salt} {seed}"), "vec_id")
            return (
                bounded_sample(same_dim_df, row_count, max_rows, sample_hash)
                .toArrow()
                .sort_by("vec_id")
            )

        self._router = _fit_router(
            same_dim_df.sparkSession,
            collect_sample(sample_size, "fit"),
            row_count,
            length,
            seed,
        )
        self.partitions = len(self._router.offsets)
        self._rows = checkpoint(
            _route_to_partitions(same_dim_df, self._router, probes=1)
        )
        self._sizes = _partition_sizes(self._rows, self.partitions)
        self.probes, self.recall = self._calibrate(
            collect_sample(calibration, "calibrate"), target_recall
        )

    def candidates(self, queries: DataFrame) -> DataFrame:
        """Return the top-k candidates from each probed tile for the queries of this dimension."""
        same_dim_df = queries.filter(size("embedding") == self._length)
        probes_df = checkpoint(
            _route_to_partitions(
                same_dim_df, self._router, self.probes, self._sizes, self.k + 1
            )
        )
        return _tiled_top_k(
            probes_df,
            _partition_sizes(probes_df, self.partitions),
            self._rows,
            self._sizes,
            self.k,
        )

    def _calibrate(self, queries: pa.Table, target_recall: float) -> tuple[int, float]:
        """Return the smallest probe count that reaches ``target_recall``, and its measured recall.

        A true neighbor is found once its partition is probed, so one brute-force search evaluates every probe count.
        """
        ground_truth = _brute_force_knn(queries, self._rows, self.k).toArrow()
        if not len(ground_truth):
            return 1, 1.0
        probe_ranks = np.argsort(
            self._router.ranking(
                _l2_normalize(_to_scaled_matrix(queries["embedding"], self._length))
            ),
            axis=1,
        )
        query_idx = np.searchsorted(
            queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        required_ranks = probe_ranks[query_idx, ground_truth["partition"].to_numpy()]
        recalls = np.bincount(required_ranks).cumsum() / len(required_ranks)
        cutoff_rank = int(np.searchsorted(recalls, target_recall))
        return cutoff_rank + 1, float(recalls[cutoff_rank])


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return the rows with a non-null id and a finite, nonzero vector, deduplicated by id."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = embeddings.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    packed_df = pack_rows(
        valid_df.select(col("vec_id").cast("bigint"), "embedding"), key=col("vec_id")
    )
    return checkpoint(unpack_rows(deduplicate_by_key(packed_df, packed_df)))


def _fit_router(
    spark: SparkSession, sample: pa.Table, row_count: int, length: int, seed: int
) -> Router:
    """Train a router with about ``sqrt(row_count)`` partitions, capped by what the sample size can support."""
    levels = int(
        math.log2(
            max(min(math.isqrt(row_count), len(sample) // SAMPLE_ROWS_PER_PARTITION), 1)
        )
    )
    if not levels:
        return Router(np.zeros((length, 1)), np.zeros(1))
    neighbors = _build_knn_graph(spark, sample)
    unit_vectors = _l2_normalize(_to_scaled_matrix(sample["embedding"], length))
    rng = np.random.default_rng(seed)
    labels = balanced_partition(neighbors, levels, rng)
    return train_router(
        unit_vectors, np.column_stack([labels, labels[neighbors]]), 2**levels, rng
    )


def _route_to_partitions(
    df: DataFrame,
    router: Router,
    probes: int,
    sizes: np.ndarray | None = None,
    min_candidates: int = 0,
) -> DataFrame:
    """Emit one row for each of a vector's top ``probes`` partitions.

    If ``sizes`` is given, more partitions are added until their total size reaches ``min_candidates``.
    """

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), VECTOR_BATCH_SIZE):
                chunk = batch.slice(offset, VECTOR_BATCH_SIZE)
                ranking = router.ranking(
                    _l2_normalize(
                        _to_scaled_matrix(chunk["embedding"], len(router.weights))
                    )
                )
                min_probes = (
                    0
                    if sizes is None
                    else (sizes[ranking].cumsum(axis=1) < min_candidates).sum(axis=1)
                    + 1
                )
                partition_ids = [
                    ranked[:count]
                    for ranked, count in zip(
                        ranking, np.full(len(chunk), probes).clip(min_probes)
                    )
                ]
                yield chunk.append_column(
                    "partition", pa.array(partition_ids, pa.list_(pa.int64()))
                )

    schema = f"vec_id bigint, embedding {df.schema['embedding'].dataType.simpleString()}, partition array<bigint>"
    return df.mapInArrow(route_batches, schema).withColumn(
        "partition", explode("partition")
    )


def _partition_sizes(df: DataFrame, partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(partitions)])


def _build_knn_graph(spark: SparkSession, sample: pa.Table) -> np.ndarray:
    """Return the indices of each row's nearest neighbors in a sample sorted by id. Rows are split across tasks."""
    index_table = sample.append_column("partition", pa.repeat(0, len(sample)))

    def find_neighbors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_k_in_tile(
                pa.table(batch), index_table, GRAPH_DEGREE
            ).to_batches()

    edges = (
        spark.createDataFrame(sample)
        .mapInArrow(find_neighbors, _RESULT_SCHEMA)
        .toArrow()
    )
    neighbor_ids = edges.sort_by([("query_id", "ascending"), ("vec_id", "ascending")])[
        "vec_id"
    ].to_numpy()
    return np.searchsorted(sample["vec_id"].to_numpy(), neighbor_ids).reshape(
        len(sample), GRAPH_DEGREE
    )


def _brute_force_knn(queries: pa.Table, index_df: DataFrame, k: int) -> DataFrame:
    """Return the exact nearest neighbors of a bounded query sample, which is sent to every task in the closure."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), TILE_ROWS):
                yield from _top_k_in_tile(
                    queries, pa.table(batch.slice(offset, TILE_ROWS)), k
                ).to_batches()

    return _top_k_per_query(index_df.mapInArrow(scan_batches, _RESULT_SCHEMA), k)


def _top_k_per_query(candidates_df: DataFrame, k: int) -> DataFrame:
    return first_per_group(candidates_df, ["query_id"], [desc("score"), "vec_id"], k)


def _tiled_top_k(
    probes_df: DataFrame,
    query_counts: np.ndarray,
    index_df: DataFrame,
    row_counts: np.ndarray,
    k: int,
) -> DataFrame:
    """Split each partition into a grid of tiles and return each query's top ``k`` rows per tile.

    Queries are bucketed along ``down`` and indexed rows along ``across``, using as many buckets as their counts need.
    """

    def bucket_count(counts: np.ndarray, bucket_size: int) -> Column:
        return expr(
            f"array({', '.join(map(str, np.maximum(-(-counts // bucket_size), 1)))})"
        )[col("partition")]

    def group_by_tile(
        df: DataFrame,
        hash_col: str,
        num_buckets: Column,
        replica_col: str,
        num_replicas: Column,
    ) -> GroupedData:
        bucketed_df = df.withColumn(hash_col, pmod(F.hash("vec_id"), num_buckets))
        replicated_df = bucketed_df.withColumn(
            replica_col, explode(sequence(lit(0), num_replicas - 1))
        )
        return replicated_df.groupBy("partition", "down", "across")

    n_across = bucket_count(row_counts, TILE_ROWS)
    n_down = bucket_count(query_counts, TILE_QUERIES)
    cogrouped = group_by_tile(probes_df, "down", n_down, "across", n_across).cogroup(
        group_by_tile(index_df, "across", n_across, "down", n_down)
    )
    return cogrouped.applyInArrow(
        lambda query_table, index_table: _top_k_in_tile(query_table, index_table, k),
        _RESULT_SCHEMA,
    )


def _top_k_in_tile(query_table: pa.Table, index_table: pa.Table, k: int) -> pa.Table:
    """Shortlist candidates by matrix product, with a tolerance for rounding error, then rerank by exact score."""
    index_table = _limit_duplicate_vectors(index_table, k + 1)
    query_ids = query_table["vec_id"].to_numpy()
    vec_ids = index_table["vec_id"].to_numpy()
    results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    if len(query_table) and len(index_table):
        length = len(query_table["embedding"][0])
        queries = _to_scaled_matrix(query_table["embedding"], length)
        vectors = _to_scaled_matrix(index_table["embedding"], length)
        unit_vectors = _l2_normalize(vectors)
        kth = max(len(index_table) - k, 0)
        for offset in range(0, len(query_table), VECTOR_BATCH_SIZE):
            batch = slice(offset, offset + VECTOR_BATCH_SIZE)
            is_not_self = query_ids[batch, None] != vec_ids
            approx_scores = np.where(
                is_not_self, _l2_normalize(queries[batch]) @ unit_vectors.T, -2.0
            )
            query_idx, row_idx = np.nonzero(
                is_not_self
                & (
                    approx_scores
                    >= np.partition(approx_scores, kth, axis=1)[:, kth, None] - 1e-9
                )
            )
            chunks = (
                slice(start, start + PAIR_BATCH_SIZE)
                for start in range(0, len(row_idx) + 1, PAIR_BATCH_SIZE)
            )
            scores = np.concatenate(
                [
                    _cosines(queries[batch][query_idx[chunk]], vectors[row_idx[chunk]])
                    for chunk in chunks
                ]
            )
            order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
            top_k = order[
                np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
            ]
            results.append((query_idx[top_k] + offset, row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*results))
    partitions = index_table["partition"].to_numpy()
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[row_idx],
            "score": scores,
            "partition": partitions[row_idx],
        }
    )


def _limit_duplicate_vectors(table: pa.Table, count: int) -> pa.Table:
    """Keep the ``count`` smallest ids per distinct vector. Duplicates tie on score, so the rest always rank lower."""
    if len(table) <= count:
        return table
    values = pc.list_flatten(table["embedding"]).to_numpy()
    _, group_ids = np.unique(
        values.view(f"V{values.nbytes // len(table)}"), return_inverse=True
    )
    order = np.lexsort((table["vec_id"].to_numpy(), group_ids))
    return table.take(
        order[
            np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order])
            < count
        ]
    )


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. The fixed summation order gives equal vectors equal scores in any row."""
    return (left * right).sum(axis=1) / (
        np.sqrt((left * left).sum(axis=1)) * np.sqrt((right * right).sum(axis=1))
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Convert to a float64 matrix, scaling each row by a power of two to prevent overflow without changing cosines."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(-1, length)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
