"""Exact top-k maximum inner product search, using tiled matrix multiplication and a tree reduction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
)

from replaylake.llm.arrays import flatten_lists, to_list_array
from replaylake.session import materialize_as_table

_SCORE_BATCH_SIZE = 1 << 21
_MAX_SCORE = np.iinfo(np.int64).max
_TOP_K_SCHEMA = "query_id long, query_hash long, shard long, best array<struct<loss: long, vec_id: long>>"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component to `floor(scale * x)`. Return null if any component is null or non-finite."""
    doubles = vector.cast("array<double>")
    is_finite = forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return when(is_finite, transform(doubles, lambda x: floor(x * scale)))


def search_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    block_components: int = 1 << 21,
    merge_fan_in: int = 32,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs have a `vec_id` and an integer `vector`, so scores are exact. Queries are partitioned into blocks and
    candidates into shards of about `block_components` vector components. Each (block, shard) tile keeps the top `k`
    candidates per query, and these partial results are merged `merge_fan_in` at a time.

    Candidates with the query's own id are excluded. Ties go to the smaller `vec_id`, and if there are fewer than `k`
    candidates, all are returned. Rows with a null id, vector or component are dropped. Shorter or empty vectors are
    zero-padded, and scores saturate at the 64-bit limit. Queries are deduplicated, but distinct vectors that share an
    id each get their own results. Duplicate candidates are listed once per occurrence. Empty input produces empty
    output, and extra columns are ignored.
    """
    if k < 1 or merge_fan_in < 2:
        raise ValueError("k must be at least 1 and merge_fan_in at least 2.")
    queries = materialize_as_table(_filter_valid_vectors(queries).distinct())
    candidates = materialize_as_table(
        _filter_valid_vectors(candidates)
        .groupBy("vec_id", "vector")
        .agg(count("*").alias("n_rows"))
    )
    n_blocks = _compute_num_partitions(queries, block_components)
    parallelism = candidates.sparkSession.sparkContext.defaultParallelism
    n_shards = max(
        _compute_num_partitions(candidates, block_components),
        -(-parallelism // n_blocks),
    )

    def group_by_tile(
        df: DataFrame,
        partition_column: str,
        n_partitions: int,
        replica_column: str,
        n_replicas: int,
    ):
        df = df.withColumn("row_hash", xxhash64("vec_id", "vector"))
        df = df.withColumn(partition_column, pmod("row_hash", lit(n_partitions)))
        df = df.withColumn(
            replica_column, explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        )
        return df.groupBy("block", "shard")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_tile(block, shard, k)

    blocks = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    top_k = blocks.cogroup(
        group_by_tile(candidates, "shard", n_shards, "block", n_blocks)
    ).applyInArrow(search_tile, _TOP_K_SCHEMA)
    while n_shards > 1:
        merged = F.slice(sort_array(flatten(collect_list("best"))), 1, k)
        parent_shard = floor(col("shard") / merge_fan_in).alias("shard")
        top_k = top_k.groupBy("query_id", "query_hash", parent_shard).agg(
            merged.alias("best")
        )
        n_shards = -(-n_shards // merge_fan_in)
    hits = top_k.select("query_id", posexplode("best").alias("place", "hit"))
    rank = col("place") + 1
    score = -col("hit.loss")
    return hits.select(
        "query_id", rank.alias("rank"), "hit.vec_id", score.alias("score")
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(
        col("vec_id").cast("long").alias("vec_id"), col("vector").cast("array<long>")
    )
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _compute_num_partitions(df: DataFrame, components_per_partition: int) -> int:
    (n_components,) = df.agg(count("*") * (F.max(size("vector")) + 1)).first()
    return max(-(-(n_components or 0) // components_per_partition), 1)


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _cast_for_exact_product(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to float64 for speed if no sum can lose precision, otherwise to arbitrary-precision Python integers."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    bound = (
        width
        * np.abs(left, dtype=float).max(initial=0)
        * np.abs(right, dtype=float).max(initial=0)
    )
    dtype = float if bound < 2**52 else object
    return left.astype(dtype), right.astype(dtype)


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` hits in the shard. `loss` is the negated score, so an ascending sort ranks them."""
    shard = shard.sort_by("vec_id")
    query_ids = block["vec_id"].to_numpy()
    candidate_ids = shard["vec_id"].to_numpy()
    n_rows = shard["n_rows"].to_numpy()
    left, right = _cast_for_exact_product(
        _to_matrix(block["vector"]), _to_matrix(shard["vector"])
    )
    hit_batches = [np.empty((3, 0), np.int64)]
    batch_size = max(_SCORE_BATCH_SIZE // max(len(candidate_ids), 1), 1)
    for start in range(0, len(query_ids) if len(candidate_ids) else 0, batch_size):
        scores = np.clip(
            left[start : start + batch_size] @ right.T, -_MAX_SCORE, _MAX_SCORE
        ).astype(np.int64)
        is_self_match = query_ids[start : start + batch_size, None] == candidate_ids
        scores[is_self_match] = -_MAX_SCORE - 1
        rows, columns = np.nonzero(
            _top_k_mask(scores, min(k, len(candidate_ids))) & ~is_self_match
        )
        hits = np.stack([rows + start, -scores[rows, columns], candidate_ids[columns]])
        hit_batches.append(np.repeat(hits, np.minimum(n_rows[columns], k), axis=1))

    hits = np.concatenate(hit_batches, axis=1)
    hits = hits[:, np.lexsort(hits[::-1])]
    rows, losses, hit_ids = hits[
        :, np.arange(hits.shape[1]) - np.searchsorted(hits[0], hits[0]) < k
    ]
    top_hits = pa.record_batch({"loss": losses, "vec_id": hit_ids}).to_struct_array()
    top_k = to_list_array(top_hits, np.bincount(rows, minlength=len(query_ids)))
    return pa.table(
        {
            "query_id": query_ids,
            "query_hash": block["row_hash"],
            "shard": block["shard"],
            "best": top_k,
        }
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the `k` highest scores per row, using partial selection. Ties go to the leftmost columns."""
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > threshold
    tied = scores == threshold
    return above | (
        tied
        & (
            np.cumsum(tied, axis=1, dtype=np.int32)
            <= k - above.sum(axis=1, keepdims=True)
        )
    )
