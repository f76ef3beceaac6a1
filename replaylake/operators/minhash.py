"""Set similarity search using MinHash (Broder, 1997) with LSH banding and exact candidate verification."""

import json
import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    flatten,
    from_json,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from replaylake.operators.joins import skew_join
from replaylake.session import materialize_as_table, estimate_task_count

_N_HASHES = 256
_HASHES_PER_ROW = 32
_MAX_BANDS = 256
# Expected number of band collisions for a pair at the similarity threshold.
_EXPECTED_BAND_COLLISIONS = 5
_STANDARD_ERRORS = 3.5


def find_similar_sets(
    members: DataFrame, min_similarity: float, min_size: int
) -> DataFrame:
    """Return set pairs `first` < `second` with their Jaccard `similarity`, given distinct (set id, member) rows.

    Sets smaller than `min_size` are ignored. Sets that match on every hash in some band become candidates.
    Candidates are pruned by their full signatures, then verified exactly, so no pair below `min_similarity`
    is returned.
    """
    members = materialize_as_table(members.toDF("id", "member"))
    sizes = (
        members.groupBy("id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size)
    )
    signatures = materialize_as_table(
        _compute_signatures(skew_join(members, sizes, "id"))
    )

    bands = from_json(
        lit(json.dumps(_build_lsh_bands(min_similarity))), "array<array<int>>"
    )
    bucket_keys = transform(
        bands, lambda band: xxhash64(transform(band, lambda n: get("signature", n)))
    )
    buckets = signatures.repartition(estimate_task_count(signatures)).select(
        "id", explode(bucket_keys)
    )
    collisions = skew_join(
        buckets.toDF("first", "band"),
        buckets.toDF("second", "band").hint("shuffle_merge"),
        "band",
    )
    candidates = (
        collisions.filter(col("first") < col("second"))
        .select("first", "second")
        .distinct()
    )
    for side in ("first", "second"):
        candidates = skew_join(
            candidates, signatures.toDF(side, f"{side}_size", f"{side}_signature"), side
        )

    margin = _STANDARD_ERRORS * math.sqrt(
        min_similarity * (1 - min_similarity) / _N_HASHES
    )
    n_matching_hashes = size(array_intersect("first_signature", "second_signature"))
    likely_pairs = candidates.filter(
        n_matching_hashes >= (min_similarity - margin) * _N_HASHES - 1
    )
    n_common = count("*")
    return (
        likely_pairs.select(
            "first",
            "second",
            (col("first_size") + col("second_size")).alias("both_sizes"),
        )
        .transform(skew_join, members.toDF("first", "member"), "first")
        .transform(skew_join, members.toDF("second", "member"), ["second", "member"])
        .groupBy("first", "second")
        .agg((n_common / (F.max("both_sizes") - n_common)).alias("similarity"))
        .filter(col("similarity") >= min_similarity)
    )


def _compute_signatures(members: DataFrame) -> DataFrame:
    """Compute each set's MinHash signature, a few hashes per row to stay within Spark's codegen limits."""
    min_hashes = array(*(F.min(F.hash("seed", lit(n))) for n in range(_HASHES_PER_ROW)))
    return (
        members.withColumn(
            "part", explode(lit(list(range(_N_HASHES // _HASHES_PER_ROW))))
        )
        .withColumn("seed", xxhash64("member", "part"))
        .groupBy("id", "size", "part")
        .agg(min_hashes.alias("minima"))
        .groupBy("id", "size")
        .agg(
            flatten(sort_array(collect_list(struct("part", "minima")))["minima"]).alias(
                "signature"
            )
        )
    )


def _build_lsh_bands(min_similarity: float) -> list[list[int]]:
    """Return each band's hash indices. Bands are as wide as `_MAX_BANDS` allows, to reduce false positives."""
    width = max(
        (
            n
            for n in range(1, 9)
            if _EXPECTED_BAND_COLLISIONS <= _MAX_BANDS * min_similarity**n
        ),
        default=1,
    )
    if width == 1:
        return [[n] for n in range(_N_HASHES)]
    rng = random.Random(0)
    return [
        rng.sample(range(_N_HASHES), width)
        for _ in range(math.ceil(_EXPECTED_BAND_COLLISIONS / min_similarity**width))
    ]
