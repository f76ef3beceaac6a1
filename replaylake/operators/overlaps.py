"""Compute exact audience overlaps between videos without a full self-join of each user's history.

All functions take materialized `interactions`: one row per `user_id` and `content_id`, with a `weight`. The overlap
of two videos is the sum, over their common viewers, of the product of the two weights. With weights of 1 it is
the number of common viewers.

A history of n videos produces n * n pairs, so the longest histories dominate the cost. As in prefix
filtering (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007), each video defers
those viewers (the `aside` flag) as long as they alone could not make a pair qualify. Candidates are generated
from the remaining viewers, and deferred viewers are looked up only for the few that can still meet the threshold.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from replaylake.functions.rules import null_as_false
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.tallies import (
    IDS_PER_LOOKUP,
    LONG_HISTORY_THRESHOLD,
    MAX_IDS_PER_AGGREGATION,
    estimate_history_load,
    pack_integers,
    aggregate_histories,
    unpack_integers,
    get_byte_width,
)
from replaylake.session import (
    materialize,
    materialize_as_table,
    estimate_task_count,
    estimate_task_count_for_rows,
)

_PAIR_KEY = ("content_id", "other_id")
_TIERS_PER_DOUBLING = 4
# Number of videos beyond k used for the initial lower bound. Other pairs are searched too, unless they cannot beat it.
_N_SEED_VIDEOS = 100
_CELLS_PER_MATRIX = 1 << 22


def find_overlapping_pairs(
    interactions: DataFrame,
    min_overlap: int,
    *,
    min_similarity: float = 0,
    ties_up_to: int | None = None,
    long_history: int = LONG_HISTORY_THRESHOLD,
    most_per_tally: int = MAX_IDS_PER_AGGREGATION,
) -> DataFrame:
    """Return all video pairs with at least `min_overlap`, as `content_id`, `other_id` and `overlap`.

    `content_id` is the video with the smaller audience. With weights of 1, `min_similarity` also sets the
    minimum Jaccard similarity of the two audiences.

    If `ties_up_to` is set, `content_id` is the lower id instead, and pairs whose `content_id` is above
    `ties_up_to` must strictly exceed `min_overlap`.
    """
    required_overlap = partial(
        _required_overlap, min_overlap, min_similarity, ties_up_to
    )
    own_bound = col("potential")
    other_bound = col("other_potential")
    df = materialize_as_table(_with_length_tiers(interactions))
    tiers = materialize_as_table(
        _flag_deferred_tiers(
            df, min_overlap, required_overlap(2 * own_bound), long_history
        )
    )
    order, min_other_bound = (
        (["potential", "content_id"], own_bound)
        if ties_up_to is None
        else (["content_id"], 0)
    )

    videos = (
        tiers.filter(~col("aside"))
        .groupBy(
            "content_id",
            (required_overlap(own_bound + min_other_bound) - col("reach_aside")).alias(
                "least_overlap"
            ),
        )
        .agg(F.sum("load").alias("load"))
    )
    widths = {"history": get_byte_width(tiers, "content_id")}
    if not df.filter(col("weight") != 1).isEmpty():
        widths["weights"] = get_byte_width(df, "weight")
    n_tasks = estimate_task_count_for_rows(interactions.sparkSession, df.count())
    histories = _pack_history_suffixes(
        skew_join(df, tiers, ["content_id", "tier"]),
        order,
        widths,
        long_history,
        n_tasks,
    )
    partial_overlaps = aggregate_histories(
        histories,
        videos,
        partial(_count_pairs, widths),
        ["other_id", "overlap"],
        most_per_tally,
    )

    upper_bounds = tiers.select("content_id", "potential", "reach_aside").distinct()
    candidates = (
        partial_overlaps.groupBy(*_PAIR_KEY)
        .agg(F.sum("overlap").alias("overlap"))
        .transform(skew_join, upper_bounds, "content_id")
        .transform(
            skew_join,
            upper_bounds.drop("reach_aside").toDF("other_id", "other_potential"),
            "other_id",
        )
        .withColumn("needed", required_overlap(own_bound + other_bound))
        .filter(
            (own_bound >= col("needed"))
            & (col("overlap") + col("reach_aside") >= col("needed"))
        )
    )
    if (
        min_deferred_tier := tiers.filter("aside").agg(F.min("tier")).first()[0]
    ) is not None:
        long_history_df = df.filter(col("tier") >= min_deferred_tier)
        deferred = skew_join(
            long_history_df, tiers.filter("aside"), ["content_id", "tier"], "left_semi"
        )
        candidates = (
            skew_join(candidates, deferred, "content_id", "left")
            .join(_select_as_partners(long_history_df), ["user_id", "other_id"], "left")
            .groupBy(*_PAIR_KEY, "overlap", "needed")
            .agg(_weighted_overlap("overlap_aside"))
            .withColumn("overlap", col("overlap") + zeroifnull("overlap_aside"))
        )
    return candidates.filter(col("overlap") >= col("needed")).select(
        *_PAIR_KEY, "overlap"
    )


def find_top_pairs(
    interactions: DataFrame, k: int, *, tolerance: float = 0
) -> DataFrame:
    """Return the top `k` pairs by descending `overlap`, as `video1` < `video2`. Ties go to lower ids.

    Pairs among the most watched videos give a lower bound on the k-th overlap, which prunes nearly
    every other video. With a `tolerance`, the search only considers other pairs that exceed the
    bound by more than that fraction.
    """
    videos = materialize(
        interactions.groupBy("content_id").agg(
            F.sum("weight").alias("total"),
            F.max("weight").alias("heaviest"),
            F.sum(col("weight") ** 2).alias("volume"),
        )
    )
    seed_ids = broadcast(
        videos.orderBy(desc("volume"), "content_id")
        .limit(k + _N_SEED_VIDEOS)
        .select("content_id")
    )
    seed_interactions = interactions.join(seed_ids, "content_id").repartition(
        estimate_task_count(interactions), "user_id"
    )
    seed_pairs = (
        seed_interactions.join(_select_as_partners(seed_interactions), "user_id")
        .filter(col("content_id") < col("other_id"))
        .groupBy(*_PAIR_KEY)
        .agg(_weighted_overlap())
    )
    top_seed_pairs = _top_k_by_overlap(
        materialize(_top_k_by_overlap(canonicalize_pairs(seed_pairs), k)), k
    )

    min_overlap, ties_up_to = 1, None
    if (kth_pair := top_seed_pairs.offset(k - 1).first()) and tolerance:
        min_overlap = math.floor(kth_pair.overlap * (1 + tolerance)) + 1
    elif kth_pair:
        min_overlap = kth_pair.overlap
        ties_up_to = kth_pair.video1
    candidates = videos.filter(
        col("total") * videos.agg(F.max("heaviest")).scalar() >= min_overlap
    )
    if candidates.join(seed_ids, "content_id", "left_anti").isEmpty():
        return top_seed_pairs
    candidate_interactions = materialize(
        skew_join(interactions, candidates, "content_id", "left_semi")
    )
    other_pairs = find_overlapping_pairs(
        candidate_interactions, min_overlap, ties_up_to=ties_up_to
    )
    return _top_k_by_overlap(
        top_seed_pairs.unionByName(canonicalize_pairs(other_pairs)).distinct(), k
    )


def find_frequent_triples(
    interactions: DataFrame,
    pairs: DataFrame,
    min_overlap: int,
    *,
    long_history: int = LONG_HISTORY_THRESHOLD,
    most_per_tally: int = MAX_IDS_PER_AGGREGATION,
) -> DataFrame:
    """Find video triples with at least `min_overlap` common viewers.

    `pairs` must come from `find_overlapping_pairs` with the same threshold and weights of 1.

    Returns `content_id`, `other_id`, `third_id` and `overlap`. Each triple is counted under its video with the
    smallest audience, among that video's partners in `pairs`. A long history that is also far longer than the
    partner list is not shuffled to the video; the partners are looked up in it instead.
    """
    edges = pairs.select(*_PAIR_KEY)
    adjacency = edges.groupBy("content_id").agg(
        sort_array(collect_list("other_id")).alias("partners")
    )
    adjacency = materialize_as_table(adjacency.filter(size("partners") > 1))
    endpoints = [
        adjacency.select("content_id", size("partners").alias("n")),
        adjacency.select(_explode_partners("content_id")),
    ]
    vertices = (
        union_by_name(endpoints)
        .groupBy("content_id")
        .agg(F.max("n").alias("n_partners"))
    )
    audience_sizes = interactions.groupBy("content_id").agg(
        count("*").alias("audience")
    )
    vertices = materialize_as_table(vertices.join(audience_sizes, "content_id"))
    df = skew_join(interactions.select("user_id", "content_id"), vertices, "content_id")
    history_lengths = df.groupBy("user_id").agg(count("*").alias("length"))
    should_shuffle = col("length") <= greatest(
        lit(long_history), IDS_PER_LOOKUP * col("n_partners")
    )
    df = skew_join(df, history_lengths, "user_id").withColumn(
        "aside", col("n_partners").isNull() | ~should_shuffle
    )
    df = materialize_as_table(df)

    width = get_byte_width(vertices, "content_id")
    n_tasks = estimate_task_count_for_rows(interactions.sparkSession, df.count())
    histories = _pack_history_suffixes(
        df, ["audience", "content_id"], {"history": width}, None, n_tasks
    )
    if not (
        deferred := df.filter(col("aside") & col("n_partners").isNotNull())
    ).isEmpty():
        watched = df.filter(col("length") > long_history).select(
            "user_id", col("content_id").alias("other_id")
        )
        deferred_histories = (
            skew_join(deferred, adjacency, "content_id")
            .select("user_id", "content_id", _explode_partners("other_id"))
            .join(watched, ["user_id", "other_id"], "left_semi")
            .groupBy("user_id", "content_id")
            .agg(pack_integers(collect_list("other_id"), width).alias("history"))
        )
        histories = union_by_name([histories, deferred_histories])
    histories = histories.filter(length("history") > width)
    videos = (
        df.groupBy("content_id")
        .agg(F.sum(estimate_history_load(col("length"))).alias("load"))
        .join(adjacency, "content_id")
    )
    count_triples = partial(_count_triples, width, min_overlap)
    return (
        aggregate_histories(
            histories,
            videos,
            count_triples,
            ["other_id", "third_id", "overlap"],
            most_per_tally,
        )
        .groupBy(*_PAIR_KEY, "third_id")
        .agg(F.sum("overlap").alias("overlap"))
        .filter(col("overlap") >= min_overlap)
    )


def canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    """Replace each pair's id columns with `video1` (the lower id) and `video2` (the higher id)."""
    return pairs.select(
        least(*_PAIR_KEY).alias("video1"), greatest(*_PAIR_KEY).alias("video2"), "*"
    ).drop(*_PAIR_KEY)


def _top_k_by_overlap(pairs: DataFrame, k: int) -> DataFrame:
    return pairs.orderBy(desc("overlap"), "video1", "video2").limit(k)


def _weighted_overlap(name: str = "overlap") -> Column:
    return F.sum(col("weight") * col("other_weight")).alias(name)


def _explode_partners(name: str) -> Column:
    return explode("partners").alias(name)


def _select_as_partners(df: DataFrame) -> DataFrame:
    return df.select(
        "user_id",
        col("content_id").alias("other_id"),
        col("weight").alias("other_weight"),
    )


def _required_overlap(
    min_overlap: int, min_similarity: float, ties_up_to: int | None, both_sizes: Column
) -> Column:
    """Return the minimum overlap a pair needs to qualify. Uses integer arithmetic to be exact at the boundary."""
    similarity = Fraction(min_similarity).limit_denominator(10_000)
    ratio = similarity / (1 + similarity)
    dividend = both_sizes * ratio.numerator + ratio.denominator - 1
    tie_penalty = null_as_false(col("content_id") > ties_up_to).cast("int")
    return greatest(
        min_overlap + tie_penalty,
        call_function("div", dividend, lit(ratio.denominator)),
    )


def _with_length_tiers(interactions: DataFrame) -> DataFrame:
    """Add the user's history `length`, its log-scale `tier` and the user's maximum weight (`heaviest`) to each row."""
    user_stats = interactions.groupBy("user_id").agg(
        count("*").alias("length"), F.max("weight").alias("heaviest")
    )
    return skew_join(interactions, user_stats, "user_id").withColumn(
        "tier", floor(log2("length") * _TIERS_PER_DOUBLING)
    )


def _flag_deferred_tiers(
    df: DataFrame, min_overlap: int, required_overlap: Column, long_history: int
) -> DataFrame:
    """Return the tiers of videos that can meet `min_overlap`, each with its `load` and deferred flag (`aside`).

    `reach` is an upper bound on a tier's contribution to any overlap. `potential` sums it over all of a video's
    tiers. `reach_aside` sums it over the deferred tiers and stays below `required_overlap`. Histories are deferred
    by `length` tier, longest first, so the decision needs a few rows per video rather than its whole audience.
    """
    video_window = Window.partitionBy("content_id")
    is_long = col("tier") >= math.log2(long_history) * _TIERS_PER_DOUBLING
    short_load = F.sum(when(is_long, 0).otherwise(col("load"))).over(video_window)
    # Deferring more viewers means more candidate lookups, up to one for every id in the short histories.
    dominates_load = (
        F.pow(2, col("tier") / _TIERS_PER_DOUBLING) > IDS_PER_LOOKUP * short_load
    )
    deferral_limit = (
        when(~is_long, 0)
        .when(dominates_load, required_overlap)
        .otherwise(required_overlap / 2)
    )
    return (
        df.groupBy("content_id", "tier")
        .agg(
            F.sum(col("weight") * col("heaviest")).alias("reach"),
            F.sum(estimate_history_load(col("length"))).alias("load"),
        )
        .withColumn("potential", F.sum("reach").over(video_window))
        .withColumn(
            "aside",
            F.sum("reach").over(video_window.orderBy(desc("tier"))) < deferral_limit,
        )
        .withColumn(
            "reach_aside",
            F.sum(when(col("aside"), col("reach")).otherwise(0)).over(video_window),
        )
        .filter(col("potential") >= min_overlap)
    )


def _pack_history_suffixes(
    df: DataFrame,
    order: list[str],
    widths: dict[str, int],
    tile_size: int | None,
    n_tasks: int,
) -> DataFrame:
    """For each non-deferred row, pack the user's videos that follow it in `order` into `history`.

    Weights are also packed if `widths` has `weights`. Histories longer than `tile_size`, if set, yield a row per tile.
    """
    n_tiles = ceil(col("length") / (tile_size or col("length")))
    assigned_tile = pmod(xxhash64("content_id"), n_tiles)
    target_tiles = when(col("aside"), array(assigned_tile)).otherwise(
        sequence(lit(0), n_tiles - 1)
    )
    running_window = (
        Window.partitionBy("user_id", "tile")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    probe_cols = ["content_id", "weight"] if "weights" in widths else ["content_id"]
    source_cols = {"history": "content_id", "weights": "weight"}
    member = struct(
        "n_passed", *(col(source_cols[name]).alias(name) for name in widths)
    )
    suffixes = (
        substr(name, col("n_passed") * width + 1).alias(name)
        for name, width in widths.items()
    )
    return (
        df.withColumn("tile", explode(target_tiles))
        .withColumn("at_home", col("tile") == assigned_tile)
        .select(
            "user_id", "tile", "at_home", "aside", *dict.fromkeys([*order, *probe_cols])
        )
        .repartition(n_tasks, "user_id", "tile")
        .withColumn("n_passed", count_if("at_home").over(running_window).cast("int"))
        .groupBy("user_id", "tile")
        .agg(
            sort_array(collect_list(when(col("at_home"), member))).alias("members"),
            collect_list(when(~col("aside"), struct(*probe_cols, "n_passed"))).alias(
                "probes"
            ),
        )
        .select(
            "user_id",
            "probes",
            *(
                pack_integers(col("members")[name], widths[name]).alias(name)
                for name in widths
            ),
        )
        .select("user_id", inline("probes"), *widths)
        .select("user_id", *probe_cols, *suffixes)
        .filter(length("history") > 0)
    )


def _count_pairs(widths: dict[str, int], video: dict) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and partial overlaps of the other videos that can still meet the threshold."""
    ids = unpack_integers(video["history"], widths["history"])
    if "weights" in widths:
        lengths = [len(history) // widths["history"] for history in video["history"]]
        products = unpack_integers(video["weights"], widths["weights"]) * np.repeat(
            video["weight"], lengths
        )
        ids, inverse_idx = np.unique(ids, return_inverse=True)
        overlaps = np.zeros(len(ids), np.int64)
        np.add.at(overlaps, inverse_idx, products)
    else:
        ids, overlaps = np.unique(ids, return_counts=True)
    is_candidate = (overlaps >= video["least_overlap"]) | (video["n_parts"] > 1)
    return ids[is_candidate], overlaps[is_candidate]


def _count_triples(width: int, min_overlap: int, video: dict) -> list[np.ndarray]:
    """Return the pairs of a video's partners that share enough of its viewers, counted using viewer bitsets."""
    ids = unpack_integers(video["history"], width)
    partners = video["partners"]
    n_viewers = len(video["history"])
    viewer_idx = np.repeat(
        np.arange(n_viewers), [len(history) // width for history in video["history"]]
    )
    partner_idx = np.minimum(np.searchsorted(partners, ids), len(partners) - 1)
    is_partner = partners[partner_idx] == ids
    partner_idx = partner_idx[is_partner]
    viewer_idx = viewer_idx[is_partner]
    bitsets = np.zeros((len(partners), n_viewers // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (partner_idx, viewer_idx // 64),
        np.uint64(1) << (viewer_idx % 64).astype(np.uint64),
    )

    threshold = max(min_overlap, 1) if video["n_parts"] == 1 else 1
    results = []
    batch_size = max(_CELLS_PER_MATRIX // bitsets.size, 1)
    for start in range(0, len(partners), batch_size):
        intersections = bitsets[start : start + batch_size, None] & bitsets[start:]
        overlaps = np.triu(
            np.bitwise_count(intersections).sum(axis=2, dtype=np.int64), 1
        )
        second, third = np.nonzero(overlaps >= threshold)
        results.append(
            (partners[start + second], partners[start + third], overlaps[second, third])
        )
    return [np.concatenate(column) for column in zip(*results)]
