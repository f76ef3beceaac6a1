"""Compute each video's exact top-k partners: the other videos with which it shares the most viewers.

Any overlap, however small, can be in some video's top k, so pairs cannot be pruned by a threshold. Instead of
generating all pairs, this aggregates the packed histories of each video's viewers and emits only the top candidates.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    pmod,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import top_per_group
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
from replaylake.session import materialize_as_table

# A video's remaining long histories are aggregated like short ones, so this caps array size without affecting results.
_MAX_DEFERRED_VIEWERS = 32
_PAIR_KEY = ("content_id", "other_id")


def find_top_partners(
    interactions: DataFrame,
    partner_ids: DataFrame,
    k: int,
    *,
    long_history: int = LONG_HISTORY_THRESHOLD,
    most_per_tally: int = MAX_IDS_PER_AGGREGATION,
) -> DataFrame:
    """For each `content_id` in the distinct `interactions`, find the top `k` of `partner_ids` by common viewers.

    Returns `content_id`, `other_id`, `overlap` and `place`; ties go to the lower id.

    A long history is not shuffled to videos whose cost it would dominate. That viewer is deferred and looked up
    only for the top candidates, which include partners that could reach the top `k` through deferred viewers alone.
    """
    interactions = interactions.select("user_id", "content_id")
    partners = skew_join(
        interactions.toDF("user_id", "other_id"),
        partner_ids.toDF("other_id"),
        "other_id",
    )
    partners = materialize_as_table(partners)
    history_lengths = materialize_as_table(
        partners.groupBy("user_id").agg(count("*").alias("length"))
    )
    width = get_byte_width(partners, "other_id")
    tiles = (
        skew_join(partners, history_lengths, "user_id")
        .groupBy(
            "user_id",
            pmod(xxhash64("other_id"), ceil(col("length") / long_history)).alias(
                "tile"
            ),
        )
        .agg(pack_integers(collect_list("other_id"), width).alias("history"))
    )
    # A video is its own top match, so keep k + 1 candidates until self-pairs are filtered out.
    find_candidates = partial(
        _find_candidate_partners,
        tiles=tiles,
        width=width,
        k=k + 1,
        most_per_tally=most_per_tally,
    )
    viewers = materialize_as_table(
        skew_join(interactions, history_lengths, "user_id")
    ).withColumn("aside", lit(False))
    is_other_video = col("content_id") != col("other_id")
    is_long = col("length") > long_history
    if (
        history_lengths.filter(is_long).isEmpty()
        or (deferred := _select_deferred_viewers(viewers, long_history)).isEmpty()
    ):
        return _top_k_per_video(
            _sum_overlaps(find_candidates(viewers)).filter(is_other_video), k
        )

    non_deferred_long = viewers.filter(is_long).join(
        deferred, ["user_id", "content_id"], "left_anti"
    )
    partial_overlaps = find_candidates(
        union_by_name(
            [
                viewers.filter(~is_long),
                non_deferred_long,
                deferred.withColumn("aside", lit(True)),
            ]
        )
    )
    deferred_candidates = _find_deferred_candidates(
        deferred, lambda df: _top_k_per_video(_sum_overlaps(find_candidates(df)), k + 1)
    )

    long_history_lookup = skew_join(
        partners, history_lengths.filter(is_long), "user_id", "left_semi"
    ).withColumn("found", lit(True))
    overlaps = (
        _sum_overlaps(union_by_name([partial_overlaps, deferred_candidates]))
        .transform(skew_join, deferred, "content_id", "left")
        .join(long_history_lookup, ["user_id", "other_id"], "left")
        .groupBy(*_PAIR_KEY)
        .agg((F.max("overlap") + count("found")).alias("overlap"))
    )
    return _top_k_per_video(overlaps.filter(is_other_video), k)


def _select_deferred_viewers(viewers: DataFrame, long_history: int) -> DataFrame:
    """Select viewers whose history costs more to shuffle than to probe for every id in the video's short histories."""
    is_long = col("length") > long_history
    short_totals = (
        viewers.filter(~is_long)
        .groupBy("content_id")
        .agg(F.sum("length").alias("n_ids"))
    )
    costly_viewers = skew_join(
        viewers.filter(is_long), short_totals, "content_id", "left"
    )
    costly_viewers = costly_viewers.filter(
        col("length") > IDS_PER_LOOKUP * zeroifnull("n_ids")
    ).drop("n_ids")
    return materialize_as_table(
        top_per_group(
            costly_viewers,
            ["content_id"],
            [desc("length"), "user_id"],
            _MAX_DEFERRED_VIEWERS,
        )
    )


def _find_deferred_candidates(
    deferred: DataFrame, find_top_k: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return each video's top partners among its deferred viewers, as candidates with an initial `overlap` of 0.

    Videos with the same deferred viewers share these partners, so they are computed for one representative video.
    """
    viewer_sets = deferred.groupBy("content_id").agg(
        sort_array(collect_list("user_id")).alias("viewers")
    )
    representatives = viewer_sets.groupBy("viewers").agg(
        F.min("content_id").alias("content_id")
    )
    top_partners = find_top_k(
        deferred.join(representatives, "content_id", "left_semi")
    ).join(representatives, "content_id")
    return skew_join(
        viewer_sets,
        top_partners.select("viewers", "other_id", lit(0).alias("overlap")),
        "viewers",
    )


def _sum_overlaps(overlaps: DataFrame) -> DataFrame:
    return overlaps.groupBy(*_PAIR_KEY).agg(F.sum("overlap").alias("overlap"))


def _top_k_per_video(overlaps: DataFrame, k: int) -> DataFrame:
    return top_per_group(overlaps, ["content_id"], [desc("overlap"), "other_id"], k)


def _find_candidate_partners(
    viewers: DataFrame, tiles: DataFrame, width: int, k: int, most_per_tally: int
) -> DataFrame:
    """Return the partners that could be in a video's top `k`, with their `overlap` among non-deferred viewers.

    A video aggregated in multiple parts has one row per part and partner.
    """
    load = F.sum(when(~col("aside"), estimate_history_load(col("length"))))
    videos = (
        viewers.groupBy("content_id")
        .agg(count_if("aside").alias("n_aside"), load.alias("load"))
        .dropna()
    )
    histories = skew_join(viewers.filter(~col("aside")), tiles, "user_id").select(
        "content_id", "user_id", "history"
    )
    return aggregate_histories(
        histories,
        videos,
        partial(_count_partners, width, k),
        ["other_id", "overlap"],
        most_per_tally,
    )


def _count_partners(width: int, k: int, video: dict) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = np.unique(
        unpack_integers(video["history"], width), return_counts=True
    )
    if video["n_parts"] > 1 or len(ids) <= k:
        return ids, counts
    # The ids are sorted, so subtracting the index breaks ties in favour of the lower id.
    scores = counts * len(ids) - np.arange(len(ids))
    is_candidate = scores + video["n_aside"] * len(ids) >= np.partition(scores, -k)[-k]
    return ids[is_candidate], counts[is_candidate]
