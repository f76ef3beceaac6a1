"""Anti-spam sliding-window rate limit on the number of viewings a user can start.

Rejected attempts do not count against later ones, so a windowed count is incorrect and attempts must be
processed sequentially. Most skip that fold: isolated attempts are accepted immediately, and all of a user's
attempts with the same timestamp form a single step. The number of steps for a burst is therefore bounded
by its time range, regardless of its row count.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_list,
    concat,
    count,
    count_if,
    get,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    when,
    zeroifnull,
)

from replaylake.functions.rules import null_as_false
from replaylake.functions.times import MICROSECOND, timestamp_literal, to_epoch_micros
from replaylake.operators.folds import Step, fold_numbered, bind_once
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import top_per_group
from replaylake.policy import RATE_LIMIT, RATE_PERIOD
from replaylake.session import materialize_as_table, materialize_partitions

_INSTANT_KEY = ("user_id", "viewed_at")
_BLOCK_KEY = ("user_id", "block")
_BUCKETS_PER_BLOCK = 64
_EDGE_BUCKET_MASK = -(1 << 63) | 1


def apply_rate_limit(
    attempts: DataFrame,
    *,
    eligible: Column | None = None,
    stored: DataFrame | None = None,
    drop_copies: bool = False,
    limit: int = RATE_LIMIT,
    period: timedelta = RATE_PERIOD,
    instants_per_task: int = 1 << 17,
) -> DataFrame:
    """Add `n_recent` and `over_limit` to `attempts`, which must be unique by `view_id` and is read twice.

    Each user's attempts are ordered by `viewed_at`, then `view_id`. `n_recent` counts the user's `stored`
    viewings and accepted attempts in the preceding `period` (bounds inclusive). An attempt is rejected if that
    count is at least `limit`. Attempts that have a null user or timestamp, or are not `eligible`, get 0 and are
    never counted. With `drop_copies`, `attempts` may contain exact duplicates, which are counted and returned once.

    The full input is shuffled only once. The result is backed by materialized tables, so it is cheap to reuse.
    """
    has_keys = col("user_id").isNotNull() & col("viewed_at").isNotNull()
    in_scope = has_keys if eligible is None else has_keys & eligible
    events = _assign_time_buckets(
        attempts.filter(in_scope).select(*_INSTANT_KEY), period
    )
    stored = _assign_time_buckets(
        (events.limit(0) if stored is None else stored.filter(has_keys)).select(
            *_INSTANT_KEY
        ),
        period,
    )
    candidate_buckets = materialize_as_table(
        _find_candidate_buckets(union_by_name([events, stored]))
    )
    is_candidate = col("cells").bitwiseAND(col("bit")) != 0

    # Recompute `bit` after the join to avoid shuffling it.
    classified = _assign_time_buckets(
        skew_join(
            _assign_time_buckets(attempts, period),
            candidate_buckets,
            _BLOCK_KEY,
            "left",
        ),
        period,
    )
    partition = when(
        in_scope, when(is_candidate, "contested").otherwise("lone")
    ).otherwise("exempt")
    classified = classified.select(*attempts.columns, partition.alias("part"))
    candidates, isolated, exempt = materialize_partitions(
        classified, ["contested", "lone", "exempt"]
    )
    if drop_copies:
        # Duplicates share a bucket and become candidates, so isolated attempts need no deduplication.
        candidates = materialize_as_table(candidates.distinct())
        exempt = exempt.distinct()

    # At most `limit` attempts per timestamp can be accepted, and the rest all get the same result.
    first_attempts = top_per_group(
        candidates.select(*_INSTANT_KEY, "view_id"), _INSTANT_KEY, ["view_id"], limit
    )
    instants = (
        union_by_name(
            [
                first_attempts,
                skew_join(stored, candidate_buckets, _BLOCK_KEY).filter(is_candidate),
            ]
        )
        .groupBy(*_INSTANT_KEY)
        .agg(
            collect_list("view_id").alias("first_ids"),
            count_if(col("view_id").isNull()).alias("n_stored"),
        )
        .withColumn("clock", to_epoch_micros("viewed_at"))
        .withColumn(
            "step_no",
            row_number().over(Window.partitionBy("user_id").orderBy("viewed_at")),
        )
    )
    initial_state = _build_state(
        array().cast("array<struct<clock: long, n: long>>"), lit(0).cast("long")
    )
    states = fold_numbered(
        instants,
        "user_id",
        initial_state,
        _make_rate_limit_step(limit, period),
        instants_per_task,
    )

    n_remaining = greatest(limit - col("n_before"), lit(0))
    n_preceding = sum(
        null_as_false(get("first_ids", i) < col("view_id")).cast("int")
        for i in range(limit)
    )
    evaluated = skew_join(
        candidates,
        states.select(*_INSTANT_KEY, "first_ids", "state.n_before"),
        _INSTANT_KEY,
    )
    evaluated = evaluated.select(
        *attempts.columns,
        (col("n_before") + least(n_preceding, n_remaining)).alias("n_recent"),
    )
    return (
        union_by_name([materialize_as_table(evaluated), isolated, exempt])
        .withColumn("n_recent", zeroifnull("n_recent"))
        .withColumn("over_limit", col("n_recent") >= limit)
    )


def _assign_time_buckets(events: DataFrame, period: timedelta) -> DataFrame:
    """Bucket events by `period`, adding each event's 64-bucket `block` and its bucket's `bit` in that block."""
    bucket = call_function(
        "div", col("viewed_at") - timestamp_literal(datetime.min), lit(period)
    )
    offset = pmod(bucket, lit(_BUCKETS_PER_BLOCK))
    bit = call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
    return events.withColumns({"block": bucket - offset, "bit": bit})


def _find_candidate_buckets(events: DataFrame) -> DataFrame:
    """Return a `cells` bitmask per user and block, marking buckets whose events may be within one period of another.

    An occupied bucket is a candidate if an adjacent one is occupied. The mask conservatively includes occupied
    buckets at either edge of the block, and all occupied buckets if any of them contains multiple events.
    """
    blocks = events.groupBy(*_BLOCK_KEY).agg(
        bit_or("bit").alias("occupied"), count("*").alias("n_events")
    )
    adjacent = (
        shiftleft("occupied", 1)
        .bitwiseOR(shiftrightunsigned("occupied", 1))
        .bitwiseOR(_EDGE_BUCKET_MASK)
    )
    mask = (
        when(col("n_events") > bit_count("occupied"), -1)
        .otherwise(adjacent)
        .bitwiseAND(col("occupied"))
    )
    return blocks.select(*_BLOCK_KEY, mask.alias("cells")).filter(col("cells") != 0)


def _build_state(recent: Column, n_before: Column) -> Column:
    return struct(recent.alias("recent"), n_before.alias("n_before"))


def _make_rate_limit_step(limit: int, period: timedelta) -> Step:
    """Build a fold step that counts the viewings in the window before each timestamp's first attempt.

    The state tracks the number of stored and accepted viewings at each recent timestamp.
    """

    def update_state(recent: Column, n_before: Column, instant: Column) -> Column:
        n_added = instant["n_stored"] + least(
            size(instant["first_ids"]), greatest(limit - n_before, lit(0))
        )
        new_entry = array(struct(instant["clock"].alias("clock"), n_added.alias("n")))
        return _build_state(
            when(n_added > 0, concat(recent, new_entry)).otherwise(recent), n_before
        )

    def step(state: Column, instant: Column) -> Column:
        recent = F.filter(
            state["recent"],
            lambda entry: entry["clock"] >= instant["clock"] - period // MICROSECOND,
        )
        n_before = aggregate(
            recent, instant["n_stored"], lambda total, entry: total + entry["n"]
        )
        return bind_once(n_before, lambda n: update_state(recent, n, instant))

    return step
