"""Enforce cross-row constraints, such as title uniqueness, during journal replay."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from replaylake.functions.rules import null_as_false
from replaylake.operators.joins import skew_join
from replaylake.session import materialize_as_table


def replay_until_consistent(
    events: DataFrame,
    key: str,
    replay: Callable[[DataFrame], DataFrame],
    find_blocked: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replay events independently per `key`, then reprocess conflicting keys until reaching a fixed point.

    An event is identified by its key and `request_id`. `replay` receives events with a `blocked` flag, initially
    false. `find_blocked` receives all replayed events and returns those that earlier events, for any key, should have
    blocked. Each iteration corrects the earliest wrong flag, so the result converges to that of applying all events
    sequentially. An iteration replays only the keys with an event whose flag changed.
    """
    event_key = [key, "request_id"]
    replayed = materialize_as_table(replay(events.withColumn("blocked", lit(False))))
    while True:
        blocked = materialize_as_table(find_blocked(replayed).select(*event_key))
        combined_blocked = blocked.unionByName(
            replayed.filter("blocked").select(*event_key)
        )
        changed_keys = materialize_as_table(
            combined_blocked.groupBy(*event_key)
            .count()
            .filter(col("count") == 1)
            .select(key)
            .distinct()
        )
        if changed_keys.isEmpty():
            return replayed
        affected_events = skew_join(
            replayed.select(*events.columns), changed_keys, key, "left_semi"
        )
        affected_events = affected_events.join(
            blocked.withColumn("blocked", lit(True)), event_key, "left"
        )
        affected_events = replay(
            affected_events.withColumn("blocked", null_as_false(col("blocked")))
        )
        replayed = materialize_as_table(
            skew_join(replayed, changed_keys, key, "left_anti").unionByName(
                affected_events
            )
        )
