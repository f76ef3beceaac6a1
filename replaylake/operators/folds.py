"""Ordered, stateful folds over grouped rows, implemented as column expressions over arrays of bounded size."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import count
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    floor,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from replaylake.operators.joins import skew_join
from replaylake.operators.ordering import SortOrder, number_rows
from replaylake.session import materialize_as_table

Step = Callable[[Column, Column], Column]
SegmentStates = Mapping[tuple[Any, int], Any]

_STEPS_PER_CHUNK = 256
_PARALLEL_PASSES = 2


def fold_in_order(
    df: DataFrame,
    key: str,
    order: SortOrder,
    initial: Column,
    step: Step,
    *,
    rows_per_segment: int = 1 << 13
) -> DataFrame:
    """Fold each key's rows in order, adding the `state` after each row. The result is materialized.

    `step(state, row)` takes two structs and returns the next state. The state has the type of the constant
    `initial` and also holds any per-step output. `key` must not be null.

    No task holds more than `rows_per_segment` rows of a key at a time. For larger keys, the states at segment
    boundaries are resolved first. Total work is linear in the row count, regardless of segmentation.
    """
    return fold_numbered(
        number_rows(df, [key], order, "step_no"), key, initial, step, rows_per_segment
    )


def fold_numbered(
    df: DataFrame, key: str, initial: Column, step: Step, rows_per_segment: int
) -> DataFrame:
    """Variant of `fold_in_order` for rows that already have a 1-based `step_no` within each key."""
    df = df.withColumn("segment", floor((col("step_no") - 1) / rows_per_segment))
    # Starting from `initial` is correct for each key's first segment, and nearly all keys have only one.
    folded = materialize_as_table(_SegmentedFold(df, key, initial, step).steps(df, {}))
    later_segments = folded.where(col("segment") > 0).drop("state")
    if not later_segments.isEmpty():
        fold = _SegmentedFold(folded.drop("state"), key, initial, step)
        corrected = materialize_as_table(
            fold.steps(later_segments, _resolve_start_states(fold))
        )
        folded = folded.where(col("segment") == 0).unionByName(corrected)
    return folded.drop("step_no", "segment")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a step, Spark would re-evaluate it per reference."""
    return transform(array(value), lambda bound: func(bound))[0]


@dataclass(frozen=True)
class _SegmentedFold:
    rows: DataFrame
    key: str
    initial: Column
    step: Step

    def walk(self, df: DataFrame, start_states: SegmentStates) -> DataFrame:
        """Return each segment's `events` and `states`: its start state, then the state after each event."""
        event = struct(
            "step_no",
            *(name for name in df.columns if name not in ("step_no", "segment"))
        )
        segments = df.groupBy(self.key, "segment").agg(
            sort_array(collect_list(event)).alias("events")
        )
        start_state = self.initial
        if start_states:
            segments = segments.join(
                self._as_frame(start_states), [self.key, "segment"], "left"
            )
            start_state = coalesce("opening", self.initial)
        return segments.withColumn(
            "states", _scan(col("events"), start_state, self.step)
        )

    def steps(self, df: DataFrame, start_states: SegmentStates) -> DataFrame:
        steps = arrays_zip(
            "events", F.slice("states", 2, size("events")).alias("state")
        )
        return (
            self.walk(df, start_states)
            .select("segment", inline(steps))
            .select("events.*", "segment", "state")
        )

    def closings(self, start_states: SegmentStates) -> SegmentStates:
        """Return the end states of the given segments. Rows of earlier and later segments are not read."""
        df = self.rows.where(
            col("segment").isin(sorted({segment for _, segment in start_states}))
        )
        df = skew_join(
            df, self._as_frame(start_states), [self.key, "segment"], "left_semi"
        )
        end_states = self.walk(df, start_states).select(
            self.key, "segment", element_at("states", -1).alias("closing")
        )
        return {
            (row[self.key], row["segment"]): row["closing"]
            for row in end_states.toArrow().to_pylist()
        }

    def _as_frame(self, start_states: SegmentStates) -> DataFrame:
        schema = self.rows.select(
            self.key, "segment", self.initial.alias("opening")
        ).schema.toNullable()
        rows = [
            dict(zip(schema.names, (*segment, state)))
            for segment, state in start_states.items()
        ]
        return self.rows.sparkSession.createDataFrame(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
        )


def _scan(events: Column, start_state: Column, step: Step) -> Column:
    """Return the running states. Appending copies the array, so states are built in small chunks, then flattened."""

    def last(values: Column) -> Column:
        return element_at(values, -1)

    def append_state(states: Column, event: Column) -> Column:
        return concat(states, array(step(last(states), event)))

    def append_chunk(chunks: Column, start: Column) -> Column:
        states = aggregate(
            F.slice(events, start, _STEPS_PER_CHUNK),
            array(last(last(chunks))),
            append_state,
        )
        return concat(chunks, array(F.slice(states, 2, _STEPS_PER_CHUNK)))

    chunk_starts = sequence(lit(1), size(events), lit(_STEPS_PER_CHUNK))
    return flatten(aggregate(chunk_starts, array(array(start_state)), append_chunk))


def _resolve_start_states(fold: _SegmentedFold) -> SegmentStates:
    """Return each segment's start state for multi-segment keys. Collects one state per segment to the driver.

    Uses fixed-point iteration: all segments are folded in parallel from estimated start states, and their end
    states give the next estimate. The fixed point equals the result of a sequential fold. Two passes suffice when
    the state depends only on recent rows. Otherwise estimates do not help, and each further pass folds one
    segment per key.
    """
    last_segments = dict(
        fold.rows.where(col("segment") > 0)
        .groupBy(fold.key)
        .agg(F.max("segment"))
        .collect()
    )
    (initial,) = (
        fold.rows.sparkSession.range(1, numPartitions=1)
        .select(fold.initial)
        .toArrow()[0]
        .to_pylist()
    )
    transitions: dict[tuple, Sequence] = {}
    for n_passes in count():
        start_states, pending = {}, []
        for key, last_segment in last_segments.items():
            start_states[key, 0], stale = initial, []
            for segment in range(last_segment):
                start_state, end_state = transitions.get((key, segment), (None, None))
                if start_state != start_states[key, segment]:
                    stale.append((key, segment))
                start_states[key, segment + 1] = _estimate_end_state(
                    end_state, start_state, start_states[key, segment]
                )
            pending += stale if n_passes < _PARALLEL_PASSES else stale[:1]
        if not pending:
            return start_states
        end_states = fold.closings(
            {segment: start_states[segment] for segment in pending}
        )
        transitions |= {
            segment: (start_states[segment], end_states[segment]) for segment in pending
        }


def _estimate_end_state(old_end: Any, old_start: Any, new_start: Any) -> Any:
    """Estimate a segment's end state for a new start state, assuming unchanged fields pass through again."""
    if old_end == old_start:
        return new_start
    if all(isinstance(state, dict) for state in (old_end, old_start, new_start)):
        return {
            name: _estimate_end_state(old_end[name], old_start[name], new_start[name])
            for name in old_end
        }
    return old_end
