"""Append-only streaming tables with data skipping by time range.

Spark does not push `timestamp_ntz` predicates down to Parquet, so a filter alone would scan the whole table in every
micro-batch. Each directory's min and max timestamps are therefore recorded in the manifest that publishes it.
"""

from dataclasses import replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from replaylake.functions.rules import any_of
from replaylake.functions.times import timestamp_literal
from replaylake.sources.snapshots import Draft, Snapshot


class Span(NamedTuple):
    """An inclusive time range from `first` to `last`. Empty by default."""

    first: datetime = datetime.max
    last: datetime = datetime.min

    def widened(
        self, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> "Span":
        """Return the span extended by `before` and `after`, clamped to the `datetime` range."""
        return Span(
            max(self.first, datetime.min + before) - before,
            min(self.last, datetime.max - after) + after,
        )

    def overlaps(self, other: "Span") -> bool:
        return max(self.first, other.first) <= min(self.last, other.last)


class HistoryTable:
    """A table as of the previous micro-batch, queried by ranges of `time_col`."""

    def __init__(self, draft: Draft, name: str, time_col: str):
        self._draft = draft
        self._name = name
        self._time = time_col
        self._stored = draft.locations[name]
        # A directory with no recorded span may contain any timestamp.
        self._spans = dict.fromkeys(self._stored.flat, Span(datetime.min, datetime.max))
        for path, bounds in draft.notes.get(f"{name}_spans", {}).items():
            self._spans[path] = Span(*map(datetime.fromisoformat, bounds))

    def within(self, *spans: Span) -> DataFrame:
        """Return the rows within any of `spans`, reading only the directories that overlap them."""
        paths = [
            path
            for path in self._stored.flat
            if any(map(self._spans[path].overlaps, spans))
        ]
        df = Snapshot(
            self._draft.spark, {self._name: replace(self._stored, flat=paths)}
        )[self._name]
        return df.filter(
            any_of(
                col(self._time).between(
                    timestamp_literal(start), timestamp_literal(end)
                )
                for start, end in spans
            )
        )

    def note_append(self, span: Span) -> None:
        """Record `span` for the newly appended directory, extended to cover any directories compacted into it."""
        *unchanged_paths, new_path = self._draft.locations[self._name].flat
        starts, ends = zip(
            span,
            *(
                self._spans[path]
                for path in self._stored.flat
                if path not in unchanged_paths
            ),
        )
        spans = {path: self._spans[path] for path in unchanged_paths} | {
            new_path: Span(min(starts), max(ends))
        }
        self._draft.notes[f"{self._name}_spans"] = {
            path: [bound.isoformat() for bound in bounds]
            for path, bounds in spans.items()
        }
