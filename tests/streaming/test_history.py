from datetime import datetime, timedelta

from replaylake.sources import snapshots
from replaylake.sources.snapshots import (
    Draft,
    Snapshot,
    load_latest_snapshot,
    with_empty_tables,
)
from replaylake.streaming.history import HistoryTable, Span
from tests.support.compare import to_sorted_tuples
from tests.support.rows import day

SCHEMA = "n int, logged_at timestamp_ntz"


def append_day(spark, output, day_offset: int, *, noted: bool = True) -> HistoryTable:
    base = load_latest_snapshot(spark, output) or with_empty_tables(
        Snapshot(spark), {"seen": SCHEMA}
    )
    with Draft(spark, output, base) as draft:
        history = HistoryTable(draft, "seen", "logged_at")
        draft.append(
            "seen",
            spark.createDataFrame([(day_offset, day(day_offset))], SCHEMA).coalesce(1),
        )
        if noted:
            history.note_append(Span(day(day_offset), day(day_offset)))
    return HistoryTable(Draft(spark, output), "seen", "logged_at")


def test_prunes_directories_outside_time_range(spark, output):
    for n in range(3):
        history = append_day(spark, output, n)
    pruned_df = history.within(Span(day(-1), day(0)), Span(day(2), day(3)))
    assert to_sorted_tuples(pruned_df, "n") == [(0,), (2,)]
    assert len(pruned_df.inputFiles()) == 2
    assert not history.within(Span().widened(timedelta(7), timedelta(7))).inputFiles()


def test_reads_compacted_directories_and_those_without_time_range_stats(
    spark, output, monkeypatch
):
    monkeypatch.setattr(snapshots, "_APPENDS_PER_MERGE", 2)
    for n in range(4):
        history = append_day(spark, output, (0, 1, 9, 2)[n], noted=n != 2)
        assert to_sorted_tuples(history.within(Span(day(0), day(0))), "n") == [(0,)]
        assert to_sorted_tuples(history.within(Span(day(9), day(9))), "n") == [(9,)] * (
            n >= 2
        )


def test_widened_span_is_clamped_to_datetime_bounds():
    full_range = Span(datetime.min, datetime.max)
    assert full_range.widened(timedelta(7), timedelta(7)) == full_range
