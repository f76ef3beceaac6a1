import pytest

from replaylake.plain_sql import get_equivalent_sql
from replaylake.sources.schema import VIEWINGS
from replaylake.sources.snapshots import open_site
from replaylake.streaming.category_views import stream_category_views
from replaylake.streaming.rate_limit import finish_rate_limit, start_rate_limit
from replaylake.streaming.replay import ReplayFeed
from replaylake.streaming.viewing_log import stream_viewings_to_log
from tests.support.compare import to_multiset, run_sql, to_sorted_tuples
from tests.support.rows import day, make_viewing


def test_viewing_log_resumes_after_interruption_between_batches(
    spark, awkward_site, output, monkeypatch
):
    deliver_next = ReplayFeed.deliver_next
    delivery_results = []

    def interrupt_after_second_batch(feed):
        delivery_results.append(deliver_next(feed))
        if len(delivery_results) == 2:
            raise InterruptedError
        return delivery_results[-1]

    monkeypatch.setattr(ReplayFeed, "deliver_next", interrupt_after_second_batch)
    with pytest.raises(InterruptedError):
        stream_viewings_to_log(spark, awkward_site, output, deliveries=5)
    expected = to_multiset(
        run_sql(awkward_site, get_equivalent_sql(stream_viewings_to_log))
    )
    for _ in range(2):
        assert (
            to_multiset(stream_viewings_to_log(spark, awkward_site, output)) == expected
        )


def test_rate_limit_waits_for_late_data_and_emits_one_decision_per_viewing(
    spark, tmp_path, output
):
    def process_batch(*rows):
        spark.createDataFrame(rows, VIEWINGS.schema).coalesce(1).write.parquet(
            f"{tmp_path}/inbox", mode="append"
        )
        stream_df = spark.readStream.schema(VIEWINGS.schema).parquet(
            f"{tmp_path}/inbox"
        )
        start_rate_limit(stream_df, output).awaitTermination()
        return to_sorted_tuples(
            open_site(spark, output)["decisions"], "view_id", "outcome"
        )

    on_time = [make_viewing(n, 1, 1, day(-1, 10 * n)) for n in (1, 2, 3)]
    future_dated = make_viewing(8, 1, 1, day(300), logged_at=day(-1, 40))
    assert process_batch(*on_time, future_dated) == [(8, "future")]

    late_arrival = make_viewing(4, 1, 1, day(-1), logged_at=day(-1, 600))
    watermark_trigger = make_viewing(9, 1, 1, day(-0.5))
    expected = [
        (1, "accepted"),
        (2, "accepted"),
        (3, "rate_limit"),
        (4, "accepted"),
        (8, "future"),
    ]
    assert process_batch(late_arrival, on_time[0], watermark_trigger) == expected
    assert process_batch(on_time[1]) == expected
    assert to_sorted_tuples(
        finish_rate_limit(spark, output)["decisions"], "view_id", "outcome"
    ) == [*expected, (9, "accepted")]


def test_dropped_viewings_are_counted(spark, make_site, output):
    event_times = [None, day(5), day(-2, -1), day(-2), day(-1)]
    stream_category_views(
        spark,
        make_site(
            viewings=[
                make_viewing(n, 1, 1, t, logged_at=day(-1))
                for n, t in enumerate(event_times)
            ]
        ),
        output,
    )
    assert to_sorted_tuples(open_site(spark, output)["dropped_viewings"]) == [
        (day(-1).date(), 3)
    ]
