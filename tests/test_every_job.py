"""Invariants that apply to every job."""

import re

import pytest

from replaylake.jobs import all_jobs
from replaylake.plans.audience.view_counts import views_per_video
from replaylake.plans.personal.popular import category_top_videos
from tests.support.background import run_cases
from tests.support.rows import write_site

# Jobs that return one row per report, table, night or day, even on empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "audience_report_run": 5,
    "integrity_audit_run": 8,
    "load_site_snapshot": 11,
    "nightly_catch_up": 3,
    "peak_concurrent_viewings": 91,
}


def checked(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    # Only the newsletter's MD5 and the overlap count for long histories run outside the JVM, both in batches.
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|Python|InPandas|InArrow(?! _digest|.*overlap#)",
        plan,
    )
    return df


@pytest.fixture(scope="module")
def results_without_data(request, spark, tmp_path_factory):
    """Run each job on empty input, checking the physical plans of its final and intermediate results."""
    site = write_site(tmp_path_factory.mktemp("empty"))
    df_class = type(spark.range(0))
    checkpoint = df_class.checkpoint
    write = df_class.write
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(df_class, "checkpoint", lambda df: checkpoint(checked(df)))
        patch.setattr(df_class, "write", property(lambda df: write.fget(checked(df))))
        return run_cases(
            request, "job", lambda job: checked(job(spark.newSession(), site)).collect()
        )


@pytest.mark.parametrize("job", list(all_jobs().values()))
def test_runs_on_empty_input_with_equi_joins_and_no_python_udfs(
    results_without_data, job
):
    assert len(results_without_data[job].result()) == EMPTY_INPUT_ROW_COUNTS.get(
        job.__name__, 0
    )


def test_viewings_scans_use_column_pruning_and_predicate_pushdown(
    spark, sample_site, capsys
):
    views_per_video(spark, sample_site).explain("formatted")
    assert (
        "ReadSchema: struct<video_id:bigint,archive_id:bigint>"
        in capsys.readouterr().out
    )
    category_top_videos(spark, sample_site).explain("formatted")
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<video_id:bigint,viewed_at:timestamp_ntz>" in plan
    assert "GreaterThanOrEqual(viewed_at,2024-01-17T00:00)" in plan
