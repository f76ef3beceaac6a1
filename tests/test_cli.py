import pytest

from replaylake.cli import main
from replaylake.sources.snapshots import open_site
from tests.support.compare import to_sorted_tuples
from tests.support.rows import user, video


def test_users_option_reads_parquet_table(spark, make_site, output):
    site = make_site(site_users=[user(1), user(2)])
    subset = make_site(site_users=[user(2)])
    main(
        [
            "recommendation_report",
            site,
            output,
            "--now",
            "2024-01-31",
            "--users",
            f"{subset}/site_users.parquet",
        ]
    )
    assert to_sorted_tuples(
        open_site(spark, output)["recommendation_reports"], "user_id"
    ) == [(2,)]


def test_now_option_is_required(capsys):
    with pytest.raises(SystemExit):
        main(["archive_expired_videos", "in", "out"])
    assert "required: --now" in capsys.readouterr().err
