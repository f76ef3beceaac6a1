from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from replaylake.session import new_checkpoint_path, materialize, get_checkpoint_dir
from replaylake.sources import snapshots
from replaylake.sources.schema import VIEWINGS
from replaylake.sources.snapshots import Draft, load_latest_snapshot, open_site
from tests.support.compare import to_sorted_tuples
from tests.support.rows import category, day, user, make_viewing


def test_snapshot_inherits_unchanged_tables(spark, make_site, output):
    site = open_site(
        spark, make_site(categories=[category(1), category(2)], site_users=[user(1)])
    )
    with Draft(spark, output, site) as draft:
        draft.write("categories", site["categories"].filter("category_id = 2"))
        assert load_latest_snapshot(spark, output) is None
    published = open_site(spark, output)
    assert to_sorted_tuples(published["categories"], "category_id") == [(2,)]
    assert published["site_users"].inputFiles() == site["site_users"].inputFiles()
    assert site["categories"].count() == 2


def test_failed_table_write_aborts_entire_publish(spark, output):
    with Draft(spark, output) as first:
        first.write_all({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(PySparkException), Draft(spark, output, first) as second:
        second.write_all(
            {
                "a": spark.range(5),
                "b": spark.range(5).select(lit(1) / col("id")).toDF("id"),
            }
        )
    assert load_latest_snapshot(spark, output)["a"].count() == 1


def test_publish_from_stale_snapshot_fails(spark, output):
    with Draft(spark, output) as first:
        first.write("a", spark.range(1))
    Draft(spark, output, first).publish()
    with pytest.raises(FileExistsError):
        Draft(spark, output, first).publish()


def test_day_partitioned_table_supports_append_and_partition_pruning(
    spark, output, capsys
):
    def create_viewings_df(*rows):
        return spark.createDataFrame(rows, VIEWINGS.schema)

    with Draft(spark, output, by_day=["viewings"]) as first:
        first.write(
            "viewings",
            create_viewings_df(
                make_viewing(1, 1, 1, day(-20)),
                make_viewing(2, 1, 1, day(-2)),
                make_viewing(3, 1, 1, None),
            ),
        )
    with Draft(spark, output, first) as second:
        second.append("viewings", create_viewings_df(make_viewing(4, 1, 1, day(-2, 5))))

    published = open_site(spark, output)
    assert set(first["viewings"].inputFiles()) < set(published["viewings"].inputFiles())
    assert published["viewings"].schema == VIEWINGS.schema
    assert to_sorted_tuples(published["viewings"], "view_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert to_sorted_tuples(published.viewings_from(day(-14)), "view_id") == [
        (2,),
        (4,),
    ]
    published.viewings_from(day(-14)).explain("formatted")
    assert "PartitionFilters: [isnotnull(view_day" in capsys.readouterr().out


def test_appends_are_compacted_without_rewriting_base_files(spark, output, monkeypatch):
    monkeypatch.setattr(snapshots, "_APPENDS_PER_MERGE", 3)
    with Draft(spark, output) as draft:
        base_files = draft.write("numbers", spark.range(1)).inputFiles()
    for n in range(1, 14):
        with Draft(spark, output, draft) as draft:
            draft.append("numbers", spark.range(n, n + 1, numPartitions=1))

    published = open_site(spark, output)
    assert to_sorted_tuples(published["numbers"]) == [(n,) for n in range(14)]
    assert len(published.locations["numbers"].paths) == 4
    assert set(base_files) < set(published["numbers"].inputFiles())


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(3))
    assert materialized_df.count() == 3 and any(Path(checkpoint_dir).glob("*/rdd-*"))
    assert new_checkpoint_path(spark).startswith(checkpoint_dir)


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
