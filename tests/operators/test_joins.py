from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from replaylake.operators.joins import with_exists_flag, skew_join
from tests.support.compare import to_sorted_tuples


def test_skew_join_splits_hot_key_when_joining_to_own_aggregate(
    spark, configure, capsys
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_key = when(col("id") % 5 == 0, col("id")).otherwise(1)
    df = spark.range(0, 60_000, numPartitions=8).withColumn("key", skewed_key)
    key_counts_df = df.groupBy("key").agg(count("*").alias("size"))
    result_df = (
        skew_join(df, key_counts_df, "key")
        .groupBy("key")
        .agg(F.max(col("id") + col("size")))
    )
    assert len(result_df.collect()) == 12_001
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_exists_flag_is_false_for_null_join_key(spark):
    df = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    lookup_df = spark.createDataFrame([(1,), (None,)], "other_name long")
    assert to_sorted_tuples(with_exists_flag(df, "id", lookup_df, "known")) == [
        (None, False),
        (1, True),
        (2, False),
    ]
