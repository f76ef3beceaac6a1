"""Connected components by alternating star operations.

The method is that of Kiveris et al., "Connected Components in MapReduce and Beyond", 2014. It never adds
edges, and its number of passes grows only with the logarithm of a chain's length.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from replaylake.operators.joins import skew_join
from replaylake.session import materialize, materialize_as_table


def connected_components(links: DataFrame) -> DataFrame:
    """For two columns of linked ids, each `id` linked to another, its `component` and that one's `size`.

    A component is named after its lowest id.
    """
    ends = links.columns
    edges = links.select(greatest(*ends).alias("high"), least(*ends).alias("low"))
    edges = materialize(edges.filter(col("high") != col("low")).distinct())
    # A checkpoint is quicker, and a table now and then is enough to keep the size estimates in hand.
    cuts = cycle([materialize, materialize, materialize, materialize_as_table])
    while not _is_star_forest(edges):
        edges = next(cuts)(_small_star(_large_star(edges)))

    members = edges.toDF("id", "component")
    sizes = members.groupBy("component").agg((count("*") + 1).alias("size"))
    everyone = skew_join(members, sizes, "component").unionByName(
        sizes.withColumn("id", col("component"))
    )
    return everyone.select("id", "component", "size")


def _get_min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(name, "lowest")


def _large_star(edges: DataFrame) -> DataFrame:
    """Hang each node's higher neighbours on its lowest one."""
    joined = skew_join(edges, _get_min_neighbours(edges, "low"), "low", "left")
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Hang each node and its lower neighbours on the lowest of them."""
    joined = skew_join(edges, _get_min_neighbours(edges, "high"), "high")
    hung = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return joined.select(hung.alias("high"), col("lowest").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node that has a lower neighbour has no other edge."""
    ends = edges.select(posexplode(array("low", "high")).alias("is_high", "id"))
    nodes = ends.groupBy("id").agg(
        F.max("is_high").alias("is_high"), count("*").alias("degree")
    )
    return nodes.filter((col("is_high") == 1) & (col("degree") > 1)).isEmpty()
