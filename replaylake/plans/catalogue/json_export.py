"""JSON serialisation of videos, for full catalogue exports and lookups by id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, from_json, when

from replaylake.functions.rules import first_match
from replaylake.functions.text import video_json
from replaylake.operators.catalogue import get_catalogue_rows
from replaylake.operators.joins import skew_join
from replaylake.sources.requests import ids_to_requests, get_requests_by_kind
from replaylake.sources.snapshots import Draft, Source, open_site


def export_video_json(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Publish the catalogue as `video_json` in JSON Lines format and return the written lines."""
    with Draft(spark, output_dir) as draft:
        draft.write_lines(
            "video_json",
            get_catalogue_rows(open_site(spark, source)).select(video_json()),
        )
    exported = draft["video_json"].withColumn(
        "parsed", from_json("value", "id bigint, statut string")
    )
    return exported.select("parsed.id", "parsed.statut", "value").toDF(
        "content_id", "status", "video_json"
    )


def video_json_lookup(
    spark: SparkSession, source: Source, *, videos: DataFrame | None = None
) -> DataFrame:
    """Look up the video's JSON object for each `get_video` request.

    `outcome` is `ok`, `not_found`, or `ambiguous` for an id that is both live and archived. If `videos` is given,
    its `content_id` values are looked up instead, with a null `request_id`.
    """
    site = open_site(spark, source)
    requests = (
        get_requests_by_kind(site, "get_video")
        if videos is None
        else ids_to_requests(videos, "content_id")
    )
    matches = (
        get_catalogue_rows(site)
        .join(requests.select("content_id").distinct(), "content_id", "left_semi")
        .groupBy("content_id")
        .agg(count("*").alias("n_found"), F.min(video_json()).alias("video_json"))
    )
    n_found = col("n_found")
    return skew_join(requests, matches, "content_id", "left").select(
        "request_id",
        "content_id",
        first_match(
            {"not_found": n_found.isNull(), "ambiguous": n_found > 1}, "ok"
        ).alias("outcome"),
        when(n_found == 1, col("video_json")).alias("video_json"),
    )
