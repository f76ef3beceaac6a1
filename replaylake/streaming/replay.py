"""Replay stored tables as streams, to backfill a streaming job's output or test it on historical data."""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from replaylake.functions.times import to_epoch_micros
from replaylake.session import materialize, get_shuffle_partitions
from replaylake.sources.files import Folder
from replaylake.sources.schema import TIME

MIN_DELIVERIES = 3
_MAX_ROWS_PER_TASK = 250_000


class ReplayFeed:
    """A file stream source that replays a table one delivery (a range partition of `arrival_col`) at a time.

    It targets `min_deliveries`, or more for a large table so that each micro-batch fits the cluster. Deliveries are
    persisted in `folder`. A later replay resumes with the same deliveries, followed by any rows added since.
    """

    def __init__(
        self,
        rows: DataFrame,
        arrival_col: str,
        folder: str,
        min_deliveries: int = MIN_DELIVERIES,
    ):
        spark = rows.sparkSession
        self._folder = Folder(spark, folder)
        for name in ("waiting", "delivered"):
            self._folder.make(name)
        options = {"recursiveFileLookup": True}
        waiting_dir = f"{folder}/waiting"
        delivered_dir = f"{folder}/delivered"
        self.stream = spark.readStream.schema(rows.schema).parquet(
            delivered_dir, **options
        )
        if self._folder.names_in("waiting"):
            rows = materialize(
                rows.exceptAll(
                    spark.read.schema(rows.schema).parquet(
                        waiting_dir, delivered_dir, **options
                    )
                )
            )
        if n_rows := rows.count():
            required_deliveries = math.ceil(
                n_rows / (get_shuffle_partitions(spark) * _MAX_ROWS_PER_TASK)
            )
            self._cut(rows, arrival_col, max(min_deliveries, required_deliveries))

    def deliver_next(self) -> bool:
        """Move the earliest pending delivery into the stream's input directory. Return False if none remain."""
        for run_dir in self._folder.names_in("waiting"):
            names = self._folder.names_in(f"waiting/{run_dir}")
            if ids := [
                int(name.removeprefix("delivery="))
                for name in names
                if name.startswith("delivery=")
            ]:
                self._folder.move(
                    f"waiting/{run_dir}/delivery={min(ids)}",
                    f"delivered/{run_dir}-{min(ids)}",
                )
                return True
        return False

    def _cut(self, rows: DataFrame, arrival_col: str, n_deliveries: int) -> None:
        """Partition rows by arrival quantile, so that busy periods produce more deliveries rather than larger ones."""
        sort_key = (
            to_epoch_micros(arrival_col)
            if rows.schema[arrival_col].dataType == TIME
            else col(arrival_col)
        )
        keyed = rows.withColumn("clock", sort_key.cast("double"))
        quantiles = keyed.approxQuantile(
            "clock",
            [n / n_deliveries for n in range(n_deliveries)],
            0.05 / n_deliveries,
        )
        bucketizer = Bucketizer(
            splits=sorted({-math.inf, 0.0, *quantiles, math.inf}),
            inputCol="clock",
            outputCol="delivery",
        )
        bucketed = bucketizer.transform(keyed).select(
            *rows.columns, col("delivery").cast("int")
        )

        staging_dir = f"cutting-{uuid.uuid4().hex}"
        bucketed.write.partitionBy("delivery").parquet(
            f"{self._folder.path}/{staging_dir}"
        )
        self._folder.move(
            staging_dir, f"waiting/{len(self._folder.names_in('waiting')):06d}"
        )


def replay(
    feeds: Sequence[ReplayFeed], start_query: Callable[..., StreamingQuery]
) -> None:
    """Start a query and advance the feeds in lockstep, waiting for each round of deliveries to be processed."""
    query = start_query(every="50 milliseconds")
    try:
        query.processAllAvailable()
        while any([feed.deliver_next() for feed in feeds]):
            query.processAllAvailable()
    finally:
        query.stop()
