"""Bucketed state tables, which let a micro-batch read and rewrite only the buckets it affects."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from posixpath import basename

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from replaylake.sources.files import Folder
from replaylake.sources.snapshots import Draft, TableLocation, Snapshot

_ROWS_PER_BUCKET = 100_000
_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 4096


@dataclass(frozen=True)
class Buckets:
    """A table partitioned by the `bucket` expression. Bucketing is transparent to snapshot readers."""

    name: str
    bucket: Column

    @classmethod
    def by_hash(cls, snapshot: Snapshot, name: str, key_col: str) -> "Buckets":
        return cls(name, pmod(xxhash64(key_col), lit(snapshot.notes["n_buckets"])))

    def touched_by(self, df: DataFrame) -> list[int]:
        return [
            bucket_id for (bucket_id,) in df.select(self.bucket).distinct().collect()
        ]

    def read(self, snapshot: Snapshot, bucket_ids: Collection[int]) -> DataFrame:
        location = snapshot.locations[self.name]
        pruned = replace(
            location,
            flat=[
                path for path in location.flat if _parse_bucket_id(path) in bucket_ids
            ],
        )
        return Snapshot(snapshot.spark, {self.name: pruned})[self.name]

    def write(
        self, draft: Draft, df: DataFrame, bucket_ids: Collection[int] | None = None
    ) -> None:
        """Overwrite the given buckets with `df`, or the whole table if `bucket_ids` is None."""
        folder = Folder(draft.spark, draft.path_of(self.name))
        bucketed = df.withColumn("bucket", self.bucket)
        bucketed.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(
            folder.path
        )
        paths = [
            f"{folder.path}/{entry}"
            for entry in folder.names_in("")
            if entry.startswith("bucket=")
        ]
        if bucket_ids is not None:
            paths += [
                path
                for path in draft.locations[self.name].flat
                if _parse_bucket_id(path) not in bucket_ids
            ]
        draft.locations[self.name] = TableLocation(df.schema.jsonValue(), paths)


def size_buckets(draft: Draft, keys: DataFrame) -> None:
    """Set the number of hash buckets for a new output directory from the row count of its initial state."""
    draft.notes["n_buckets"] = min(
        max(keys.count() // _ROWS_PER_BUCKET, _FEWEST_BUCKETS), _MOST_BUCKETS
    )


def _parse_bucket_id(path: str) -> int:
    return int(basename(path).removeprefix("bucket="))
