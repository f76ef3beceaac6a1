"""Shuffle per-word entries in batches to avoid the overhead of one Spark row per word.

For a row of two integers, Spark's overhead in bytes and time is several times the cost of the data. Each task instead
serializes its entries for an address as a small Parquet table in one row, a message. Spark groups messages as usual.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import lit, pmod, xxhash64

from replaylake.llm.arrays import hash_to_bucket, mix, find_runs

MESSAGE_SCHEMA = "route long, kind string, payload binary"
FAN_OUT = 1024

Entries = Mapping[str, np.ndarray]

_ARROW_SCHEMA = pa.schema(
    {"route": pa.int64(), "kind": pa.string(), "payload": pa.binary()}
)


def serialize_entries(entries: Entries) -> bytes:
    """Serialize equal-length integer columns to compressed Parquet bytes."""
    encodings = {
        name: (
            "DELTA_BINARY_PACKED"
            if np.all(column[1:] >= column[:-1])
            else "BYTE_STREAM_SPLIT"
        )
        for name, column in entries.items()
    }
    sink = pa.BufferOutputStream()
    options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        pa.table(dict(entries)),
        sink,
        compression="zstd",
        column_encoding=encodings,
        **options
    )
    return sink.getvalue().to_pybytes()


def unpack(payload: bytes) -> Entries:
    table = pq.ParquetFile(pa.BufferReader(payload)).read(use_threads=False)
    return {name: table[name].to_numpy() for name in table.column_names}


def iter_message_entries(
    messages: pa.Table | pa.RecordBatch, kind: str
) -> Iterator[Entries]:
    """Iterate over the entries of each `kind` message in a deterministic order, regardless of arrival order."""
    tagged_payloads = zip(messages["kind"].to_pylist(), messages["payload"].to_pylist())
    return map(
        unpack,
        sorted(
            payload for message_kind, payload in tagged_payloads if message_kind == kind
        ),
    )


def concat_message_entries(messages: pa.Table, kind: str) -> Entries:
    """Concatenate the entries of all `kind` messages. Return an empty mapping if there are none."""
    chunks = list(iter_message_entries(messages, kind))
    return (
        {
            name: np.concatenate([chunk.pop(name) for chunk in chunks])
            for name in list(chunks[0])
        }
        if chunks
        else {}
    )


def messages_to_table(messages: list[pa.RecordBatch]) -> pa.Table:
    return pa.Table.from_batches(messages, _ARROW_SCHEMA)


@dataclass(frozen=True)
class MessageRouter:
    """Shuffles entries by `address` across approximately `n_addresses` destinations.

    Each task splits its entries at most `fan_out` ways; otherwise messages would shrink to single entries as the data
    grows. With more addresses than that, additional shuffle hops split the messages further.
    """

    n_addresses: int
    fan_out: int = FAN_OUT

    def send(self, kind: str, entries: Entries, hop: int = 1) -> pa.RecordBatch:
        """Serialize `entries`, which must have an `address` column, into `MESSAGE_SCHEMA` rows. Runs on executors."""
        n_routes = self.fan_out**hop
        routes = (
            entries["address"]
            if n_routes >= self.n_addresses
            else hash_to_bucket(mix(entries["address"]), n_routes)
        )
        order = np.argsort(routes, kind="stable")
        route_groups = [
            order[start : start + length]
            for start, length in zip(*find_runs(routes[order]))
        ]
        payloads = [
            serialize_entries(
                {name: column[indices] for name, column in entries.items()}
            )
            for indices in route_groups
        ]
        return pa.record_batch(
            [
                [routes[indices[0]] for indices in route_groups],
                [kind] * len(route_groups),
                payloads,
            ],
            _ARROW_SCHEMA,
        )

    def by_address(self, messages: DataFrame) -> GroupedData:
        """Group messages by address, forwarding them through additional hops if needed."""
        hop = 1
        while self.fan_out**hop < self.n_addresses:
            messages = self._forward(messages, hop)
            hop += 1
        return messages.groupBy("route")

    def _forward(self, messages: DataFrame, hop: int) -> DataFrame:
        def reroute(group: pa.Table) -> pa.Table:
            kind = group["kind"][0].as_py()
            return messages_to_table(
                [self.send(kind, concat_message_entries(group, kind), hop + 1)]
            )

        salt = pmod(xxhash64("payload"), lit(-(-self.n_addresses // self.fan_out**hop)))
        return (
            messages.withColumn("lane", salt)
            .groupBy("route", "kind", "lane")
            .applyInArrow(reroute, MESSAGE_SCHEMA)
        )
