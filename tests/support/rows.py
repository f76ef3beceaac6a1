"""Factories for valid table rows with per-test overrides. All names, addresses and hashes are synthetic."""

import json
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from replaylake.policy import NOW
from replaylake.sources.schema import TABLES


def day(days: float, seconds: float = 0) -> datetime:
    """Return the default run time offset by `days` and `seconds`."""
    return NOW + timedelta(days=days, seconds=seconds)


def category(category_id: int, name: str | None = None) -> dict:
    return {
        "category_id": category_id,
        "category_name": name or f"Category {category_id}",
    }


def user(user_id: int, **changes) -> dict:
    return {
        "user_id": user_id,
        "login": f"login{user_id}",
        "password_hash": f"made-up-hash-{user_id}",
        "last_name": "Last",
        "first_name": "First",
        "born_at": datetime(1990, 1, 1),
        "email": f"user{user_id}@mail.test",
        "registered_at": day(-400),
        "newsletter": "Y",
        "country": "France",
    } | changes


def make_video_attributes(title: str, **changes) -> dict:
    return {
        "title": title,
        "description": "About it",
        "duration_min": 30,
        "released_at": day(-10),
        "expires_at": day(10),
        "origin_country": "France",
        "multilingual": "N",
        "video_type": "Movie",
    } | changes


def video(video_id: int, **changes) -> dict:
    return {"video_id": video_id} | make_video_attributes(f"Video {video_id}") | changes


def archived(archive_id: int, **changes) -> dict:
    expired_attributes = make_video_attributes(
        f"Archived {archive_id}", released_at=day(-60), expires_at=day(-30)
    )
    return {"archive_id": archive_id} | expired_attributes | changes


def show(show_id: int, **changes) -> dict:
    return (
        {"show_id": show_id, "status": "ACTIVE"}
        | make_video_attributes(f"Show {show_id}")
        | changes
    )


def make_viewing(
    view_id: int,
    user_id: int | None,
    video_id: int | None,
    viewed_at: datetime | None,
    **changes,
) -> dict:
    timestamps = {"viewed_at": viewed_at, "logged_at": viewed_at or day(-1)}
    return (
        {"view_id": view_id, "user_id": user_id, "video_id": video_id}
        | timestamps
        | changes
    )


def make_viewing_histories(*videos_by_user: list[int]) -> list[dict]:
    """Build viewings an hour apart: user 1 watches the first list of videos, user 2 the second, and so on."""
    return [
        make_viewing(1000 * user_id + hour, user_id, video_id, day(-5, 3600 * hour))
        for user_id, video_ids in enumerate(videos_by_user, 1)
        for hour, video_id in enumerate(video_ids)
    ]


def request(kind: str, payload: dict | str | None = None, **columns) -> dict:
    payload_json = (
        json.dumps(payload, default=str) if isinstance(payload, dict) else payload
    )
    return {"kind": kind, "payload": payload_json} | columns


def make_journal(*requests: dict) -> list[dict]:
    """Assign request IDs starting at 1 and default timestamps one second apart."""
    return [
        {"request_id": n, "requested_at": day(-2, n)} | row
        for n, row in enumerate(requests, 1)
    ]


def write_site(site_dir: Path, **tables: list[dict]) -> str:
    assert set(tables) <= set(TABLES)
    for name, table in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(table.schema)
        )
        pq.write_table(arrow_table, site_dir / f"{name}.parquet")
    return str(site_dir)


def read_site(site_dir: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{site_dir}/{name}.parquet").to_pylist() for name in TABLES
    }
