"""Row-by-row Python reference implementation of the site's rules, used to verify jobs with no equivalent SQL."""

import json
import re
from collections import defaultdict
from copy import deepcopy
from datetime import datetime, timedelta

from replaylake.policy import NOW

WEEK = timedelta(days=7)
LINK_TABLES = ["viewings", "episodes", "favourites", "video_categories"]
SHOW_KEYS = [
    "title",
    "description",
    "released_at",
    "expires_at",
    "origin_country",
    "multilingual",
]
VIDEO_KEYS = [*SHOW_KEYS, "duration_min", "video_type"]
USER_KEYS = "login password_hash last_name first_name born_at email registered_at newsletter country".split()
DEFAULTS = {
    "released_at": NOW,
    "registered_at": NOW,
    "multilingual": "N",
    "newsletter": "N",
}
MAX_LENGTHS = {"password_hash": 255, "email": 255, "title": 255, "description": 512}
ALLOWED_VALUES = {
    "newsletter": ["Y", "N"],
    "multilingual": ["Y", "N"],
    "video_type": ["Movie", "Episode"],
    "status": ["ACTIVE", "ARCHIVE"],
}


class Refused(Exception):
    pass


def require(condition, outcome: str) -> None:
    if not condition:
        raise Refused(outcome)


def get_outcome(action, *args) -> str:
    try:
        return action(*args)
    except Refused as error:
        return str(error)


def parse_payload(payload: str | None, keys: list[str]) -> dict:
    try:
        fields = json.loads(payload)
        return {
            key: _parse_value(key, value)
            for key, value in fields.items()
            if key in keys
        }
    except (TypeError, ValueError, AttributeError):
        raise Refused("malformed") from None


def _parse_value(key: str, value):
    if value is None:
        return None
    if key == "duration_min":
        require(type(value) is int and abs(value) < 2**31, "malformed")
        return value
    require(isinstance(value, str), "malformed")
    if key.endswith("_at"):
        require(
            re.fullmatch(r"\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?", value),
            "malformed",
        )
        return datetime.fromisoformat(value)
    return value


def parse_insert_payload(payload: str | None, keys: list[str]) -> dict:
    return {key: DEFAULTS.get(key) for key in keys} | parse_payload(payload, keys)


def validate_values(row: dict) -> None:
    for key, value in row.items():
        require(
            value is not None and value in ALLOWED_VALUES.get(key, [value]), "invalid"
        )
        require(
            not isinstance(value, str) or len(value) <= MAX_LENGTHS.get(key, 128),
            "invalid",
        )


def validate_live_video(video: dict) -> None:
    start = video["released_at"]
    end = video["expires_at"]
    require(not (start and end and end <= start + WEEK), "too_short")
    require(not (start and start > NOW), "unreleased")
    validate_values(video)


def is_due_for_release(video: dict, as_of: datetime) -> bool:
    start = video["released_at"]
    end = video["expires_at"]
    return bool(start and end and start <= as_of < end and end > start + WEEK)


def has_expired(video: dict, as_of: datetime) -> bool:
    return bool(video["expires_at"] and video["expires_at"] <= as_of)


class ReferenceSite:
    def __init__(self, tables: dict[str, list[dict]]):
        self.rows = deepcopy(tables)
        self.users = {row.pop("user_id"): row for row in self.rows["site_users"]}
        self.live = {row.pop("video_id"): row for row in self.rows["videos"]}
        self.archive = {
            row.pop("archive_id"): row for row in self.rows["archived_videos"]
        }
        self.shows = {row.pop("show_id"): row for row in self.rows["shows"]}
        self.last_user_id = max(self.users, default=0)
        self.episodes = defaultdict(set)
        for row in self.rows["episodes"]:
            self.episodes[row["show_id"]] |= {row["video_id"] or row["archive_id"]} - {
                None
            }

    def tables(self) -> dict[str, list[dict]]:
        keyed = [
            ("site_users", "user_id", self.users),
            ("videos", "video_id", self.live),
            ("archived_videos", "archive_id", self.archive),
            ("shows", "show_id", self.shows),
        ]
        return self.rows | {
            name: [{key: row_id} | row for row_id, row in rows.items()]
            for name, key, rows in keyed
        }

    def apply_journal(self) -> dict[int, str]:
        self.rows["subscriptions"] = list(
            {tuple(row.values()): row for row in self.rows["subscriptions"]}.values()
        )
        requests = sorted(
            self.rows["site_requests"],
            key=lambda row: (row["requested_at"], row["request_id"]),
        )
        return {
            row["request_id"]: get_outcome(getattr(self, row["kind"], self.read), row)
            for row in requests
        }

    def purge(self, as_of: datetime) -> int:
        expired_ids = sorted(
            video_id
            for video_id, video in self.live.items()
            if has_expired(video, as_of)
        )
        return [
            get_outcome(self.to_archive, video_id) for video_id in expired_ids
        ].count("archived")

    def release(self, as_of: datetime) -> int:
        archived_show_ids = {
            show_id
            for show_id, show in self.shows.items()
            if show["status"] == "ARCHIVE"
        }
        blocked = {
            row["archive_id"]
            for row in self.rows["episodes"]
            if row["show_id"] in archived_show_ids
        }
        return [
            get_outcome(self.to_live, n, as_of)
            for n in sorted(self.archive.keys() - blocked)
        ].count("restored")

    def to_archive(self, video_id: int) -> str:
        require(video_id in self.live, "unknown_video")
        require(video_id not in self.archive, "id_taken")
        self._require_free_title(self.live[video_id])
        self.archive[video_id] = self.live.pop(video_id)
        self._repoint(video_id, "video_id", "archive_id")
        return "archived"

    def to_live(self, archive_id: int, as_of: datetime = NOW) -> str:
        require(archive_id in self.archive, "unknown_video")
        require(is_due_for_release(self.archive[archive_id], as_of), "not_due")
        require(archive_id not in self.live, "id_taken")
        self.live[archive_id] = self.archive.pop(archive_id)
        self._repoint(archive_id, "archive_id", "video_id")
        return "restored"

    def read(self, request: dict) -> str:
        return "left_pending"

    def add_user(self, request: dict) -> str:
        row = parse_insert_payload(request["payload"], USER_KEYS)
        validate_values(row)
        for outcome, keys in (
            ("email_taken", ["email"]),
            ("credentials_taken", ["login", "password_hash"]),
        ):
            require(self.is_free({key: row[key] for key in keys}), outcome)
        self.last_user_id += 1
        self.users[self.last_user_id] = row
        return "accepted"

    def is_free(self, unique_key: dict) -> bool:
        return not any(
            unique_key.items() <= account.items() for account in self.users.values()
        )

    def edit_user(self, request: dict) -> str:
        require(request["user_id"] in self.users, "unknown_user")
        changes = parse_payload(request["payload"], ["newsletter", "country"])
        validate_values(changes)
        self.users[request["user_id"]] |= changes
        return "applied"

    def delete_user(self, request: dict) -> str:
        require(self.users.pop(request["user_id"], None), "unknown_user")
        self._remove(
            ["user_categories", "favourites", "subscriptions"],
            user_id=request["user_id"],
        )
        for row in self.rows["viewings"]:
            if row["user_id"] == request["user_id"]:
                row["user_id"] = None
        return "deleted"

    def add_video(self, request: dict) -> str:
        row = parse_insert_payload(request["payload"], VIDEO_KEYS)
        validate_live_video(row)
        self._require_free_id(request["content_id"])
        self.live[request["content_id"]] = row
        return "accepted"

    def add_archived(self, request: dict) -> str:
        row = parse_insert_payload(request["payload"], VIDEO_KEYS)
        start, end = row["released_at"], row["expires_at"]
        require(
            not (start and end and end > NOW and (start <= NOW or end <= start + WEEK)),
            "bad_dates",
        )
        validate_values(row)
        self._require_free_id(request["content_id"])
        self._require_free_title(row)
        self.archive[request["content_id"]] = row
        return "accepted"

    def edit_video(self, request: dict) -> str:
        require(request["content_id"] in self.live, "unknown_video")
        updated = self.live[request["content_id"]] | parse_payload(
            request["payload"], VIDEO_KEYS
        )
        validate_live_video(updated)
        self.live[request["content_id"]] = updated
        return "applied"

    def delete_video(self, request: dict) -> str:
        require(request["content_id"] in self.live, "unknown_video")
        require(has_expired(self.live[request["content_id"]], NOW), "not_expired")
        return self.to_archive(request["content_id"])

    def delete_archived(self, request: dict) -> str:
        return self.to_live(request["content_id"])

    def put_show(self, request: dict) -> str:
        row = parse_insert_payload(request["payload"], SHOW_KEYS)
        validate_values(row | {"show_id": request["show_id"]})
        require(row["expires_at"] > row["released_at"], "date_order")
        require(
            request["category_id"]
            in {None, *self._category_ids(self.rows["categories"])},
            "unknown_category",
        )
        existing = self.shows.get(request["show_id"])
        status = existing["status"] if existing else "ACTIVE"
        self.shows[request["show_id"]] = row | {
            "status": status,
            "category_id": request["category_id"],
        }
        return "updated" if existing else "inserted"

    def show_status(self, request: dict) -> str:
        change = parse_insert_payload(request["payload"], ["status"])
        validate_values(change)
        require(request["show_id"] in self.shows, "unknown_show")
        self.shows[request["show_id"]] |= change
        blocked = {
            n
            for key, show in self.shows.items()
            if show["status"] == "ARCHIVE"
            for n in self.episodes[key]
        }
        for content_id in sorted(self.episodes[request["show_id"]]):
            if change["status"] == "ARCHIVE":
                get_outcome(self.to_archive, content_id)
            elif content_id not in blocked:
                get_outcome(self.to_live, content_id)
        return "applied"

    def delete_show(self, request: dict) -> str:
        require(request["show_id"] in self.shows, "unknown_show")
        require(self.shows[request["show_id"]]["category_id"] is None, "has_category")
        del self.shows[request["show_id"]]
        self.episodes[request["show_id"]].clear()
        self._remove(["episodes", "subscriptions"], show_id=request["show_id"])
        return "deleted"

    def delete_category(self, request: dict) -> str:
        require(
            request["category_id"] in self._category_ids(self.rows["categories"]),
            "unknown_category",
        )
        referencing_rows = [*self.rows["video_categories"], *self.shows.values()]
        require(
            request["category_id"] not in self._category_ids(referencing_rows), "in_use"
        )
        self._remove(
            ["categories", "user_categories"], category_id=request["category_id"]
        )
        return "deleted"

    def unsubscribe(self, request: dict) -> str:
        require(request["user_id"] in self.users, "unknown_user")
        require(request["show_id"] in self.shows, "unknown_show")
        self._remove(
            ["subscriptions"], user_id=request["user_id"], show_id=request["show_id"]
        )
        return "applied"

    def subscribe(self, request: dict) -> str:
        self.unsubscribe(request)
        self.rows["subscriptions"].append(
            {"user_id": request["user_id"], "show_id": request["show_id"]}
        )
        return "applied"

    @staticmethod
    def _category_ids(rows: list[dict]) -> set[int]:
        return {row["category_id"] for row in rows}

    def _require_free_id(self, content_id: int | None) -> None:
        require(content_id is not None, "invalid")
        require(
            content_id not in self.live and content_id not in self.archive, "id_taken"
        )

    def _require_free_title(self, video: dict) -> None:
        require(
            video["title"]
            not in {row["title"] for row in self.archive.values()} - {None},
            "title_taken",
        )

    def _remove(self, table_names: list[str], **filters) -> None:
        for name in table_names:
            self.rows[name] = [
                row for row in self.rows[name] if not filters.items() <= row.items()
            ]

    def _repoint(self, content_id: int, old_column: str, new_column: str) -> None:
        for name in LINK_TABLES:
            for row in self.rows[name]:
                if row[old_column] == content_id:
                    row[old_column], row[new_column] = None, content_id


class BulkRegistrationSite(ReferenceSite):
    """Model the stricter uniqueness rule of `register_users`: keys claimed by earlier requests also conflict."""

    def __init__(self, tables: dict[str, list[dict]]):
        super().__init__(tables)
        self.asked_for = []

    def is_free(self, unique_key: dict) -> bool:
        self.asked_for.append(unique_key)
        return super().is_free(unique_key) and self.asked_for.count(unique_key) == 1
