"""Replay journal requests that add, edit or move videos, including moves triggered by show status changes.

Each video's events are replayed independently. The only cross-video constraint is that archive titles are unique.
"""

from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, max_by, struct, when

from replaylake.functions.links import content_id
from replaylake.functions.rules import (
    is_due_for_release,
    is_expired,
    first_match,
    null_as_false,
)
from replaylake.operators.admission import reject_invalid, is_pending
from replaylake.operators.folds import fold_in_order, bind_once
from replaylake.operators.joins import skew_join, union_by_name
from replaylake.operators.ordering import with_preceding_aggregates, top_per_group
from replaylake.operators.rewrites import update_where
from replaylake.operators.video_edits import apply_edit, to_events, null_video
from replaylake.plans.ingest.new_videos import validate_new_videos
from replaylake.plans.journal.conflicts import replay_until_consistent
from replaylake.plans.journal.shows import ShowHistory
from replaylake.session import materialize
from replaylake.sources.requests import (
    REQUEST_ORDER,
    latest_first,
    parse_payloads,
    get_requests_by_kind,
    turn,
)
from replaylake.sources.schema import ARCHIVED_VIDEOS, VIDEO_ATTRIBUTES, VIDEOS
from replaylake.sources.snapshots import Snapshot

_VIDEO_TABLES = {"live": VIDEOS, "archived": ARCHIVED_VIDEOS}
# One status request can move many episodes, so break ties by content id.
_EVENT_ORDER = (*REQUEST_ORDER, "content_id")


@dataclass(frozen=True)
class VideoHistory:
    """Result of a replay: `tables` holds the final state of both video tables, and `moves` every applied move."""

    outcomes: DataFrame
    tables: dict[str, DataFrame]
    moves: DataFrame

    def repoint(self, links: DataFrame) -> DataFrame:
        """Update links to moved videos. A link with both ids set uses the video that left its referenced table first."""
        order_key = struct(*_EVENT_ORDER)
        move_summary = self.moves.groupBy("content_id").agg(
            F.min(when(col("outcome") == "archived", order_key)).alias("video_id"),
            F.min(when(col("outcome") == "restored", order_key)).alias("archive_id"),
            max_by(col("outcome") == "restored", order_key).alias("ends_live"),
        )
        for column in ("video_id", "archive_id"):
            first_move = struct(
                col(column).alias("left_at"), "content_id", "ends_live"
            ).alias(f"from_{column}")
            first_moves = move_summary.filter(col(column).isNotNull()).select(
                col("content_id").alias(column), first_move
            )
            links = skew_join(links, first_moves, column, "left")
        earliest_move = least("from_video_id", "from_archive_id")
        new_ids = {
            "video_id": when(earliest_move["ends_live"], earliest_move["content_id"]),
            "archive_id": when(
                ~earliest_move["ends_live"], earliest_move["content_id"]
            ),
        }
        return update_where(links, earliest_move.isNotNull(), new_ids)


def replay_videos(
    site: Snapshot, show_history: ShowHistory, now: datetime
) -> VideoHistory:
    """Replay each video's events, starting from its stored rows. Videos without events are unchanged."""
    requests = materialize(
        union_by_name(
            [
                _validate_requests(site, now),
                _build_episode_move_events(site, show_history),
            ]
        )
    )
    valid_requests = requests.filter(is_pending()).drop("outcome")
    affected_ids = valid_requests.select("content_id").distinct()
    stored = {
        location: site[table.name].withColumnRenamed(table.id_column, "content_id")
        for location, table in _VIDEO_TABLES.items()
    }
    initial_events = (
        to_events(df.join(affected_ids, "content_id")).withColumn("kind", lit(location))
        for location, df in stored.items()
    )
    events = replay_until_consistent(
        materialize(union_by_name([*initial_events, valid_requests])),
        "content_id",
        partial(_fold_events, now),
        lambda replayed: _find_title_conflicts(replayed, site["archived_videos"]),
    )

    final_states = top_per_group(events, ["content_id"], latest_first(), 1)
    tables = {
        table.name: stored[location]
        .join(affected_ids, "content_id", "left_anti")
        .unionByName(
            final_states.filter(col(location).isNotNull()).select(
                "content_id", f"{location}.*"
            )
        )
        .withColumnRenamed("content_id", table.id_column)
        for location, table in _VIDEO_TABLES.items()
    }
    resolved_requests = events.filter(
        ~is_pending() & ~col("kind").isin("show_archived", "show_activated")
    )
    return VideoHistory(
        outcomes=union_by_name(
            df.select("request_id", "outcome")
            for df in (requests.filter(~is_pending()), resolved_requests)
        ),
        tables=tables,
        moves=materialize(
            events.filter(col("outcome").isin("archived", "restored")).select(
                *_EVENT_ORDER, "outcome"
            )
        ),
    )


def _validate_requests(site: Snapshot, now: datetime) -> DataFrame:
    additions = union_by_name(
        validate_new_videos(site, table, now) for table in _VIDEO_TABLES.values()
    )
    edits = parse_payloads(get_requests_by_kind(site, "edit_video"), VIDEO_ATTRIBUTES)
    moves = get_requests_by_kind(site, "delete_video", "delete_archived").select(
        *_EVENT_ORDER, "kind"
    )
    requests = union_by_name(
        [
            to_events(additions, "kind", "outcome"),
            to_events(edits, "kind", "malformed"),
            moves,
        ]
    )
    return reject_invalid(requests, {"unknown_video": col("content_id").isNull()})


def _build_episode_move_events(site: Snapshot, show_history: ShowHistory) -> DataFrame:
    """Emit one event per episode and status request, skipping activation while another of its shows is archived."""

    def is_archived(status_column: str) -> Column:
        return null_as_false(col(status_column) == "ARCHIVE").cast("int")

    status = col("new_status")
    changes = show_history.events.filter(
        col("outcome").isin("applied", "deleted")
    ).select(
        "show_id",
        *REQUEST_ORDER,
        first_match(
            {"show_archived": status == "ARCHIVE", "show_activated": status == "ACTIVE"}
        ).alias("kind"),
        (is_archived("new_status") - is_archived("old_status")).alias("change"),
    )
    initially_archived = (
        site["shows"]
        .filter(col("status") == "ARCHIVE")
        .select("show_id", lit(1).alias("change"))
    )
    links = site["episodes"].select("show_id", content_id()).dropna().distinct()
    links = skew_join(links, show_history.deletions, "show_id", "left")
    episode_events = skew_join(
        union_by_name([initially_archived, changes]), materialize(links), "show_id"
    )
    episode_events = episode_events.filter(
        ~null_as_false(turn() > col("first_deleted"))
    )
    running_counts = with_preceding_aggregates(
        episode_events,
        ["content_id"],
        REQUEST_ORDER,
        sums={"n_archived_shows": col("change")},
    )
    no_archived_shows = col("n_archived_shows") + col("change") == 0
    takes_effect = (col("kind") == "show_archived") | (
        (col("kind") == "show_activated") & no_archived_shows
    )
    return running_counts.filter(takes_effect).select(*_EVENT_ORDER, "kind")


def _find_title_conflicts(events: DataFrame, archive: DataFrame) -> DataFrame:
    """Return the events that would add a duplicate title to the archive."""
    outcome = col("outcome")
    is_addition = col("kind") == "add_archived"
    enters_archive = (outcome == "archived") | (is_addition & (outcome == "accepted"))
    title = (
        when(is_addition, col("values"))
        .when(enters_archive, col("archived"))
        .otherwise(col("live"))["title"]
    )
    delta = (
        when(enters_archive, 1)
        .when(outcome == "title_taken", 0)
        .when(outcome == "restored", -1)
    )
    title_deltas = events.select(
        *_EVENT_ORDER, title.alias("title"), delta.alias("change")
    ).dropna()
    initial_counts = (
        archive.groupBy("title")
        .agg(count("*").alias("change"))
        .join(title_deltas.select("title").distinct(), "title")
    )
    running_counts = with_preceding_aggregates(
        union_by_name([initial_counts, title_deltas]),
        ["title"],
        _EVENT_ORDER,
        sums={"n_holders": col("change")},
    )
    return running_counts.filter(
        col("request_id").isNotNull() & (col("change") >= 0) & (col("n_holders") > 0)
    )


def _fold_events(now: datetime, events: DataFrame) -> DataFrame:
    initial_state = _build_state(None, null_video(), null_video())
    folded = fold_in_order(
        events, "content_id", REQUEST_ORDER, initial_state, partial(_apply_event, now)
    )
    return folded.select(*events.columns, "state.*")


def _build_state(
    outcome: Column | str | None, live: Column, archived: Column
) -> Column:
    """Build a struct of an event's `outcome` and the resulting `live` and `archived` rows. Bad data can set both."""
    return struct(
        lit(outcome).cast("string").alias("outcome"),
        live.alias("live"),
        archived.alias("archived"),
    )


def _apply_event(now: datetime, state: Column, event: Column) -> Column:
    kind = event["kind"]
    values = event["values"]
    live = state["live"]
    archived = state["archived"]

    def apply_if_valid(rules: dict[str, Column], next_state: Column) -> Column:
        rejection = first_match(rules)
        return when(rejection.isNull(), next_state).otherwise(
            _build_state(rejection, live, archived)
        )

    add_rules = {
        "id_taken": live.isNotNull() | archived.isNotNull(),
        "title_taken": event["blocked"],
    }
    archive_rules = {
        "unknown_video": live.isNull(),
        "not_expired": (kind == "delete_video")
        & ~null_as_false(is_expired(now, live.getField)),
        "id_taken": archived.isNotNull(),
        "title_taken": event["blocked"],
    }
    restore_rules = {
        "unknown_video": archived.isNull(),
        "not_due": ~null_as_false(is_due_for_release(now, archived.getField)),
        "id_taken": live.isNotNull(),
    }
    edited_state = bind_once(
        apply_edit(live, event, now),
        lambda edit: _build_state(edit["outcome"], edit["video"], archived),
    )
    return (
        when(kind == "live", _build_state(None, values, archived))
        .when(kind == "archived", _build_state(None, live, values))
        .when(kind == "edit_video", edited_state)
        .when(
            kind == "add_video",
            apply_if_valid(add_rules, _build_state("accepted", values, null_video())),
        )
        .when(
            kind == "add_archived",
            apply_if_valid(add_rules, _build_state("accepted", null_video(), values)),
        )
        .when(
            kind.isin("delete_video", "show_archived"),
            apply_if_valid(archive_rules, _build_state("archived", null_video(), live)),
        )
        .otherwise(
            apply_if_valid(
                restore_rules, _build_state("restored", archived, null_video())
            )
        )
    )
