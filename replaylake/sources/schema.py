"""The site's table schemas and constraints, shared by readers, audits and ingestion jobs."""

from dataclasses import dataclass, field
from enum import Enum

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
INTEGER = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()


class RuntimeDefault(Enum):
    """A column default that is resolved at run time."""

    RUN_TIME = "run time"


@dataclass(frozen=True)
class Field:
    """A column definition. `width` is the maximum length in code points; `parent` is a foreign key's target table."""

    name: str
    type: DataType
    required: bool = True
    width: int | None = None
    allowed: tuple[str, ...] = ()
    default: str | RuntimeDefault | None = None
    parent: str | None = None
    secret: bool = False


@dataclass(frozen=True)
class Table:
    """A table definition with an optional primary key and named unique constraints."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    unique: dict[str, tuple[str, ...]] = field(default_factory=dict)
    expires_after_release: bool = False

    @property
    def columns(self) -> list[str]:
        return [column.name for column in self.fields]

    @property
    def secret_columns(self) -> list[str]:
        return [column.name for column in self.fields if column.secret]

    @property
    def id_column(self) -> str:
        return self.key[0]

    @property
    def parents(self) -> set[str]:
        return {column.parent for column in self.fields if column.parent}

    @property
    def link_columns(self) -> list[str]:
        return [column.name for column in self.fields if column.parent]

    @property
    def links_video(self) -> bool:
        return {"video_id", "archive_id"} <= set(self.columns)

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(column.name, column.type) for column in self.fields]
        )

    def only(self, *names: str) -> tuple[Field, ...]:
        return tuple(column for column in self.fields if column.name in names)

    def without(self, *names: str) -> tuple[Field, ...]:
        return tuple(column for column in self.fields if column.name not in names)


_TITLE = Field("title", TEXT, width=255)
_DESCRIPTION = Field("description", TEXT, width=512)
_BROADCAST_FIELDS = (
    Field("released_at", TIME, default=RuntimeDefault.RUN_TIME),
    Field("expires_at", TIME),
    Field("origin_country", TEXT, width=128),
    Field("multilingual", TEXT, width=1, allowed=("Y", "N"), default="N"),
)
_USER_FK = Field("user_id", ID, parent="site_users")
_SHOW_FK = Field("show_id", ID, parent="shows")
_CATEGORY_FK = Field("category_id", ID, parent="categories")
_VIDEO_FKS = (
    Field("video_id", ID, required=False, parent="videos"),
    Field("archive_id", ID, required=False, parent="archived_videos"),
)

VIDEO_ATTRIBUTES = (
    _TITLE,
    _DESCRIPTION,
    Field("duration_min", INTEGER),
    *_BROADCAST_FIELDS,
    Field("video_type", TEXT, width=8, allowed=("Movie", "Episode")),
)

CATEGORIES = Table(
    "categories",
    (Field("category_id", ID), Field("category_name", TEXT, width=128)),
    key=("category_id",),
)
SITE_USERS = Table(
    "site_users",
    (
        Field("user_id", ID),
        Field("login", TEXT, width=128),
        Field("password_hash", TEXT, width=255, secret=True),
        Field("last_name", TEXT, width=128),
        Field("first_name", TEXT, width=128),
        Field("born_at", TIME),
        Field("email", TEXT, width=255),
        Field("registered_at", TIME, default=RuntimeDefault.RUN_TIME),
        Field("newsletter", TEXT, width=1, allowed=("Y", "N"), default="N"),
        Field("country", TEXT, width=128),
    ),
    key=("user_id",),
    unique={"email": ("email",), "credentials": ("login", "password_hash")},
)
VIDEOS = Table(
    "videos",
    (Field("video_id", ID), *VIDEO_ATTRIBUTES),
    key=("video_id",),
    expires_after_release=True,
)
ARCHIVED_VIDEOS = Table(
    "archived_videos",
    (Field("archive_id", ID), *VIDEO_ATTRIBUTES),
    key=("archive_id",),
    unique={"archive_title": ("title",)},
)
SHOWS = Table(
    "shows",
    (
        Field("show_id", ID),
        _TITLE,
        _DESCRIPTION,
        *_BROADCAST_FIELDS,
        Field("status", TEXT, width=8, allowed=("ACTIVE", "ARCHIVE"), default="ACTIVE"),
        Field("category_id", ID, required=False, parent="categories"),
    ),
    key=("show_id",),
    expires_after_release=True,
)
EPISODES = Table("episodes", (_SHOW_FK, *_VIDEO_FKS))
VIDEO_CATEGORIES = Table("video_categories", (*_VIDEO_FKS, _CATEGORY_FK))
USER_CATEGORIES = Table(
    "user_categories", (_USER_FK, _CATEGORY_FK), key=("user_id", "category_id")
)
SUBSCRIPTIONS = Table("subscriptions", (_USER_FK, _SHOW_FK), key=("user_id", "show_id"))
FAVOURITES = Table("favourites", (_USER_FK, *_VIDEO_FKS, Field("added_at", TIME)))
VIEWINGS = Table(
    "viewings",
    (
        Field("view_id", ID),
        *_VIDEO_FKS,
        Field("user_id", ID, required=False, parent="site_users"),
        Field("viewed_at", TIME, required=False, default=RuntimeDefault.RUN_TIME),
        Field("logged_at", TIME, default=RuntimeDefault.RUN_TIME),
    ),
    key=("view_id",),
)
SITE_REQUESTS = Table(
    "site_requests",
    (
        Field("request_id", ID),
        Field("requested_at", TIME),
        Field("kind", TEXT),
        Field("user_id", ID, required=False),
        Field("content_id", ID, required=False),
        Field("show_id", ID, required=False),
        Field("category_id", ID, required=False),
        Field("payload", TEXT, required=False, secret=True),
    ),
    key=("request_id",),
)

ENTITY_TABLES = (CATEGORIES, SITE_USERS, VIDEOS, ARCHIVED_VIDEOS, SHOWS)
VIDEO_LINK_TABLES = (VIEWINGS, EPISODES, FAVOURITES, VIDEO_CATEGORIES)
LINK_TABLES = (FAVOURITES, USER_CATEGORIES, SUBSCRIPTIONS, VIDEO_CATEGORIES, EPISODES)
STORED_TABLES = (*ENTITY_TABLES, *VIDEO_LINK_TABLES, USER_CATEGORIES, SUBSCRIPTIONS)
TABLES = {table.name: table for table in (*STORED_TABLES, SITE_REQUESTS)}
