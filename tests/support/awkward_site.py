"""Generate a small random site of edge cases: key collisions, tied timestamps on rule boundaries, nulls and duplicates.

All data is synthetic, including the credentials and the intentionally malformed payloads.
"""

import random
from datetime import datetime, timedelta

from tests.support.rows import (
    make_video_attributes,
    category,
    day,
    make_journal,
    request,
    user,
)

USER_IDS = range(1, 41)
LIVE_IDS = [*range(1, 21), 5_000_000_000]
ARCHIVED_IDS = range(19, 37)
SHOW_IDS = range(1, 8)
CATEGORY_IDS = range(1, 10)

TEXTS = [
    "Été",
    "été",
    "Été ",
    "",
    'a "quoted" \\ {text}',
    "tab\tand\nline\r\x1f",
    "🎬",
    "\uffee",
    "e\u0301",
    "%s",
]
BOUNDARY_DAYS = [-91, -77, -40, -21, -14, -7, -3, -2, -1, 0, 1, 3, 7, 20]
MALFORMED_PAYLOADS = [
    None,
    "",
    "timeout",
    "[]",
    "null",
    '"text"',
    '{"title":',
    "{'title': 'x'}",
    "{} trailing",
]
MALFORMED_FIELD_VALUES = {
    "duration_min": ["30", 1.5, True, 2**40],
    "released_at": [
        "2024-02-30",
        "2024-1-5",
        "2024-01-05T10:00:00",
        20240105,
        "2024-01-05 24:00:00",
    ],
    "born_at": ["01/02/1990"],
    "title": [7, ["x"]],
    "country": [33, {"name": "France"}],
    "status": [True],
}


class _SiteDataGenerator(random.Random):
    def odd(self, default, *edge_cases, rate=0.04):
        return self.choice([None, *edge_cases]) if self.random() < rate else default

    def some_id(self, ids, rate=0.08):
        return self.odd(self.choice(ids), 77, 6_000_000_000, rate=rate)

    def boundary(self, days=BOUNDARY_DAYS) -> datetime:
        return day(self.choice(days), self.choice([-1, 0, 0, 1]))

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 8)
        return self.sample(rows, len(rows))

    def video(self) -> dict:
        released_at = self.boundary(BOUNDARY_DAYS[:-3])
        expires_at = self.choice(
            [self.boundary(BOUNDARY_DAYS[6:])] * 4 + [released_at + timedelta(days=7)]
        )
        return make_video_attributes(
            self.odd(
                self.choice(TEXTS) + self.choice(["", " 2", " 3", " 4"]),
                "t" * 255,
                "t" * 256,
            ),
            description=self.odd(self.choice(TEXTS[:2]), "🎬" * 512, "d" * 513),
            duration_min=self.odd(30, 0, -5, 3000, rate=0.15),
            released_at=self.odd(released_at),
            expires_at=self.odd(expires_at),
            multilingual=self.odd("N", "Y", "y", "Y ", "", rate=0.1),
            video_type=self.odd("Episode", "Movie", "movie", "Documentary", rate=0.1),
        )

    def account(self, name_pool_size: int) -> dict:
        return user(
            0,
            login=self.odd(f"login{self.randrange(name_pool_size // 2)}", "l" * 129),
            password_hash=self.odd(self.choice(["made-up-a", "made-up-b"])),
            email=self.odd(
                f"user{self.randrange(name_pool_size)}@mail.test", "USER1@mail.test"
            ),
            newsletter=self.odd(self.choice("YN"), "y", "Yes", "", rate=0.15),
            country=self.odd(
                self.choice(["France", "Germany", "Spain"]),
                "france",
                "Germany ",
                "c" * 129,
                rate=0.15,
            ),
        )

    def link(self) -> dict:
        live = self.choice([self.choice(LIVE_IDS), self.choice(LIVE_IDS[:4])])
        archived = self.choice(ARCHIVED_IDS)
        valid_pair = self.choice([(live, None), (None, archived)])
        invalid_pairs = [
            (live, archived),
            (live, live),
            (archived, None),
            (None, live),
            (77, None),
            (77, archived),
        ]
        video_id, archive_id = self.odd(valid_pair, *invalid_pairs, rate=0.2) or (
            None,
            None,
        )
        return {"video_id": video_id, "archive_id": archive_id}

    def viewings(self) -> list[dict]:
        rows = []
        for _ in range(420):
            user_id = self.choice([1, self.some_id(USER_IDS), self.some_id(USER_IDS)])
            event_time = self.boundary([*BOUNDARY_DAYS[:9], -self.randrange(1, 91)])
            event_time -= timedelta(seconds=self.choice([0, 70]))
            for _ in range(self.choice([1, 1, 2, 5, 12])):
                event_time += timedelta(
                    seconds=self.choice([0, 0, 1, 10, 20, 30, 60, 61, 7200, 7201])
                )
                delay = (
                    self.odd(0, 5, 600, 601, 86_400, 86_401, 20 * 86_400, rate=0.3) or 0
                )
                viewed_at = self.odd(
                    event_time,
                    datetime(1970, 1, 1),
                    day(400),
                    event_time + timedelta(seconds=1),
                )
                logged_at = min(event_time + timedelta(seconds=delay), day(0, -1))
                rows.append(
                    {"user_id": user_id, "viewed_at": viewed_at, "logged_at": logged_at}
                    | self.link()
                )
        view_ids = self.sample(range(3_000_000_000, 3_000_100_000), len(rows))
        return [row | {"view_id": view_id} for row, view_id in zip(rows, view_ids)]

    def favourites(self) -> list[dict]:
        user_ids = (
            [1] * 420 + [2] * 310 + [self.some_id(USER_IDS) or 77 for _ in range(200)]
        )
        return [
            {"user_id": n, "added_at": self.boundary(BOUNDARY_DAYS[:9])} | self.link()
            for n in user_ids
        ]

    def payload(self, fields: dict, sample_fraction: float) -> dict | str | None:
        if self.random() < 0.08:
            return self.choice(MALFORMED_PAYLOADS)
        sampled = {
            key: value
            for key, value in fields.items()
            if self.random() < sample_fraction
        }
        return {
            key: self.odd(value, *MALFORMED_FIELD_VALUES.get(key, []), rate=0.02)
            for key, value in sampled.items()
        }

    def request(self) -> dict:
        user_id = self.some_id(range(1, 50))
        show_id = self.some_id(range(1, 10))
        content_id = self.some_id(range(1, 48))
        category_id = self.odd(self.choice([1, 7, 8, 9, 77]), rate=0.4)
        status = {
            "status": self.choice(["ACTIVE", "ACTIVE", "ARCHIVE", "ARCHIVE", "Archive"])
        }
        weighted_requests = [
            (4, request("add_user", self.payload(self.account(150), 0.98))),
            (
                4,
                request(
                    "edit_user", self.payload(self.account(150), 0.5), user_id=user_id
                ),
            ),
            (
                4,
                request(
                    "add_video",
                    self.payload(self.video(), 0.97),
                    content_id=self.some_id(range(30, 60)),
                ),
            ),
            (
                4,
                request(
                    "add_archived",
                    self.payload(self.video(), 0.97),
                    content_id=self.some_id(range(30, 60)),
                ),
            ),
            (
                12,
                request(
                    "edit_video",
                    self.payload(self.video(), 0.35),
                    content_id=self.choice([3, content_id]),
                ),
            ),
            (
                3,
                request(
                    "put_show",
                    self.payload(self.video(), 0.97),
                    show_id=show_id,
                    category_id=category_id,
                ),
            ),
            (1.5, request("show_status", self.payload(status, 0.95), show_id=show_id)),
            (
                6,
                request(
                    self.choice(["subscribe", "unsubscribe"]),
                    user_id=user_id,
                    show_id=show_id,
                ),
            ),
            (
                2,
                request(
                    self.choice(["delete_user", "get_newsletter"]), user_id=user_id
                ),
            ),
            (
                12,
                request(
                    self.choice(["delete_video", "delete_archived", "get_video"]),
                    content_id=content_id,
                ),
            ),
            (0.7, request("delete_show", show_id=show_id)),
            (1, request("delete_category", category_id=category_id)),
        ]
        weights, requests = zip(*weighted_requests)
        return self.choices(requests, weights)[0] | {
            "requested_at": day(-3, 600 * self.randrange(200))
        }


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    gen = _SiteDataGenerator(seed)

    def make_rows(n: int, row_factory) -> list[dict]:
        return gen.with_copies([row_factory() for _ in range(n)])

    def pick_id(ids) -> int:
        return gen.some_id(ids) or 77

    def make_show() -> dict:
        status = gen.odd("ACTIVE", "ARCHIVE", "ARCHIVE", "Archive", rate=0.4)
        return gen.video() | {
            "status": status,
            "category_id": gen.choice([None, None, 1, 8, 77]),
        }

    category_names = [
        "News",
        "News",
        "news",
        "News ",
        "Drama",
        "n" * 129,
        "Unused",
        "Shows only",
        "Empty",
    ]
    delete_requests = [
        request("delete_show", show_id=n, requested_at=day(-1)) for n in SHOW_IDS[:5]
    ]
    return {
        "categories": [category(*pair) for pair in zip(CATEGORY_IDS, category_names)],
        "site_users": [gen.account(70) | {"user_id": n} for n in USER_IDS],
        "videos": [gen.video() | {"video_id": n} for n in LIVE_IDS],
        "archived_videos": [gen.video() | {"archive_id": n} for n in ARCHIVED_IDS],
        "shows": [make_show() | {"show_id": n} for n in SHOW_IDS],
        "episodes": make_rows(40, lambda: {"show_id": pick_id(SHOW_IDS)} | gen.link()),
        "video_categories": make_rows(
            90, lambda: {"category_id": pick_id(CATEGORY_IDS[:6])} | gen.link()
        ),
        "user_categories": make_rows(
            60,
            lambda: {
                "user_id": pick_id(USER_IDS),
                "category_id": pick_id(CATEGORY_IDS),
            },
        ),
        "subscriptions": make_rows(
            80, lambda: {"user_id": pick_id(USER_IDS), "show_id": pick_id(SHOW_IDS)}
        ),
        "favourites": gen.with_copies(gen.favourites()),
        "viewings": gen.with_copies(gen.viewings()),
        "site_requests": make_journal(
            *(gen.request() for _ in range(700)), *delete_requests
        ),
    }
