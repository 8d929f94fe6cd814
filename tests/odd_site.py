"""Generate a small synthetic dataset with malformed lines, nulls, duplicates, ties and hot keys."""

import datetime
import json
import math
import random
from pathlib import Path

from tests import building
from tests.building import day, hours_later, user, user_line, video, video_row

SPLIT_TIMESTAMP = datetime.datetime(2020, 9, 13, 12, 26, 40)
USER_IDS = [*range(1, 25), -3, 0, 2**40, 2**63 - 1]
VIDEO_IDS = [*range(1, 70), -5, 0, 2**41, -(2**63)]
CATEGORIES = [
    ("Music", 25, 5.0),
    ("Cooking", 40, 10.5),
    ("Café", 30, 5.0),
    ("Unused", 64, 5.0),
]
TOPICS = [
    "Music",
    "Music",
    "Cooking",
    "Café",
    "music",
    "Music ",
    "",
    "🎥 Film",
    "ﬁlm",
    None,
]
LOCATIONS = ["US", "US", "UK", "Canada", "us", "", None]
TEXTS = [
    "plain",
    "a, b",
    'say "hi"',
    "two\nlines",
    " padded ",
    "",
    "\\",
    "#1",
    "x" * 5000,
    None,
]
DECIMAL_STRINGS = [
    "0",
    "1",
    "+.5",
    "5e-1",
    "1.",
    "1.01",
    "-0.1",
    " 0.5",
    "NaN",
    "1e999",
    "0.5d",
    "½",
    "",
]
INTEGER_STRINGS = [
    "5",
    "80",
    "+30",
    "007",
    "4",
    "81",
    "30.0",
    "30.5",
    " 30",
    "٣٠",
    "9" * 20,
    "3000000000",
]
TIMESTAMP_STRINGS = [
    "2019-12-31 23:59:59",
    "2020-01-01 00:00:00",
    "2019-03-10 02:30:00",
    "2016-02-29",
    "2015-02-29 10:00:00",
    "2016-05-01 24:00:00",
    "2016-05-01 10:00:60",
    "2016-05-01T10:00:00.5+02:00",
    "2016-05-01 10:00",
    "2016-5-1 10:00:00",
    "last spring",
]


def write_edge_case_dataset(output_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    return building.write_dataset(
        output_dir,
        history=_make_history(rng),
        users=[_make_user(rng, user_id) for user_id in USER_IDS],
        videos=[_make_video(rng, video_id) for video_id in VIDEO_IDS],
        quotas=_make_quotas(rng),
        categories=CATEGORIES,
        category_documents=_make_category_documents(),
        user_lines=_make_raw_line_rows(rng, _make_user_lines(rng)),
        video_rows=_make_video_rows(rng),
        history_lines=_make_raw_line_rows(rng, _make_history_lines()),
    )


def _make_user(rng: random.Random, user_id: int) -> dict:
    return user(
        user_id,
        join_date=rng.choice(
            [datetime.datetime(year, 1, 1) for year in (2010, 2017)] + [None]
        ),
        first=rng.choice(TEXTS),
        age=rng.choice([20, 25, 27, 30, 35, 50, 80, -1, 500, None]),
        gender=rng.choice(["F", "F", "f", "MALE", "O", "F ", None]),
        occupation=rng.choice(TEXTS),
        location=rng.choice(LOCATIONS),
        location_bias=rng.choice([0.0, 0.3, 0.95, 1.0, -0.5, math.nan, None]),
        toleration_level=rng.choice([0.0, 0.3, 0.5, 1.0, 1.5, math.nan, None]),
        resolution_preference=rng.choice(["HD", "ED", "SD", None]),
        interest=rng.choice([*TOPICS, "Unused"]),
    )


def _make_video(rng: random.Random, video_id: int) -> dict:
    offsets = [datetime.timedelta(days) for days in (-300, -30, 0, 200)]
    offsets.append(datetime.timedelta(microseconds=1))
    return video(
        video_id,
        title=rng.choice(TEXTS),
        country=rng.choice(LOCATIONS),
        duration_bucket=rng.choice(
            ["short", "short", "Tiring", "lengthy", "epic", None]
        ),
        duration=rng.choice([0, 6, 10, 11, 30, 50, 51, -2, None]),
        category=rng.choice(TOPICS),
        max_available_resolution=rng.choice(["720p", "720p", "1080p", None]),
        posted_on=rng.choice([SPLIT_TIMESTAMP + offset for offset in offsets] + [None]),
    )


def _make_history(rng: random.Random) -> list[tuple]:
    """Generate a skewed watch history.

    One user and one video each account for about a third of the random rows, and one view is
    heavily duplicated.
    """
    dates = [
        day(offset) for offset in (-4, -3, 0, 1, 2, 6, 7, 13, 40, 301, 361, 362, 400)
    ]
    minutes = [
        0.0,
        1.5,
        2.25,
        7.0,
        9.5,
        600.0,
        -1.0,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    rows = [
        (
            1 if rng.random() < 1 / 3 else rng.choice([*USER_IDS[3:], 999, None]),
            1 if rng.random() < 1 / 3 else rng.choice([*VIDEO_IDS[3:], 999, None]),
            rng.choice([*dates, None]),
            rng.choice(minutes),
            datetime.datetime.combine(
                rng.choice(dates), datetime.time(rng.choice([0, 23]))
            ),
        )
        for _ in range(900)
    ]
    return rows + rng.sample(rows, 40) + [building.view(5, 7)] * 300


def _make_quotas(rng: random.Random) -> list[tuple]:
    quota_values = [0, 1, 2, 3, 10, 35, 100, 2**31 - 1, -(2**31), None]
    return [
        (user_id, *rng.choices(quota_values, k=4)) for user_id in [*USER_IDS[2:], 777]
    ]


def _make_category_documents() -> list[tuple]:
    def make_json(*titles) -> str:
        items = [
            {"id": "1", "snippet": {"title": title, "extra": [1]}} for title in titles
        ]
        return json.dumps({"kind": "list", "items": [*items, {"id": "2"}]}, indent=1)

    colliding_titles = ("Music", "music", "Musicals")
    valid_json = make_json(
        *colliding_titles, "Shorts", "shorts", "", None, "Café", "DIY", 'A "b", c'
    )
    return list(
        enumerate(
            [
                valid_json,
                valid_json,
                make_json("Cooking"),
                make_json("Cut")[:-3],
                "{}",
                "",
                None,
            ]
        )
    )


def _make_raw_line_rows(rng: random.Random, lines: list[str]) -> list[tuple]:
    return [
        (line_id, hours_later(rng.randrange(3)), line)
        for line_id, line in enumerate(lines)
    ]


def _make_user_lines(rng: random.Random) -> list[str]:
    values_by_field = {
        "first": [text for text in TEXTS if text != "two\nlines"],
        "age": INTEGER_STRINGS,
        "gender": ["Female", "female", "MF"],
        "location": LOCATIONS,
        "lat": DECIMAL_STRINGS,
        "location_bias": DECIMAL_STRINGS,
        "join_date": TIMESTAMP_STRINGS,
        "url": ["http://other.example/user=1", "see http://video.example/user=1"],
    }
    variants = [
        user_line(rng.randrange(20, 32), **{field: value})
        for field, values in values_by_field.items()
        for value in values
    ]
    valid_line = user_line(40)
    malformed = [
        "",
        " ",
        valid_line[:30],
        valid_line + ",",
        valid_line + ",more",
        valid_line.replace(",", ";"),
    ]
    return [
        building.USER_HEADER,
        valid_line,
        valid_line,
        *variants,
        *malformed,
        *map(user_line, INTEGER_STRINGS),
    ]


def _make_video_rows(rng: random.Random) -> list[dict]:
    values_by_field = {
        "title": TEXTS,
        "country": LOCATIONS,
        "long": DECIMAL_STRINGS,
        "duration_bucket": ["Tiring", "SHORT", "new"],
        "duration": INTEGER_STRINGS,
        "category": [*TOPICS, "Brand new"],
        "posted_on": TIMESTAMP_STRINGS,
        "url": ["http://video.example/videoid=1", None],
    }
    overrides = [
        {field: value} for field, values in values_by_field.items() for value in values
    ]
    rows = [(rng.randrange(60, 90), override) for override in overrides] + [
        (n, {}) for n in INTEGER_STRINGS
    ]
    return [
        video_row(row_id, video_id, hours_later(rng.randrange(3)), **override)
        for row_id, (video_id, override) in enumerate(rows)
    ]


def _make_history_lines() -> list[str]:
    return [
        "wh_user_id,wh_video_id,view_date,view_duration",
        *["5,7,2021-01-04,1.5", '"5",7,"2021-01-04",15e-1', ",,,", ",,,", '"",7,,'],
        *[
            "",
            "5,7",
            "5,7,2021-01-04,1.5,",
            "5,7,2021-02-29,1",
            "5,7,2021-1-4,1",
            "guest,7,,1",
        ],
        *(f"{user_id},8,2021-01-05,2" for user_id in INTEGER_STRINGS),
        *(f"6,8,2021-01-06,{duration}" for duration in DECIMAL_STRINGS),
    ]
