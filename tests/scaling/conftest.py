"""Fixtures that build a synthetic dataset of active users and force large-scale query plans."""

import datetime
import random

import pytest

from tests.building import day, user, video, view, write_dataset
from viewtrail.operators import joins, lists


@pytest.fixture(scope="package")
def busy_site(tmp_path_factory) -> str:
    """Write a dataset of 40 users, 300 videos and 6,000 views, and return its path."""
    randrange = random.Random(0).randrange
    posted_dates = [datetime.datetime(year, 1, 1) for year in (2019, 2021)]
    return write_dataset(
        tmp_path_factory.mktemp("busy_site"),
        users=[user(i, location=["US", "UK", None][i % 3]) for i in range(40)],
        videos=[
            video(
                i, category=["Music", "Art", None][i % 3], posted_on=posted_dates[i % 2]
            )
            for i in range(300)
        ],
        categories=[("Music", 30, 5.0)],
        history=[
            view(randrange(42), randrange(310), day(randrange(400)), randrange(9) / 2)
            for _ in range(6_000)
        ],
    )


@pytest.fixture
def large_tables(monkeypatch) -> None:
    """Treat every table as too large to broadcast. Spark may still choose a broadcast join itself."""
    for module in (joins, lists):
        monkeypatch.setattr(module, "fits_broadcast", lambda *_: False)


@pytest.fixture
def needed_tasks(no_broadcasts, monkeypatch) -> int:
    """Lower the rows per task and return the expected partition count for the ``busy_site`` history."""
    monkeypatch.setattr(joins, "_TASK_ROWS", 500, raising=False)
    return 12
