"""The as-of join against a loop over each key, and the disagreements found with it."""

import datetime as dt
import os
import random

import pytest
from rollcall.operators.as_of import as_of


def test_random_rows(spark):
    """Keys with many and few rows, times that are equal, and null keys."""
    rng = random.Random(7)
    at = lambda: dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=rng.randrange(200))
    rows = [(rng.choice(["a", "a", "a", "b", "c", None]), at(), i) for i in range(400)]
    others = [(rng.choice(["a", "a", "b", "d", None]), at(), i, None if i % 7 == 0 else f"v{i}") for i in range(60)]
    got = as_of(spark.createDataFrame(rows, "k string, at timestamp, id long"), spark.createDataFrame(others, "k string, at timestamp, version long, value string"), ["k"], "at", "version")
    latest = {r["id"]: r["latest"] and (r["latest"]["version"], r["latest"]["value"]) for r in got.collect()}
    assert len(latest) == len(rows)
    for k, t, i in rows:
        before = [(s, v, x) for key, s, v, x in others if k is not None and key == k and s <= t]
        assert latest[i] == (max(before, key=lambda b: b[:2])[1:] if before else None)


def as_answer(page):
    """The JSON answer that shows what the page shows."""
    import json

    shown = [licence.asDict() for licence in page["licences"] or []]
    return {"http_status": 200, "body": json.dumps({"status": {"statusCode": 0 if page["no_record"] else 1}, "vlInfos": shown})}
