"""Current capture per lookup key.

A key (nric, birth) is captured many times; the current capture is the one
with the greatest captured_at, ties to the greatest capture_id. Repeated
rows of one capture_id are identical copies, so a max over the ordering is
idempotent and copies need no separate de-duplication. ``max_by`` is a
partial aggregate: each map task first reduces its own rows, so a hot key
(one key holding a large share of captures) is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["nric", "birth"]


def current_by_key(captures: DataFrame, payload: list[str], key: list[str] | None = None) -> DataFrame:
    """One row per key: the newest capture by (captured_at, capture_id), with ``payload`` columns."""
    key = key or KEY
    carried = ["capture_id", "captured_at", *[c for c in payload if c not in ("capture_id", "captured_at")]]
    best = F.max_by(F.struct(*carried), F.struct("captured_at", "capture_id")).alias("best")
    return captures.groupBy(*key).agg(best).select(*key, *[F.col("best")[c].alias(c) for c in carried])


def current_responses(api_captures: DataFrame) -> DataFrame:
    """Current JSON registry response per (nric, birth)."""
    return current_by_key(api_captures, ["http_status", "body"])


def current_pages(page_captures: DataFrame) -> DataFrame:
    """Current HTML result page per (nric, birth)."""
    return current_by_key(page_captures, ["html"])
