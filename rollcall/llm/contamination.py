"""Benchmark decontamination: documents that hold a benchmark item up to a number of changed characters."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.store import small_batches

HITS = "doc_id long, item_id long, distance int, start long, end long"
#: Items of fewer characters must be held unchanged and as whole words, as parts and variants of them are in ordinary prose.
SHORT = 40
#: Characters of the small parts that tell apart items which share a phrase.
PART = 5
#: Unicode's word boundaries, which scripts without spaces have too.
_BOUNDARY = regex.compile(r"(?w)\b")


def plain(text: str) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split())


def budget(length: int) -> int:
    """Changed characters allowed in an item of ``length`` characters: one in twenty, none in short items."""
    return length // 20 if length >= SHORT else 0


def split(item: str) -> list[tuple[int, str]]:
    """The item in one more piece than its error budget, with their positions; one piece at least is in any match unchanged."""
    n = budget(len(item)) + 1
    ends = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(ends, ends[1:])]


def nearest(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and where the first such part ends.

    Myers' algorithm: one column of the distance table is two bit vectors of
    vertical steps, advanced by a few operations on whole integers.
    """
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(item)
    best = (distance, 0)
    for at, c in enumerate(text, 1):
        match = places.get(c, 0)
        level, step = (((match & up) + up) ^ up) | match, match | down
        rise, fall = down | ~(level | up) & full, up & level
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(step | rise) & full, rise & step
        if distance < best[0]:
            best = (distance, at)
    return best


@lru_cache(maxsize=2)
def _finder(items: tuple[tuple[int, str], ...]) -> ahocorasick.Automaton:
    places: dict[str, list[tuple[int, int]]] = {}
    for number, (_, item) in enumerate(items):
        for at, piece in split(item):
            places.setdefault(piece, []).append((number, at))
    finder = ahocorasick.Automaton()
    for piece, where in places.items():
        finder.add_word(piece, (len(piece), where))
    finder.make_automaton()
    return finder


def _between_words(text: str, at: int) -> bool:
    return at in (0, len(text)) or _BOUNDARY.match(text, at) is not None or " " in text[at - 1 : at + 1]


def _may_match(item: str, text: str, start: int, errors: int) -> bool:
    """Whether the item can be in ``text`` from about ``start`` on: each small part that is missing near its place takes an error of its own."""
    missing = 0
    for at in range(start, start + len(item), PART):
        part = item[at - start : at - start + PART]
        missing += text.find(part, max(0, at - errors), max(0, at + len(part) + errors)) < 0
        if missing > errors:
            return False
    return True


def matches(items: tuple[tuple[int, str], ...], text: str) -> list[tuple[int, int, int, int]]:
    """(item_id, distance, start, end) of each item's best match within its budget; ``text`` and items are plain."""
    starts: dict[int, set[int]] = {}
    for end, (length, where) in _finder(items).iter(text):
        for number, at in where:
            starts.setdefault(number, set()).add(end + 1 - length - at)
    found = []
    for number, guesses in starts.items():
        item_id, item = items[number]
        if len(item) < SHORT:
            whole = (at for at in sorted(guesses) if _between_words(text, at) and _between_words(text, at + len(item)))
            found += [(item_id, 0, at, at + len(item)) for at in islice(whole, 1)]
            continue
        errors, best, done = budget(len(item)), None, None
        for guess in sorted(guesses):
            if done is not None and guess - done <= errors:  # within the window that was just compared
                continue
            if not _may_match(item, text, guess, errors):
                continue
            done = guess
            low = max(0, guess - errors)
            distance, end = nearest(item, text[low : guess + len(item) + 2 * errors])
            if distance <= errors and (best is None or distance < best[1]):
                best = (item_id, distance, max(0, low + end - len(item)), low + end)
        if best:
            found.append(best)
    return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, block: int = 4_000_000) -> DataFrame:
    """One row for each document and benchmark item that it holds: doc_id, item_id, distance, start, end.

    An item counts as held if its text, in lower case and with plain spaces,
    is in the document's with at most one changed, added or missing
    character in twenty. start and end are places in that form of the text.
    Items shorter than ``SHORT`` characters must be there unchanged, from one
    word boundary to another. Null and blank items are left out; null texts
    hold nothing. Items go to the tasks in blocks of about ``block`` characters, one pass over the
    documents for each block, so a large benchmark needs no more memory.
    """
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-(items.agg(F.sum(F.greatest(F.length("text"), F.lit(SHORT)))).first()[0] or 0) // block))
    texts = small_batches(docs.select(F.col("doc_id").cast("long"), "text"))
    found = None
    for number in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == number).collect()
        listed = tuple(sorted({(r["item_id"], plain(r["text"])) for r in part if plain(r["text"])}))
        hits = texts.mapInArrow(_search(listed), HITS)
        found = hits if found is None else found.unionAll(hits)
    return found


def _search(items: tuple[tuple[int, str], ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)) if items else ():
                rows += [(doc_id, *m) for m in matches(items, plain(text.as_py() or ""))]
            if rows:
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "item_id", "distance", "start", "end"])

    return run
