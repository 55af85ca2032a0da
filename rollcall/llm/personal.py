"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers, written plainly or in disguise.

A text is searched as it is, and once more with disguises undone: characters
that look like others, digits written as words, and ``@`` and dots written
out. Each change notes where it came from, so that what is found in the
changed text is reported at its place in the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.store import small_batches

#: Kinds in the order in which they are reported.
KINDS = ("email", "ip", "card", "phone")
FOUND = "doc_id long, spans array<struct<kind:string,start:long,end:long,disguised:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# No match of these runs can begin or end in the middle of a run of digits, so they never look at a character many times.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_IP_INSIDE = re.compile(r"\.[0-9]+\.")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of e-mail addresses, found from each ``@`` outwards."""
    low, at = 0, text.find("@")
    while at >= 0:
        before = text[low:at]
        start = low + len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        low = domain.end() if domain else at + 1
        at = text.find("@", low)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _matches(pattern: re.Pattern, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if valid(m[0]))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    return _matches(_IP, _ip_valid)(text) if _IP_INSIDE.search(text) else iter(())


def _ip_valid(found: str) -> bool:
    parts = [p.lstrip("0") for p in found.split(".")]
    return all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def _card_valid(found: str) -> bool:
    digits = _NOT_DIGIT.sub("", found)
    return 16 <= len(digits) <= 19 and luhn(digits)


_FINDERS = (
    emails,
    _ips,
    _matches(_CARD, _card_valid),
    _matches(_PHONE, lambda found: 8 <= len(_NOT_DIGIT.sub("", found)) <= 15),
)

#: Cyrillic and Greek letters with the Latin letters that they look like.
_LETTERS = dict(zip("АВЕЅІЈКМНОРСТХУаеѕіјорсухԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABESIJKMHOPCTXYaesijopcyxdqwABEZHIKMNOPTYXo", strict=True))

#: Digits as words in English, German, French and Spanish, from zero to nine.
_NUMBERS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {word: str(i) for words in _NUMBERS for i, word in enumerate(words.split())} | {"oh": "0"}


class _Lookalikes(dict):
    """For ``str.translate``: the plain letter, digit or sign that a character looks like, one for one."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        digit, folded = unicodedata.decimal(char, None), unicodedata.normalize("NFKC", char)
        plain = str(digit) if digit is not None else folded if len(folded) == 1 and folded.isascii() else _LETTERS.get(char, char)
        self[code] = plain
        return plain


_LOOKALIKES = _Lookalikes()


def _bracketed(words: str) -> str:
    return rf"\s{{0,3}}[\[({{<]\s{{0,3}}(?:{words})\s{{0,3}}[\])}}>]\s{{0,3}}"


_WORD = "|".join(sorted(_DIGITS, key=len, reverse=True))
_AT, _DOT = r"at|@|arobase|arroba", r"dot|\.|punkt|point|punto"
_SPOKEN_DOT = rf"(?:{_bracketed(_DOT)}|\s{{1,3}}(?:{_DOT})\s{{1,3}})"
_HIDDEN = r"[\u00ad\u200b-\u200d\u2060\ufeff]"
_DISGUISED = re.compile(
    rf"(?P<nothing>{_HIDDEN}+)"
    rf"|(?P<at>{_bracketed(_AT)}|(?<=[a-z0-9])\s{{1,3}}(?:{_AT})\s{{1,3}}(?=[a-z0-9-]{{1,63}}{_SPOKEN_DOT}[a-z0-9]))"
    rf"|(?P<dot>(?<=[a-z0-9]){_SPOKEN_DOT}(?=[a-z0-9]))"
    rf"|(?P<plus>\bplus\s{{1,3}}(?=[0-9]|(?:{_WORD})\b))"
    rf"|(?P<digits>\b(?:{_WORD})(?:[\s-]{{1,3}}(?:{_WORD}))*\b)"
)
#: Every disguised identifier that is more than a change of letters has one of these somewhere.
_SIGN = re.compile(
    rf"[\[({{<]\s{{0,3}}(?:{_AT}|{_DOT})|\s(?:{_DOT})\s|{_HIDDEN}"
    rf"|\b(?:plus\s|(?:{_WORD})[\s.-]{{1,3}}(?:[0-9]|(?:{_WORD})\b))|[0-9][\s.-]{{1,3}}(?:{_WORD})\b"
)
_ONE_DIGIT = re.compile(_WORD)
_STANDS_FOR = {"nothing": "", "at": "@", "dot": ".", "plus": "+"}


def _lower(text: str) -> str:
    """Lower case that keeps every character's place."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


class Plain:
    """A text with disguises undone, and the way back to places in the original."""

    def __init__(self, text: str):
        swapped = text if text.isascii() else text.translate(_LOOKALIKES)
        #: Per replaced part: where it begins and ends here, and where in the original.
        self._here: list[tuple[int, int]] = []
        self._there: list[tuple[int, int]] = []
        parts, done, size = [], 0, 0
        low = _lower(swapped)
        for found in _DISGUISED.finditer(low) if _SIGN.search(low) else ():
            for start, end, plain in _replaced(found):
                parts += [swapped[done:start], plain]
                size += start - done
                self._here.append((size, size + len(plain)))
                self._there.append((start, end))
                size += len(plain)
                done = end
        self.text = "".join([*parts, swapped[done:]])
        self.changed = bool(parts) or swapped != text

    def original(self, start: int, end: int) -> tuple[int, int]:
        return self._place(start, 0), self._place(end - 1, 1)

    def _place(self, at: int, side: int) -> int:
        """Where the character at ``at`` begins (side 0) or ends (side 1) in the original."""
        i = bisect_right(self._here, (at, len(self.text) + 1)) - 1
        if i < 0:
            return at + side
        return self._there[i][side] if at < self._here[i][1] else self._there[i][1] + at - self._here[i][1] + side


def _replaced(found: re.Match) -> Iterator[tuple[int, int, str]]:
    """Start, end and plain form of each part of a disguise; digits one by one, without what stands between them."""
    if found.lastgroup != "digits":
        yield *found.span(), _STANDS_FOR[found.lastgroup]
        return
    done = found.start()
    for word in _ONE_DIGIT.finditer(found[0]):
        start, end = found.start() + word.start(), found.start() + word.end()
        if start > done:
            yield done, start, ""
        yield start, end, _DIGITS[word[0]]
        done = end


def spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) by kind and start; a disguised find never overlaps a plain one of its kind."""
    plain, out = Plain(text), []
    for kind, find in zip(KINDS, _FINDERS):
        found = list(find(text))
        hidden = []
        for start, end in (plain.original(*span) for span in find(plain.text)) if plain.changed else ():
            i = bisect_left(found, (end, 0))
            if not i or found[i - 1][1] <= start:
                hidden.append((start, end))
        out += sorted([(kind, *s, False) for s in found] + [(kind, *s, True) for s in hidden])
    return out


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and spans of personal data for every row of ``docs`` (doc_id, text).

    Spans give kind, start and end (code points, end exclusive) and whether
    the find was written in disguise; they are ordered by ``KINDS``, then
    start. Whole texts are searched in time that grows with their length.
    Null and empty texts have no spans; repeated rows and null doc_ids are
    kept as they are.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))
        names = ("kind", "start", "end", "disguised")
        for batch in batches:
            found = [[dict(zip(names, s)) for s in spans(text.as_py() or "")] for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["doc_id", "spans"])

    return small_batches(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(run, FOUND)


def written(spans: Column) -> Column:
    """Spans as one string, kind:start:end joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
