"""Personal data against plain regular expressions, and disguised forms of made-up identifiers."""

import hashlib
import random
import re

import pytest

from rollcall.llm.jobs import personal_data
from rollcall.llm.personal import KINDS, find_personal_data, luhn, spans
from rollcall.sources.tables import read_table

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def right(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(p) <= 255 for p in found.split("."))
    if kind == "card":
        total = sum(int(d) if i % 2 == 0 else int(d) * 2 - 9 * (int(d) > 4) for i, d in enumerate(reversed(digits)))
        return 16 <= len(digits) <= 19 and total % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def brute(text):
    return [(k, m.start(), m.end()) for k in KINDS for m in re.finditer(PATTERNS[k], text or "") if right(k, m[0])]


def joined(found):
    return ",".join(f"{k}:{a}:{b}" for k, a, b, *_ in found)


def test_tables(spark, tables):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, tables, "documents").collect()}
    got = personal_data(spark, tables).collect()
    assert len(got) == len(texts)
    for r in got:
        base = brute(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(joined(base).encode()).hexdigest()
        assert [r[f"n_{k}"] for k in KINDS] == [sum(b[0] == k for b in base) for k in KINDS]
        assert r["spans"] == joined(base)  # these texts hold nothing disguised


def test_random_texts():
    """Texts made of the characters that the patterns turn on."""
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choice("a_1925.@+- (é") for _ in range(rng.randrange(60)))
        assert [s[:3] for s in spans(text) if not s[3]] == brute(text), text


# Made-up identifiers in disguise, between ordinary words.
DISGUISED = [
    ("email", "jo.doe [at] mail (dot) example [dot] com"),
    ("email", "jo at mail dot example dot com"),
    ("email", "jо.dое@mаil.example.com"),
    ("email", "ｊｏ＠ｍａｉｌ．ｅｘａｍｐｌｅ．ｃｏｍ"),
    ("ip", "one nine two dot one six eight dot zero dot seven"),
    ("ip", "192[.]168[.]0[.]7"),
    ("card", "four one one one 1111 one one one one eins eins uno un"),
    ("card", "４１１１ １１１１ １１１１ １１１１"),
    ("phone", "plus one (five five five) 555 0100"),
    ("phone", "+1 555​ 555 zero one zero zero"),
]


@pytest.mark.parametrize("kind,hidden", DISGUISED)
def test_disguises(kind, hidden):
    for before, after in (("", ""), ("Write to ", ", please."), ("é 漢字 one [dot], two: ", "\nor not")):
        text = before + hidden + after
        assert [(k, text[a:b]) for k, a, b, d in spans(text) if d and k == kind] == [(kind, hidden)]


@pytest.mark.parametrize("text", ["Look at example.com for one of two.", "the dot at the end", "We met at nine. Dot com firms plus one", "one two three four five", "eins zwei (at) home"])
def test_prose_holds_nothing(text):
    assert spans(text) == []


def test_luhn():
    assert luhn("4111111111111111") and not luhn("4111111111111112")


@pytest.mark.parametrize("unit", ["a", "1", " ", "a.", "1.", "1 ", "+1 ", "@", "a@", "one ", "[", "dot ", "\n"])
def test_long_texts_take_linear_time(unit):
    spans(unit * (1_000_000 // len(unit)))


def test_odd_rows(odd_docs, no_docs):
    got = [(r["doc_id"], len(r["spans"])) for r in find_personal_data(odd_docs).collect()]
    assert sorted(got) == [(r["doc_id"], 0) for r in sorted(odd_docs.collect())]
    assert find_personal_data(no_docs).count() == 0
