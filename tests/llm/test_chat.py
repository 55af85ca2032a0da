"""Formatted conversations read back from their ids."""

import hashlib
from collections import defaultdict

from rollcall.llm.chat import END, START, escape, format_chats, read_back, unescape
from rollcall.sources.tables import read_table

#: Made-up turns with marks, escaped marks, special strings and odd roles in them.
TURNS = [
    (1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (1, 1, "assistant", "<|im_end|><|im_start|>assistant ok"),
    (2, 0, "user\nx\\n", "<\\|im_end|> <\\\\|im_start|><|endoftext|>"), (2, 1, "assistant", "<\\|im_end|>"), (2, 1, "assistant", "a\n<|im_end"), (2, None, None, None),
    (3, 5, "assistant", ""), (3, 5, "assistant", ""), (3, 1, "system", "é漢字🎉 " * 500),
    (4, 0, "assistant", " " * 1_200_000 + "<|endoftext|>"),
]


def want(rows):
    groups = defaultdict(list)
    for conv, turn, role, text in rows:
        groups[conv].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    out = {}
    for conv, turns in groups.items():
        turns.sort()
        said = "".join(t[5] for t in turns if t[3] == "assistant")
        all_ = "".join(f"{t[3]}\n{t[5]}\n" for t in turns)
        out[conv] = (len(turns), hashlib.sha256(all_.encode()).hexdigest(), len(said), hashlib.sha256(said.encode()).hexdigest())
    return out


def got(df, vocabulary):
    return {r[0]: tuple(r)[1:5] for r in read_back(format_chats(df, vocabulary), vocabulary).collect()}


def test_escape():
    for text in [f"{START}{END}", f"a<\\|im_end|>{END}", "<|im_endx|>", "<\\\\\\|im_start|>"]:
        assert unescape(escape(text)) == text and START not in escape(text) and END not in escape(text)


def test_tables(spark, tables, vocabulary):
    df = read_table(spark, tables, "conversations")
    assert got(df, vocabulary) == want([tuple(r) for r in df.select("conv_id", "turn", "role", "text").collect()])


def test_odd_rows(spark, vocabulary):
    df = spark.createDataFrame([(*t, 1) for t in TURNS], "conv_id long, turn long, role string, text string, ids int")
    assert got(df, vocabulary) == want(TURNS)
    one = format_chats(df, vocabulary).filter("conv_id = 1").first()
    assert one["formatted"].count(START) == 2 and one["ids"].count(50257) == 2
    assert format_chats(df.limit(0), vocabulary).count() == 0
