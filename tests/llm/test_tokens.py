"""Token counts and ids against the tokenizers library; packed sequences put together again."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from rollcall.llm.jobs import document_tokens, packed_sequences
from rollcall.llm.packing import pack, plan
from rollcall.llm.tokens import encoder, pieces, token_count
from rollcall.llm.tokens import vocabulary as content
from rollcall.sources.tables import read_table


def reference(vocabulary, texts):
    return [x.ids for x in Tokenizer.from_file(vocabulary).encode_batch(texts, add_special_tokens=False)]


def test_ids_of_random_strings(vocabulary):
    rng = random.Random(4)
    letters = "aeiounrst's  \n\t.,!0129ÄéñçßĐ漢字ひ🎉​ \u0085'lld"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(40))) for _ in range(4000)]
    texts += ["<|endoftext|>", "a <|endoftext|>b<|endoftext", " " * 5000, "x" * 3000]
    encode = encoder(content(vocabulary))
    assert [encode.ids(t).tolist() for t in texts] == reference(vocabulary, texts)


LONG_SPACES = [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b <|endoftext|>", "a b" + " \t" * 60_000 + "c"]


def test_long_white_space(spark, vocabulary):
    """Very long runs of white space are counted and packed as the tokenizers library encodes them."""
    texts = dict(enumerate(LONG_SPACES))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = [r["n"] for r in docs.select("doc_id", token_count("text", vocabulary).alias("n")).orderBy("doc_id").collect()]
    assert got == [len(x) for x in reference(vocabulary, LONG_SPACES)]
    packed_as(pack(docs, vocabulary, 2).collect(), texts, vocabulary, 1024)


def test_pieces_do_not_change_counts(vocabulary):
    rng = random.Random(5)
    text = " ".join("".join(rng.choice("abc'.\n é1") for _ in range(rng.randrange(1, 9))) for _ in range(4000))
    parts = list(pieces(text, 500))
    assert "".join(parts) == text and len(parts) > 20
    assert sum(map(len, reference(vocabulary, parts))) == len(reference(vocabulary, [text])[0])


def test_counts(spark, tables, vocabulary):
    texts = {r["doc_id"]: r["text"] or "" for r in read_table(spark, tables, "documents").collect()}
    want = {i: (len(texts[i].encode()), len(ids), len(ids) > 512) for i, ids in zip(texts, reference(vocabulary, list(texts.values())))}
    assert {r[0]: tuple(r)[1:] for r in document_tokens(spark, tables).collect()} == want


def packed_as(rows, texts, vocabulary, capacity):
    """Check each piece and sequence; returns the number of sequences."""
    ids = {i: [*x, 2] for i, x in zip(texts, reference(vocabulary, [t or "" for t in texts.values()]))}
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert len(part) == r["length"] and zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        documents[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(documents) == set(ids)
    for i, found in documents.items():
        found.sort()
        assert [p for p, _, _ in found] == list(range(-(-len(ids[i]) // capacity)))
        assert [s for _, s, _ in found] == [sum(n for _, _, n in found[:k]) for k in range(len(found))]
        assert sum(n for _, _, n in found) == len(ids[i])
    for found in sequences.values():
        found.sort()
        assert [o for o, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))]
        assert sum(n for _, n in found) <= capacity
    return len(sequences), sum(map(len, ids.values()))


def test_packed(spark, tables, vocabulary):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, tables, "documents").collect()}
    n, total = packed_as(packed_sequences(spark, tables).collect(), texts, vocabulary, 1024)
    assert n <= total / 1024 * 1.02 + 1


def test_odd_rows(spark, odd_docs, no_docs, vocabulary):
    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    packed_as(pack(odd_docs, vocabulary, 2, 64).collect(), texts, vocabulary, 64)
    counted = odd_docs.select("doc_id", token_count("text", vocabulary).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in counted} == {i: len(x) for i, x in zip(texts, reference(vocabulary, [t or "" for t in texts.values()]))}
    assert pack(no_docs, vocabulary, 2).count() == 0


def fewest(large):
    """Sequences of 1000 for pieces of which at most two fit: the longest with the shortest where that fits."""
    large, n = sorted(large), 0
    while large:
        if large.pop() + (large or [1000])[0] <= 1000:
            large.pop(0)
        n += 1
    return n


def test_plan_is_near_the_fewest():
    rng = random.Random(2)
    # pieces all around a third of the capacity are the hardest: pairs of the longest leave gaps just too small for a third
    for most, least, slack in ((1000, 1, 1.01), (300, 1, 1.01), (1000, 350, 1.01), (340, 330, 1.25)):
        lengths = [rng.randint(least, most) for _ in range(5000)]
        counts = {n: lengths.count(n) for n in set(lengths)}
        runs = plan(counts, 1000)
        used = max(first + number for _, _, number, first, _ in runs)
        bound = max(sum(lengths) / 1000, fewest([n for n in lengths if n > 333]), len(lengths) / (1000 // least))
        assert bound <= used <= bound * slack + 1
