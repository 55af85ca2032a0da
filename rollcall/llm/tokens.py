"""Token counts and ids by a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: How byte-level BPE vocabularies of this format cut a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No token spans a space between two visible characters, so a text may be cut before it.
SAFE_CUT = regex.compile(r"(?<=\S) (?=\S)")

PIECE, BATCH = 1 << 16, 1 << 20

#: Characters of white space in a row from which on ``tiktoken`` may fail.
LONG_SPACE = 50_000


def has_long_space(text: str) -> bool:
    return len(text) > LONG_SPACE and any(m.end() - m.start() > LONG_SPACE for m in regex.finditer(r"\s+", text))


class Encoder:
    """Encodes as the ``tokenizers`` library does with the same file, about five times faster.

    Texts with very long runs of white space go to that library itself.
    """

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        self._vocabulary = vocabulary
        model, before = file["model"], file["pre_tokenizer"] or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or file["normalizer"] or file["post_processor"]:
            raise ValueError("not a plain byte-level BPE vocabulary")
        self.special = {x["content"]: x["id"] for x in file["added_tokens"]}
        letters = _letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in self.special}
        #: Number of ids; the next ones are free for a template's own marks.
        self.size = max(*model["vocab"].values(), *self.special.values()) + 1
        self._bpe = tiktoken.Encoding("byte-level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)

    @cached_property
    def _slow(self) -> Tokenizer:
        return Tokenizer.from_str(self._vocabulary)

    def ids(self, text: str) -> np.ndarray:
        """Ids of ``text``; special strings inside it become their special tokens."""
        if has_long_space(text):
            self._slow.encode_special_tokens = False
            return np.array(self._slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return self._bpe.encode_to_numpy(text, allowed_special="all")

    def plain_ids(self, text: str) -> list[int]:
        """Ids of ``text`` with special strings taken as ordinary text."""
        if has_long_space(text):
            self._slow.encode_special_tokens = True
            return self._slow.encode(text, add_special_tokens=False).ids
        return self._bpe.encode_ordinary(text)

    def text(self, ids: list[int]) -> bytes:
        return self._bpe.decode_bytes(ids)

    def lengths(self, texts: list[str]) -> list[int]:
        if any(map(has_long_space, texts)):
            return [len(self.ids(x)) for x in texts]
        return [len(x) for x in self._bpe.encode_batch(texts, num_threads=1, allowed_special="all")]


def _letters() -> dict[str, int]:
    """The letter by which such files write each byte: visible Latin-1 characters as themselves, the rest from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=4)
def encoder(vocabulary: str) -> Encoder:
    """The encoder of a vocabulary file's content, built once per Python process."""
    return Encoder(vocabulary)


def vocabulary(path: str) -> str:
    """Content of a vocabulary file, read where the job is submitted; tasks receive it with their code."""
    return Path(path).read_text(encoding="utf-8")


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut only where no token can span the cut."""
    start = 0
    while len(text) - start > size:
        cut = SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def token_count(text: Column | str, vocabulary_path: str) -> Column:
    """Number of tokens of a whole text; null and empty texts have none.

    Texts are cut into parts at safe places and the parts encoded in batches
    of about a megabyte, so neither many short nor few long texts need more
    memory. Only the lengths leave the function.
    """
    content = vocabulary(vocabulary_path)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(content)
        for texts in batches:
            totals = np.zeros(len(texts), np.int64)
            rows: list[int] = []
            parts: list[str] = []
            held = 0
            for row, value in enumerate(texts):
                for part in pieces(value or ""):
                    rows.append(row)
                    parts.append(part)
                    held += len(part.encode())
                    if held >= BATCH:
                        np.add.at(totals, rows, encode.lengths(parts))
                        rows, parts, held = [], [], 0
            if parts:
                np.add.at(totals, rows, encode.lengths(parts))
            yield pd.Series(totals)

    return count(text)
