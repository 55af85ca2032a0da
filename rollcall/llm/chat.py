"""Chat formatting: conversations as token ids with a loss mask over what the assistant says.

A turn reads ``<|im_start|>role``, a line feed, the text, ``<|im_end|>`` and
a line feed. The two marks are reserved ids right after the vocabulary.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rollcall.llm.store import small_batches
from rollcall.llm.tokens import Encoder, encoder, vocabulary

START, END = "<|im_start|>", "<|im_end|>"

_MARK = regex.compile(r"<(\\*\|im_(?:start|end)\|>)")
_ESCAPED = regex.compile(r"<\\(\\*\|im_(?:start|end)\|>)")

FORMATTED = "conv_id long, formatted string, ids array<int>, loss_mask array<boolean>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Put a backslash into every mark inside ``text``, escaped ones included, so that none is left and ``unescape`` is exact."""
    return _MARK.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def _header(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role(header: str) -> str:
    return regex.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(header), flags=regex.DOTALL)


def format_chats(turns: DataFrame, vocabulary_path: str) -> DataFrame:
    """One row per conversation of ``turns`` (conv_id, turn, role, text): formatted text, ids and loss mask.

    Turns are ordered by turn, then role, then text, nulls first; repeated
    rows are repeated turns. Null roles and texts count as empty. Marks and
    special strings inside a text never become reserved ids: each text is
    encoded by itself, as ordinary text. The mask covers exactly the tokens
    of assistant texts. Texts are encoded before the shuffle, so a long
    conversation is spread over tasks until its ids are put in order. An
    empty table gives an empty one.
    """
    content = vocabulary(vocabulary_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(content)
        for batch in batches:
            roles = [x or "" for x in batch.column("role").to_pylist()]
            texts = [escape(x or "") for x in batch.column("text").to_pylist()]
            ids = pa.array([bpe.plain_ids(x) for x in texts], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("conv_id", "turn", "role", "text")), pa.array(roles), pa.array(texts), ids], ["conv_id", "turn", "role", "text", "speaker", "said", "ids"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, held, rows = encoder(content), None, []
        for batch in batches:
            conv_ids = batch.column(0).to_pylist()
            for row, conv_id in enumerate(conv_ids):
                if rows and conv_id != held:
                    yield _conversation(bpe, held, rows)
                    rows = []
                held = conv_id
                rows.append((batch.column(1)[row].as_py(), batch.column(2)[row].as_py(), batch.column(3)[row].values.to_numpy()))
        if rows:
            yield _conversation(bpe, held, rows)

    encoded = small_batches(turns.select("conv_id", "turn", "role", "text")).mapInArrow(encode, "conv_id long, turn long, role string, text string, speaker string, said string, ids array<int>")
    ordered = encoded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "speaker", "said", "ids").mapInArrow(assemble, FORMATTED)


def _conversation(bpe: Encoder, conv_id: int, rows: list[tuple[str, str, np.ndarray]]) -> pa.RecordBatch:
    start, end = bpe.size, bpe.size + 1
    line = bpe.plain_ids("\n")
    parts: list[np.ndarray] = []
    edges: list[tuple[int, int]] = []
    length = 0
    for role, _, said in rows:
        head = [start, *bpe.plain_ids(_header(role)), *line]
        if role == "assistant":
            edges += [(length + len(head), 1), (length + len(head) + len(said), -1)]
        parts += [np.array(head), said, np.array([end, *line])]
        length += len(head) + len(said) + 1 + len(line)
    steps = np.zeros(length + 1, np.int32)
    for at, step in edges:
        steps[at] += step
    mask = np.cumsum(steps)[:length] > 0
    text = "".join(f"{START}{_header(role)}\n{said}{END}\n" for role, said, _ in rows)
    return pa.RecordBatch.from_arrays(
        [pa.array([conv_id], pa.int64()), pa.array([text]), pa.array([np.concatenate(parts)], pa.list_(pa.int32())), pa.array([mask], pa.list_(pa.bool_()))],
        ["conv_id", "formatted", "ids", "loss_mask"],
    )


def read_back(formatted: DataFrame, vocabulary_path: str) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, decoded from the ids alone.

    turns_sha256 covers role, line feed, text, line feed of each turn in
    order; loss_sha256 all masked texts in order with nothing between.
    """
    content = vocabulary(vocabulary_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(content)
        for batch in batches:
            rows = [
                _digest(bpe, conv_id, text.as_py(), ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False))
                for conv_id, text, ids, mask in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2), batch.column(3))
            ]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return small_batches(formatted.select("conv_id", "formatted", "ids", "loss_mask"), 200).mapInArrow(run, DIGESTS)


def _digest(bpe: Encoder, conv_id: int, formatted: str, ids: np.ndarray, mask: np.ndarray) -> tuple:
    turns, loss = hashlib.sha256(), hashlib.sha256()
    starts, ends = np.flatnonzero(ids == bpe.size), np.flatnonzero(ids == bpe.size + 1)
    chars = 0
    for a, b in zip(starts, ends):
        header, _, said = bpe.text(ids[a + 1 : b].tolist()).decode().partition("\n")
        turns.update(f"{_role(header)}\n{unescape(said)}\n".encode())
        if masked := ids[a:b][mask[a:b]].tolist():
            text = unescape(bpe.text(masked).decode())
            loss.update(text.encode())
            chars += len(text)
    return conv_id, len(starts), turns.hexdigest(), chars, loss.hexdigest(), len(formatted)
