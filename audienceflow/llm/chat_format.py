r"""Conversations as training text, assembled column by column, and read back.

A turn becomes ``<s>[INST] role [/INST]text</s>``. Where a role or text holds
one of these four control strings, a backslash after its first character breaks
it; a string already so broken gets one more, so that reading back restores
every text. The loss mask covers the assistant's texts.

A formatted conversation is one row, or several numbered pieces if it is longer
than a limit; no turn is split.

Defined results: null roles and texts are empty; turns are in the order of turn
number (null first), then role and text; a null conversation id is one
conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from audienceflow.llm.texts import gather, utf8

OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST]", "</s>"
CONTROL = [(r"<(\\*/?s>)", r"<\\\1"), (r"\[(\\*/?INST\])", r"[\\\1")]
BROKEN = re.compile(r"(<)\\(\\*/?s>)|(\[)\\(\\*/?INST\])")
TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.DOTALL)
FORMATTED = "conv_id long, piece int, n_turns int, text string, loss array<struct<start:int,stop:int>>"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escaped(texts: pa.Array) -> pa.Array:
    texts = pc.fill_null(texts, "")
    for pattern, broken in CONTROL:
        texts = pc.replace_substring_regex(texts, pattern=pattern, replacement=broken)
    return texts


def restored(text: str) -> str:
    return BROKEN.sub(lambda found: "".join(filter(None, found.groups())), text)


def format_conversations(turns: DataFrame, trained: str = "assistant", piece_bytes: int = 4 << 20) -> DataFrame:
    """Format rows (conv_id, turn, role, text); see FORMATTED for the result.

    ``loss`` lists the byte ranges of ``text`` that count for training. The
    rows of a conversation stream through one task in bounded batches, since
    their order matters; nothing holds a whole conversation.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, piece = None, (None, 0)
        for batch in batches:
            table = pa.Table.from_batches([batch]).combine_chunks()
            table = pa.concat_tables([held, table]).combine_chunks() if held else table
            # The last conversation may go on in the next batch.
            ids = _ids(table)
            first = int(np.flatnonzero(ids == ids[-1])[0]) if len(ids) else 0
            held = table.slice(first)
            if held.nbytes > piece_bytes:
                first, held = len(ids), None
            if first:
                formatted, piece = _assemble(table.slice(0, first), trained, piece_bytes, piece)
                yield formatted
        if held:
            yield _assemble(held, trained, piece_bytes, piece)[0]

    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
    return ordered.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(assemble, FORMATTED)


def _ids(table: pa.Table) -> np.ndarray:
    """Conversation ids as floats can't hold them all: numbers in order of appearance."""
    ids = table["conv_id"].combine_chunks()
    change = np.ones(len(ids), bool)
    if len(ids) > 1:
        same = pc.or_kleene(pc.equal(ids[1:], ids[:-1]), pc.and_(pc.is_null(ids[1:]), pc.is_null(ids[:-1])))
        change[1:] = ~pc.fill_null(same, False).to_numpy(zero_copy_only=False)
    return np.cumsum(change)


def _assemble(table: pa.Table, trained: str, piece_bytes: int, last: tuple) -> tuple[pa.RecordBatch, tuple]:
    """One row per piece; last: the id and number of the piece before."""
    roles, texts = table["role"].combine_chunks(), table["text"].combine_chunks()
    # Everything that is copied, end to end: the three headers, then roles, then texts.
    headers = np.frombuffer((OPEN + MIDDLE + CLOSE).encode(), np.uint8)
    role_data, role_bounds = utf8(escaped(roles))
    text_data, text_bounds = utf8(escaped(texts))
    source = np.concatenate([headers, role_data, text_data])
    n = len(table)
    starts, sizes = np.zeros((2, n, 5), np.int64)
    for column, (start, size) in enumerate([
        (0, len(OPEN)), (len(headers) + role_bounds[:-1], np.diff(role_bounds)), (len(OPEN), len(MIDDLE)),
        (len(headers) + len(role_data) + text_bounds[:-1], np.diff(text_bounds)), (len(OPEN + MIDDLE), len(CLOSE)),
    ]):
        starts[:, column], sizes[:, column] = start, size
    ends = np.cumsum(sizes).reshape(n, 5)
    buffer = gather(source, starts.ravel(), sizes.ravel())

    ids, conversation = table["conv_id"].to_pylist(), _ids(table)
    begins = ends[:, 4] - sizes.sum(1)
    firsts, numbers = [], []
    for row in range(n):
        new = row == 0 or conversation[row] != conversation[row - 1]
        if new or ends[row, 4] - begins[firsts[-1]] > piece_bytes:
            going_on = (not new) or (row == 0 and last[1] and last[0] == ids[0])
            last = (ids[row], last[1] + 1 if going_on else 1)
            firsts.append(row)
            numbers.append(last[1] - 1)
    bounds = np.append(begins[firsts], len(buffer))
    text = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(buffer))
    counted = pc.fill_null(pc.equal(roles, trained), False).to_numpy(zero_copy_only=False)
    own = np.searchsorted(firsts, np.flatnonzero(counted), side="right") - 1
    spans = pa.StructArray.from_arrays(
        [pa.array((ends[counted, i] - bounds[own]).astype(np.int32)) for i in (2, 3)], ["start", "stop"]
    )
    offsets = pa.array(np.searchsorted(own, np.arange(len(firsts) + 1)), pa.int32())
    columns = [
        pa.array([ids[i] for i in firsts], pa.int64()), pa.array(numbers, pa.int32()),
        pa.array(np.diff(np.append(firsts, n)), pa.int32()), text.cast(pa.string()), pa.ListArray.from_arrays(offsets, spans),
    ]
    return pa.RecordBatch.from_arrays(columns, ["conv_id", "piece", "n_turns", "text", "loss"]), last


def read_turns(text: str) -> Iterator[tuple[str, str]]:
    """The role and text of every turn of a formatted text."""
    for role, content in TURN.findall(text):
        yield restored(role), restored(content)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read conversations back from their formatted text and digest them; see DIGESTS.

    ``formatted`` comes straight from format_conversations: pieces follow each other.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, own = [], None
        for batch in batches:
            for row in batch.to_pylist():
                if row["piece"] == 0:
                    rows += [own] if own else []
                    own = [row["conv_id"], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, content in read_turns(row["text"]):
                    own[1] += 1
                    own[2].update(f"{role}\n{content}\n".encode())
                data = row["text"].encode()
                for span in row["loss"]:
                    content = restored(data[span["start"] : span["stop"]].decode())
                    own[3] += len(content)
                    own[4].update(content.encode())
                own[5] += len(row["text"])
            yield _digested(rows)
            rows = []
        yield _digested([own] if own else [])

    return formatted.mapInArrow(digest, DIGESTS)


def _digested(rows: list[list]) -> pa.RecordBatch:
    names = [column.split()[0] for column in DIGESTS.split(", ")]
    values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in column] for column in zip(*rows, strict=True)] or [[]] * 6
    kinds = [pa.string() if "sha" in name else pa.int64() for name in names]
    return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(values, kinds, strict=True)], names)
