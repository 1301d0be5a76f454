"""Chat formatting: conversations as one training text each, with the trained part marked.

Template, per turn: `<|im_start|>` role, a line break, the text, `<|im_end|>`
and a line break. A control string inside a text gets a backslash after its
`<`, one more than it already had, so formatting can be undone exactly.
The loss mask covers the texts of assistant turns and nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clockline.llm.arrays import ranges, text_bytes

START, BREAK, END = b"<|im_start|>", b"\n", b"<|im_end|>\n"
FORMATTED = "conv_id long, text string, loss_spans array<struct<start:int,end:int>>"


def escaped(texts: pa.Array) -> pa.Array:
    r"""`<|` becomes `<\|`, `<\|` becomes `<\\|`, and so on."""
    return pc.replace_substring_regex(pc.fill_null(texts, ""), r"<(\\*)\|", r"<\\\1|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escaped_roles(roles: pa.Array) -> pa.Array:
    r"""A line break would end the role's line: it becomes `\n`, and a backslash `\\`."""
    roles = pc.replace_substring(pc.fill_null(roles, ""), "\\", "\\\\")
    return escaped(pc.replace_substring(roles, "\n", "\\n"))


def unescaped_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescaped(role))


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All turns formatted into one buffer: its bytes, each turn's start (plus the end), and each text's start."""
    role, role_at = text_bytes(escaped_roles(roles))
    text, text_at = text_bytes(escaped(texts))
    role_size, text_size = np.diff(role_at), np.diff(text_at)
    size = len(START) + role_size + len(BREAK) + text_size + len(END)
    starts = np.r_[0, np.cumsum(size)]
    out = np.empty(starts[-1], np.uint8)
    at = starts[:-1]
    for part in (START, role, BREAK, text, END):
        if isinstance(part, bytes):
            out[at[:, None] + np.arange(len(part))] = np.frombuffer(part, np.uint8)
            at = at + len(part)
        else:
            length = role_size if part is role else text_size
            out[ranges(at, length)] = part
            at = at + length
    return out, starts, starts[:-1] + len(START) + role_size + len(BREAK)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns sorted by conversation to one row each; a conversation may run over several batches."""
    held: list[pa.RecordBatch] = []

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = pc.fill_null(batch.column("conv_id"), 0).to_numpy()
        empty = pc.is_null(batch.column("conv_id")).to_numpy(zero_copy_only=False)
        first = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (empty[1:] != empty[:-1])])
        out, starts, text_at = assemble(batch.column("role"), batch.column("text"))
        begin = starts[np.r_[first, len(keys)]]
        formatted = pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(begin.astype(np.int64)), pa.py_buffer(out))
        trained = np.flatnonzero(pc.fill_null(pc.equal(batch.column("role"), "assistant"), False).to_numpy(zero_copy_only=False))
        # Positions in characters: count the bytes that begin one.
        chars = np.r_[0, np.cumsum((out & 0xC0) != 0x80)]
        own = np.searchsorted(first, trained, "right") - 1
        origin = chars[begin[own]]
        spans = [pa.array((chars[x[trained]] - origin).astype(np.int32)) for x in (text_at, starts[1:] - len(END))]
        lists = np.searchsorted(own, np.arange(len(first) + 1)).astype(np.int32)
        spans = pa.ListArray.from_arrays(pa.array(lists), pa.StructArray.from_arrays(spans, ["start", "end"]))
        return pa.RecordBatch.from_arrays([batch.column("conv_id").take(pa.array(first)), formatted.cast(pa.string()), spans], ["conv_id", "text", "loss_spans"])

    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id")
        if held and ids[0].as_py() != held[-1].column("conv_id")[0].as_py():
            yield rows(pa.concat_batches(held))
            held = []
        last = ids[-1].as_py()
        same = pc.is_null(ids) if last is None else pc.fill_null(pc.equal(ids, last), False)
        begin = batch.num_rows - int(pc.sum(same).as_py())
        if begin:
            yield rows(pa.concat_batches([*held, batch.slice(0, begin)]))
            held = []
        held.append(batch.slice(begin))
    if held:
        yield rows(pa.concat_batches(held))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of (conv_id, turn, role, text, ...): its formatted text and the loss spans in characters.

    Turns are ordered by `turn` (null first), then role and text; repeated turns
    stay. A null text or role is an empty one, rows with a null conv_id form one
    conversation, other columns are ignored, no turns give no rows.
    """
    ordered = turns.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, FORMATTED)


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    turns = text.split(START.decode())[1:]
    parts = (t[: -len(END)].split("\n", 1) for t in turns)
    return [(unescaped_role(role), unescaped(body)) for role, body in parts]


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: counts, and sha256 sums of all turns and of the text under the loss mask."""
    from hashlib import sha256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                turns = read_turns(row["text"])
                loss = "".join(unescaped(row["text"][s["start"] : s["end"]]) for s in row["loss_spans"])
                whole = "".join(f"{role}\n{text}\n" for role, text in turns)
                out.append((row["conv_id"], len(turns), sha256(whole.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(), len(row["text"])))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = [pa.array(c, t) for c, t in zip(zip(*out), types)] if out else [pa.array([], t) for t in types]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
