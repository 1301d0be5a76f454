"""Fill-in-the-middle examples: documents cut in three, the middle moved to the end.

Cuts are chosen between units (a run of Latin letters, or any other single
character) and kept as counts of characters, while texts are stored as bytes.
Instead of a map of all characters, only the places of multibyte characters and
the bytes that they add are recorded: a binary search there converts a cut
either way, and plain ASCII stretches need arithmetic only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clockline.llm.arrays import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: Forms: the text as it is; prefix, suffix, middle; suffix, prefix, middle.
PLAIN, PSM, SPM = "plain", "psm", "spm"

LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


@dataclass(frozen=True)
class MiddleParams:
    """Shares, in per cent: documents that are rearranged, and those of them that begin with the suffix. `seed` changes all draws."""

    rearranged: int = 90
    suffix_first: int = 20
    seed: int = 1


class Exceptions:
    """Where UTF-8 text departs from one byte per character: places of multibyte characters and the bytes added so far."""

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.added = np.r_[0, np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))]
        self.characters = self.at - self.added[:-1]

    def to_characters(self, place: np.ndarray) -> np.ndarray:
        """Characters before each byte place that begins a character."""
        return place - self.added[np.searchsorted(self.at, place)]

    def to_bytes(self, count: np.ndarray) -> np.ndarray:
        """The byte place after so many characters."""
        return count + self.added[np.searchsorted(self.characters, count)]


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that depend on nothing but the document's id and the seed."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i : i + 4], "big") for i in range(0, 16, 4)]


def unit_starts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Byte places of all texts where a run of Latin letters or another single character begins."""
    letter = LETTER[data]
    begin = (data & 0xC0) != 0x80
    inside = letter[1:] & letter[:-1]
    begin[1:] &= ~inside
    begin[starts[:-1][np.diff(starts) > 0]] = True
    return np.flatnonzero(begin)


def assemble(text: bytes, form: str, first: int, second: int) -> bytes:
    """The training example of a text cut at two byte places."""
    if form == PLAIN:
        return text
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == SPM:
        return b"".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return b"".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def restore(example: bytes, form: str) -> bytes:
    """The text that a training example was made of."""
    if form == PLAIN:
        return example
    head, middle = example.split(MIDDLE)
    if form == SPM:
        suffix, prefix = head[len(SUFFIX) :].split(PREFIX)
    else:
        prefix, suffix = head[len(PREFIX) :].split(SUFFIX)
    return prefix + middle + suffix


def _examples(batches: Iterator[pa.RecordBatch], params: MiddleParams) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        data, starts = text_bytes(batch.column("text"))
        exceptions, units = Exceptions(data), np.r_[unit_starts(data, starts), len(data)]
        first_unit = np.searchsorted(units, starts)
        n = np.diff(first_unit)
        drawn = np.array([draws(i, params.seed) for i in batch.column("doc_id").to_pylist()], np.int64).reshape(-1, 4)
        cuts = np.sort(drawn[:, :2] % (n + 1)[:, None], axis=1) + first_unit[:-1, None]
        # Cuts are recorded in characters; a text's end is the next one's start.
        characters = exceptions.to_characters(units[cuts])
        places = (exceptions.to_bytes(characters) - starts[:-1, None]).tolist()
        before = exceptions.to_characters(starts[:-1])
        raw, forms, outputs = data.tobytes(), [], []
        for row, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
            text = raw[a:b]
            if not text or drawn[row, 2] % 100 >= params.rearranged or PREFIX in text or SUFFIX in text or MIDDLE in text:
                forms.append(PLAIN)
            else:
                forms.append(SPM if drawn[row, 3] % 100 < params.suffix_first else PSM)
            outputs.append(assemble(text, forms[-1], *places[row]))
        plain = np.array([f == PLAIN for f in forms], bool)
        lengths = [pa.array(x, pa.int64(), mask=plain) for x in (characters[:, 0] - before, characters[:, 1] - characters[:, 0])]
        columns = [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(forms, pa.string()), *lengths, pa.array(outputs, pa.binary()).cast(pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(documents: DataFrame, params: MiddleParams = MiddleParams()) -> DataFrame:
    """Per row of (doc_id, text, ...): doc_id, n, form, prefix_chars, middle_chars and output.

    n counts the text's units. form says how output is built (see PLAIN, PSM,
    SPM); prefix_chars and middle_chars are the characters before and between
    the cuts, null if the text is left as it is. That is so for a drawn share
    of documents, empty texts, and texts that hold one of the marks, so that
    every text can be restored from output and form. Null texts read as empty.
    Rows with the same id are cut by the same draws; rows without an id draw as
    one more id. Other columns are ignored.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return documents.select("doc_id", "text").mapInArrow(partial(_examples, params=params), schema)


def example_digests(examples: DataFrame) -> DataFrame:
    """The rows of fill_in_middle with output_sha256 and restored_sha256, of the text rebuilt from output and form, for output."""
    kept = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forms = batch.column("form").to_pylist()
            outputs = batch.column("output").cast(pa.binary())
            sums = [(hashlib.sha256(o).hexdigest(), hashlib.sha256(restore(o, f)).hexdigest()) for o, f in ((x.as_py(), f) for x, f in zip(outputs, forms))]
            columns = [pa.array([s[i] for s in sums], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *columns], [*kept, "output_sha256", "restored_sha256"])

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return examples.mapInArrow(run, schema)
