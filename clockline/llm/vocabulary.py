"""Fast exact encoding with public tokenizer files.

A text is cut at places no token can cross. Each distinct chunk goes through
the tokenizer's own library once and is kept; the ids of whole texts are then
gathered with array operations. Results equal encoding every text directly.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from clockline.llm.arrays import WHITE, list_column, ranges


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, read once on the driver; `folder` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


LETTERS, STOPS = np.zeros(256, bool), np.zeros(256, bool)
LETTERS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
STOPS[[*b".,;:!?"]] = True


class ChunkEncoder:
    """Ids of text chunks, each distinct chunk encoded once.

    Known chunks lie end to end in one Arrow array, which takes a fraction of the
    memory of as many Python strings. They are forgotten beyond `limit` chunks or `limit_bytes`.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], limit: int = 1_000_000, limit_bytes: int = 64 << 20):
        self.encode, self.limit, self.limit_bytes = encode, limit, limit_bytes
        self.clear()

    def clear(self) -> None:
        self.known = pa.array([], pa.binary())
        self.ids, self.starts, self.counts = (np.zeros(0, np.int32) for _ in range(3))

    def __call__(self, data: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all chunks data[cuts[i]:cuts[i + 1]] end to end, and how many each chunk has."""
        if len(cuts) < 2:
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        chunks = pa.BinaryArray.from_buffers(
            pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]
        ).dictionary_encode()
        words = chunks.dictionary
        if len(self.known) + len(words) > self.limit or self.known.nbytes + words.nbytes > self.limit_bytes:
            self.clear()
        slots = pc.fill_null(pc.index_in(words, value_set=self.known), -1).to_numpy(zero_copy_only=False).copy()
        unknown = slots < 0
        if unknown.any():
            new = words.filter(pa.array(unknown))
            ids, counts = self.encode(new.cast(pa.string()).to_pylist())
            slots[unknown] = len(self.known) + np.arange(len(new))
            self.known = pa.concat_arrays([self.known, new])
            self.starts = np.r_[self.starts, (len(self.ids) + np.cumsum(counts) - counts).astype(np.int32)]
            self.counts = np.r_[self.counts, counts.astype(np.int32)]
            self.ids = np.r_[self.ids, ids.astype(np.int32)]
        counts = self.counts[slots].astype(np.int64)
        lists = list_column(self.ids[ranges(self.starts[slots], counts)], counts)
        return lists.take(chunks.indices).flatten().to_numpy(), counts[chunks.indices.to_numpy()]


def white_space_cuts(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Text starts, and places where a byte-level BPE's word pattern always ends a word.

    These are the places before one white-space character that stands between
    two others, and those between an ASCII letter and a mark of STOPS.
    Neighbours that may belong to a white-space character beyond ASCII (lead
    bytes C2, E1, E2, E3) are never cut at.
    """
    cut = np.zeros(len(data) + 1, bool)
    if len(data) > 2:
        white = WHITE[data]
        odd = (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
        before = white.copy()  # the character before may be white space
        before[1:] |= odd[:-1]
        before[2:] |= odd[:-2]
        cut[1:-2] = white[1:-1] & ~before[:-2] & ~(white | odd)[2:]
        cut[1:-1] |= STOPS[data[1:]] & LETTERS[data[:-1]]
    cut[starts] = True
    return np.flatnonzero(cut)


def per_text(counts: np.ndarray, cuts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Ids per text, from ids per chunk and the texts' starts."""
    total = np.r_[0, np.cumsum(counts)]
    return np.diff(total[np.searchsorted(cuts, starts)])


@lru_cache(maxsize=1)
def _byte_bpe(model: bytes) -> ChunkEncoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model.decode())

    def encode(chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for i in range(0, len(chunks), 20_000):
            part = chunks[i : i + 20_000]
            if any("<|" in c for c in part):  # may be a special token, which has no word number
                found = [tokenizer.encode(c, add_special_tokens=False).ids for c in part]
                ids.append(np.array([x for f in found for x in f], np.int32))
                counts.append(np.array([len(f) for f in found], np.int64))
            else:
                found = tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
                ids.append(np.array(found.ids, np.int32))
                counts.append(np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
        return np.concatenate(ids), np.concatenate(counts)

    return ChunkEncoder(encode)


def forget_chunks() -> None:
    """Free the memory of chunks encoded so far in this process, which Spark keeps for the tasks of other jobs."""
    _byte_bpe.cache_clear()
    pa.default_memory_pool().release_unused()


def byte_bpe_ids(model: bytes, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts end to end by a byte-level BPE tokenizer file, and how many each text has."""
    cuts = white_space_cuts(data, starts)
    ids, counts = _byte_bpe(model)(data, cuts)
    return ids, per_text(counts, cuts, starts)


def with_end(ids: np.ndarray, counts: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same ids with `end_id` after each text."""
    return np.insert(ids, np.cumsum(counts), end_id).astype(np.int32), counts + 1
