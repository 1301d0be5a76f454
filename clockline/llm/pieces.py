"""SentencePiece encoding that keeps track of where every piece comes from, and decoding.

The normaliser replaces the longest prefix found in the model's compiled
character map, character by character, and records for each normalised byte
the source byte it stands for. Pieces are then mapped back to source spans.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clockline.llm.arrays import list_column, list_values, slices, text_bytes
from clockline.llm.vocabulary import ChunkEncoder, per_text

SPACE = "▁"


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(number, value) of each field of a protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(tag & 7) or varint()
            yield tag >> 3, data[at : at + size]
            at += size


class CharacterMap:
    """The model's compiled map: a double-array trie over UTF-8 bytes, then the replacement strings."""

    def __init__(self, blob: bytes):
        size = struct.unpack_from("<I", blob)[0] if blob else 0
        self.units = struct.unpack_from(f"<{size // 4}I", blob, 4) if size else ()
        self.targets = blob[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest mapped prefix of text[at:], if there is one."""
        found, node = None, 0
        if not self.units:
            return None
        unit = self.units[0]
        node ^= (unit >> 10) << ((unit & 512) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            unit = self.units[node]
            if unit & 0x800000FF != text[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.targets[value : self.targets.index(b"\0", value)]
        return found

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The mapped text, and for each of its UTF-8 bytes (and the end) the source byte it comes from."""
        source, out, origin, at = text.encode(), bytearray(), [], 0
        while at < len(source):
            lead = source[at]
            size, new = self.longest(source, at) or (1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0), None)
            new = source[at : at + size] if new is None else new
            out += new
            origin += range(at, at + size) if len(new) == size else [at] * len(new)
            at += size
        return out.decode(), np.array([*origin, at])


class PieceModel:
    """A model file's settings, its pieces as bytes, and a chunk encoder around the sentencepiece library."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        parts = list(_fields(model))
        rules = dict(_fields(b"".join(v for k, v in parts if k == 3)))  # parts of one message add up
        self.map = CharacterMap(rules.get(2, b""))
        # Texts reach the encoder mapped. An empty map added to the model keeps the library from mapping them again.
        self.plain = SentencePieceProcessor(model_proto=model + b"\x1a\x02\x12\x00") if self.map.units else self.library
        if not rules.get(3, 1) or rules.get(4, 1) or not rules.get(5, 1):
            raise ValueError("only models with a dummy prefix, escaped spaces and all spaces kept are supported")
        pieces = [dict(_fields(v)) for k, v in parts if k == 1]
        kinds = [p.get(3, 1) for p in pieces]  # 1 normal, 2 unknown, 3 control, 6 single byte
        if 6 not in kinds:
            raise ValueError("only models with byte fallback are supported")
        text = [p[1].decode().replace(SPACE, " ").encode() for p in pieces]
        text = [bytes([int(t[1:-1], 16)]) if k == 6 else b"" if k == 3 else b" \xe2\x81\x87 " if k == 2 else t for t, k in zip(text, kinds)]
        self.text = pa.array(text, pa.large_binary())
        self.size = np.array([len(t) for t in text])
        self.decimal = pa.array([b"%d," % i for i in range(len(text))], pa.large_binary())
        self.encoder = ChunkEncoder(self._encode)

    def _encode(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # The library itself puts a space before each chunk: leave one out. It gives nothing for a space alone.
        ids = self.plain.encode([c[1:] for c in chunks], num_threads=1)
        ids = [i or [self.library.piece_to_id(SPACE)] for i in ids]
        counts = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((x for i in ids for x in i), np.int32, int(counts.sum())), counts

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, ids per text, and each id's first byte in its source text."""
        origins, source = None, text_bytes(texts)[1]
        full = source[1:] > source[:-1]  # also of texts that map to nothing, which become a single space
        if self.map.units:
            mapped = [self.map.normalise(t or "") for t in texts.to_pylist()]
            texts, origins = pa.array([m[0] for m in mapped], pa.string()), [m[1] for m in mapped]
        data, starts = text_bytes(texts)
        # One space before each text that is not empty, as the model's dummy prefix.
        data = np.insert(data, starts[:-1][full], 0x20)
        starts = starts + np.r_[0, np.cumsum(full)]
        space = data == 0x20
        if len(data) > 2:  # a space character of the source counts as a space too
            mark = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x96) & (data[2:] == 0x81))
            space[mark], space[mark + 2] = True, True
        cut = np.zeros(len(data) + 1, bool)
        # Before a space that follows something else: no piece has a space after another character.
        cut[1:-1] = (data[1:] == 0x20) & ~space[:-1]
        cut[starts] = True
        cuts = np.flatnonzero(cut)
        ids, counts = self.encoder(data, cuts)
        counts = per_text(counts, cuts, starts)
        counts[~full] = 0
        size = self.size[ids]
        begin = np.cumsum(size) - size - np.repeat(starts[:-1], counts) - 1
        begin = np.maximum(begin, 0)
        if origins is not None:
            ends = np.cumsum(counts)
            begin = np.concatenate([o[begin[e - n : e]] for o, n, e in zip(origins, counts, ends)] or [begin])
        return ids, counts, begin


@lru_cache(maxsize=1)
def piece_model(model: bytes) -> PieceModel:
    return PieceModel(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode `text` of (doc_id, text, ...) as the sentencepiece library does, without begin or end ids.

    Returns doc_id, ids, and starts: the UTF-8 byte of the source text at which
    each piece begins. A null or empty text has no ids. One row per input row,
    repeated and null ids included; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            ids, counts, begin = piece_model(model).ids(batch.column("text"))
            columns = [batch.column("doc_id"), list_column(ids, counts), list_column(begin.astype(np.int32), counts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "starts"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, starts array<int>")


def joined(table: pa.Array, ids: np.ndarray, starts: np.ndarray) -> Iterator[memoryview]:
    """For each row, the byte strings of its ids end to end."""
    parts = table.take(pa.array(ids))
    at = np.frombuffer(parts.buffers()[1], np.int64)[: len(parts) + 1][starts].tolist() if len(parts) else [0] * len(starts)
    data = memoryview(parts.buffers()[2] or b"")
    return (data[a:b] for a, b in zip(at, at[1:]))


def decode_ids(model: PieceModel, column: pa.Array) -> list[bytes]:
    """The text of each list of ids in UTF-8; bytes that form no character are left to the library."""
    ids, starts = list_values(column)
    out = []
    for row, data in enumerate(joined(model.text, ids, starts)):
        data = bytes(data[1:] if len(data) and data[0] == 0x20 else data)
        try:
            data.decode()
        except UnicodeDecodeError:
            data = model.library.decode(ids[starts[row] : starts[row + 1]].tolist()).encode()
        out.append(data)
    return out


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, text) from (doc_id, ids, ...)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = pa.array(decode_ids(piece_model(model), batch.column("ids"))).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), text], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def piece_digests(encoded: DataFrame, model: bytes) -> DataFrame:
    """Per document: the number of ids, the sha256 of the ids as decimals joined by commas, and that of the decoded text."""
    from hashlib import sha256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = piece_model(model)
            ids, starts = list_values(batch.column("ids"))
            decimals = [sha256(d[:-1]).hexdigest() for d in joined(known.decimal, ids, starts)]
            texts = [sha256(t).hexdigest() for t in decode_ids(known, batch.column("ids"))]
            columns = [batch.column("doc_id"), pa.array(np.diff(starts)), pa.array(decimals), pa.array(texts)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
