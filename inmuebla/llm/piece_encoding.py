"""SentencePiece encoding that keeps the source bytes of every piece, and its decoding.

A text is normalised here, by the model's own compiled character map: at each place the longest
sequence that the map knows is replaced, and the source bytes of every normalised byte are kept.
Bytes that are not UTF-8, as damaged texts have them, each count as one replacement character.
The library then only cuts the normalised text into pieces, whose byte lengths are added up and
projected to the source. Ids and decoded texts equal those of the library.

Models with user-defined symbols, or with white space as a suffix of words, are refused.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor

#: Pieces in one record batch that a task hands back, so that long texts do not add up.
BATCH_PIECES = 1_000_000

SPACE = "▁".encode()

#: What stands for a byte that belongs to no character, as in the library.
REPLACEMENT = "\ufffd".encode()

#: Runs of whole UTF-8 characters, or else (as a group) one byte that belongs to none.
CHARACTERS = re.compile(
    rb"(?:[\x00-\x7f]|[\xc2-\xdf][\x80-\xbf]|\xe0[\xa0-\xbf][\x80-\xbf]|[\xe1-\xec\xee\xef][\x80-\xbf]{2}|\xed[\x80-\x9f][\x80-\xbf]"
    rb"|\xf0[\x90-\xbf][\x80-\xbf]{2}|[\xf1-\xf3][\x80-\xbf]{3}|\xf4[\x80-\x8f][\x80-\xbf]{2})++|([\x80-\xff])")

#: Field numbers of a stored model, and the types of pieces.
PIECE, TRAINER, NORMALIZER = 1, 2, 3
UNKNOWN, USER_DEFINED, BYTE = 2, 4, 6


def _number(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[at] & 127) << shift
        shift, at = shift + 7, at + 1
        if data[at - 1] < 128:
            return value, at


def message_fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of a protocol-buffers message, as (number, value)."""
    at = 0
    while at < len(data):
        key, at = _number(data, at)
        if key & 7 == 0:
            value, at = _number(data, at)
        else:
            size, at = _number(data, at) if key & 7 == 2 else (8 if key & 7 == 1 else 4, at)
            value, at = data[at:at + size], at + size
        yield key >> 3, value


def malformed(text: bytes) -> list[tuple[int, int, bytes]]:
    """The bytes of ``text`` that belong to no character: start, end and replacement of each."""
    try:
        text.decode()
        return []
    except UnicodeDecodeError:
        return [(m.start(), m.end(), REPLACEMENT) for m in CHARACTERS.finditer(text) if m[1]]


class CharacterMap:
    """A compiled character map: a double-array trie of source sequences, then their replacements."""

    def __init__(self, blob: bytes):
        size = int.from_bytes(blob[:4], "little")
        self.units = np.frombuffer(blob, "<u4", size // 4, 4).tolist() if blob else []
        self.texts = blob[4 + size:]
        starts = bytes(b for b in range(256) if self.units and self._step(self._jump(0), b) is not None)
        self.candidates = re.compile(b"[" + re.escape(starts) + b"]") if starts else None

    def _jump(self, at: int) -> int:
        unit = self.units[at]
        return at ^ ((unit >> 10) << ((unit & 512) >> 6))

    def _step(self, base: int, byte: int) -> int | None:
        at = base ^ byte
        return at if at < len(self.units) and self.units[at] & 0x800000FF == byte else None

    def longest_prefix(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """End and replacement of the longest known sequence that starts at ``start``."""
        base, found = self._jump(0), None
        for end in range(start, len(text)):
            at = self._step(base, text[end])
            if at is None:
                break
            base = self._jump(at)
            if self.units[at] >> 8 & 1:
                found = end + 1, self.units[base] & 0x7FFFFFFF
        return found and (found[0], self.texts[found[1]:self.texts.index(0, found[1])])

    def replacements(self, text: bytes) -> Iterator[tuple[int, int, bytes]]:
        """What the map changes in ``text``: start, end and replacement, from left to right."""
        done = 0
        for match in self.candidates.finditer(text) if self.candidates else ():
            if match.start() >= done and (found := self.longest_prefix(text, match.start())):
                done = found[0]
                yield match.start(), *found


class PieceModel:
    """A stored model, read from its bytes."""

    def __init__(self, model: bytes):
        top = list(message_fields(model))
        pieces = [dict(message_fields(value)) for number, value in top if number == PIECE]
        trainer, spec = ({k: v for number, value in top if number == part for k, v in message_fields(value)} for part in (TRAINER, NORMALIZER))
        kinds = np.array([p.get(3, 1) for p in pieces])
        if (kinds == USER_DEFINED).any() or trainer.get(24):
            raise ValueError("models with user-defined symbols or white space as a suffix are not supported")
        self.map = CharacterMap(spec.get(2, b""))
        self.dummy_prefix, self.squeeze, self.escape = (bool(spec.get(k, 1)) for k in (3, 4, 5))
        self.widths = np.where(kinds == BYTE, 1, [len(p.get(1, b"")) for p in pieces])
        self.unknown = set(np.flatnonzero(kinds == UNKNOWN).tolist())
        self.library = SentencePieceProcessor(model_proto=model)
        # A later field overrides an earlier one: no map, no prefix, white space as it is.
        plain = b"\x12\x00\x18\x00\x20\x00\x28\x00"
        self.cutter = SentencePieceProcessor(model_proto=model + bytes([NORMALIZER << 3 | 2, len(plain)]) + plain)

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The normalised text, and where the source of each of its bytes starts and ends."""
        parts, starts, ends, done = [], [], [], 0

        def keep(end: int) -> None:
            parts.append(text[done:end])
            starts.append(np.arange(done, end, dtype=np.int32))
            ends.append(np.arange(done + 1, end + 1, dtype=np.int32))

        # The map knows whole characters only, so the two never overlap.
        for start, end, new in merge(self.map.replacements(text), malformed(text)):
            keep(start)
            parts.append(new)
            starts.append(np.full(len(new), start, np.int32))
            ends.append(np.full(len(new), end, np.int32))
            done = end
        keep(len(text))
        normal, start, end = np.frombuffer(b"".join(parts), np.uint8), np.concatenate(starts), np.concatenate(ends)
        blank = normal == 32
        if self.squeeze:  # of several spaces only the first stays, and none before the text
            kept = ~(blank & np.concatenate([[True], blank[:-1]]))
            normal, start, end, blank = normal[kept], start[kept], end[kept], blank[kept]
        out, space = normal.tobytes(), SPACE if self.escape else b" "
        if self.escape:
            out, times = out.replace(b" ", space), np.where(blank, len(space), 1)
            start, end = np.repeat(start, times), np.repeat(end, times)
        if self.dummy_prefix and text:
            first = start[:1] if len(start) else np.zeros(1, np.int32)
            out = space + out
            start, end = (np.concatenate([np.repeat(first, len(space)), x]) for x in (start, end))
            end[:len(space)] = start[:len(space)]
        while self.squeeze and out.endswith(space):
            out = out[:-len(space)]
        return out, start, end

    def encode(self, text: bytes | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the pieces, and where the source bytes of each start and end. Null has none."""
        normal, start, end = self.normalize(text or b"")
        ids = self.cutter.encode_as_numpy(normal)
        if not len(ids):
            return ids, start, end
        widths = self.widths[ids]
        if not self.unknown.isdisjoint(ids.tolist()):
            widths = np.array([1 if self.library.is_byte(i) else len(p) for i, p in zip(ids.tolist(), self.cutter.encode_as_pieces(normal))])
        upto = np.cumsum(widths)
        return ids, start[upto - widths], end[upto - 1]


def _read(model: str | bytes) -> bytes:
    if isinstance(model, bytes):
        return model
    with open(model, "rb") as file:
        return file.read()


def encode(docs: DataFrame, model: str | bytes, text: str = "text") -> DataFrame:
    """Add ``ids``, ``starts`` and ``ends``: each piece's id and the UTF-8 bytes of ``text`` that it stands for.

    ``model`` is a path that the caller can read, or a model's bytes; tasks get the bytes. Every
    text is encoded whole, and texts of any length are taken one at a time. A null or empty text
    has no pieces. Repeated rows each keep their row; columns of the new names are replaced.
    A piece that covers a part of a character's replacement stands for the whole character, and
    the space put before a text stands for no bytes.
    """
    data = _read(model)
    rows = docs.withColumn("_bytes", F.col(text).cast("binary")).drop("ids", "starts", "ends")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = PieceModel(data)

        def batch_of(rows: pa.RecordBatch, found: list) -> pa.RecordBatch:
            offsets = pa.array(np.cumsum([0, *(len(f[0]) for f in found)]), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(part).astype(np.int32))) for part in zip(*found)]
            return pa.RecordBatch.from_arrays([*rows.columns[:-1], *lists], [*rows.schema.names[:-1], "ids", "starts", "ends"])

        for batch in batches:
            first, found, pieces = 0, [], 0
            for row, value in enumerate(batch["_bytes"], 1):
                found.append(own.encode(value.as_py()))
                pieces += len(found[-1][0])
                if pieces >= BATCH_PIECES or row == batch.num_rows:
                    yield batch_of(batch.slice(first, row - first), found)
                    first, found, pieces = row, [], 0

    schema = rows.drop("_bytes").schema
    for name in ("ids", "starts", "ends"):
        schema = schema.add(name, ArrayType(IntegerType()))
    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, model: str | bytes, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the text of the pieces in ``ids``; null and empty lists give an empty text."""
    data = _read(model)

    @F.arrow_udf("string")
    def texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = SentencePieceProcessor(model_proto=data)
        for batch in batches:
            yield pa.array([library.decode(row.values.to_pylist()) if row.is_valid and len(row.values) else "" for row in batch], pa.string())

    return encoded.withColumn(out, texts(ids))
