"""SentencePiece encoding and decoding of text columns.

Most words of a corpus occur again and again.  When no piece of a model holds a
white-space marker after another character, the markers cut a text into chunks
that the model segments independently.  Each task then keeps a table of the
distinct chunks it has met, has the library segment each of them once, and joins
their ids by position.  The result equals encoding the whole text.  Models whose
pieces cross markers, or that rewrite text first, are applied to whole texts.

No data is shuffled; the table is bounded, refilled when full and freed with its task.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from candlewick.llm.words import slices

MARKER = "▁"
CHUNK = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")
TABLE_ENTRIES = 300_000


class ChunkTable(dict):
    """Packed ids of marked words, segmented when first asked for.

    A key is the chunk without its first marker: the library puts one in front.
    """

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.model = model
        self.marker = np.array([model.piece_to_id(MARKER)], "<u4").tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self.model.encode(chunk), "<u4").tobytes() if chunk else self.marker
        self[chunk] = ids
        return ids


class Tokenizer:
    """A model's encoder and decoder for batches of texts."""

    def __init__(self, model_proto: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self.by_chunk = self._cuts_at_markers()
        self.table = ChunkTable(self.model)
        self.begin = np.array([self.model.bos_id()], "<u4").tobytes() if self.model.bos_id() >= 0 else b""
        self.end = np.array([self.model.eos_id()], "<u4").tobytes() if self.model.eos_id() >= 0 else b""

    def _cuts_at_markers(self) -> bool:
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        if any(re.search(f"[^{MARKER}]{MARKER}", p) for p in pieces):
            return False
        # Rewriting models change one of these: full-width letters, ligatures, runs of spaces, the prefix.
        probe = " Ａﬁ  é "
        return self.model.decode(self.model.encode(probe)) == probe and self.model.encode("a") != self.model.encode(" a")

    def encode(self, text: str) -> bytes:
        """Ids of one text as little-endian unsigned 32-bit integers, with begin and end ids."""
        if not text:
            return self.begin + self.end
        if not self.by_chunk:
            return self.begin + np.array(self.model.encode(text), "<u4").tobytes() + self.end
        if "  " in text or MARKER in text or text[0] == " ":
            chunks = [c[1:] for c in CHUNK.findall(" " + text)]
        else:
            chunks = text.split(" ")
        if len(self.table) > TABLE_ENTRIES:
            self.table.clear()
        return self.begin + b"".join(map(self.table.__getitem__, chunks)) + self.end

    def decode(self, packed: list[bytes]) -> list[str]:
        """Texts of several packed id sequences."""
        return self.model.decode([np.frombuffer(p, "<u4").tolist() for p in packed], num_threads=1) if packed else []


class Lazily:
    """A tokenizer that each task builds when it first needs one, and that goes with the task."""

    def __init__(self, model_proto: bytes):
        self.model_proto = model_proto

    @functools.cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer(self.model_proto)


def read_model(path: str) -> bytes:
    """The model file's content; it travels to the workers with the function that uses it."""
    with open(path, "rb") as f:
        return f.read()


def encode(text: Column, model: bytes) -> Column:
    """Ids of each text, begin and end ids included, packed as little-endian unsigned 32-bit integers.

    Null and empty texts give the begin and end ids alone.
    """
    lazily = Lazily(model)

    @F.arrow_udf("binary")
    def encoded(texts: pa.Array) -> pa.Array:
        own = lazily.tokenizer
        return pa.array([own.encode(t) for part in slices(texts) for t in part.to_pylist()], pa.binary())

    return encoded(text)


def decode(ids: Column, model: bytes) -> Column:
    """Text of each packed id sequence, as the library decodes it; null counts as no ids."""
    lazily = Lazily(model)

    @F.arrow_udf("string")
    def decoded(packed: pa.Array) -> pa.Array:
        own, out = lazily.tokenizer, []
        for part in slices(packed):
            out += own.decode([p or b"" for p in part.to_pylist()])
        return pa.array(out, pa.string())

    return decoded(ids)


def round_trip(text: Column, model: bytes) -> Column:
    """struct<ids binary, text string>: encoded ids and the text decoded from them, in one pass."""
    lazily = Lazily(model)

    @F.arrow_udf("ids binary, text string")
    def both(texts: pa.Array) -> pa.Array:
        own, ids, back = lazily.tokenizer, [], []
        for part in slices(texts):
            packed = [own.encode(t) for t in part.to_pylist()]
            ids += packed
            back += own.decode(packed)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(back, pa.string())], ["ids", "text"])

    return both(text)


def unpack(ids: Column) -> Column:
    """Packed ids as array<int>."""

    @F.arrow_udf("array<int>")
    def unpacked(packed: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(p or b"", "<i4") for p in packed.to_pylist()], pa.list_(pa.int32()))

    return unpacked(ids)
