"""Byte-level BPE encoding and decoding as tree reductions.

Encoding a text is a monoid: the encodings of two neighbouring pieces can be joined into the
encoding of both. A long text is halved until its pieces are short, each piece is encoded, and
neighbours are joined by encoding a window around the seam again. The window grows on both sides
until it ends where a token must end whatever stands around it, so the tokens outside are final.
Decoding is a monoid as well: the bytes of two runs of ids are simply concatenated.

Ids are kept packed as little-endian unsigned 32-bit integers, the form in which training
readers map them.
"""

from __future__ import annotations

import base64
import functools
import re

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that a piece holds at most before it is halved.
PIECE_CHARS = 4096
#: Ids that are turned into bytes in one step.
PIECE_IDS = 65536

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# No match of the split pattern holds a non-space before a space, or a letter before a
# punctuation mark, and none looks back: at these places a token ends in every context.
_TOKEN_END = re.compile(r"\S(?=[ \t\n\r])|[A-Za-z一-龥](?=[.,;:!?。，])")


class ByteBpe:
    """Encoder and decoder for one table of merge ranks."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in rank_file.splitlines() if line)}
        self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                           special_tokens={})
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self._lengths = np.fromiter(map(len, tokens), np.int64, size)
        self._starts = np.cumsum(self._lengths) - self._lengths
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def _piece(self, text: str) -> np.ndarray:
        return self._encoding.encode_to_numpy(text, disallowed_special=())

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text; an empty text has none."""
        if len(text) <= PIECE_CHARS:
            return self._piece(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, middle: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        start, end = _last_token_end(text, middle), _next_token_end(text, middle)
        keep = len(left) - len(self._piece(text[start:middle]))
        skip = len(self._piece(text[middle:end]))
        return np.concatenate([left[:keep], self._piece(text[start:end]), right[skip:]])

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the ids. Ids outside the table raise IndexError."""
        if len(ids) > PIECE_IDS:
            middle = len(ids) // 2
            return self.decode(ids[:middle]) + self.decode(ids[middle:])
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ids) else 0)
        return self._bytes[at + np.repeat(self._starts[ids] - ends + lengths, lengths)].tobytes()


def _last_token_end(text: str, middle: int) -> int:
    """The nearest certain token end at or before the middle, or the start of the text."""
    width = 64
    while True:
        low = max(0, middle - width)
        ends = [m.end() for m in _TOKEN_END.finditer(text, low, middle + 1)]
        if ends or low == 0:
            return ends[-1] if ends else 0
        width *= 4


def _next_token_end(text: str, middle: int) -> int:
    """The nearest certain token end after the middle, or the end of the text."""
    width = 64
    while True:
        found = _TOKEN_END.search(text, middle, middle + width)
        if found or middle + width >= len(text):
            return found.end() if found else len(text)
        width *= 4


@functools.lru_cache(maxsize=2)
def _bpe(rank_file: bytes) -> ByteBpe:
    return ByteBpe(rank_file)


def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def encode(docs: DataFrame, rank_path: str, text: str = "text", ids: str = "ids",
           n_tokens: str = "n_tokens") -> DataFrame:
    """Add the packed ids of a text column and their number.

    The whole text is encoded, without special tokens; a null text counts as empty and has no
    ids. Columns already named like the results are replaced, all others are kept. The rank
    table (some 50,000 lines) is read once and sent to the executors.
    """
    table = docs.sparkSession.sparkContext.broadcast(_read(rank_path))

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        bpe = _bpe(table.value)
        return pa.array((bpe.encode(x.as_py() or "").astype("<u4").tobytes() for x in texts),
                        pa.binary())

    return (docs.withColumn(ids, packed(F.col(text)))
            .withColumn(n_tokens, F.expr(f"cast(octet_length(`{ids}`) / 4 as long)")))


def decode(encoded: DataFrame, rank_path: str, ids: str = "ids",
           decoded: str = "decoded") -> DataFrame:
    """Add the bytes that packed ids stand for; null ids give no bytes.

    The bytes are those of the encoded text. A column already named like the result is replaced.
    """
    table = encoded.sparkSession.sparkContext.broadcast(_read(rank_path))

    @F.arrow_udf("binary")
    def unpacked(packed: pa.Array) -> pa.Array:
        bpe = _bpe(table.value)
        return pa.array((bpe.decode(np.frombuffer(x.as_py() or b"", "<u4")) for x in packed),
                        pa.binary())

    return encoded.withColumn(decoded, unpacked(F.col(ids)))
