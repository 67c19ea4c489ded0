"""Words of whole texts as arrays: where they stand in the UTF-8 bytes, and hashes of them.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. All texts of a batch are worked on together.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

GAP = np.zeros(256, bool)
GAP[[9, 10, 11, 12, 13, 32]] = True
#: Words of more bytes are hashed one by one.
_LONG = 32
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_PLACES = np.random.default_rng(20).integers(0, 2**63, 64, np.uint64) * np.uint64(2) + np.uint64(1)


def mixed(values: np.ndarray) -> np.ndarray:
    """The values with all bits spread over all others."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


@dataclasses.dataclass(frozen=True)
class Words:
    """Words of a batch of texts, in order. ``data`` holds the texts, each followed by a line feed;
    ``starts`` and ``ends`` are byte places in it; ``texts`` and ``bounds`` hold, for each text and one
    beyond, its byte place and the number of words before it."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    texts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> Words:
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
        texts = pc.binary_join_element_wise(
            pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar("", pa.large_string()),
            pa.scalar("\n", pa.large_string()))
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:][:len(texts) + 1] \
            if len(texts) else np.zeros(1, np.int64)
        whole = np.frombuffer(texts.buffers()[2], np.uint8) if len(texts) else np.zeros(0, np.uint8)
        data = whole[offsets[0]:offsets[-1]]
        gap = np.concatenate([[True], GAP[data]])
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        texts_at = offsets - offsets[0]
        return cls(data, starts, ends, np.searchsorted(starts, texts_at), texts_at)

    def owners(self) -> np.ndarray:
        """The number of each word's text in the batch."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        lengths = self.ends - self.starts
        # Eight bytes from every place on, as one number each.
        eights = np.ndarray(len(self.data) + 1, "<u8", np.append(self.data, np.zeros(8, np.uint8)), strides=(1,))
        found = mixed((eights[self.starts] & _FIRST_BYTES[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _FACTOR)
        for done in range(8, _LONG, 8):
            more = np.flatnonzero(lengths > done)
            rest = eights[self.starts[more] + done] & _FIRST_BYTES[np.minimum(lengths[more] - done, 8)]
            found[more] = mixed(found[more] * _FACTOR + rest)
        for word in np.flatnonzero(lengths > _LONG):
            found[word] = xxhash.xxh64_intdigest(self.data[self.starts[word]:self.ends[word]])
        return found

    def joined(self, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The kept words of each text joined by single spaces: the bytes, and where each text
        starts in them, with the end of the last."""
        kept = np.ones(len(self.starts), bool) if kept is None else kept
        place = np.flatnonzero(kept)
        before = np.concatenate([[0], np.cumsum(kept)])[self.bounds]
        last = np.zeros(len(place), bool)
        last[before[1:][before[1:] > before[:-1]] - 1] = True
        lengths = self.ends[place] - self.starts[place] + ~last
        ends = np.cumsum(lengths)
        at = np.repeat(self.starts[place] - ends + lengths, lengths)
        joined = self.data[at + np.arange(len(at))]
        joined[GAP[joined]] = 32
        return joined, np.concatenate([[0], ends])[before]


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` word hashes, also across texts; empty if there are fewer."""
    count = max(0, len(words) - size + 1)
    found = np.zeros(count, np.uint64)
    for k in range(size if count else 0):
        found += words[k:k + count] * _PLACES[k]
    return mixed(found)
