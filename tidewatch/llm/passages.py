"""Removal of passages that an earlier document already holds, word for word.

Reference blocks are the whole blocks of seven words that a document falls into. Any thirteen words
in a row hold at least one such block, so two documents share thirteen words only where a rolling
window of one hits a block of the other. Only around hits are windows of thirteen words compared;
where they match, they merge to maximal repeats.

Documents are dealt into chunks of bounded size. What chunks tell each other are packed, sorted
lists of distinct hashes, so a passage that every document holds counts once for each chunk.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.words import Words, window_hashes

#: Bytes of text in a chunk, about.
CHUNK_BYTES = 4 << 20
_LAST = np.iinfo(np.int64).max


class _Windows:
    """Hashes of the rolling windows of a chunk that stay inside one document."""

    def __init__(self, words: Words, hashes: np.ndarray, size: int):
        owner = words.owners()
        count = max(0, len(hashes) - size + 1)
        self.start = np.flatnonzero(owner[:count] == owner[size - 1:size - 1 + count])
        self.hash = window_hashes(hashes, size)[self.start]
        self.owner = owner[self.start]


def _runs(values: np.ndarray) -> np.ndarray:
    """Where runs of equal values start in sorted values."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) \
        else np.zeros(0, np.int64)


def _dealt(chunk: int, bucket: np.ndarray, *values: np.ndarray) -> pa.Table:
    """One row per bucket with its packed values; ``bucket`` is sorted."""
    at = _runs(bucket)
    to = np.append(at[1:], len(bucket))
    packed = [pa.array([v[a:b].tobytes() for a, b in zip(at, to)], pa.binary()) for v in values]
    return pa.table([pa.array(np.full(len(at), chunk, np.int32)),
                     pa.array(bucket[at].astype(np.int32)), *packed],
                    ["chunk", "bucket", "keys", "docs"][:2 + len(values)])


def _unpacked(table: pa.Table, column: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """All packed values of a column and the row that each came from."""
    parts = [np.frombuffer(x.as_py(), kind) for x in table[column]]
    values = np.concatenate([np.zeros(0, kind), *parts])
    return values, np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _codes(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Bucket and 30 bits of each hash as one number."""
    bucket = (hashes >> np.uint64(34)) % np.uint64(buckets)
    return (bucket << np.uint64(30)) | (hashes & np.uint64((1 << 30) - 1))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   window: int = 13) -> DataFrame:
    """Remove every word inside a window whose words also start in a document with a smaller key.

    Returns per row ``key``, ``n_words``, ``n_removed`` and ``kept``, the words left joined by single
    spaces. Windows are judged on the input. Null texts have no words. Rows with equal keys do not
    count as smaller than each other, and null keys come after all others.
    """
    block = (window + 1) // 2
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = math.ceil(total / CHUNK_BYTES) + 1
    buckets = math.ceil(total / (4 * CHUNK_BYTES)) + 1
    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"),
                       F.pmod(F.xxhash64(key, F.length(text)), F.lit(chunks)).cast("int")
                       .alias("chunk"))

    def offer_blocks(table: pa.Table) -> pa.Table:
        words = Words.of(table["text"])
        found = _Windows(words, words.hashes(), block)
        codes = _codes(found.hash, buckets)
        order = np.argsort(codes, kind="stable")
        codes, owner = codes[order], found.owner[order]
        at = _runs(codes)
        whole = ((found.start - words.bounds[found.owner]) % block == 0)[order]
        indexed = np.logical_or.reduceat(whole, at) if len(at) else whole
        several = owner[at] != owner[np.append(at[1:], len(owner))[:len(at)] - 1]
        keys = ((codes[at] & np.uint64((1 << 30) - 1)).astype(np.uint32) << np.uint32(2)
                | indexed.astype(np.uint32) << np.uint32(1) | several.astype(np.uint32))
        return _dealt(table["chunk"][0].as_py(), codes[at] >> np.uint64(30), keys)

    def hit_blocks(table: pa.Table) -> pa.Table:
        keys, row = _unpacked(table, "keys", np.uint32)
        order = np.argsort(keys, kind="stable")
        value, flags = keys[order] >> np.uint32(2), keys[order] & np.uint32(3)
        at = _runs(value)
        size = np.diff(np.append(at, len(value)))
        flags = np.bitwise_or.reduceat(flags, at) if len(at) else flags
        shared = np.repeat((flags >= 2) & ((size > 1) | (flags % 2 == 1)), size)
        hits = np.zeros(len(keys), bool)
        hits[order] = shared
        kept = keys[hits] >> np.uint32(2)
        ends = np.searchsorted(row[hits], np.arange(len(table) + 1))
        packed = [kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]
        return pa.table([table["chunk"], table["bucket"], pa.array(packed, pa.binary())],
                        ["chunk", "bucket", "keys"])

    def ids(table: pa.Table) -> np.ndarray:
        return table["key"].fill_null(_LAST).to_numpy().astype(np.int64)

    def first_holders(found: _Windows, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct window hashes, sorted, and the smallest key in this chunk that holds each."""
        order = np.argsort(found.hash, kind="stable")
        at = _runs(found.hash[order])
        holder = own[found.owner[order]]
        return found.hash[order][at], np.minimum.reduceat(holder, at) if len(at) else holder

    def offer_windows(table: pa.Table, hits: pa.Table) -> pa.Table:
        words = Words.of(table["text"])
        hashes = words.hashes()
        blocks, found = _Windows(words, hashes, block), _Windows(words, hashes, window)
        keys, row = _unpacked(hits, "keys", np.uint32)
        bucket = hits["bucket"].to_numpy().astype(np.uint64)[row]
        hit = np.isin(_codes(blocks.hash, buckets), (bucket << np.uint64(30)) | keys)
        near = np.zeros(len(hashes) + 1, np.int64)
        np.add.at(near, np.maximum(blocks.start[hit] - (window - block), 0), 1)
        np.add.at(near, blocks.start[hit] + 1, -1)
        around = np.cumsum(near)[found.start] > 0
        found.start, found.hash, found.owner = (
            found.start[around], found.hash[around], found.owner[around])
        value, holder = first_holders(found, ids(table))
        bucket = (value >> np.uint64(20)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        chunk = (table if len(table) else hits)["chunk"][0].as_py()
        return _dealt(chunk, bucket[order], value[order], holder[order])

    def match_windows(table: pa.Table) -> pa.Table:
        """Back to each chunk: windows that a smaller key outside it holds."""
        value, row = _unpacked(table, "keys", np.uint64)
        holder, _ = _unpacked(table, "docs", np.int64)
        order = np.argsort(value, kind="stable")
        at = _runs(value[order])
        least = np.empty(len(value), np.int64)
        if len(at):
            least[order] = np.repeat(np.minimum.reduceat(holder[order], at),
                                     np.diff(np.append(at, len(value))))
        news = least < holder
        ends = np.searchsorted(row[news], np.arange(len(table) + 1))
        value, least = value[news], least[news]
        return pa.table([table["chunk"], table["bucket"], *[
            pa.array([v[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])], pa.binary())
            for v in (value, least)]], ["chunk", "bucket", "keys", "docs"])

    def remove(table: pa.Table, news: pa.Table) -> pa.Table:
        words, own = Words.of(table["text"]), ids(table)
        found = _Windows(words, words.hashes(), window)
        value, holder = first_holders(found, own)
        outside, _ = _unpacked(news, "keys", np.uint64)
        least, _ = _unpacked(news, "docs", np.int64)
        holder[np.searchsorted(value, outside)] = least
        repeat = found.start[holder[np.searchsorted(value, found.hash)] < own[found.owner]]
        cover = np.zeros(len(words.starts) + 1, np.int64)
        np.add.at(cover, repeat, 1)
        np.add.at(cover, repeat + window, -1)
        kept = np.cumsum(cover)[:-1] == 0
        data, bounds = words.joined(kept)
        before = np.concatenate([[0], np.cumsum(~kept)])[words.bounds]
        texts = pa.LargeStringArray.from_buffers(
            len(table), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data))
        return pa.table([table["key"], pa.array(np.diff(words.bounds)), pa.array(np.diff(before)),
                         texts.cast(pa.string())], ["key", "n_words", "n_removed", "kept"])

    packed = "chunk int, bucket int, keys binary"
    by_chunk = rows.groupBy("chunk")
    hits = (by_chunk.applyInArrow(offer_blocks, packed)
            .groupBy("bucket").applyInArrow(hit_blocks, packed))
    news = (by_chunk.cogroup(hits.groupBy("chunk")).applyInArrow(offer_windows, packed + ", docs binary")
            .groupBy("bucket").applyInArrow(match_windows, packed + ", docs binary"))
    return by_chunk.cogroup(news.groupBy("chunk")).applyInArrow(
        remove, "key long, n_words long, n_removed long, kept string").withColumnRenamed("key", key)
