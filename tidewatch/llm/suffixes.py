"""Removal of byte strings that occur more than once, by sorting suffixes to a limited depth.

Only the first ``size`` bytes of a suffix count, so equal groups of the sort are exactly the repeated
windows of ``size`` bytes. The sort is a radix sort from the most significant digit on, in two passes.
Digits are long and stand as 64-bit hashes: how unequal suffixes are ordered does not matter here.

* First digit: of the suffixes that start within a window, the one with the smallest hash of its
  leading bytes speaks for the window. Equal windows choose alike, so a window repeats only where that
  suffix shares its digit with another; all others leave the sort. Neighbouring windows that chose the
  same suffix form a run. Where the whole text of a run occurs again, so do all of its windows.
* Full depth: what is left is sorted by all ``size`` bytes, each distinct run once.

Documents are dealt into chunks of bounded size. What chunks tell each other are packed lists without
repeats, so a text that every document holds counts once for each chunk.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a chunk, about.
CHUNK_BYTES = 4 << 20
_RUN = np.dtype([("digit", "<u8"), ("text", "<u8"), ("again", "?")])
_VERDICT = np.dtype([("text", "<u8"), ("repeats", "?"), ("tells", "?")])
_WINDOW = np.dtype([("hash", "<u8"), ("flags", "u1")])
_AGAIN, _ASKS = 1, 2


def _hashed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of every pair."""
    found = left * np.uint64(0x9E3779B97F4A7C15)
    found += right
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    found ^= found >> np.uint64(29)
    return found


def _spread(values: np.ndarray, have: int, want: int, join: Callable) -> np.ndarray:
    """Values over ``want`` places each, from values over ``have`` places, by joining overlapping halves."""
    while have < want:
        step = min(have, want - have)
        values = join(values[:max(0, len(values) - step)], values[step:])
        have += step
    return values


def _starts(*sorted_values: np.ndarray) -> np.ndarray:
    """Where groups of equal values start."""
    new = np.ones(len(sorted_values[0]), bool)
    new[1:] = np.any([v[1:] != v[:-1] for v in sorted_values], 0)
    return np.flatnonzero(new)


def _sizes(starts: np.ndarray, total: int) -> np.ndarray:
    return np.diff(np.append(starts, total))


class _Chunk:
    """The windows of a chunk's texts, and the runs they form."""

    def __init__(self, texts: pa.ChunkedArray, size: int):
        texts = pc.fill_null(texts, "").cast(pa.large_binary()).combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.large_binary())
        lengths = pc.binary_length(texts).to_numpy(zero_copy_only=False)
        self.bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        self.data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
        words = np.ndarray(max(0, len(self.data) - 7), "<u8", self.data, strides=(1,)) \
            if len(self.data) > 7 else np.zeros(0, np.uint64)
        depth = 1 << (size // 2).bit_length() - 1
        digits = _spread(words, 8, depth, _hashed)
        self.hash = _spread(digits, depth, size, _hashed)
        places = np.arange(len(digits), dtype=np.uint64)
        least = _spread(digits >> np.uint64(32) << np.uint64(32) | places, 1, size - depth + 1, np.minimum)
        inside = np.zeros(len(self.data) + 1, np.int64)
        fits = lengths >= size
        np.add.at(inside, self.bounds[:-1][fits], 1)
        np.add.at(inside, self.bounds[1:][fits] - size + 1, -1)
        window = np.flatnonzero(np.cumsum(inside)[:-1])
        chosen = (least[window] & np.uint64(0xFFFFFFFF)).astype(np.int64)
        at = _starts(chosen)
        self.first, self.count = window[at], _sizes(at, len(window))
        self.digit = digits[chosen[at]]
        self.text = _hashed(_hashed(self.hash[self.first], self.hash[self.first + self.count - 1]),
                            self.count.astype(np.uint64))

    def windows(self, runs: np.ndarray) -> np.ndarray:
        """Where the windows of the given runs start."""
        count = self.count[runs]
        before = np.cumsum(count) - count
        return np.repeat(self.first[runs] - before, count) + np.arange(count.sum())

    def verdicts(self, table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """For every run, its place among the verdicts told, and whether there is one."""
        told = np.sort(_records(table, _VERDICT)[0], order="text")
        place = np.minimum(np.searchsorted(told["text"], self.text), max(0, len(told) - 1))
        known = told["text"][place] == self.text if len(told) else np.zeros(len(self.text), bool)
        return told[place] if len(told) else np.zeros(len(place), _VERDICT), known


def _records(table: pa.Table, kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """All packed records of a table, and the row that each came from."""
    parts = [np.frombuffer(x, kind) for x in table["packed"].to_pylist()]
    return np.concatenate([np.zeros(0, kind), *parts]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _dealt(chunk: int, by: np.ndarray, records: np.ndarray, buckets: int) -> pa.Table:
    """The records packed into one row per bucket, chosen by the upper bits of a hash."""
    bucket = ((by >> np.uint64(32)) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(bucket, kind="stable")
    bucket, records = bucket[order], records[order]
    at = _starts(bucket)
    return pa.table({"chunk": pa.array(np.full(len(at), chunk, np.int32)), "bucket": pa.array(bucket[at]),
                     "packed": pa.array([r.tobytes() for r in np.split(records, at[1:])][:len(at)], pa.binary())})


def _answered(table: pa.Table, records: np.ndarray, row: np.ndarray) -> pa.Table:
    """Records packed for the chunks whose rows they answer; ``row`` is sorted."""
    ends = np.searchsorted(row, np.arange(1, len(table)))
    return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "packed": pa.array(
        [r.tobytes() for r in np.split(records, ends)][:len(table)], pa.binary())})


def remove_repeated_strings(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            size: int = 400) -> DataFrame:
    """Remove every byte inside a string of ``size`` bytes that also starts anywhere else.

    All copies go, the first included, be they in other texts or in the same one, where they may
    overlap. Strings are judged on the input and never reach from one text into the next. Returns per
    row ``key``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs of bytes) and ``kept``, the bytes
    left. Null texts are empty; keys may be null or repeated. ``size`` is 16 or more.

    A task holds one chunk, or one text if that is longer, at about 60 bytes of memory for each byte.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    chunks = math.ceil(total / CHUNK_BYTES) + 1
    buckets = math.ceil(total / (4 * CHUNK_BYTES)) + 1
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"),
                       F.pmod(F.xxhash64(key, text), F.lit(chunks)).cast("int").alias("chunk"))

    def tell_runs(table: pa.Table) -> pa.Table:
        chunk = _Chunk(table["text"], size)
        order = np.lexsort((chunk.text, chunk.digit))
        digit, content = chunk.digit[order], chunk.text[order]
        at = _starts(digit, content)
        runs = np.zeros(len(at), _RUN)
        runs["digit"], runs["text"], runs["again"] = digit[at], content[at], _sizes(at, len(order)) > 1
        return _dealt(table["chunk"][0].as_py(), runs["digit"], runs, buckets)

    def sort_runs(table: pa.Table) -> pa.Table:
        """Runs that share their digit: whether their text repeats, and who tells its windows."""
        runs, row = _records(table, _RUN)
        order = np.lexsort((row, runs["text"], runs["digit"]))
        runs = runs[order]
        same, digit = _starts(runs["digit"], runs["text"]), _starts(runs["digit"])
        verdicts = np.zeros(len(runs), _VERDICT)
        verdicts["text"] = runs["text"]
        if len(runs):
            size_of = _sizes(same, len(runs))
            verdicts["repeats"] = np.repeat((size_of > 1) | np.logical_or.reduceat(runs["again"], same), size_of)
            size_of = _sizes(digit, len(runs))
            open_ones = ~np.logical_and.reduceat(verdicts["repeats"], digit)
            verdicts["tells"][same] = np.repeat(open_ones & (size_of > 1), size_of)[same]
        useful = verdicts["repeats"] | verdicts["tells"]
        back = np.argsort(order[useful], kind="stable")
        return _answered(table, verdicts[useful][back], row[order][useful][back])

    def tell_windows(table: pa.Table, verdicts: pa.Table) -> pa.Table:
        chunk = _Chunk(table["text"], size)
        verdict, known = chunk.verdicts(verdicts)
        telling = np.flatnonzero(known & verdict["tells"])
        telling = telling[np.unique(chunk.text[telling], return_index=True)[1]]
        value = chunk.hash[chunk.windows(telling)]
        asks = np.repeat(~verdict["repeats"][telling], chunk.count[telling])
        order = np.argsort(value)
        at = _starts(value[order])
        windows = np.zeros(len(at), _WINDOW)
        if len(at):
            windows["hash"] = value[order][at]
            windows["flags"] = (np.where(_sizes(at, len(value)) > 1, _AGAIN, 0)
                                | np.where(np.logical_or.reduceat(asks[order], at), _ASKS, 0))
        return _dealt((table if len(table) else verdicts)["chunk"][0].as_py(), windows["hash"], windows, buckets)

    def sort_windows(table: pa.Table) -> pa.Table:
        windows, row = _records(table, _WINDOW)
        order = np.argsort(windows["hash"], kind="stable")
        at = _starts(windows["hash"][order])
        repeats = np.zeros(len(windows), bool)
        if len(at):
            size_of = _sizes(at, len(windows))
            again = np.bitwise_or.reduceat(windows["flags"][order], at) & _AGAIN > 0
            repeats[order] = np.repeat(again | (size_of > 1), size_of)
        repeats &= windows["flags"] & _ASKS > 0
        return _answered(table, windows["hash"][repeats], row[repeats])

    def remove(table: pa.Table, told: pa.Table) -> pa.Table:
        chunk = _Chunk(table["text"], size)
        verdict, known = chunk.verdicts(told.filter(pc.field("of_runs")))
        repeats = known & verdict["repeats"]
        cover = np.zeros(len(chunk.data) + 1, np.int64)
        np.add.at(cover, chunk.first[repeats], 1)
        np.add.at(cover, chunk.first[repeats] + chunk.count[repeats] - 1 + size, -1)
        windows = chunk.windows(np.flatnonzero(known & ~repeats))
        found, _ = _records(told.filter(~pc.field("of_runs")), np.dtype("<u8"))
        windows = windows[np.isin(chunk.hash[windows], found)]
        np.add.at(cover, windows, 1)
        np.add.at(cover, windows + size, -1)
        gone = np.cumsum(cover)[:-1] > 0
        opens = gone & ~np.concatenate([[False], gone])[:-1]
        opens[chunk.bounds[:-1][np.diff(chunk.bounds) > 0]] = gone[chunk.bounds[:-1][np.diff(chunk.bounds) > 0]]

        def per_text(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(flags)])[chunk.bounds])

        left = chunk.data[~gone]
        ends = np.concatenate([[0], np.cumsum(per_text(~gone))]).astype(np.int64)
        kept = pa.Array.from_buffers(pa.large_binary(), len(table), [None, pa.py_buffer(ends), pa.py_buffer(left)])
        return pa.table({"key": table["key"], "n_bytes": pa.array(np.diff(chunk.bounds)),
                         "n_removed": pa.array(per_text(gone)), "n_spans": pa.array(per_text(opens)),
                         "kept": kept.cast(pa.binary())})

    packed = "chunk int, bucket int, packed binary"
    by_chunk = rows.groupBy("chunk")
    runs = by_chunk.applyInArrow(tell_runs, packed).groupBy("bucket").applyInArrow(sort_runs, packed)
    windows = (by_chunk.cogroup(runs.groupBy("chunk")).applyInArrow(tell_windows, packed)
               .groupBy("bucket").applyInArrow(sort_windows, packed))
    told = runs.withColumn("of_runs", F.lit(True)).union(windows.withColumn("of_runs", F.lit(False)))
    kind = rows.schema["key"].dataType.simpleString()
    return by_chunk.cogroup(told.groupBy("chunk")).applyInArrow(
        remove, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)
