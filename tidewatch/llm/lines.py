"""Line deduplication by an exact set-similarity join.

A line is the set of its words, rarest first. Two sets with a Jaccard similarity of 0.8 or more must
share a word among the first fifth of each, so only lines that meet under such a word are compared.
Sizes, the word's positions and a parity bitmap of the words rule out most of these without the sets;
the rest are verified on the sets themselves. A line is removed if an earlier one is similar. Very
short lines can only be similar to equal ones, so these are matched by a hash of their words.

What lines tell each other is packed: one row holds all that a run of documents has for a bucket of
words, in the order of the words. An entry takes about as many bytes however many buckets there are.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import numbered, stored
from tidewatch.llm.words import Words, mixed

#: Most frequent words whose order is by count; all others count as rarer, in the order of hashes.
#: Any common order gives the same result: this one only makes shared first words rare.
FREQUENT_WORDS = 20_000
#: Lines with fewer different words are matched by equality, if the threshold allows no other match.
JOINED_WORDS = 4
#: Bytes of text whose lines meet in one bucket of words, about.
BUCKET_BYTES = 16 << 20
#: Places of the filters that spare rows a shuffle. They are this long at every size of input, and let
#: more rows through, never fewer, where they fill up.
FILTER_PLACES = 1 << 22
#: Candidates for a line under one word in the first search. Lines that may have more, and for which none
#: of these is similar, are searched for again, then with all candidates.
FIRST_CANDIDATES = 8
#: Lines of at most so many different words have a bitmap of 64 bits, longer ones of 128.
SHORT_WORDS = 64

_RANK_BITS, _SLOT_BITS = np.uint64(33), 20
_ENTRY = np.dtype([("word", "<i4"), ("place", "<i4"), ("size", "<i4"), ("line", "<i4"), ("key", "<i8"),
                   ("low", "<u8"), ("high", "<u8"), ("words", "<i8")])
_STORED = {"key": "<i8", "line": "<i4", "size": "<i4", "tokens": "<i4"}


def _line_of_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places of the line feeds, and the number of each word's line in the batch."""
    feeds = np.flatnonzero(words.data == 10)
    return feeds, np.repeat(np.arange(len(feeds)), np.diff(np.searchsorted(words.starts, feeds), prepend=0))


def _line_places(words: Words, feeds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The text of each of the batch's lines ``at``, and the line's number in it."""
    text = np.searchsorted(words.texts, feeds[at], "right") - 1
    return text, at - np.searchsorted(feeds, words.texts)[text]


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose arrays fit a processor's cache, mostly."""
    return (batch.slice(at, 512) for at in range(0, batch.num_rows, 512))


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    """The keys of a batch, null ones as the smallest number, as these come first."""
    return batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy()


def _first_pass(least: int):
    """Counts of frequent words, and where lines of fewer than ``least`` different words are.

    Frequent words make up at least one in 200,000 of a batch: any word as frequent as that overall is
    so in some batch. For lines, ``word`` is a hash of their set of words and ``n`` is 0.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, sets, keys, lines = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [], []
            for part in _parts(batch):
                words = Words.of(part.column(1))
                hashes.append(words.hashes())
                short, text, line = _short_lines(words, hashes[-1], least)
                sets.append(short)
                keys.append(_keys(part)[text])
                lines.append(line)
            order = np.sort(np.concatenate(hashes))
            at = np.flatnonzero(np.concatenate([[True], order[1:] != order[:-1]])[:len(order)])
            counts = np.diff(np.append(at, len(order)))
            often = counts * 200_000 >= len(order)
            sets, nulls = np.concatenate(sets), pa.nulls(int(often.sum()), pa.int64())
            yield pa.RecordBatch.from_arrays([
                pa.array(np.concatenate([order[at[often]], sets]).view(np.int64)),
                pa.array(np.concatenate([counts[often], np.zeros(len(sets), np.int64)])),
                *(pa.concat_arrays([nulls, *map(pa.array, x)]) for x in (keys, lines))],
                ["word", "n", "key", "line"])
    return read


def _short_lines(words: Words, hashes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of the set of words, text and number of each line with fewer than ``least`` different words."""
    feeds, line = _line_of_words(words)
    total = np.bincount(line, minlength=len(feeds))
    first = np.cumsum(total) - total
    # Lines whose first words all differ have enough of them.
    long = np.flatnonzero(total >= least)
    heads = hashes[first[long][:, None] + np.arange(least)]
    differ = np.all([heads[:, a] != heads[:, b] for a in range(least) for b in range(a)] or [total[long] > 0], axis=0)
    maybe = total > 0
    maybe[long[differ]] = False
    picked = maybe[line]
    line, hashes = line[picked], hashes[picked]
    order = np.lexsort((hashes, line))
    line, hashes = line[order], hashes[order]
    new = np.concatenate([[True], (line[1:] != line[:-1]) | (hashes[1:] != hashes[:-1])])[:len(line)]
    line, hashes = line[new], hashes[new]
    start = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])[:len(line)])
    sets = np.add.reduceat(mixed(hashes), start) if len(start) else np.zeros(0, np.uint64)
    short = np.diff(np.append(start, len(line))) < least
    return sets[short], *_line_places(words, feeds, line[start[short]])


def _set_hash(own: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Hashes of sets: 32 bits of their own above 32 that follow from the bitmap."""
    return (own.astype(np.uint64) << np.uint64(32) | mixed(mixed(low) + high) >> np.uint64(32)).view(np.int64)


@dataclasses.dataclass(frozen=True)
class _Lines:
    """Lines with enough words to be joined. ``start`` says where the words of each begin in ``tokens``, which holds
    them as 32-bit numbers, rarest first; ``words`` is a hash of the set, ``low`` and ``high`` its bitmap, whose
    halves are joined in ``low`` if the line is short."""

    key: np.ndarray
    line: np.ndarray
    size: np.ndarray
    start: np.ndarray
    tokens: np.ndarray
    words: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def read(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[_Lines]:
        """Lines as ``_Parser`` stores them."""
        for batch in batches:
            for row in range(batch.num_rows):
                yield cls._of(*(np.frombuffer(batch[name][row].as_buffer(), kind) for name, kind in _STORED.items()))

    @classmethod
    def _of(cls, key: np.ndarray, line: np.ndarray, size: np.ndarray, tokens: np.ndarray) -> _Lines:
        size = size.astype(np.int64)
        start = np.cumsum(size) - size
        codes = mixed(tokens.view(np.uint32) + np.uint64(1))
        bit = np.uint64(1) << (codes >> np.uint64(58))
        half = codes & np.uint64(1)
        low, high = (np.bitwise_xor.reduceat(bit * side, start) for side in (half, half ^ np.uint64(1)))
        short = size <= SHORT_WORDS
        low, high = np.where(short, low ^ high, low), np.where(short, np.uint64(0), high)
        # Bits of the codes that the bitmap does not use.
        own = np.add.reduceat(codes, start) >> np.uint64(8)
        return cls(key, line, size, start, tokens, _set_hash(own.astype(np.uint32), low, high), low, high)


class _Parser:
    """Finds lines of at least ``least`` different words in batches of keys and texts, so that these are parsed
    once. A row holds the lines of some texts, each column the bytes of an array. ``frequent`` holds word
    hashes, most frequent first."""

    def __init__(self, frequent: np.ndarray, least: int):
        self.least = least
        self.frequent = np.append(frequent, np.uint64(0))
        self.slots = np.full(1 << _SLOT_BITS, len(frequent), np.int32)
        # Of two frequent words in one slot, the more frequent one stays; the other counts as rarer.
        self.slots[self._slot(frequent[::-1])] = np.arange(len(frequent))[::-1]

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes & np.uint64((1 << _SLOT_BITS) - 1)).astype(np.int32)

    def parse(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                arrays = self._lines(part)
                if len(arrays[0]):
                    yield pa.RecordBatch.from_arrays([
                        pa.array([array.astype(kind, copy=False).tobytes()], pa.binary())
                        for array, kind in zip(arrays, _STORED.values())], list(_STORED))

    def _lines(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words = Words.of(batch.column(1))
        hashes = words.hashes()
        feeds, line = _line_of_words(words)
        line = line.astype(np.uint64)
        place = self.slots[self._slot(hashes)]
        known = (self.frequent[place] == hashes) & (place < len(self.frequent) - 1)
        rank = np.where(known, np.uint64((1 << 33) - 1) - place.astype(np.uint64), hashes >> np.uint64(32))
        both = np.sort((line << _RANK_BITS) | rank)
        both = both[np.concatenate([[True], both[1:] != both[:-1]])[:len(both)]]
        line = both >> _RANK_BITS
        start = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])[:len(line)])
        size = np.diff(np.append(start, len(line)))
        enough = size >= self.least
        at, both = line[start[enough]].astype(np.int64), both[np.repeat(enough, size)]
        text, number = _line_places(words, feeds, at)
        return _keys(batch)[text], number, size[enough], both.astype(np.uint32)


def _ramps(lengths: np.ndarray) -> np.ndarray:
    """0, 1, 2 and so on, as far as each length says."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def _pack(entries: np.ndarray) -> bytes:
    """Entries in the order of their words as compressed bytes.

    Fields follow each other, of each the first bytes of all values, then the second ones and so on, as these
    are alike. What follows from other fields is left out.
    """
    fields = [np.diff(entries["word"], prepend=np.int32(0)), *(entries[x] for x in ("place", "size", "line", "key")),
              (entries["words"] >> 32).astype(np.int32), entries["low"], entries["high"][entries["size"] > SHORT_WORDS]]
    return zstandard.ZstdCompressor(level=1).compress(len(entries).to_bytes(8, "little") + b"".join(
        np.ascontiguousarray(x).view(np.uint8).reshape(len(x), x.itemsize).T.tobytes() for x in fields))


def _unpack(packed: bytes) -> np.ndarray:
    fields = zstandard.ZstdDecompressor().decompress(packed)
    entries, at = np.zeros(int.from_bytes(fields[:8], "little"), _ENTRY), 8

    def read(kind: str, count: int = len(entries)) -> np.ndarray:
        nonlocal at
        size = np.dtype(kind).itemsize
        at += count * size
        planes = np.frombuffer(fields, np.uint8, count * size, at - count * size).reshape(size, count)
        return np.ascontiguousarray(planes.T).view(kind).reshape(count)

    entries["word"] = np.cumsum(read("<i4"), dtype=np.int32)
    for name in ("place", "size", "line", "key"):
        entries[name] = read(_ENTRY[name].str)
    own, entries["low"] = read("<u4"), read("<u8")
    long = entries["size"] > SHORT_WORDS
    entries["high"][long] = read("<u8", int(long.sum()))
    entries["words"] = _set_hash(own, entries["low"], entries["high"])
    return entries


def _first_of_sets(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The earliest entry of each set under each word, in the order of words and places, and the
    entries of other lines with the same set under its rarest word."""
    entries = entries[np.lexsort((entries["line"], entries["key"], entries["word"]))]
    same = entries["words"].view(np.uint64) + mixed(entries["word"].astype(np.uint64))
    _, first, of = np.unique(same, return_index=True, return_inverse=True)
    rarest = np.flatnonzero(entries["place"] == 0)
    copies, origins = entries[rarest], entries[first[of[rarest]]]
    apart = (copies["key"] != origins["key"]) | (copies["line"] != origins["line"])
    return entries[np.sort(first)], copies[apart]


def _postings(threshold: float, buckets: int, asked: np.ndarray | None):
    """What lines have to say under the words of their first fifth, packed by bucket. Where ``asked`` is
    given, only words with a place in this filter count."""
    def packed(entries: list[np.ndarray]) -> pa.RecordBatch:
        entries = np.concatenate(entries)
        bucket = entries["word"] % buckets
        order = np.argsort(bucket.astype(np.int64) << 32 | entries["word"].view(np.uint32))
        bucket, entries = bucket[order], entries[order]
        at = np.flatnonzero(np.concatenate([[True], bucket[1:] != bucket[:-1]])[:len(bucket)])
        to = np.append(at[1:], len(bucket))
        return pa.RecordBatch.from_arrays(
            [pa.array(bucket[at].astype(np.int32)),
             pa.array([_pack(entries[a:b]) for a, b in zip(at, to)], pa.binary())], ["bucket", "entries"])

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [np.zeros(0, _ENTRY)], 0
        for lines in _Lines.read(batches):
            head = lines.size - np.ceil(threshold * lines.size - 1e-9).astype(np.int64) + 1
            place = _ramps(head)
            word = lines.tokens[np.repeat(lines.start, head) + place]
            owner = np.repeat(np.arange(len(head)), head)
            if asked is not None:
                wanted = asked[word % FILTER_PLACES]
                place, word, owner = place[wanted], word[wanted], owner[wanted]
            entries = np.empty(len(word), _ENTRY)
            entries["word"], entries["place"] = word, place
            for name in ("key", "size", "line", "low", "high", "words"):
                entries[name] = getattr(lines, name)[owner]
            held.append(entries)
            count += len(entries)
            if count >= 1 << 19:
                yield packed(held)
                held, count = [np.zeros(0, _ENTRY)], 0
        yield packed(held)
    return post


_FOUND = "key long, line long, later long, earlier long, more boolean"


def _earlier_candidates(threshold: float, every: bool):
    """Pairs of sets that may be similar, from all entries and the asked sets of one bucket.

    For each set, the first line alone counts; ``key`` and ``line`` tell where the later set has it.
    Without ``every`` all sets are asked for, and ``more`` marks those with so many candidates under a
    word that the rest was left out. Lines whose set an earlier line has come without a pair.
    """
    def compare(table: pa.Table, asked: pa.Table | None = None) -> pa.Table:
        entries, copies = _first_of_sets(np.concatenate(
            [np.zeros(0, _ENTRY), *(_unpack(x.as_py()) for x in table["entries"])]))
        word, place, size, low, high, sets = (
            np.ascontiguousarray(entries[x]) for x in ("word", "place", "size", "low", "high", "words"))
        start = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]])[:len(word)])
        first = np.repeat(start, np.diff(np.append(start, len(word))))
        before = np.arange(len(word)) - first
        wanted = before > 0
        if asked is not None:
            wanted &= np.isin(sets, asked["words"].to_numpy())
        # How much sets of some size in all must have in common.
        need = np.ceil(threshold / (1 + threshold) * np.arange(2 * size.max(initial=0) + 1) - 1e-9).astype(np.int32)
        # Similar sets are found at the latest under the first word they share: no word before it can add to what
        # they have in common.
        rest, hits = size - place, np.zeros(len(word), np.int32)
        # Each set is compared with all before it, one after the other; those with the most come first, so that
        # the ones that are done are always the last.
        late = np.flatnonzero(wanted)
        late = late[np.argsort(-before[late], kind="stable")]
        other, found = first[late], [(late[:0], late[:0], wanted[:0])]
        own_size, own_rest, steps, step = size[late], rest[late], -before[late], 0
        while len(late):
            both = own_size + size[other]
            at = np.flatnonzero(np.minimum(own_rest, rest[other]) >= need[both])
            x, y, both = late[at], other[at], both[at]
            left, right = low[x] ^ low[y], high[x] ^ high[y]
            # A short and a long line are compared by 64 bits.
            uneven = (size[x] <= SHORT_WORDS) != (size[y] <= SHORT_WORDS)
            left, right = np.where(uneven, left ^ right, left), np.where(uneven, np.uint64(0), right)
            near = np.bitwise_count(left).astype(np.int32) + np.bitwise_count(right) <= both - 2 * need[both]
            at, x, y = at[near], x[near], y[near]
            hits[x] += 1
            full = (hits[x] >= FIRST_CANDIDATES) & (not every)
            found.append((x, y, full))
            step += 1
            going = slice(np.searchsorted(steps, -step))
            if full.any():
                going = np.delete(np.arange(len(late)), at[full])
                going = going[:np.searchsorted(steps[going], -step)]
            late, other, own_size, own_rest, steps = (v[going] for v in (late, other + 1, own_size, own_rest, steps))
        later, earlier, more = map(np.concatenate, zip(*found))
        pairs = [entries["key"][later], entries["line"][later].astype(np.int64), sets[later], sets[earlier], more]
        alone = [copies["key"], copies["line"].astype(np.int64)] if not every else [copies["key"][:0]] * 2
        count = len(alone[0])
        return pa.table(
            [pa.concat_arrays([pa.array(a), b]) for a, b in zip(pairs, [
                *map(pa.array, alone), pa.nulls(count, pa.int64()), pa.nulls(count, pa.int64()),
                pa.nulls(count, pa.bool_())])], ["key", "line", "later", "earlier", "more"])
    return compare


def _filter(values: DataFrame) -> np.ndarray:
    """Which places of a filter the only column's values have. What is gathered is bounded by its length."""
    place = F.pmod(F.col(values.columns[0]), F.lit(FILTER_PLACES)).cast("int").alias("place")
    held = np.zeros(FILTER_PLACES, bool)
    held[values.select(place).distinct().toArrow()["place"].to_numpy()] = True
    return held


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   threshold: float = 0.8) -> DataFrame:
    """``key`` and ``line``, counted from 0, of every line that is similar to an earlier one.

    Lines end at line feeds; earlier means a smaller key, or the same key and a smaller line number.
    Two lines are similar if the Jaccard similarity of their sets of words is at least
    ``threshold``. Lines without a word are never similar. Null texts have no lines, null keys come first, and rows that repeat a key count as the same document's lines.
    """
    rows = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"))
    # A set of n words has at most n of n + 1 in common with a different one.
    least = JOINED_WORDS if threshold >= 1 else max(1, min(
        JOINED_WORDS, math.ceil(threshold / (1 - threshold) - 1e-9)))
    read = stored(rows.mapInArrow(_first_pass(least), "word long, n long, key long, line long"), "words")
    often = (read.where("n > 0").groupBy("word").agg(F.sum("n").alias("n"))
             .orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).collect())
    short = read.where("n = 0").select("word", "key", "line")
    origins = (short.groupBy("word").agg(F.min(F.struct("key", "line")).alias("first"),
                                         F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    equal = (short.join(origins, "word").where(F.struct("key", "line") != F.col("first"))
             .select("key", "line"))
    parser = _Parser(np.array([r.word for r in often], np.int64).view(np.uint64), least)
    parsed = stored(rows.mapInArrow(parser.parse, ", ".join(f"{name} binary" for name in _STORED)), "lines")
    buckets = math.ceil((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BUCKET_BYTES) + 1

    def head(tokens: Column) -> Column:
        """The words of a set under which it meets others."""
        return F.slice(tokens, F.lit(1), F.size(tokens) - F.ceil(threshold * F.size(tokens) - 1e-9).cast("int") + 1)

    def posted(asked: np.ndarray | None = None) -> DataFrame:
        return parsed.mapInArrow(_postings(threshold, buckets, asked),
                                 "bucket int, entries binary").groupBy("bucket")

    def token_sets(pairs: DataFrame) -> DataFrame:
        """The words of every set that a pair names."""
        named = pairs.select(F.explode(F.array("later", "earlier")).alias("words")).distinct()
        held = _filter(named)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lines in _Lines.read(batches):
                at = np.flatnonzero(held[lines.words % FILTER_PLACES])
                at = at[np.unique(lines.words[at], return_index=True)[1]]
                size = lines.size[at]
                tokens = lines.tokens[np.repeat(lines.start[at], size) + _ramps(size)]
                offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lines.words[at]), pa.ListArray.from_arrays(pa.array(offsets), pa.array(tokens))],
                    ["words", "tokens"])

        return stored(parsed.mapInArrow(read, "words long, tokens array<int>").join(named, "words", "left_semi")
                      .groupBy("words").agg(F.first("tokens").alias("tokens")), "sets")

    def verified(found: DataFrame) -> DataFrame:
        """Where the later sets of candidate pairs are and whether a pair is similar. ``unsure`` holds the words
        under which to look for more candidates, if some were left out and none of these is similar."""
        pairs = found.where("later is not null").groupBy("later", "earlier").agg(
            F.first("key").alias("key"), F.first("line").alias("line"), F.max("more").alias("more"))
        sets = token_sets(pairs)
        both = pairs.join(sets.toDF("later", "a"), "later").join(sets.toDF("earlier", "b"), "earlier")
        shared = F.size(F.array_intersect("a", "b"))
        return stored(both.groupBy("later").agg(
            F.first("key").alias("key"), F.first("line").alias("line"),
            F.max(shared >= threshold * (F.size("a") + F.size("b") - shared) - 1e-9).alias("similar"),
            F.first(F.when(F.col("more"), head(F.col("a"))), ignorenulls=True).alias("head")).select(
                "later", "key", "line", "similar", F.when(~F.col("similar"), F.col("head")).alias("unsure")), "judged")

    some, every = _earlier_candidates(threshold, False), _earlier_candidates(threshold, True)
    found = stored(posted().applyInArrow(lambda entries: some(entries), _FOUND), "pairs")
    judged = verified(found)
    gone = (found.where("later is null").select("key", "line")
            .union(judged.where("similar").select("key", "line")).union(equal))
    # Where none of the first candidates was similar, one that was left out may be.
    unsure = judged.select(F.col("later").alias("words"), F.explode("unsure").alias("word"))
    asked = _filter(unsure.select("word"))
    if asked.any():
        by_bucket = unsure.select(F.pmod("word", F.lit(buckets)).alias("bucket"), "words").distinct()
        rest = stored(posted(asked).cogroup(by_bucket.groupBy("bucket")).applyInArrow(
            lambda entries, wanted: every(entries, wanted), _FOUND), "pairs")
        gone = gone.union(verified(rest).where("similar").select("key", "line"))
    null = F.lit(np.iinfo(np.int64).min)
    return gone.distinct().select(F.nullif("key", null).alias(key), "line")


def remove_lines(docs: DataFrame, lines: DataFrame, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """The documents without the given lines (``key`` and ``line``); all other columns are kept.

    A document that loses all its lines has an empty text. Lines go from every row of their key, so rows that
    may share a key, or have none, need ``without_repeated_lines``.
    """
    gone = lines.groupBy(F.col(key).alias("_key")).agg(F.collect_set("line").alias("_gone"))
    left = F.array_join(F.filter(
        F.transform(F.split(text, "\n"), lambda x, i: F.when(
            ~F.array_contains("_gone", i.cast("long")), x)), lambda x: x.isNotNull()), "\n")
    return (docs.join(gone, F.col(key) == F.col("_key"), "left")
            .withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left))
            .select(*docs.columns))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without lines that are similar to earlier ones, whatever their keys.

    Rows are told apart by a number of their own, in the order of their keys, null keys last. All columns
    are kept.
    """
    rows, row = numbered(docs, key, text)
    return remove_lines(rows, repeated_lines(rows, row, text), row, text).select(*docs.columns)
