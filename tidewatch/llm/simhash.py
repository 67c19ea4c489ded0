"""SimHash near-duplicates by a generalised pigeonhole search.

Fingerprints that differ in few bits agree closely on at least one part of the bits. Bits that
tend to agree together share a part, so that each part is spread as evenly as can be, and each part
gets its own number of allowed differences: dynamic programming picks the numbers that promise the
fewest candidates while no pair within the distance can be missed. Every fingerprint is stored
under its parts and probes them with up to that many bits flipped.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.components import connected
from tidewatch.llm.storage import stored
from tidewatch.llm.words import Words

BITS = 64
#: Most fingerprints that are compared with each other in one piece of work.
TILE = 4096
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    words = Words.of(texts)
    data, bounds = words.joined()
    body = _LOWER[data].tobytes()
    sizes = np.diff(words.bounds)
    lengths = words.ends - words.starts
    # Places of the words in the joined text: each is followed by a space, the last of a text by
    # nothing.
    step = lengths + 1
    last = words.bounds[1:][sizes > 0] - 1
    step[last] -= 1
    ends = np.cumsum(step)
    starts = ends - step
    ends = starts + lengths
    found = np.zeros(len(sizes), np.uint64)
    for text in np.flatnonzero(sizes):
        low, high = words.bounds[text], words.bounds[text + 1]
        width = min(shingle, high - low)
        hashes = np.fromiter(
            (xxhash.xxh64_intdigest(body[a:b], 42) for a, b in zip(
                starts[low:high - width + 1].tolist(), ends[low + width - 1:high].tolist())),
            np.uint64, high - low - width + 1)
        ones = np.zeros(BITS, np.int64)
        for at in range(0, len(hashes), 1 << 16):
            part = hashes[at:at + (1 << 16)]
            ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1,
                                  bitorder="little").sum(0, dtype=np.int64)
        found[text] = np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0]
    return found.view(np.int64)


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3,
                 result: str = "fingerprint") -> DataFrame:
    """Add a 64-bit fingerprint of the whole text as a long.

    ASCII letters are lower-cased; shingles are runs of ``shingle`` words, repeats included, or all
    words of a shorter text. A bit is set if more than half of the shingles' XXH64 hashes (seed 42)
    have it. Null, empty and blank texts have the fingerprint zero.
    """
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        # A few texts at a time: long ones take many arrays of their size.
        return pa.array(np.concatenate([np.zeros(0, np.int64)] + [
            _fingerprints(texts.slice(at, 64), shingle) for at in range(0, len(texts), 64)]))

    return docs.withColumn(result, of(F.col(text)))


def _bit_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, rows = np.zeros((BITS, BITS)), 0
    for batch in batches:
        data = np.ascontiguousarray(batch.column(0).to_numpy(zero_copy_only=False)).view(np.uint8)
        bits = np.unpackbits(data.reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
        total, rows = total + bits.T @ bits, rows + len(bits)
    place = np.arange(BITS * BITS + 1)
    yield pa.RecordBatch.from_arrays(
        [pa.array(place), pa.array(np.append(total.ravel(), rows))], ["place", "value"])


def _parts(prints: DataFrame, count: int) -> tuple[list[list[int]], np.ndarray, int]:
    """Bits in ``count`` groups, the chance that two fingerprints agree on each bit, and the number
    of fingerprints. Correlated bits are grouped, most correlated first."""
    sums = np.zeros(BITS * BITS + 1)
    for row in prints.mapInArrow(_bit_products, "place long, value double").groupBy("place").agg(
            F.sum("value").alias("value")).collect():
        sums[row.place] = row.value
    rows = max(1.0, sums[-1])
    both = sums[:-1].reshape(BITS, BITS) / rows
    share = np.diag(both).copy()
    deviation = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    linked = np.abs(both - np.outer(share, share)) / np.outer(deviation, deviation)
    free, groups = set(range(BITS)), []
    for left in range(count, 0, -1):
        size = len(free) // left
        group = [min(free, key=lambda b: (deviation[b], b))]
        free.discard(group[0])
        while len(group) < size:
            bit = max(free, key=lambda b: (linked[b, group].sum(), -b))
            group.append(bit)
            free.discard(bit)
        groups.append(group)
    return groups, share ** 2 + (1 - share) ** 2, int(sums[-1])


def _allowances(groups: list[list[int]], agree: np.ndarray, rows: int,
                distance: int) -> tuple[float, list[int]]:
    """Cost and allowed differences per group; -1 leaves a group out.

    A pair within the distance is found if the allowances, each plus one, add up to the distance
    plus one. The cost is the expected number of candidates and of probes.
    """
    best = {0: (0.0, [])}
    for group in groups:
        chance = np.array([1.0])  # of 0, 1, 2 ... differing bits in this group
        for bit in group:
            chance = np.convolve(chance, [agree[bit], 1 - agree[bit]])
        after: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for more in range(distance + 2 - used):
                probes = sum(math.comb(len(group), k) for k in range(more)) + (more > 0)
                total = cost + rows * (rows / 2 * chance[:more].sum() * 0.05 + probes)
                if used + more not in after or total < after[used + more][0]:
                    after[used + more] = (total, [*chosen, more - 1])
        best = after
    return best[distance + 1]


def _tile_links(distance: int):
    """Links inside each tile, as few as connect what is connected there."""
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in itertools.chain(batches, [None]):
            if batch is not None:
                columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
                rest = columns if rest is None else [np.concatenate(x) for x in zip(rest, columns)]
            if rest is None or not len(rest[0]):
                continue
            change = np.any([c[1:] != c[:-1] for c in rest[:-1]], axis=0)
            ends = np.flatnonzero(change) + 1
            # The last tile may go on in the next batch.
            done = len(rest[0]) if batch is None else ends[-1] if len(ends) else 0
            if done:
                tile = np.concatenate([[0], np.cumsum(change[:done - 1])])
                yield _linked(tile, rest[-1][:done], distance)
                rest = [c[done:] for c in rest]
    return link


def _linked(tile: np.ndarray, prints: np.ndarray, distance: int) -> pa.RecordBatch:
    parent = np.arange(len(prints))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    found, label = [], parent.copy()
    at, shift = np.arange(len(prints)), 0
    values = prints.view(np.uint64)
    while len(at):
        shift += 1
        at = at[at + shift < len(prints)]
        at = at[tile[at] == tile[at + shift]]
        near = at[label[at] != label[at + shift]]
        near = near[np.bitwise_count(values[near] ^ values[near + shift]) <= distance]
        for x in near.tolist():
            a, b = root(x), root(x + shift)
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((x, x + shift))
        if len(near):
            label = parent[parent]
            while (label != parent[label]).any():
                label = parent[label]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(prints[pairs[:, 0]]), pa.array(prints[pairs[:, 1]])],
                                      ["a", "b"])


def near_links(prints: DataFrame, distance: int = 3, parts: tuple[int, ...] = (2, 3, 4)) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (one column of longs) at most ``distance``
    bits apart: enough of them to connect all that are connected, never any farther pair.

    The number of parts and their allowances follow from bit statistics of all fingerprints. Where
    many fingerprints meet under one key they are dealt into tiles, and every two tiles meet once.
    """
    name = prints.columns[0]
    plans = []
    for count in parts:
        groups, agree, rows = _parts(prints, count)
        plans.append((*_allowances(groups, agree, rows, distance), groups))
    _, allowed, groups = min(plans, key=lambda p: p[0])
    keys = []
    for number, (group, most) in enumerate(zip(groups, allowed)):
        mask = sum(1 << b for b in group)
        for k in range(most + 1):
            for flips in itertools.combinations(group, k):
                signed = [v - (1 << 64) if v >> 63 else v for v in (mask, sum(1 << b for b in flips))]
                keys.append((number, *signed))
    probes = F.explode(F.array(*[F.struct(
        F.lit(n).alias("part"), F.col(name).bitwiseAND(F.lit(mask)).bitwiseXOR(F.lit(flip))
        .alias("key")) for n, mask, flip in keys]))
    met = prints.select(F.col(name).alias("print"), probes.alias("at")).select("at.*", "print")
    crowded = (met.groupBy("part", "key").agg(F.count(F.lit(1)).alias("n")).where(f"n > {TILE}")
               .withColumn("tiles", F.ceil(F.col("n") * 2 / TILE).cast("int")))
    own = F.pmod(F.xxhash64("print"), F.col("tiles")).cast("int")
    others = F.when(F.col("tiles").isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), F.col("tiles") - 1))
    tiles = (met.join(crowded.drop("n"), ["part", "key"], "left")
             .select("part", "key", F.coalesce(own, F.lit(0)).alias("own"),
                     F.explode(others).alias("other"), "print")
             .select("part", "key", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high"), "print"))
    dealt = (tiles.repartition("part", "key", "low", "high")
             .sortWithinPartitions("part", "key", "low", "high", "print"))
    return dealt.mapInArrow(_tile_links(distance), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """Per document ``key``, ``fingerprint`` (long) and ``component_id``: the smallest key that is
    reachable over fingerprints at most ``distance`` bits apart, its own included.

    Equal fingerprints are one node, however many documents share them. Repeated keys keep their
    rows; null keys are ignored when the smallest is taken.
    """
    prints = stored(fingerprints(docs.select(key, text), text, shingle).drop(text), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    roots = connected(near_links(nodes.select("fingerprint"), distance))
    groups = (nodes.join(roots, nodes.fingerprint == roots.node, "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    member = groups.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(member, "fingerprint").select(key, "fingerprint", "component_id")
