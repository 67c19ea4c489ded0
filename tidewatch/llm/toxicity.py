"""Toxicity scores from averaged subword embeddings.

A text is the bag of its words' byte n-grams, word edges included, hashed into a table of
embeddings. Their average goes through a linear softmax; both are trained together. A spelling
that no labelled text holds still shares most n-grams with spellings that some do.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import stored

BUCKETS = 1 << 18
GRAM_BYTES = (4, 5)
DIMENSIONS = 4
#: Factor on the average: few of a text's n-grams are telling, so a plain average learns slowly.
SCALE = 50.0
#: Standard deviations by which an n-gram's toxic texts must differ from the expected number for
#: it to get an embedding; all others count as neutral.
MIN_DEVIATION = 4.0
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Bytes of text whose n-grams are worked on at a time.
_BLOCK_BYTES = 1 << 20


def gram_ids(text: bytes) -> np.ndarray:
    """Buckets of the n-grams of every word, with one space standing for each word edge."""
    data = np.frombuffer(b" " + text + b" ", np.uint8)
    space = _SPACE[data]
    data = np.where(space, np.uint8(32), data).astype(np.uint64)
    spaces = np.concatenate([[0], np.cumsum(space)])
    found = []
    for n in GRAM_BYTES:
        if len(data) < n:
            continue
        count = len(data) - n + 1
        gram = np.zeros(count, np.uint64)
        for k in range(n):
            gram = (gram << np.uint64(8)) | data[k:k + count]
        inside = spaces[n - 1:n - 1 + count] == spaces[1:1 + count]
        gram = gram[inside] * np.uint64(0x9E3779B97F4A7C15)
        found.append((gram >> np.uint64(46)).astype(np.int64))
    return np.concatenate(found) if found else np.zeros(0, np.int64)


def _gram_blocks(text: str) -> Iterator[np.ndarray]:
    """Buckets of the n-grams of a lower-cased text, a block at a time."""
    data, at = text.lower().encode(), 0
    while at < len(data):
        # Blocks end at a space, so that no word is cut.
        cut = data.find(b" ", at + _BLOCK_BYTES) if len(data) - at > _BLOCK_BYTES else -1
        to = len(data) if cut < 0 else cut
        yield gram_ids(data[at:to])
        at = to


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different buckets of a text's n-grams, and how many n-grams each has."""
    found, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for grams in _gram_blocks(text):
        more, times = np.unique(grams, return_counts=True)
        if len(found):
            both = np.bincount(found, counts, BUCKETS) + np.bincount(more, times, BUCKETS)
            more = np.flatnonzero(both)
            times = both[more].astype(np.int64)
        found, counts = more, times
    return found, counts


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """What is left of the trained embeddings and softmax for scoring: as both are linear, each
    bucket gives one number, and a text's log-odds are their average plus the bias."""

    weights: np.ndarray
    bias: float

    def log_odds(self, text: str) -> float:
        total, count = 0.0, 0
        for grams in _gram_blocks(text):
            total, count = total + float(self.weights[grams].sum()), count + len(grams)
        return self.bias + total / max(count, 1)


def _share(toxic: int, rows: int) -> tuple[float, float]:
    """Share of label 1, smoothed, and its log-odds."""
    share = (toxic + 0.5) / (rows + 1)
    return share, float(np.log(share / (1 - share)))


def _telling(texts_with: np.ndarray, toxic_with: np.ndarray, share: float) -> np.ndarray:
    """Which n-grams get an embedding, from the numbers of all and of toxic texts that hold each."""
    spread = np.sqrt(texts_with * share * (1 - share) + 0.5)
    return np.abs(toxic_with - texts_with * share) >= MIN_DEVIATION * spread


def fit(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Train on texts at hand.

    Without labels of both kinds the model gives every text the share of label 1.
    """
    labels = np.asarray(labels, np.int64)
    share, prior = _share(labels.sum(), len(labels))
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), prior)
    bags = [gram_counts(t) for t in texts]
    texts_with = np.bincount(np.concatenate([ids for ids, _ in bags]), minlength=BUCKETS)
    toxic_with = np.bincount(np.concatenate([np.zeros(0, np.int64)] + [
        ids for (ids, _), label in zip(bags, labels) if label]), minlength=BUCKETS)
    known = _telling(texts_with, toxic_with, share)
    totals = [max(1, counts.sum()) for _, counts in bags]
    bags = [(ids[known[ids]], SCALE * counts[known[ids]] / total)
            for (ids, counts), total in zip(bags, totals)]
    return _train(bags, labels, known, prior)


def _train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, known: np.ndarray, prior: float,
           epochs: int = 12, batch: int = 64, rate: float = 0.02, seed: int = 7) -> ToxicityModel:
    """Train embeddings and softmax together by Adam on mini-batches of bags: the known n-grams of a
    text and their weights."""
    random = np.random.default_rng(seed)
    table = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    softmax = random.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.array([0, prior], np.float32)
    weights = [table, softmax, bias]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(bags))
        for at in range(0, len(order), batch):
            rows = order[at:at + batch]
            ids = np.concatenate([bags[r][0] for r in rows])
            sizes = np.array([len(bags[r][0]) for r in rows])
            parts = np.concatenate([bags[r][1] for r in rows])
            parts = parts.astype(np.float32)
            owner = np.repeat(np.arange(len(rows)), sizes)
            mean = np.stack([np.bincount(owner, table[ids, d] * parts, len(rows))
                             for d in range(DIMENSIONS)], 1).astype(np.float32)
            scores = mean @ softmax + bias
            chances = np.exp(scores - scores.max(1, keepdims=True))
            chances /= chances.sum(1, keepdims=True)
            chances[np.arange(len(rows)), labels[rows]] -= 1
            error = (chances / len(rows)).astype(np.float32)
            back = error @ softmax.T
            change = np.stack([np.bincount(ids, back[owner, d] * parts, BUCKETS)
                               for d in range(DIMENSIONS)], 1).astype(np.float32)
            step += 1
            touched = np.flatnonzero(np.bincount(ids, minlength=BUCKETS))
            for k, (where, slope) in enumerate(((touched, change[touched]),
                                                (slice(None), mean.T @ error),
                                                (slice(None), error.sum(0)))):
                one = first[k][where] = 0.9 * first[k][where] + 0.1 * slope
                two = second[k][where] = 0.99 * second[k][where] + 0.01 * slope ** 2
                weights[k][where] -= (rate / (1 - 0.9 ** step) * one
                                      / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-8))
    learned = np.where(known, table @ (softmax[:, 1] - softmax[:, 0]), 0)
    return ToxicityModel((SCALE * learned).astype(np.float32), float(bias[1] - bias[0]))


def few_labels(labels: DataFrame, label: str = "toxic", key: str = "doc_id", max_rows: int = 3000) -> DataFrame:
    """At most ``max_rows`` labels of 0 or 1, lowest hash of the key first: those that a model learns from.

    They are chosen before any text is read, and few enough to broadcast.
    """
    place = F.crc32(F.col(key).cast("string"))
    return labels.where(F.col(label).isin(0, 1)).select(key, label).orderBy(place, key, label).limit(max_rows)


def fit_on_sample(labelled: DataFrame, text: str = "text", label: str = "toxic",
                  key: str = "doc_id", max_rows: int = 3000) -> ToxicityModel:
    """Fit on a bounded sample of labelled rows.

    At most ``max_rows`` rows are learned from, lowest hash of the key first, each by its whole text.
    Spark counts their n-grams; only counts of telling n-grams come to the driver, never texts. Rows
    without a label 0 or 1 are left out; a null text counts as empty.
    """
    rows = (labelled.where(F.col(label).isin(0, 1))
            .select(F.crc32(F.col(key).cast("string")).alias("place"), F.col(key).alias("key"),
                    F.coalesce(F.col(text), F.lit("")).alias("text"), F.col(label).cast("int").alias("label")))
    picked = rows.select("place", "key").orderBy("place", "key").limit(max_rows).distinct()

    @F.arrow_udf("struct<ids: array<int>, counts: array<long>>")
    def bag(texts: pa.Array) -> pa.Array:
        found = [gram_counts(x.as_py()) for x in texts]
        return pa.StructArray.from_arrays([
            pa.array([ids.astype(np.int32) for ids, _ in found], pa.list_(pa.int32())),
            pa.array([counts for _, counts in found], pa.list_(pa.int64()))], ["ids", "counts"])

    bags = stored(rows.join(picked, ["place", "key"]).select(
        "place", "key", F.xxhash64("text").alias("tie"), "label", bag("text").alias("bag")), "bags")
    numbers = {r.label: r.n for r in bags.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    share, prior = _share(numbers.get(1, 0), sum(numbers.values()))
    if len(numbers) < 2:
        return ToxicityModel(np.zeros(BUCKETS, np.float32), prior)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for toxic, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                both[toxic, ids.values.to_numpy()] += 1
        at = np.flatnonzero(both.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(at), *map(pa.array, both[:, at])], ["id", "plain", "toxic"])

    with_gram = bags.select("label", "bag.ids").mapInArrow(count, "id long, plain long, toxic long").groupBy(
        "id").agg(F.sum("plain").alias("plain"), F.sum("toxic").alias("toxic")).toArrow()
    plain_with, toxic_with = np.zeros((2, BUCKETS), np.int64)
    at = with_gram["id"].to_numpy()
    plain_with[at], toxic_with[at] = with_gram["plain"].to_numpy(), with_gram["toxic"].to_numpy()
    known = _telling(plain_with + toxic_with, toxic_with, share)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for ids, counts in zip(batch.column(4), batch.column(5)):
                ids, counts = ids.values.to_numpy(), counts.values.to_numpy()
                parts.append((ids[known[ids]], SCALE * counts[known[ids]] / max(1, counts.sum())))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array([i for i, _ in parts], pa.list_(pa.int32())),
                 pa.array([p for _, p in parts], pa.list_(pa.float64()))],
                ["place", "key", "tie", "label", "ids", "parts"])

    kind = bags.schema["key"].dataType.simpleString()
    table = bags.select("place", "key", "tie", "label", "bag.ids", "bag.counts").mapInArrow(
        keep, f"place long, key {kind}, tie long, label int, ids array<int>, parts array<double>").orderBy(
        "place", "key", "tie", "label").select("label", "ids", "parts").toArrow()
    return _train([(i.values.to_numpy(), p.values.to_numpy()) for i, p in zip(table["ids"], table["parts"])],
                  table["label"].to_numpy().astype(np.int64), known, prior)


def score(docs: DataFrame, model: ToxicityModel, text: str = "text",
          result: str = "score") -> DataFrame:
    """Add the chance that a text is toxic, from its whole text; a null text counts as empty.

    An empty text gets the chance that the bias gives. A column already named like the result is
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def chance(texts: pa.Array) -> pa.Array:
        odds = np.array([shared.value.log_odds(x.as_py() or "") for x in texts], float)
        return pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return docs.withColumn(result, chance(F.col(text)))
