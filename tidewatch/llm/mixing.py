"""Mixing sources to target weights.

Each source gets a budget of words. Whole epochs of a source come first; the part that is left is
drawn without replacement by Efraimidis-Spirakis sampling: every document gets an exponential key
divided by its quality, and documents are taken in the order of their keys up to the budget.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.running import BLOCK_ROWS, fraction, with_running
from tidewatch.llm.storage import stored

#: Draws from what is left once a document no longer fits the budget.
DRAWS = 4


def targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Words per source: all sizes shared by weight, none above ``most`` times its own size.

    What a source cannot take is shared again by weight among the others.
    """
    found, free, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while free:
        total = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / total > most * sizes[i]}
        if not full:
            for i in free:
                found[i] = left * weights[i] / total
            break
        for i in full:
            found[i] = most * sizes[i]
        free -= full
        left -= sum(found[i] for i in full)
    return found


def mix(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), key: str = "doc_id",
        source: str = "source", text: str = "text", quality: str | None = None,
        most: float = 3.0, carried: tuple[str, ...] = ()) -> DataFrame:
    """How often each document is taken into a mix.

    Returns per row ``key``, ``source``, ``size`` in words, ``source_size``, ``target`` of its source
    and ``copies``. Sources are ordered by code point, null last, and weighted by ``weights`` in
    turn. ``quality`` names a column of positive weights; without it, or where it is null or not
    positive, a document weighs 1. Keys of the draw follow from document ids and texts, so reruns
    agree. Empty texts have size 0 and come with every whole epoch. Columns named in
    ``carried`` are kept. The driver sees one total per source.
    """
    words = F.size(F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")),
                                          r"[\x20\x09-\x0D]+"), ""))
    weight = F.lit(1.0) if quality is None else F.when(F.col(quality) > 0, F.col(quality)).otherwise(1.0)
    rows = stored(docs.select(
        F.col(key).alias("key"), F.col(source).alias("origin"), words.cast("long").alias("size"),
        F.crc32(text).alias("crc"), weight.cast("double").alias("quality"), *carried), "sizes")
    totals = rows.groupBy("origin").agg(F.sum("size").alias("size"),
                                        F.count(F.lit(1)).alias("n")).collect()
    totals.sort(key=lambda r: (r.origin is None, (r.origin or "").encode()))
    wanted = targets([r.size for r in totals],
                     [weights[i % len(weights)] for i in range(len(totals))], most)
    budget = [(r.origin, r.size, t, math.floor(t / r.size + 1e-9) if r.size else 1)
              for r, t in zip(totals, wanted)]
    blocks = 1 + sum(r.n for r in totals) // BLOCK_ROWS
    kind = rows.schema["origin"].dataType.simpleString()

    def per_source(values: list[tuple], columns: str) -> DataFrame:
        return docs.sparkSession.createDataFrame(values, f"from_source {kind}, {columns}")

    same = F.col("origin").eqNullSafe(F.col("from_source"))
    # Documents of high quality tend to small keys. ``1 - exp(-key)`` cuts the order into blocks.
    drawn = rows.withColumn("draw", -F.log1p(-fraction("key", "crc")) / F.col("quality")).withColumn(
        "taken", F.lit(False))
    room = {o: t - e * s for o, s, t, e in budget}
    for _ in range(DRAWS):
        open_rows = drawn.join(per_source(list(room.items()), "room double"), same).withColumn(
            "cost", F.when(~F.col("taken") & (F.col("size") <= F.col("room")), F.col("size"))
            .otherwise(0))
        order = with_running(open_rows, "origin", F.floor((1 - F.exp(-F.col("draw"))) * blocks),
                             ["draw", "key", "size", "crc"], "cost")
        now = (F.col("cost") > 0) & (F.col("before") + F.col("cost") <= F.col("room"))
        drawn = stored(order.withColumn("now", now).select(
            *rows.columns, "draw", (F.col("taken") | F.col("now")).alias("taken"), "now"), "draw")
        for r in drawn.where("now").groupBy("origin").agg(F.sum("size").alias("size")).collect():
            room[r.origin] -= r.size
    shares = per_source(budget, "source_size long, target double, epochs long")
    return drawn.join(shares, same).select(
        F.col("key").alias(key), F.col("origin").alias(source), "size", "source_size", "target",
        (F.col("epochs") + F.col("taken").cast("long")).alias("copies"), *carried)
