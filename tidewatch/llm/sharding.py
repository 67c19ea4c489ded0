"""Resharding that moves the fewest bytes.

Old shards supply bytes and new shards have capacities; a minimum-cost flow between them says how
many bytes go where, staying in place being free. Documents then fill these transfers, small ones
first, so that few bytes more or less than planned are moved. Only shards that gain or lose
documents need new files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.running import BLOCK_ROWS, fraction, with_running


def transfers(sizes: list[int], capacities: list[int]) -> list[list[int]]:
    """Bytes from each old to each new shard, all sizes placed, as few as possible moved.

    Shards of the same number are the same place. Flow is pushed along the cheapest path that is
    left until all bytes are placed; capacities must hold them all.
    """
    old, new = len(sizes), len(capacities)
    source, sink = old + new, old + new + 1
    arcs: dict[tuple[int, int], list[int]] = {}  # capacity left and cost of a byte
    for i, size in enumerate(sizes):
        arcs[source, i] = [size, 0]
        for j in range(new):
            arcs[i, old + j] = [size, int(i != j)]
    for j, capacity in enumerate(capacities):
        arcs[old + j, sink] = [capacity, 0]
    for (a, b), (_, cost) in list(arcs.items()):
        arcs[b, a] = [0, -cost]
    while True:
        cost, via = {source: 0}, {}
        for _ in range(old + new + 2):
            changed = False
            for (a, b), (left, price) in arcs.items():
                if left and a in cost and cost[a] + price < cost.get(b, old + new + 2):
                    cost[b], via[b], changed = cost[a] + price, a, True
            if not changed:
                break
        if sink not in cost:
            break
        path, at = [], sink
        while at != source:
            path.append((via[at], at))
            at = via[at]
        amount = min(arcs[x][0] for x in path)
        for a, b in path:
            arcs[a, b][0] -= amount
            arcs[b, a][0] += amount
    return [[arcs[old + j, i][0] for j in range(new)] for i in range(old)]


def _block(key: Column, crc: Column, blocks: int) -> Column:
    return F.floor(fraction(key, crc) * blocks)


def _order(size: Column, key: Column, crc: Column, row: Column) -> Column:
    """What documents of an old shard are sorted by to fill transfers: small ones come first."""
    return F.struct(F.floor(F.log2(size)).alias("magnitude"), fraction(key, crc).alias("place"), key.alias("key"),
                    size.alias("size"), row.alias("row"))


def _from_zero(shard: str) -> Column:
    return F.greatest(F.lit(0), F.coalesce(F.col(shard), F.lit(0))).cast("int")


def reshard(docs: DataFrame, old_shard: str, shards: int, key: str = "doc_id",
            text: str = "text", carried: tuple[str, ...] = ()) -> DataFrame:
    """Assign every document to one of ``shards`` shards of nearly equal bytes.

    Returns per row ``key``, ``size`` (UTF-8 bytes of the text plus one, a null text having none),
    ``text_crc32``, ``old_shard``, ``shard`` and ``slot``, its place in the shard counted from 0.
    ``old_shard`` holds numbers from 0; null or negative ones count as 0. Equal rows are
    interchangeable. Columns named in ``carried`` are kept, and settle the order of rows that are equal otherwise. The driver sees one total per old shard only.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(
        F.col(key).alias("key"), (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(body).alias("crc"),
        _from_zero(old_shard).alias("old"), *carried)
    totals = {r.old: (r.size, r.n) for r in rows.groupBy("old").agg(
        F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect()}
    sizes = [totals.get(i, (0, 0))[0] for i in range(max([shards - 1, *totals]) + 1)]
    whole, blocks = sum(sizes), 1 + sum(n for _, n in totals.values()) // BLOCK_ROWS
    flow = transfers(sizes, [whole * (j + 1) // shards - whole * j // shards for j in range(shards)])
    # Each old shard's bytes in order: what leaves first, in small documents, then what stays.
    upto = []
    for i, row in enumerate(flow):
        end = 0
        for j in sorted(range(shards), key=lambda j, i=i: (j == i, j)):
            end += row[j]
            if row[j]:
                upto.append((i, end, j))
    ordered = with_running(
        rows.withColumn("place", fraction("key", "crc")), "old",
        (F.floor(F.log2("size")) * blocks + F.floor(F.col("place") * blocks)).cast("long"),
        ["place", "key", "size", *carried], "size")
    middle = F.col("before") + F.col("size") / 2
    ways = F.array(*[F.struct(F.lit(i).alias("old"), F.lit(end).cast("long").alias("end"),
                              F.lit(j).alias("shard")) for i, end, j in upto or [(0, 0, 0)]])
    taken = F.filter(ways, lambda w: (w["old"] == F.col("old")) & (middle <= w["end"]))
    placed = ordered.select("key", "size", "crc", "old", "place",
                            F.get(taken, F.lit(0))["shard"].alias("shard"), *carried)
    slots = with_running(placed, "shard", F.floor(F.col("place") * blocks), ["place", "key", "size", *carried],
                         "size")
    return slots.select(F.col("key").alias(key), "size", F.col("crc").alias("text_crc32"),
                        F.col("old").alias("old_shard"), "shard", "slot", *carried)


def rewrite_affected(docs: DataFrame, plan: DataFrame, path: str, old_shard: str, row: str,
                     key: str = "doc_id", text: str = "text") -> DataFrame:
    """Write new files for the shards that gain or lose documents, and read them back.

    ``plan`` is what ``reshard`` returned for ``docs``, ``row`` a column of both that tells every two rows
    apart and is never null. Files go to ``path/shard=N`` and hold the documents with their ``slot``;
    shards without such a folder keep the files they have. Columns of the documents that are named like
    these two are written with ``document_`` before their names.

    Texts are not joined with the plan. A document's new shard follows from where the plan cuts its old
    one, and its slot from how many documents precede its block, so texts are shuffled once, to be written.
    """
    blocks = 1 + plan.count() // BLOCK_ROWS
    cuts = F.broadcast(plan.withColumn("last", _order(F.col("size"), F.col(key), F.col("text_crc32"), F.col(row)))
                       .groupBy("old_shard", "shard").agg(F.max("last").alias("last"))
                       .groupBy(F.col("old_shard").alias("_old")).agg(
                           F.sort_array(F.collect_list(F.struct("last", "shard"))).alias("_cuts")))
    # One row for each block of documents.
    before = F.broadcast(plan.groupBy(
        F.col("shard").alias("_shard"), _block(F.col(key), F.col("text_crc32"), blocks).alias("_block")).agg(
        F.min("slot").alias("_before")))
    body = F.coalesce(F.col(text), F.lit(""))
    own = _order((F.octet_length(body) + 1).cast("long"), F.col(key), F.crc32(body), F.col(row))
    place = fraction(F.col(key), F.crc32(body))
    inside = Window.partitionBy("_shard", "_block").orderBy("_place", key, "_size", row)
    names = {c: f"document_{c}" for c in docs.columns if c.lower() in ("shard", "slot")}
    new = (docs.withColumns({"_old": _from_zero(old_shard), "_own": own, "_place": place, "_size": F.octet_length(body),
                             "_block": _block(F.col(key), F.crc32(body), blocks)}).join(cuts, "_old")
           .withColumn("_shard", F.get(F.filter("_cuts", lambda c: F.col("_own") <= c["last"]), F.lit(0))["shard"])
           .drop("_cuts", "_own").where(F.col("_shard").isin(affected_shards(plan))).join(before, ["_shard", "_block"])
           .withColumn("_slot", F.col("_before") + F.row_number().over(inside) - 1)
           .select(*[F.col(c).alias(names.get(c, c)) for c in docs.columns if c not in (row, old_shard)],
                   F.col("_shard").alias("shard"), F.col("_slot").alias("slot")))
    new.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(new.schema).parquet(path)


def affected_shards(plan: DataFrame) -> list[int]:
    """Numbers of the shards that gain or lose documents."""
    moved = plan.where("old_shard != shard")
    return sorted(r.shard for r in moved.select("shard").union(moved.select("old_shard")).distinct().collect())
