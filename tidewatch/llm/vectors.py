"""Near-duplicate vectors by NN-descent.

A graph of each vector's nearest others starts from random hyperplane blocks. Every round adds new blocks
and then compares all that share a neighbour, so lists get better from round to round. Links join vectors
to components. Neighbours inside a vector's own component have places of their own in its list, and a list
that is full of links gets twice as many places, so that tight groups do not hide what lies beyond them.

Vectors planted at the threshold from others audit the search, which goes on while too few of them were
found. Their number does not grow with the table. Links are then counted inside components: groups around
pivots that are too far apart to link, or so close that all link, are not compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.llm.components import connected
from tidewatch.llm.running import fraction
from tidewatch.llm.storage import stored

#: Places in a list at first, and vectors that are compared with each other in one block, about.
NEIGHBOURS = 8
BLOCK = 256
#: Neighbours count up to this many times the angle of a link: others hardly lead to one.
REACH = 3
#: Hash tables of a round, at least. Deeper blocks get more, so that a pair at the threshold shares a
#: block in one of them with this chance.
TABLES = 4
MEETING = 0.97
#: Vectors planted for the audit, about. The recall of one search then has a standard error of 0.5 %.
PLANTED = 1000
#: Members of a component that name its groups, and members that are dealt to them in one task.
PIVOTS = 64
DEALT = 4096

_OUTSIDE, _INSIDE, _PLANTED = 0, 1, 2
_PAIRS = "node long, other long, near double, kind int, places int"
#: Angles are exact to far less than this.
_SLACK = 1e-6


def _unit(vectors: pa.ListArray) -> np.ndarray:
    """Vectors of one length, scaled to the length 1."""
    found = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    # By a power of two first, so that squares neither overflow nor vanish.
    found = np.ldexp(found, -np.frexp(np.abs(found).max(axis=1, keepdims=True))[1])
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _angle(near: np.ndarray | float) -> np.ndarray:
    return np.arccos(np.clip(near, -1, 1))


def _per_block(work: Callable[[pa.RecordBatch], list[np.ndarray]], names: list[str]):
    """Apply ``work`` to the rows of each value of the first column, by which rows are sorted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []

        def finished(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal rest
            rows = pa.Table.from_batches(rest).combine_chunks().to_batches()[0]
            block = rows.column(0).to_numpy()
            ends = np.append(np.flatnonzero(block[1:] != block[:-1]) + 1, len(block) if last else [])
            at, found = 0, []
            for end in ends.astype(np.int64).tolist():
                found.append(work(rows.slice(at, end - at)))
                at = end
            rest = [rows.slice(at)] if at < len(block) else []
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*found)], names)

        for batch in batches:
            if batch.num_rows:
                rest.append(batch)
                yield from finished(False)
        if rest:
            yield from finished(True)
    return run


def _blocks(rows: DataFrame, block: Column, *columns: str) -> DataFrame:
    return (rows.select(block.alias("block"), *columns).repartition("block")
            .sortWithinPartitions("block"))


def _nearest(least: float):
    """Each vector's most similar others in a block, apart for those in its own component."""
    def compare(rows: pa.RecordBatch) -> list[np.ndarray]:
        node, root, places, planted = (rows.column(x).to_numpy(zero_copy_only=False) for x in (1, 3, 4, 5))
        unit = _unit(rows.column(2))
        near = unit @ unit.T
        np.fill_diagonal(near, -2)
        # Planted vectors look for others, but nobody finds them.
        near[:, planted] = -2
        inside = root[:, None] == root[None, :]
        found = []
        for kind, where, most in ((_OUTSIDE, ~inside, places.max()), (_INSIDE, inside, NEIGHBOURS)):
            allowed = np.where(where & (near >= least), near, -2)
            rows_with = np.flatnonzero(allowed.max(axis=1) > -2)
            allowed, most = allowed[rows_with], min(most, len(node))
            best = np.argpartition(-allowed, most - 1, axis=1)[:, :most]
            value = np.take_along_axis(allowed, best, 1)
            row, column = np.nonzero(value > -2)
            one = rows_with[row]
            found.append([node[one], node[best[row, column]], value[row, column],
                          np.where(planted[one], _PLANTED, kind).astype(np.int32), places[one]])
        return [np.concatenate(x) for x in zip(*found)]
    return _per_block(compare, ["node", "other", "near", "kind", "places"])


def _ranked(pairs: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("node", "kind").orderBy(F.desc("near"), "other")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(f"rank <= {most}")
            .where(f"rank <= if(kind = {_INSIDE}, {NEIGHBOURS}, places)").drop("rank"))


def _best(pairs: DataFrame, most: int) -> DataFrame:
    """Each node's list: its most similar others. No list has more than ``most`` places."""
    return _ranked(pairs.groupBy("node", "other").agg(
        F.max("near").alias("near"), F.max("kind").alias("kind"), F.max("places").alias("places")), most)


def _tables(depth: int, threshold: float) -> int:
    """Hash tables for blocks that ``depth`` hyperplanes cut."""
    together = (1 - math.acos(max(-1.0, min(1.0, threshold))) / math.pi) ** depth
    return TABLES if together >= MEETING else max(
        TABLES, math.ceil(math.log(1 - MEETING) / math.log(1 - together)))


def _from_blocks(nodes: DataFrame, number: int, threshold: float, least: float) -> DataFrame:
    """Pairs from blocks of vectors on the same side of random hyperplanes, others for each number."""
    sizes = nodes.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    depth = F.greatest(F.lit(0), F.ceil(F.log2(F.col("n") / BLOCK))).cast("int")
    deepest = sizes.agg(F.max(depth)).first()[0] or 0
    counts = [_tables(d, threshold) for d in range(deepest + 1)]
    most = counts[-1]

    @F.arrow_udf("array<int>")
    def sides(vectors: pa.Array) -> pa.Array:
        codes = np.zeros((len(vectors), most), np.int32)
        lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths).tolist():
            at = np.flatnonzero(lengths == length)
            planes = np.random.default_rng([11 + number, length]).normal(size=(length, most * 30))
            bits = (_unit(vectors.take(pa.array(at))) @ planes > 0).reshape(-1, most, 30)
            codes[at] = (bits << np.arange(30)).sum(2)
        return pa.ListArray.from_arrays(
            pa.array(np.arange(0, codes.size + 1, most, dtype=np.int32)), pa.array(codes.ravel()))

    columns = ["node", "vector", "root", "places", "planted"]
    placed = nodes.join(sizes, "label").select(
        *columns, "label", depth.alias("depth"), F.posexplode(sides("vector")).alias("t", "code")).where(
        F.col("t") < F.get(F.array(*map(F.lit, counts)), F.col("depth")))
    code = F.col("code").bitwiseAND((F.pow(F.lit(2), F.col("depth")) - 1).cast("int"))
    placed = placed.withColumn("at", F.xxhash64("label", "t", code))
    # Blocks of many close vectors are dealt into smaller ones, differently by each table and round.
    full = (placed.groupBy("at").agg(F.count(F.lit(1)).alias("n")).where(f"n > {4 * BLOCK}")
            .select("at", F.ceil(F.col("n") / (2 * BLOCK)).alias("deal")))
    deal = F.pmod(F.xxhash64("node", "at", F.lit(number)), F.col("deal"))
    block = F.xxhash64("at", F.coalesce(deal, F.lit(0)))
    return _blocks(placed.join(full, "at", "left"), block, *columns).mapInArrow(_nearest(least), _PAIRS)


def _refined(graph: DataFrame, nodes: DataFrame, most: int, least: float) -> DataFrame:
    """Compare all that share a neighbour; of those that name a vector, the nearest take part."""
    turned = _ranked(graph.where(f"kind != {_PLANTED}").select(
        F.col("other").alias("node"), F.col("node").alias("other"), "near", "kind", "places"), most)
    circle = (turned.select(F.col("node").alias("hub"), F.col("other").alias("node"))
              .union(graph.select("node", "other")).union(graph.select("node", "node"))
              .union(graph.where(f"kind = {_PLANTED}").select("other", "node")).distinct())
    found = _blocks(circle.join(nodes, "node"), F.col("hub"), "node", "vector", "root", "places", "planted")
    return _best(found.mapInArrow(_nearest(least), _PAIRS), most)


def _regrouped(graph: DataFrame, joined: DataFrame, most: int) -> DataFrame:
    """The graph once components have grown: which neighbours are inside now, and how long lists may be."""
    mine = joined.select("node", "root", F.col("places").alias("now"))
    theirs = joined.select(F.col("node").alias("other"), F.col("root").alias("with"))
    return graph.join(mine, "node", "left").join(theirs, "other").select(
        "node", "other", "near", F.when(F.col("root").isNull(), _PLANTED).when(
            F.col("root") == F.col("with"), _INSIDE).otherwise(_OUTSIDE).alias("kind"),
        F.coalesce("now", F.lit(most)).alias("places"))


def _planted(nodes: DataFrame, count: int, threshold: float) -> DataFrame:
    """For about ``PLANTED`` nodes a new vector just inside the threshold, in a random direction.

    ``origin`` is the node that it lies beside. Vectors of one entry have no such neighbour.
    """
    near = min(1.0, threshold + 1e-6)

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = []
            for at, origin in enumerate(batch.column(0).to_pylist()):
                unit = _unit(batch.column(2).slice(at, 1))[0]
                aside = np.random.default_rng(origin % 2 ** 63).normal(size=len(unit))
                aside -= (aside @ unit) * unit
                turned.append(near * unit + math.sqrt(1 - near * near) * aside / np.linalg.norm(aside))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:2], pa.array(turned, pa.list_(pa.float64()))], ["origin", "label", "vector"])

    chosen = nodes.where((F.size("vector") > 1) & (fraction("node", F.lit(1)) < PLANTED / max(count, 1)))
    return chosen.select("node", "label", "vector").mapInArrow(
        turn, "origin long, label long, vector array<double>").select(
        F.xxhash64("origin", F.lit("planted")).alias("node"), "origin", "label", "vector")


def _recall(graph: DataFrame, joined: DataFrame, planted: DataFrame, threshold: float) -> float:
    """Share of the planted vectors that have a link into the component of their origin."""
    roots = joined.select(F.col("node").alias("other"), "root")
    seen = graph.where((F.col("kind") == _PLANTED) & (F.col("near") >= threshold)).join(roots, "other")
    origins = planted.select("node", F.col("origin").alias("other")).join(roots, "other").select("node", "root")
    found = origins.join(seen.select("node", "root").distinct().withColumn("seen", F.lit(1)), ["node", "root"], "left")
    total = found.agg(F.count(F.lit(1)).alias("all"), F.count("seen").alias("seen")).first()
    return total.seen / total["all"] if total["all"] else 1.0


def _link_counts(threshold: float):
    """Links of each vector inside a tile, or between its two sides, each copy counted."""
    def count(rows: pa.RecordBatch) -> list[np.ndarray]:
        node, copies, side = (rows.column(x).to_numpy() for x in (1, 3, 4))
        unit = _unit(rows.column(2))
        linked = unit @ unit.T >= threshold
        np.fill_diagonal(linked, False)
        if side[0]:
            linked &= side[:, None] != side[None, :]
        return [node, linked @ copies]
    return _per_block(count, ["node", "links"])


def _dealt_to_pivots(large: DataFrame) -> DataFrame:
    """The group of every member of a large component: its nearest pivot, and how far from it in steps.

    Pivots are the first members by a hash. Members within a step of half a link of a pivot all link.
    """
    chunk = F.pmod(F.xxhash64("node", F.lit(2)), F.col("chunks"))
    first = Window.partitionBy("root").orderBy(F.xxhash64("node", F.lit(3)), "node")
    pivots = (large.withColumn("pivot", F.row_number().over(first)).where(f"pivot <= {PIVOTS}")
              .withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1))))
    rows = large.withColumn("pivot", F.lit(0)).withColumn("chunk", chunk).unionByName(pivots)
    return _blocks(rows, F.xxhash64("root", "chunk"), "node", "vector", "pivot", "root", "copies")


def _grouped(step: float):
    def deal(rows: pa.RecordBatch) -> list[np.ndarray]:
        node, pivot, root, copies = (rows.column(x).to_numpy() for x in (1, 3, 4, 5))
        unit, named = _unit(rows.column(2)), np.flatnonzero(pivot)
        members = np.flatnonzero(pivot == 0)
        near = unit[members] @ unit[named].T
        best = near.argmax(axis=1) if len(members) else np.zeros(0, int)
        angle = _angle(near[np.arange(len(members)), best])
        return [node[members], root[members], copies[members], node[named[best]], angle,
                (angle / step).astype(np.int32)]
    return _per_block(deal, ["node", "root", "copies", "pivot", "angle", "ring"])


def _group_pairs(link: float):
    """Pairs of groups of one component that have links: ``whole`` where all members link."""
    def pair(rows: pa.RecordBatch) -> list[np.ndarray]:
        group, low, high = (rows.column(x).to_numpy() for x in (1, 3, 4))
        unit = _unit(rows.column(2))
        apart = _angle(unit @ unit.T)
        pivot = rows.column(5).to_numpy()
        apart[pivot[:, None] == pivot[None, :]] = 0
        closest = np.maximum(apart - high[:, None] - high[None, :],
                             np.maximum(low[:, None] - high[None, :], low[None, :] - high[:, None]) - apart)
        farthest = apart + high[:, None] + high[None, :]
        one, other = np.nonzero(closest <= link + _SLACK)
        return [group[one], group[other], farthest[one, other] <= link - _SLACK]
    return _per_block(pair, ["group", "with", "whole"])


def _counted(nodes: DataFrame, threshold: float) -> DataFrame:
    """``node`` and ``links``, the copies of other vectors linked to it, for nodes that have any."""
    link = float(_angle(threshold))
    sizes = nodes.groupBy("root").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sized = nodes.join(sizes, "root")
    counts = _blocks(sized.where(f"n <= {4 * BLOCK}").withColumn("side", F.lit(0)), F.col("root"),
                     "node", "vector", "copies", "side").mapInArrow(_link_counts(threshold), "node long, links long")
    large = sized.where(f"n > {4 * BLOCK}").select(
        "node", "vector", "copies", "root", F.ceil(F.col("n") / DEALT).alias("chunks"))
    if large.isEmpty():
        return counts
    members = stored(_dealt_to_pivots(large).mapInArrow(
        _grouped(link / 2), "node long, root long, copies long, pivot long, angle double, ring int").withColumn(
        "group", F.xxhash64("pivot", "ring")), "members")
    groups = members.groupBy("group", "root", "pivot").agg(
        F.min("angle").alias("low"), F.max("angle").alias("high"), F.sum("copies").alias("copies"),
        F.ceil(F.count(F.lit(1)) / BLOCK).alias("parts"))
    centres = groups.join(nodes.select(F.col("node").alias("pivot"), "vector"), "pivot")
    pairs = stored(_blocks(centres, F.col("root"), "group", "vector", "low", "high", "pivot").mapInArrow(
        _group_pairs(link), "group long, with long, whole boolean"), "pairs")
    other = groups.select(F.col("group").alias("with"), F.col("copies").alias("all"), F.col("parts").alias("others"))
    pairs = pairs.join(other, "with")
    whole = pairs.where("whole").groupBy("group").agg(F.sum("all").alias("all"), F.max(
        F.col("group") == F.col("with")).alias("own"))
    surely = members.join(whole, "group").select(
        "node", (F.col("all") - F.when(F.col("own"), F.col("copies")).otherwise(0)).alias("links"))
    # The rest is compared in tiles of two parts of groups, or of one part with itself.
    parts = groups.select("group", "parts")
    unsure = pairs.where("not whole").select("group", "with", "others")
    part = F.pmod(F.xxhash64("node", F.lit(4)), F.col("parts"))
    dealt = members.select("node", "group").join(parts, "group").select("node", "group", part.alias("part")).join(
        unsure, "group").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
    mine, theirs = F.struct("group", "part"), F.struct(F.col("with").alias("group"), F.col("other").alias("part"))
    tiles = dealt.select("node", F.xxhash64(F.least(mine, theirs), F.greatest(mine, theirs)).alias("tile"),
                         F.when(mine == theirs, 0).when(mine < theirs, 1).otherwise(2).alias("side"))
    compared = _blocks(tiles.join(nodes, "node"), F.col("tile"), "node", "vector", "copies", "side").mapInArrow(
        _link_counts(threshold), "node long, links long")
    return counts.union(surely).union(compared).groupBy("node").agg(F.sum("links").alias("links"))


def near_duplicates(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label", threshold: float = 0.98, least_recall: float = 0.97,
                    rounds: int = 4) -> DataFrame:
    """Links between vectors of equal labels and lengths with a cosine of at least ``threshold``.

    Returns per row ``key``, ``n_links``, the number of other rows linked to it, ``component_id``, the
    smallest key reachable by links, and ``kept``, whether that is its own. Null, zero and non-finite
    vectors and rows with a null label link with nothing. Equal vectors are one node with that many
    copies. A search whose audit still shows a recall under ``least_recall`` after ``rounds`` rounds
    without a new link is an error.
    """
    x = F.col(vector)
    rows = vectors.select(F.col(key).alias("key"), F.col(label).cast("long").alias("label"),
                          F.transform(x, lambda v: v.cast("double") + F.lit(0.0)).alias("vector"))
    # NaN is greater than any other double.
    sound = (F.col("label").isNotNull() & F.col("vector").isNotNull()
             & F.forall("vector", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
             & F.exists("vector", lambda v: v != 0))
    rows = rows.withColumn("node", F.when(F.coalesce(sound, F.lit(False)), F.xxhash64("label", "vector")))
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.first(F.xxhash64("label", F.size("vector"))).alias("label"), F.first("vector").alias("vector"),
        F.count(F.lit(1)).alias("copies"), F.min("key").alias("first")), "nodes")
    least = math.cos(min(math.pi, REACH * float(_angle(threshold))))
    planted = stored(_planted(nodes, nodes.count(), threshold), "planted")
    joined = nodes.withColumn("root", F.col("node")).withColumn("places", F.lit(NEIGHBOURS))
    graph, most, number, failed = None, NEIGHBOURS, 0, 0
    while True:
        state = joined.select("node", "label", "vector", "root", "places", F.lit(False).alias("planted")).union(
            planted.select("node", "label", "vector", "node", F.lit(most), F.lit(True)))
        pairs = _from_blocks(state, number, threshold, least)
        lists = stored(_best(pairs if graph is None else pairs.union(graph), most), "lists")
        graph = stored(_refined(lists, state, most, least), "graph")
        number += 1
        links = graph.where((F.col("near") >= threshold) & (F.col("kind") == _OUTSIDE))
        if links.isEmpty():
            # Nothing new was found: only the audit can tell whether more blocks are needed.
            recall = _recall(graph, joined, planted, threshold)
            if recall >= least_recall:
                break
            failed += 1
            if failed == rounds:
                raise RuntimeError(f"only {recall:.3f} of the links were found, not {least_recall}")
            continue
        inside = joined.where("node != root").select("node", F.col("root").alias("other"))
        roots = connected(links.select("node", "other").union(inside), "node", "other").toDF("node", "new_root")
        full = links.groupBy("node").agg(F.count(F.lit(1)).alias("n"))
        joined = stored(joined.join(roots, "node", "left").join(full, "node", "left").select(
            *nodes.columns, F.coalesce("new_root", "node").alias("root"),
            F.when(F.col("n") >= F.col("places"), 2 * F.col("places")).otherwise(F.col("places")).alias("places")),
            "joined")
        most = joined.agg(F.max("places")).first()[0]
        graph = _regrouped(graph, joined, most)
    known = joined.join(_counted(joined.select("node", "vector", "copies", "root"), threshold), "node", "left").select(
        "node", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "root")
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    known = known.join(smallest, "root").select("node", "n_links", "component_id")
    return rows.join(known, "node", "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "key").alias("component_id")).withColumn(
        "kept", F.col(key).eqNullSafe(F.col("component_id")))
