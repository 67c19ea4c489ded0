"""A trie of the turns that conversations begin with, to see which prefixes a cache could share.

Conversations may be rebuilt: they begin with the first turns of another conversation, the base, and go
on with their own. Texts are never copied for this. A turn is referred to by the SHA-256 of its role and
text, and a sequence of turns has a fingerprint, the sum of code * BASE^place over its turns. Fingerprints
form a monoid: that of a rebuilt prefix follows from the base's prefix and a part of the own turns alone.

Rebuilt prefixes of one length and fingerprint are a node. All members of a node must refer to the same
last turn; then what comes before it has one fingerprint too, so by induction all of their turns are equal.

A node belongs to its smallest member. The nodes of one owner form a chain down to the owner's end, so
what is summed over a subtree follows from sums over chains, however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewatch.llm.running import BLOCK_ROWS, with_running
from tidewatch.llm.storage import stored

PRIME = 2 ** 61 - 1
#: Two fingerprints stand side by side, so that unequal sequences do not meet by chance.
BASES = {"x": 1_046_527_201_350_461_843, "y": 1_762_203_938_226_713_719}
_NUMBER = "decimal(19,0)"
_MARKS = list(BASES)
#: Nodes with at least this share of all prefixes are joined by broadcast; there are no more than its inverse.
_COMMON = 1 / 10_000


def _lit(value: int) -> Column:
    return F.lit(str(value)).cast(_NUMBER)


def _rest(value: Column) -> Column:
    return (value % _lit(PRIME)).cast(_NUMBER)


def _power(base: int, exponent: Column) -> Column:
    """``base`` to a power from 0 up to 2^32, by squares, modulo the prime."""
    squares = F.array(*[F.struct(F.lit(1 << k).cast("long").alias("bit"), _lit(pow(base, 1 << k, PRIME)).alias("factor"))
                        for k in range(32)])
    return F.aggregate(squares, _lit(1), lambda power, square: F.when(
        exponent.cast("long").bitwiseAND(square["bit"]) != 0, _rest(power * square["factor"])).otherwise(power))


def referred(turns: DataFrame) -> DataFrame:
    """Each turn with its reference and its place in the conversation, from 1 up, and the fingerprints ``x``
    and ``y`` of the conversation up to it.

    Turns are sorted into ranges first; ranges are worked on apart and then joined, so that no task needs a
    whole conversation.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256).alias("ref"),
        F.octet_length(text).cast("long").alias("bytes"), role.alias("role"), F.left(text, F.lit(40)).alias("opening"))
    content = ["role", "opening", "ref"]
    rows = stored(rows.repartitionByRange("conv_id", "turn", *content).withColumn("range", F.spark_partition_id()), "turns")
    order = Window.partitionBy("conv_id", "range").orderBy(F.asc_nulls_first("turn"), *content)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("number", F.row_number().over(order).cast("long"))
    for k, mark in enumerate(_MARKS):
        code = F.conv(F.substring("ref", 1 + 15 * k, 15), 16, 10).cast(_NUMBER)
        rows = rows.withColumn(mark, _rest(F.sum(_rest(code * _power(BASES[mark], F.col("number") - 1))).over(so_far)))
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = rows.groupBy("conv_id", "range").agg(
        F.max("number").alias("count"), *[F.max_by(mark, "number").alias(mark) for mark in _MARKS]).withColumn(
        "before", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    ranges = ranges.select("conv_id", "range", "before", *[F.coalesce(_rest(F.sum(_rest(
        F.col(mark) * _power(BASES[mark], F.col("before")))).over(earlier)), _lit(0)).alias(f"{mark}_before")
        for mark in _MARKS])
    return rows.join(ranges, ["conv_id", "range"]).select(
        "conv_id", (F.col("before") + F.col("number")).alias("place"), "ref", "bytes", *[
            _rest(F.col(f"{mark}_before") + _rest(F.col(mark) * _power(BASES[mark], F.col("before")))).alias(mark)
            for mark in _MARKS])


def rebuilt_prefixes(turns: DataFrame, base: Column, head: Column) -> DataFrame:
    """Every prefix of every rebuilt conversation, the empty one included: ``conv_id``, ``depth``, ``node``,
    the reference and bytes of its last turn, and ``ends``, whether it is the whole conversation."""
    own = stored(referred(turns), "places")
    lengths = own.groupBy("conv_id").agg(F.max("place").alias("own"))
    bases = lengths.select(F.col("conv_id").alias("base"), F.col("own").alias("there"))
    shape = stored(lengths.withColumns({"base": base, "head": head.cast("long")}).join(bases, "base", "left").select(
        "conv_id", "base", "head", F.least("head", F.coalesce("there", F.lit(0))).alias("taken"), "own")
        .withColumn("length", F.col("taken") + F.greatest(F.col("own") - F.col("head"), F.lit(0))), "shapes")
    longest = shape.agg(F.max("taken")).first()[0] or 0
    heads = own.where(F.col("place") <= longest).withColumnRenamed("conv_id", "base").join(
        shape.select("conv_id", "base", "taken", "length"), "base").where("place <= taken")
    joints = heads.where("place = taken").select("conv_id", *[F.col(m).alias(f"{m}_head") for m in _MARKS])
    cuts = own.join(shape.select("conv_id", "head"), "conv_id").where("place = head").select(
        "conv_id", *[F.col(m).alias(f"{m}_cut") for m in _MARKS])
    joined = shape.join(joints, "conv_id", "left").join(cuts, "conv_id", "left")
    tails = own.join(joined, "conv_id").where("place > head")

    def composed(mark: str) -> Column:
        """The head's fingerprint and that of the own turns after the cut, moved to follow the head."""
        part = F.col(mark) - F.coalesce(F.col(f"{mark}_cut"), _lit(0)) + _lit(PRIME)
        moved = _rest(_rest(part) * _power(pow(BASES[mark], -1, PRIME), F.col("head") - F.col("taken")))
        return _rest(F.coalesce(F.col(f"{mark}_head"), _lit(0)) + moved).alias(mark)

    last = ["ref", "bytes", "length"]
    prefixes = (heads.select("conv_id", F.col("place").alias("depth"), *last, *_MARKS)
                .union(tails.select("conv_id", F.col("place") - F.col("head") + F.col("taken"), *last, *map(composed, _MARKS)))
                .union(shape.select("conv_id", F.lit(0).cast("long"), F.lit(""), F.lit(0).cast("long"), "length",
                                    *[_lit(0) for _ in _MARKS])))
    return prefixes.select("conv_id", "depth", F.concat_ws(" ", "depth", *_MARKS).alias("node"), "ref", "bytes",
                           (F.col("depth") == F.col("length")).alias("ends"))


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conversation ids, rising and joined by commas.

    A digest needs its bytes in order, so the ids of a node pass through one task, but packed range by
    range, and never all at once.
    """
    pieces = (ends.repartitionByRange("node", "conv_id").withColumn("piece", F.spark_partition_id())
              .groupBy("node", "piece").agg(F.array_join(F.sort_array(F.collect_list("conv_id"))
                                                         .cast("array<string>"), ",").alias("ids")))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for current, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist()):
                if current == node:
                    state.update(b"," + ids.encode())
                    continue
                if node is not None:
                    done.append((node, state.hexdigest()))
                node, state = current, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.string()),
                                              "ends_sha256": pa.array([d for _, d in done], pa.string())})
        if node is not None:
            yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [state.hexdigest()]})

    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(
        digest, "node string, ends_sha256 string")


def prefix_trie(turns: DataFrame, base: Column | None = None, head: Column | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations, each rebuilt from the first ``head`` turns of ``base``,
    all if there are fewer, and its own turns after its first ``head``.

    ``base`` and ``head`` are expressions of ``conv_id``; without them conversations stay as they are. Turns
    are ordered by ``turn``, null first, and equal ones by role, by the first 40 characters of the text and
    by its hash; a missing role or text is empty.
    Rows without ``conv_id`` belong to no conversation and are left out; other columns are ignored.

    Returns ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``; ``n_convs``; ``n_children``;
    ``n_leaves``; ``saved_tokens``, the bytes of turns in the subtree that members after the first need not
    process again; and ``ends_sha256`` of the members that end here.
    """
    base = F.col("conv_id") if base is None else base
    rows = stored(rebuilt_prefixes(turns, base, F.lit(0) if head is None else head), "prefixes")
    same = F.min("ref") == F.max("ref")
    nodes = rows.groupBy("node", "depth").agg(
        F.when(same, F.min("conv_id")).otherwise(F.raise_error(F.lit("two sequences of turns share a fingerprint")))
        .alias("owner"), F.count(F.lit(1)).alias("n_convs"), F.sum(F.col("ends").cast("long")).alias("n_ends"),
        F.max("bytes").alias("bytes"))
    nodes = stored(nodes.withColumns({"saved": (F.col("n_convs") - 1) * F.col("bytes"),
                                      "leaf": (F.col("n_ends") == F.col("n_convs")).cast("long")}), "nodes")

    # Members of nodes that belong to another conversation.
    common = F.col("n_convs") >= rows.count() * _COMMON
    often = F.broadcast(nodes.where(common).select("node", "owner"))
    members = rows.select("node", "depth", "conv_id")
    guests = stored(members.join(often, "node").unionByName(
        members.join(often, "node", "left_anti").join(nodes.where(~common).select("node", "owner"), "node"))
        .where("owner < conv_id"), "guests")

    chains = nodes.groupBy(F.col("owner").alias("conv_id")).agg(
        F.min("depth").alias("top"), F.sum("saved").alias("chain_saved"), F.sum("leaf").alias("chain_leaves"))
    # Owners rise with depth, so the largest owner above a chain is that of its parent.
    above = guests.groupBy("conv_id").agg(F.max("owner").alias("above"))
    chains = stored(chains.join(above, "conv_id", "left"), "chains")
    below = guests.join(chains.drop("above"), "conv_id").groupBy("node").agg(
        F.sum("chain_saved").alias("guests_saved"), F.sum("chain_leaves").alias("guests_leaves"),
        F.sum((F.col("top") == F.col("depth") + 1).cast("long")).alias("guests_children"))

    def or_none(column: str) -> Column:
        return F.coalesce(F.col(column), F.lit(0))

    deepest_first = with_running(nodes, "owner", -F.floor(F.col("depth") / BLOCK_ROWS), [F.desc("depth")], "saved",
                                 before="deeper", slot="nodes_deeper")
    return (deepest_first.withColumnRenamed("owner", "conv_id").join(chains, "conv_id").join(below, "node", "left")
            .join(_digests(rows.where("ends").select("node", "conv_id")), "node", "left").select(
        "conv_id", "depth", F.when(F.col("depth") == F.col("top"), F.col("above")).otherwise(F.col("conv_id"))
        .alias("parent_conv_id"), "n_convs",
        (or_none("guests_children") + (F.col("nodes_deeper") > 0).cast("long")).alias("n_children"),
        (or_none("guests_leaves") + F.col("chain_leaves")).alias("n_leaves"),
        (or_none("guests_saved") + F.col("deeper") + F.col("saved")).cast("long").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
