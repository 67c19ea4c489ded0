"""The prefix trie on small conversations made up here, held against one built from whole texts."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tidewatch.llm import conversations

COLUMNS = "conv_id long, turn int, role string, text string, node string"


def built(rows: list[tuple], group: int, head: int) -> set[tuple]:
    """Nodes of the trie from the rebuilt sequences themselves."""
    own = collections.defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    own = {c: [t[2:] for t in sorted(turns)] for c, turns in own.items()}
    rebuilt = {c: tuple(own.get(c - c % group, [])[:head] + turns[head:]) for c, turns in own.items()}
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for conv, turns in rebuilt.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[:depth - 1]].add(turns[:depth])

    def below(node: tuple) -> list[tuple]:
        return [node] + [x for child in children[node] for x in below(child)]

    found = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if rebuilt[c] == node)
        found.add((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                   sum(not children[x] for x in below(node)),
                   sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(node) if x),
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.mark.parametrize("group, head", [(1, 0), (4, 2), (5, 9)])
def test_equals_a_trie_of_whole_texts(spark, group, head):
    some = random.Random(head)
    # Made up: short turns that often agree, missing values, repeated rows and turns of equal number.
    rows = [(c, turn, some.choice(["user", "assistant", None]), some.choice(["hi", "hé", None]), "mine")
            for c in range(40) if c % 8 for turn in range(some.randint(1, 5))]
    rows += [(50, None, "user", "hi", "mine"), (50, 1, "user", "b", ""), (50, 1, "user", "a", ""), (None, 0, "user", "hi", ""),
             *[(51, 1, "user", "again", "")] * 3, *[(60, turn, "user", "long", "") for turn in range(300)]]
    conv = F.col("conv_id")
    found = conversations.prefix_trie(spark.createDataFrame(rows, COLUMNS), conv - conv % group, F.lit(head)).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == built(rows, group, head)


def test_no_conversations(spark):
    assert conversations.prefix_trie(spark.createDataFrame([], COLUMNS)).collect() == []


def test_fingerprints_do_not_depend_on_ranges(spark):
    turns = spark.createDataFrame([(1, i, "user", f"t{i}", "") for i in range(200)], COLUMNS)
    whole = {r.place: (r.x, r.y) for r in conversations.referred(turns).collect()}
    value = 0
    for i in range(200):
        code = int(hashlib.sha256(f"4:usert{i}".encode()).hexdigest()[:15], 16)
        value = (value + code * pow(conversations.BASES["x"], i, conversations.PRIME)) % conversations.PRIME
        assert whole[i + 1][0] == value
