"""Similar lines and word hashes, held against all lines compared with all and against the words themselves."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from tidewatch.llm import lines
from tidewatch.llm.words import Words


def _similar_to_earlier(docs: list[tuple[int | None, str | None]]) -> set[tuple[int | None, int]]:
    places = [(key, line, set(body.split())) for key, text in sorted(docs, key=lambda d: (d[0] is not None, d[0] or 0))
              for line, body in enumerate((text or "").split("\n"))]
    return {(key, line) for at, (key, line, own) in enumerate(places) if own and any(
        5 * len(own & other) >= 4 * len(own | other) for _, _, other in places[:at])}


def test_similar_lines_are_those_that_comparing_all_finds(spark):
    """Templates with a few words changed give each line many neighbours on both sides of the threshold."""
    pick = random.Random(5)
    templates = [[f"t{t}w{i}" for i in range(pick.choice([4, 9, 10, 14, 25]))] for t in range(12)]

    def line() -> str:
        words = list(pick.choice(templates))
        for _ in range(pick.choice([0, 1, 1, 2, 2, 2, 3])):
            words[pick.randrange(len(words))] = f"x{pick.randrange(40)}"
        pick.shuffle(words)
        return " ".join(words + words[:pick.choice([0, 0, 2])])

    docs = [(key, "\n".join(line() for _ in range(pick.randrange(1, 9)))) for key in [None, *range(250)]]
    docs += [(300, None), (301, ""), (302, "\n \n\t"), (303, docs[5][1])]
    found = lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string").repartition(5))
    assert {tuple(r) for r in found.collect()} == _similar_to_earlier(docs)


def test_similar_lines_may_have_short_and_long_bitmaps(spark):
    pick = random.Random(8)
    templates = [[f"t{t}w{i}" for i in range(size)] for t, size in enumerate([60, 64, 65, 70, 90])]

    def line() -> str:
        words = list(pick.choice(templates))
        for _ in range(pick.choice([0, 3, 6, 7, 8, 9, 10])):
            words[pick.randrange(len(words))] = f"x{pick.randrange(400)}"
        return " ".join(words[pick.choice([0, 0, 2, 5, 9]):])

    docs = [(key, "\n".join(line() for _ in range(4))) for key in range(80)]
    found = lines.repeated_lines(spark.createDataFrame(docs, "doc_id long, text string"))
    assert {tuple(r) for r in found.collect()} == _similar_to_earlier(docs)


def test_lines_tell_as_many_bytes_in_many_buckets_as_in_few():
    pick = random.Random(2)
    texts = ["\n".join(" ".join(f"w{pick.randrange(50_000)}" for _ in range(pick.choice([20, 50, 90])))
                       for _ in range(4)) for _ in range(2_000)]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["key", "text"])
    parsed = list(lines._Parser(np.zeros(0, np.uint64), 4).parse(iter([batch])))

    def told(buckets: int) -> list[bytes]:
        return [x for out in lines._postings(0.8, buckets, None)(iter(parsed)) for x in out["entries"].to_pylist()]

    few, many = told(4), told(100)
    assert sum(map(len, many)) < 1.15 * sum(map(len, few))
    entries = [np.sort(np.concatenate([lines._unpack(x) for x in packed]), order=["key", "line", "place"])
               for packed in (few, many)]
    assert len(entries[0]) > 80_000 and np.array_equal(*entries)


def test_words_have_equal_hashes_only_if_they_are_equal():
    pick = random.Random(1)
    words = {"".join(pick.choices("ab\0é", k=size)) for size in (1, 2, 7, 8, 9, 15, 16, 17, 31, 32, 33, 90)
             for _ in range(200)}
    texts = [" " * pad + " ".join(words) for pad in range(9)] + [None, "", "long" * 100_000]
    found = Words.of(pa.array(texts))
    pairs = {(found.data[a:b].tobytes(), h) for a, b, h in zip(found.starts, found.ends, found.hashes().tolist())}
    assert len(pairs) == len(words) + 1 == len({h for _, h in pairs})
