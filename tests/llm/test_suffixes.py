"""Repeated byte strings on small texts made up here, held against every window's count."""

from __future__ import annotations

import collections
import random

import pytest

from tidewatch.llm import suffixes


def counted(texts: list[bytes], size: int) -> list[tuple]:
    """Bytes, removed bytes, removed runs and the bytes left of each text, by counting all windows."""
    seen = collections.Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    found = []
    for text in texts:
        gone = [any(seen[text[s:s + size]] > 1 for s in range(max(0, i - size + 1), min(i, len(text) - size) + 1))
                for i in range(len(text))]
        spans = sum(now and not before for now, before in zip(gone, [False, *gone]))
        found.append((len(text), sum(gone), spans, bytes(b for b, x in zip(text, gone) if not x)))
    return found


@pytest.mark.parametrize("size, chunk_bytes", [(16, 4 << 20), (37, 1000), (24, 50)])
def test_equals_counting_every_window(spark, monkeypatch, size, chunk_bytes):
    monkeypatch.setattr(suffixes, "CHUNK_BYTES", chunk_bytes)
    some = random.Random(size)
    parts = ["".join(some.choice("abcd é") for _ in range(some.randint(1, 90))) for _ in range(20)]
    texts = ["".join(some.choice(parts) for _ in range(some.randint(0, 4))) + some.choice("xyz") * some.randint(0, 30)
             for _ in range(60)]
    # Texts that repeat themselves, fit exactly, are a byte longer, or are missing.
    texts += ["a" * 300, "ab" * 100, "", None, "c" * (size + 1), "q" * size, "zz" + "q" * size, parts[0] * 2]
    rows = [(i if i % 7 else None, t, "mine") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, chunk string")
    found = suffixes.remove_repeated_strings(table, size=size).collect()
    wanted = counted([(t or "").encode() for t in texts], size)
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == sorted(
        (row[0] or 0, *w) for row, w in zip(rows, wanted))


def test_no_texts(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert suffixes.remove_repeated_strings(table).collect() == []
