"""Quality rules learned from labelled documents as an ordered list of conditions.

Text statistics are computed by DataFrame functions. Sequential covering then learns rules: each
is a conjunction of thresholds on statistics, grown on one part of the labelled documents and
pruned on the other, and the documents it covers are set aside before the next. The list becomes
one Spark conditional expression, which can be read as it stands.
"""

from __future__ import annotations

import dataclasses
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.llm.storage import stored

#: Bytes between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WORDS = 8

#: Statistics that rules may use, as expressions over the columns of ``text_statistics``.
FEATURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "double(n_dup_lines)",
}


def _bind(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside windows of eight words that the same text holds twice or more."""
    size = REPEAT_WORDS

    def covered(windows: Column) -> Column:
        placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(ordered: Column) -> Column:
            same = F.filter(ordered, lambda w, k: (
                F.get(ordered, k - 1)["h"].eqNullSafe(w["h"])
                | F.get(ordered, k + 1)["h"].eqNullSafe(w["h"])))
            return _bind(F.array_sort(F.transform(same, lambda w: w["i"])), lambda at: F.aggregate(
                F.transform(at, lambda i, k: F.least(
                    F.lit(size), F.coalesce(F.get(at, k + 1) - i, F.lit(size)))),
                F.lit(0), lambda total, n: total + n))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _bind(placed, repeated))

    # Hashes of windows of 1, 2, 4 and 8 words, each from two of the size before.
    def widened(hashes: Column, step: int) -> Column:
        return _bind(hashes, lambda h: F.transform(
            h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))
    windows = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        windows = widened(windows, step)
    return F.when(F.size(words) <= size, 0).otherwise(
        _bind(F.slice(windows, F.lit(1), F.size(words) - (size - 1)), covered))


def text_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    carried: tuple[str, ...] = ()) -> DataFrame:
    """Per document: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``, from the whole text. A null text has no words; all its counts are 0. Columns
    named in ``carried`` are kept."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    line_counts = _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    # One struct per document, unpacked by a generator: later expressions then read its fields
    # instead of computing them again.
    counted = F.transform(F.array(F.array_remove(F.split(body, WORD_GAP), "")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        line_counts.cast("long").alias("n_dup_lines"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))
    return docs.select(F.col(key), *carried, F.inline(counted))


@dataclasses.dataclass(frozen=True)
class Rule:
    """Documents that meet all conditions (statistic, '>' or '<=', threshold) are rejected."""

    conditions: tuple[tuple[str, str, float], ...]

    def __str__(self) -> str:
        return " and ".join(f"{name} {sign} {limit:g}" for name, sign, limit in self.conditions)


def learn_rules(labelled: DataFrame, label: str = "quality", key: str = "doc_id",
                cuts: int = 24, max_rules: int = 6, max_conditions: int = 3,
                min_precision: float = 0.95) -> list[Rule]:
    """Learn which statistics mark documents of label 0.

    ``labelled`` holds text statistics and labels. Statistics are cut at ``cuts`` quantiles, and
    documents are counted by the cells this makes: the driver gets cells, never documents, at most
    (cuts + 2) to the power of the number of statistics. Two thirds of the documents grow rules,
    the rest prune them. A rule is kept only if ``min_precision`` of what it covers in either part
    has label 0. Null labels are ignored; without both labels there are no rules.
    """
    names = list(FEATURES)
    rows = labelled.where(F.col(label).isin(0, 1)).select(
        F.col(key), (F.col(label) == 0).alias("bad"),
        *[F.expr(e).alias(n) for n, e in FEATURES.items()])
    grid = rows.agg(*[F.percentile_approx(n, [k / (cuts + 1) for k in range(1, cuts + 1)], 2000)
                      .alias(n) for n in names]).first()
    limits = {n: sorted(set(grid[n] or [])) for n in names}
    # In cell k a statistic is above exactly its first k limits.
    cell = [sum(((F.col(n) > x).cast("int") for x in limits[n]), F.lit(0)).alias(n) for n in names]
    grows = F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % 3 != 0
    cells = rows.select("bad", grows.alias("grows"), *cell).groupBy(*names).agg(*[
        F.count_if((F.col("grows") == part) & (F.col("bad") == bad)).alias(f"{part}{bad}")
        for part in (True, False) for bad in (True, False)]).collect()
    return _covering([tuple(c) for c in cells], names, limits, max_rules, max_conditions,
                     min_precision)


def _covering(cells: list[tuple], names: list[str], limits: dict[str, list[float]],
              max_rules: int, max_conditions: int, min_precision: float) -> list[Rule]:
    """Sequential covering over counted cells: bin per statistic, then grown-on bad and good and
    pruned-on bad and good documents."""
    at = len(names)

    def meets(cell: tuple, condition: tuple) -> bool:
        place, sign, k = condition
        return cell[place] > k if sign == ">" else cell[place] <= k

    def count(rest: list[tuple], conditions: tuple, first: int) -> tuple[int, int]:
        hit = [c for c in rest if all(meets(c, x) for x in conditions)]
        return sum(c[first] for c in hit), sum(c[first + 1] for c in hit)

    def purity(bad: int, good: int) -> float:
        return (bad + 1) / (bad + good + 2)

    rules = []
    while len(rules) < max_rules:
        rule, rest = (), cells
        while len(rule) < max_conditions:
            bad, good = count(rest, (), at)
            if not bad or not good:
                break
            base, best = math.log2(bad / (bad + good)), (0.0, None)
            for place, name in enumerate(names):
                for k in range(len(limits[name])):
                    for sign in (">", "<="):
                        some, others = count(rest, ((place, sign, k),), at)
                        if some:
                            gain = some * (math.log2(some / (some + others)) - base)
                            best = max(best, (gain, (place, sign, k)), key=lambda b: b[0])
            if best[1] is None:
                break
            rule += (best[1],)
            rest = [c for c in rest if meets(c, best[1])]
        if not rule:
            break
        rule = max((rule[:n] for n in range(1, len(rule) + 1)),
                   key=lambda r: (purity(*count(cells, r, at + 2)), -len(r)))
        grown, pruned = count(cells, rule, at), count(cells, rule, at + 2)
        bad, good = grown[0] + pruned[0], grown[1] + pruned[1]
        if bad < 3 or bad < min_precision * (bad + good):
            break
        rules.append(Rule(tuple((names[p], s, limits[names[p]][k]) for p, s, k in rule)))
        cells = [c for c in cells if not all(meets(c, x) for x in rule)]
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The number of the first rule a document meets, counted from 1, or 0 if it meets none."""
    chosen = None
    for number, rule in enumerate(rules, 1):
        met = F.lit(True)
        for name, sign, limit in rule.conditions:
            value = F.expr(FEATURES[name])
            met = met & ((value > limit) if sign == ">" else (value <= limit))
        chosen = F.when(met, number) if chosen is None else chosen.when(met, number)
    return F.lit(0) if chosen is None else chosen.otherwise(0)


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", max_labelled: int = 6000, carried: tuple[str, ...] = ()) -> DataFrame:
    """Statistics of every document and whether it is kept.

    ``base_failed`` marks texts under 20 words or with more than 30 % of their words in repeated
    windows; ``rule`` is the learned rule that rejects the document, 0 for none; ``kept`` is false
    if either applies. Rules are learned from at most ``max_labelled`` labelled documents, lowest
    hash of the key first. Columns named in ``carried`` are kept.
    """
    known = (labels.where(F.col(label).isin(0, 1)).select(key, label)
             .orderBy(F.crc32(F.col(key).cast("string")), key).limit(max_labelled))
    sample = text_statistics(docs.join(known.select(key).distinct(), key, "left_semi"), key, text)
    rules = learn_rules(stored(sample.join(known, key), "labelled"), label, key)
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (text_statistics(docs, key, text, carried).withColumn("base_failed", failed)
            .withColumn("rule", verdict(rules))
            .withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0)))
