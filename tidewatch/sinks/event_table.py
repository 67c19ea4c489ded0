"""The versioned event table: a log of runs, its current view, and the commits that switch them.

Plain parquet has no MERGE, so an upsert is expressed as a run's rows in a log plus a view:

* every write goes to a new **attempt** folder, below ``data`` (rows of one or more runs, partitioned
  by run) or ``views``. Nothing that readers use is ever overwritten;
* a **commit** is one small file below ``commits`` that names the attempt holding each run's rows, and
  the view that goes with them. Readers follow the latest commit, so a whole set of runs and the view
  change in one step. A write that fails, or is repeated after a lost executor, changes nothing;
  a rerun that finds nothing leaves its run empty;
* rows written elsewhere before (an existing event history) join the log as a read-only **seed**. Where
  a seed row has a ``run``, a commit of that run replaces it;
* the **current view** keeps, per event key, the row with the highest version, ties broken by the larger
  value. It is one partial-aggregating ``groupBy``, so a key with very many versions costs map-side
  work only.

The event key is every dimension and the time: a null slice equals a null slice, and a run that labels
a day with another ``event_parm1`` starts a new key, unless a narrower key is given. One job commits to a
log at a time.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tidewatch.sources.tables import EVENT_COLUMNS, EVENT_KEY, EVENT_RECORDS

RUN_COLUMN = "run"
KEY_NOT_NULL = [c for c in EVENT_KEY if c != "slice"]
# The key of an event day: a run that changes only the duration label replaces the day's row.
EVENT_DAY_KEY = [c for c in EVENT_KEY if c != "event_parm1"]

VIEW = ("view", "current")
COMMITS = StructType([StructField("number", LongType()), StructField("kind", StringType()),
                      StructField("name", StringType()), StructField("attempt", StringType())])


def event_records(points: DataFrame, event_type: str, event_classification: str,
                  measure_name: str, version: int, with_slice: bool) -> DataFrame:
    """Event records from detector points ``x, y, event_parm1, event_parm2`` (and ``slice``)."""
    slice_col = F.col("slice") if with_slice else F.lit(None).cast("string")
    return points.select(
        F.lit(event_type).alias("event_type"),
        F.lit(event_classification).alias("event_classification"),
        F.col("event_parm1"),
        F.col("event_parm2"),
        slice_col.alias("slice"),
        F.lit(measure_name).alias("measure_name"),
        F.col("y").cast("double").alias("measure_value"),
        F.timestamp_millis(F.col("x")).alias("time"),
        F.lit(int(version)).cast("long").alias("version"),
    )


def current_view(log: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Per key, the record with the highest version; ties go to the larger value, then to the smallest
    texts outside the key."""
    key = list(key or EVENT_KEY)
    rest = [c for c in EVENT_COLUMNS if c not in key]
    texts = [c for c in rest if c not in ("version", "measure_value")]
    best = F.max(F.struct("version", "measure_value"))
    if texts:
        # Texts cannot be ordered downwards in a struct, so the order is turned round for all.
        best = F.min_by(F.struct(*rest), F.struct(
            -F.col("version"), F.coalesce(-F.col("measure_value"), F.lit(float("inf"))), *texts))
    return (log.groupBy(*key).agg(best.alias("_best"))
            .select(*key, *[F.col(f"_best.{c}").alias(c) for c in rest])
            .select(*EVENT_COLUMNS))


def reject_null_keys(records: DataFrame) -> DataFrame:
    """Fail the job when a record has a null key column other than slice.

    The check rides along with the write instead of costing a separate pass over the records.
    """
    bad = F.lit(False)
    for c in KEY_NOT_NULL:
        bad = bad | F.col(c).isNull()
    guard = F.when(bad, F.raise_error(F.lit("event record with a null key column")))
    return records.withColumn("event_type", F.coalesce(guard, F.col("event_type")))


@dataclass
class WriteSummary:
    run: str
    written: int
    start_time: float
    end_time: float
    counts: dict

    @property
    def processing_ms(self) -> int:
        return int(round((self.end_time - self.start_time) * 1000))


class EventLog:
    """An event log at ``path``, optionally on top of a read-only seed table."""

    def __init__(self, spark: SparkSession, path: str, seed: DataFrame | None = None,
                 key: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.seed = seed
        self.key = key

    def append(self, records: DataFrame, run: str | None = None, runs: list[str] | None = None,
               count_by: list[tuple[str, str]] | None = None, publish: bool = False) -> WriteSummary:
        """Write records as those of ``run``, or of ``runs`` by their own ``run`` column, in place of what
        these runs wrote before. With ``publish`` the new current view is part of the same commit.

        ``count_by`` lists ``(event_type, measure_name)`` pairs whose written rows are counted during the
        write itself.
        """
        if (run is None) == (runs is None):
            raise ValueError("either a run or the runs of the records are needed")
        named = [str(run)] if runs is None else [str(r) for r in runs]
        rows = records if runs is not None else records.withColumn(RUN_COLUMN, F.lit(named[0]))
        checked = reject_null_keys(rows.select(*EVENT_COLUMNS, RUN_COLUMN))
        observed = [F.count(F.lit(1)).alias("written")]
        for i, (etype, mname) in enumerate(count_by or []):
            hit = (F.col("event_type") == etype) & (F.col("measure_name") == mname)
            observed.append(F.sum(F.when(hit, 1).otherwise(0)).alias(f"n{i}"))
        obs = Observation("event_log_write")
        attempt = uuid.uuid4().hex
        start = time.time()
        (checked.observe(obs, *observed).write.partitionBy(RUN_COLUMN)
         .parquet(f"{self.path}/data/attempt={attempt}"))
        end = time.time()
        number, current = self._current()
        changes = {("run", name): attempt for name in named}
        if publish:
            changes |= self._written_view(self._log(current | changes))
        self._commit(number + 1, changes)
        values = obs.get
        counts = {pair: int(values.get(f"n{i}") or 0) for i, pair in enumerate(count_by or [])}
        return WriteSummary(",".join(named), int(values.get("written") or 0), start, end, counts)

    def read_log(self) -> DataFrame:
        """Every log row: the seed, but for what runs replaced, and all committed runs."""
        return self._log(self._current()[1])

    def read_run(self, run: str) -> DataFrame:
        current = self._current()[1]
        return self._committed({k: v for k, v in current.items() if k == ("run", str(run))})

    def publish_current(self) -> DataFrame:
        """Write and commit the current view; return it read back from storage."""
        number, current = self._current()
        self._commit(number + 1, self._written_view(self._log(current)))
        return self.read_current()

    def read_current(self) -> DataFrame:
        """The view of the latest commit that has one; no rows before the first."""
        attempt = self._current()[1].get(VIEW)
        if attempt is None:
            return self.spark.createDataFrame([], EVENT_RECORDS)
        return self.spark.read.schema(EVENT_RECORDS).parquet(f"{self.path}/views/{attempt}")

    def _written_view(self, log: DataFrame) -> dict[tuple[str, str], str]:
        attempt = uuid.uuid4().hex
        current_view(log, self.key).write.parquet(f"{self.path}/views/{attempt}")
        return {VIEW: attempt}

    def _current(self) -> tuple[int, dict[tuple[str, str], str]]:
        """The number of the latest commit, and the attempt that holds each run and the view: a short text
        for every run there has been."""
        try:
            rows = self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits").groupBy("kind", "name").agg(
                F.max("number").alias("number"),
                F.max_by("attempt", F.struct("number", "attempt")).alias("attempt")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return 0, {}
        return max((r.number for r in rows), default=0), {(r.kind, r.name): r.attempt for r in rows}

    def _commit(self, number: int, changes: dict[tuple[str, str], str]) -> None:
        """Make changes visible: they are one file, which appears as a whole or not at all."""
        rows = [(number, kind, name, attempt) for (kind, name), attempt in changes.items()]
        self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("append").parquet(f"{self.path}/commits")

    def _committed(self, current: dict[tuple[str, str], str]) -> DataFrame:
        """Rows of the attempts that hold a run."""
        runs = [(name, attempt) for (kind, name), attempt in current.items() if kind == "run"]
        if not runs:
            return self.spark.createDataFrame([], EVENT_RECORDS)
        keys = StructType([StructField(RUN_COLUMN, StringType()), StructField("attempt", StringType())])
        rows = self.spark.read.schema(StructType(EVENT_RECORDS.fields + keys.fields)).parquet(f"{self.path}/data")
        return rows.join(self.spark.createDataFrame(runs, keys), keys.names, "left_semi").select(*EVENT_COLUMNS)

    def _log(self, current: dict[tuple[str, str], str]) -> DataFrame:
        rows = self._committed(current)
        if self.seed is None:
            return rows
        seed = self.seed
        runs = [(name,) for kind, name in current if kind == "run"]
        if RUN_COLUMN in seed.columns and runs:
            seed = seed.join(self.spark.createDataFrame(runs, f"{RUN_COLUMN} string"), RUN_COLUMN, "left_anti")
        return seed.select(*EVENT_COLUMNS).unionByName(rows)
