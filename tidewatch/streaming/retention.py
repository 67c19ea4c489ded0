"""Which stored folders of the streams a newer snapshot has made superfluous.

A stream stores a partition per batch and, now and then, a snapshot of its whole view up to a batch. Once
a snapshot is committed, nothing reads what it covers, so that may go after a while. Nothing is removed
here: the listing says what may be, and from when. Removing it in any order, or in part, leaves the
streams' views as they are, because the newest snapshot and later partitions are never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.timefuncs import parse_duration, to_epoch_micros, ts_literal
from tidewatch.plans.detection import DEFAULT_AS_OF
from tidewatch.sources.tables import read_table

KEPT_FOR = {"partition": "24h", "snapshot": "7d"}
#: Batches of a stream that one task sorts.
BLOCK_BATCHES = 10_000


def superseded_folders(folders: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add ``superseded_at``, ``removable_from`` and ``removable`` to the folders that a snapshot covers.

    ``folders`` has ``folder_id, stream, kind, batch, written_at, committed``. A committed snapshot covers
    every partition up to its own batch, committed or not, and every snapshot below it by batch, time of
    writing and id. A folder is superseded once it and the first snapshot covering it are written.

    A busy stream is worked on in blocks of batches, with the earliest snapshot of all later blocks.
    """
    known = folders.where(F.col("kind").isin(list(KEPT_FOR))).withColumns({
        "_block": F.floor(F.col("batch") / BLOCK_BATCHES),
        "_snapshot": F.when((F.col("kind") == "snapshot") & F.col("committed"), F.col("written_at"))})
    later = Window.partitionBy("stream").orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = known.groupBy("stream", "_block").agg(F.min("_snapshot").alias("_first")).select(
        "stream", "_block", F.min("_first").over(later).alias("_later"))
    # Falling, so that what covers a folder comes before it; a batch's partitions come after its snapshots.
    above = Window.partitionBy("stream", "_block").orderBy(
        F.desc("batch"), F.desc("kind"), F.desc("written_at"), F.desc("folder_id")).rowsBetween(
        Window.unboundedPreceding, -1)
    covering = F.least(F.min("_snapshot").over(above), F.col("_later"))
    wait = F.lit(None).cast("long")
    for kind, duration in KEPT_FOR.items():
        wait = F.when(F.col("kind") == kind, F.lit(parse_duration(duration))).otherwise(wait)
    return (known.join(blocks, ["stream", "_block"]).withColumn("_covering", covering)
            .where(F.col("_covering").isNotNull())
            .withColumn("superseded_at", F.greatest("written_at", "_covering"))
            .withColumn("removable_from", F.timestamp_micros(F.unix_micros("superseded_at") + wait))
            .withColumn("removable", F.col("removable_from") <= ts_literal(to_epoch_micros(as_of)))
            .drop("_block", "_snapshot", "_later", "_covering"))


def stream_retention(spark: SparkSession, base: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Superseded folders of the stored listing, and from when each may be removed."""
    return superseded_folders(read_table(spark, base, "stream_folders"), as_of).select(
        "folder_id", "stream", "kind", "superseded_at", "removable_from", "removable")


def own_folders(spark: SparkSession, path: str) -> DataFrame:
    """The folders that a stream of bin partials has stored below ``path``, as ``superseded_folders`` takes
    them, with each one's ``folder``. Only names, times and sizes of files are read."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(path).select("path", "modificationTime", "length"))
    place = F.regexp_extract("path", r"^(.*/(?:partials/batch|compact/upto)=\d+)/", 1)
    return files.withColumn("folder", place).where("folder != ''").groupBy("folder").agg(
        F.max("modificationTime").alias("written_at"), F.sum("length").alias("size_bytes")).select(
        F.xxhash64("folder").alias("folder_id"), F.lit(path).alias("stream"),
        F.when(F.col("folder").contains("/compact/upto="), "snapshot").otherwise("partition").alias("kind"),
        F.regexp_extract("folder", r"=(\d+)$", 1).cast("long").alias("batch"), "written_at",
        F.lit(True).alias("committed"), "size_bytes", "folder")
