"""A training corpus from raw documents: five stages, each written before the next reads it.

Low-quality documents go, repeated lines go, one document of each group of near duplicates stays,
sources are mixed to their target weights, and the result is encoded for training.

Document ids may be missing or repeated, so the first stage numbers the rows, and what a stage decides
about a row is carried by that number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import bpe, lines, mixing, quality, queries, simhash
from tidewatch.llm.storage import numbered
from tidewatch.session import checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the base limits and the learned quality rules keep."""
    docs, row = numbered(docs)
    judged = quality.judge(docs.select(row, "doc_id", "text"), spark.read.parquet(f"{base}/labels.parquet"),
                           carried=(row,))
    return docs.join(judged.where("kept").select(row), row).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without lines that are similar to earlier ones; those with no text left go.

    ``n_chars`` counts what is left.
    """
    docs, _ = numbered(docs)
    left = lines.without_repeated_lines(docs)
    return left.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).withColumn(
        "n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One row of each group of near duplicates, that of the smallest id."""
    docs, row = numbered(docs)
    kept = simhash.near_duplicates(docs, row).where(F.col(row) == F.col("component_id")).select(row)
    return docs.join(kept, row).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents as often as a weighted mix of the sources takes them: repeats are rows of their own,
    so the numbers of rows end here. Texts with less markup are drawn more readily."""
    docs, row = numbered(docs)
    weighed = docs.select(row, "doc_id", "text", "source", queries.plainness().alias("quality"))
    copies = mixing.mix(weighed, quality="quality", carried=(row,)).where("copies > 0").select(row, "copies")
    return (docs.join(copies, row)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies")))
            .select(*[c for c in docs.columns if c != row]))


def encode(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token ids of every document, packed for training readers, with a digest of the bytes they decode to."""
    ranks = queries.rank_table()
    encoded = bpe.encode(docs.select("doc_id", "source", "text"), ranks).drop("text")
    return bpe.decode(encoded, ranks).select("doc_id", "source", "n_tokens", "ids",
                                             F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("source mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents, writing each result to the shared checkpoint folder."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
