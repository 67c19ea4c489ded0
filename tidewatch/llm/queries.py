"""Packaged jobs of this subpackage: each applies one operator to a whole stored table and returns
digests of what it made, so that copies of a corpus can be compared without moving texts."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm import (bpe, conversations, lines, mixing, passages, quality, sharding, simhash, suffixes,
                           toxicity, vectors, whitening)
from tidewatch.llm.storage import stored
from tidewatch.session import checkpoint_dir


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def rank_table(folder: str | None = None) -> str:
    """Path of the multilingual merge ranks in a folder of tokenizers, by default TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, base: str, rank_path: str | None = None) -> DataFrame:
    """Encode every document, decode it again and return digests of the ids and of the bytes."""
    path = rank_path or rank_table()
    encoded = bpe.encode(_table(spark, base, "documents").select("doc_id", "text"), path)
    return bpe.decode(encoded.drop("text"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, base: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document. A third of the documents, by a hash of the id, is held out: their
    labels are never learned from, so they show how well the scores hold."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, base, "documents").select("doc_id", "text")
    labels = _table(spark, base, "labels").select("doc_id", "toxic").where(~held_out)
    model = toxicity.fit_on_sample(docs.join(F.broadcast(toxicity.few_labels(labels)), "doc_id"))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and the verdict of the learned quality rules."""
    return quality.judge(_table(spark, base, "documents").select("doc_id", "text"),
                         _table(spark, base, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "rule")


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint of every document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, base, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds, as a digest."""
    return passages.remove_repeats(_table(spark, base, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def resharded_documents(spark: SparkSession, base: str, shards: int = 8) -> DataFrame:
    """Move documents from shards kept by source to shards of nearly equal bytes.

    Shards that change are written anew to the shared checkpoint folder, and what is told of their
    documents comes from these files.
    """
    # A row's place in its file tells it apart, whatever its id.
    docs = _table(spark, base, "documents").select(
        "*", (F.crc32(F.coalesce("source", F.lit(""))) % shards).cast("int").alias("_from"),
        F.struct(F.xxhash64("_metadata.file_path").alias("file"), "_metadata.row_index").alias("_row"))
    plan = stored(sharding.reshard(docs, "_from", shards, carried=("_row",)), "plan")
    path = f"{checkpoint_dir(spark).rstrip('/')}/shards-{uuid.uuid4().hex}"
    body = F.coalesce("text", F.lit(""))
    new = sharding.rewrite_affected(docs, plan, path, "_from", "_row").select(
        "doc_id", (F.octet_length(body) + 1).cast("long").alias("size"), F.crc32(body).alias("text_crc32"),
        "shard", "slot")
    same = plan.where(~F.col("shard").isin(sharding.affected_shards(plan))).drop("_row", "old_shard")
    return new.unionByName(same).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def plainness() -> Column:
    """A weight for a document's text that falls with each sign of markup in it."""
    return 1 / (1 + F.regexp_count("text", F.lit(quality.SYMBOLS)))


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of every document a weighted mix of all sources takes. Texts with less markup
    are drawn more readily."""
    docs = _table(spark, base, "documents").withColumn("quality", plainness())
    return mixing.mix(docs, quality="quality").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source")


def repeated_document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the numbers of its lines that are copies of earlier ones, near copies included."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    gone = lines.repeated_lines(docs).groupBy("doc_id").agg(
        F.sort_array(F.collect_list("line")).alias("removed_lines"))
    removed = F.coalesce("removed_lines", F.array().cast("array<long>"))
    return docs.select("doc_id").join(
        gone.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines"))


def near_duplicate_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Links and groups of the stored embeddings whose cosine is at least 0.98."""
    return vectors.near_duplicates(_table(spark, base, "embeddings"))


def documents_without_repeated_strings(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur more than once, as a digest."""
    return suffixes.remove_repeated_strings(_table(spark, base, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The stored embeddings on their 32 leading components, one row per vector and component.

    Entries are first put on a grid of 1/64, from 1,000,000 up, so that sums over them are exact. Vectors
    with an entry that is missing, not finite or too large for the grid (2^31 or more) are left out. A
    deviation that does not fit a long is null.
    """
    entries = F.col("embedding").cast("array<double>")
    rows = _table(spark, base, "embeddings").where(
        F.col("embedding").isNotNull() & F.forall(entries, lambda c: F.coalesce(F.abs(c) < 2.0 ** 31, F.lit(False)))
    ).select("vec_id", F.transform(entries, lambda c: F.floor(c * 64) + 1_000_000).alias("vector"))
    models = whitening.fit(rows)
    learned = spark.createDataFrame(
        [(length, i + 1, m.n, float(share), m.error) for length, m in models.items()
         for i, share in enumerate(m.explained)],
        "length int, component int, n long, explained double, identity_error double")
    white = whitening.whiten(rows, models).select(
        "vec_id", F.size("vector").alias("length"), F.col("deviation").try_cast("long").alias("deviation"),
        F.posexplode("whitened").alias("place", "whitened"))
    # A few dozen rows for each length of vectors.
    return white.withColumn("component", F.col("place") + 1).join(F.broadcast(learned), ["length", "component"]).select(
        "vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error")


def conversation_prefixes(spark: SparkSession, base: str) -> DataFrame:
    """Prefixes that the stored conversations share once they are rebuilt on common beginnings.

    Of five neighbouring conversations each takes up to eight turns, by a hash of its id, from the first.
    """
    conv = F.col("conv_id")
    return conversations.prefix_trie(_table(spark, base, "conversations"), conv - conv % 5,
                                     F.crc32(conv.cast("string")) % 9)
