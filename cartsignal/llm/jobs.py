"""End-to-end jobs over a folder of tables; each applies one operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.llm import (
    divergence,
    licenses,
    mixing,
    neighbours,
    packing,
    pages,
    passages,
    prefix_tree,
    quality,
    quality_model,
    similar,
    substrings,
    token_files,
)
from cartsignal.session import fresh_dir, table_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures of every document and whether it is kept."""
    docs = quality.with_quality(_table(spark, folder, "documents"))
    return docs.select("doc_id", *quality.COUNTS, "base_failed", "kept", "ngram_share", "line_share")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2,048 tokens."""
    pieces = packing.pack_documents(_table(spark, folder, "documents"), capacity=2048, end=1)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def token_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token blocks, read them back, and describe what each document holds."""
    path = fresh_dir(spark, "corpus")
    token_files.write_corpus(_table(spark, folder, "documents"), path, end=0)
    return token_files.read_corpus(spark, path).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def passage_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when passages of 50 words go that an earlier document has."""
    left = passages.without_shared_passages(_table(spark, folder, "documents"), length=50)
    words = F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps when strings of 400 bytes go that occur anywhere else."""
    left = substrings.without_repeated_strings(_table(spark, folder, "documents"), length=400)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by 85 % common runs of four words."""
    return similar.similar_documents(_table(spark, folder, "documents"), size=4, percent=85).drop("version", "chosen")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors to every twentieth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with those of rare sources repeated up to twice, and their order in the mix."""
    return mixing.mix_sources(_table(spark, folder, "documents"), repeats=2.0)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices that each document holds."""
    return licenses.find_notices(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's choice of words is from that of other sources, and by which words."""
    return divergence.source_divergence(_table(spark, folder, "documents"), min_docs=3, top=200)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is a good one; a third of the documents is held out to test the score."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 3 == 1
    labels = _table(spark, folder, "labels").where(~held_out)
    scores = quality_model.quality_scores(_table(spark, folder, "documents"), labels, label="quality")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def conversation_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Common beginnings of conversations whose head comes from the first conversation of their group of five."""
    head = F.crc32(F.col("conv_id").cast("string")) % 9
    return prefix_tree.prefix_tree(_table(spark, folder, "conversations"), base=F.expr("conv_id - conv_id % 5"), head=head)
