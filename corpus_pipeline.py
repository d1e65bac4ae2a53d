"""Preparation of a text corpus for training: quality, near copies, shared passages, source mix, packing.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame, which is stored and read again as the next stage's
``docs``. All stages but the last return the columns they were given, whatever their names, with ``text`` and ``n_chars`` as
they are after the stage.

Defined cases: a null or blank text is rejected by the first stage; a null id is an id like others and comes last; of repeated
rows one stays; a null source is a source of its own; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartsignal.llm import mixing, packing, passages, quality, similar
from cartsignal.llm.repeats import kept_table
from cartsignal.session import table_path


def _apart(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but those ``used`` in a struct, where no result can replace them."""
    others = [f"`{x}`" for x in docs.columns if x not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _together(rows: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """``rows`` with the columns of ``docs`` again."""
    return rows.select(*(F.col(x) if x in used else F.col("_others").getField(x).alias(x) for x in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not repeat themselves and have at least 50 words."""
    return _together(quality.with_quality(_apart(docs, "text")).where("kept"), docs, "text")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80 % common runs of five words: that with the smallest id."""
    groups = similar.similar_documents(docs, size=5, percent=80).where("chosen")
    keys = ["_id", "_version"]
    rows = docs.withColumn("_id", F.coalesce("doc_id", F.lit((1 << 63) - 1))).withColumn("_version", F.xxhash64("text"))
    groups = groups.select(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("_id"), F.col("version").alias("_version"))
    return rows.join(groups, keys, "left_semi").dropDuplicates(keys).drop(*keys)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts without the passages of 50 words that an earlier document has; documents left without a word go."""
    left = passages.without_shared_passages(_apart(docs, "doc_id", "text"), length=50, carry=("_others",))
    left = left.where("n_words > n_removed").withColumn("n_chars", F.length("text").cast("long"))
    return _together(left, docs, "doc_id", "text", "n_chars")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sources flattened as far as no document is used more than twice; rows are in the order of the mix."""
    own = {x: f"_own_{x}" for x in ("epoch", "position")}
    mixed = mixing.mix_sources(docs.withColumnsRenamed(own), repeats=2.0).orderBy("position").drop(*own)
    return mixed.withColumnsRenamed({new: old for old, new in own.items()})


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, capacity=2048, end=1)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("substring dedup", drop_shared_passages),
    ("mixing sources to target weights", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = kept_table(stage(spark, docs, folder), "stage")
    return docs
