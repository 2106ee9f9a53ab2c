"""Preparation of a document table for training, stage by stage.

Each stage takes the documents that its predecessor left. ``run`` chains them and
writes each stage's result below the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pipecast.llm.document_quality import good_documents
from pipecast.llm.repeated_passages import remove_repeated_passages
from pipecast.llm.secret_forest import redact_secrets
from pipecast.llm.sequence_packing import pack_documents, same_text
from pipecast.llm.simhash_groups import simhash_groups
from pipecast.llm.staging import staged
from pipecast.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality, as learned from the labels."""
    return good_documents(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest doc_id.

    Rows that repeat it count as its copies. Rows without doc_id stay, and so do rows that
    share a doc_id but not a text, one of each text."""
    digest = F.xxhash64("text").alias("digest")
    unclear = docs.select("doc_id", digest).groupBy("doc_id").agg(F.min("digest").alias("a"), F.max("digest").alias("b"))
    unclear = staged(unclear.filter("doc_id is not null and not (a <=> b)").select("doc_id"), "ids-of-several-texts")
    clear = docs.join(unclear, "doc_id", "left_anti").select(docs.columns)
    firsts = simhash_groups(clear).filter("doc_id = component_id").select("doc_id").distinct()
    known = clear.filter("doc_id is not null").dropDuplicates(["doc_id"])
    kept = known.join(firsts, "doc_id", "left_semi").select(docs.columns)
    others = docs.join(unclear, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return kept.union(others).union(docs.filter("doc_id is null"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier ones have. Those left without text go."""
    # The operator returns the removed ranges in a column of this name.
    aside = f"removed_{len(docs.columns)}"
    cut = remove_repeated_passages(docs.withColumnRenamed("removed", aside)).drop("removed").withColumnRenamed(aside, "removed").select(docs.columns)
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).filter(F.coalesce(F.col("text").rlike(r"\S"), F.lit(True)))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets replaced."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of mixed sources without copies."""
    return pack_documents(docs, ["source", same_text()])


STAGES = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
