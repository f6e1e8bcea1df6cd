"""Prepare a corpus for training: filter, deduplicate, decontaminate and tokenize documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.bpe import encode_texts
from vitalspark.llm.contamination import find_items
from vitalspark.llm.near_duplicates import group_near_duplicates
from vitalspark.llm.repeats import remove_repeats
from vitalspark.llm.steps import written
from vitalspark.llm.toxicity import score_toxicity
from vitalspark.session import job_folder, read_table

#: Probability from which a document counts as toxic.
TOXIC = 0.5


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Documents whose ``doc_id`` is not among ``ids``.

    The ids are written first: Spark then knows their size, and sends them to the documents as long
    as they are few, instead of shuffling texts.
    """
    return docs.join(written(ids.select("doc_id"), job_folder(docs.sparkSession, "dropped")), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are not toxic. Those with a null or empty text are judged as texts without words."""
    scored = score_toxicity(docs, read_table(spark, sf_dir, "labels"), whole=True)
    return scored.filter(F.col("score") < TOXIC).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Null and empty texts stay."""
    return without(docs, group_near_duplicates(docs).filter("not kept"))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that stand earlier in the corpus; documents of which nothing is left go.

    A cut in the middle of a character takes the rest of it too. Null and empty texts stay.
    ``n_chars``, if there, counts the characters left.
    """
    marked = docs.select(F.col("doc_id"), F.col("text"), F.struct("*").dropFields("text").alias("others"), F.col("text").isNull().alias("missing"))
    found = remove_repeats(marked, whole=True).filter("size(removed) = 0 or trim(rest) <> ''")
    text = F.when(~F.col("row.missing"), F.col("rest"))
    new = {"text": text, "n_chars": F.length(text)}
    return found.select(*(
        (new[f.name].cast(f.dataType) if f.name in new else F.col("row.others").getField(f.name)).alias(f.name) for f in docs.schema
    ))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark item. Null and empty texts stay."""
    return without(docs, find_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct())


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document."""
    return encode_texts(docs.select("doc_id", "lang", "source", "text")).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder, each to what the last one wrote."""
    folder = job_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(path := f"{folder}/{number}")
        docs = spark.read.parquet(path)
    return docs
