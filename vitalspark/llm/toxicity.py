"""Toxicity scores from boosted trees over a few dense features of whole texts.

Labelled texts are dealt into three parts: one shows which words mark toxic texts, one fits the
trees, and one calibrates their output, so that no part judges what it has itself learned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from vitalspark.llm.batches import PUNCTUATION, RollingHash, slices, text_bytes, word_spans
from vitalspark.session import job_folder

#: Labelled texts to learn from at most, taken in the order of their hashed ids.
SAMPLE = 30_000
#: Learned terms kept at most, the most telling first.
LEXICON = 5_000
#: Insults known beforehand.
INSULTS = "bastard clown creep disgusting dumb filth fool freak idiot imbecile loser moron pathetic pig scum stupid trash ugly vermin worthless".split()
#: Words that address the reader, in English, German, French and Spanish.
ADDRESS = "you your yours you're u ur du dich dir dein deine ihr euch tu toi ton ta tes vous votre vos tú ti usted ustedes vosotros".split()
#: Bytes of word beginnings that are learned besides whole words, for inflected forms.
STEMS = (4, 5, 6)
#: Words between an address and an insult that count as near.
NEAR = 5
FEATURES = 12


def word_hashes(words: list[str]) -> np.ndarray:
    data, offsets = text_bytes(pa.array(words))
    return np.sort(RollingHash(data, fold_case=True)(offsets[:-1], offsets[1:]))


def terms(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of whole words, then of their beginnings (0 where the word is no longer)."""
    rolling = RollingHash(data, fold_case=True)
    yield rolling(starts, ends)
    for size in STEMS:
        longer = ends - starts > size
        hashed = np.zeros(len(starts), np.uint64)
        hashed[longer] = rolling(starts[longer], starts[longer] + size) ^ np.uint64(size)
        yield hashed


def look_up(table: np.ndarray, values: np.ndarray, hashed: np.ndarray) -> np.ndarray:
    if not len(table):
        return np.zeros(len(hashed))
    place = np.minimum(np.searchsorted(table, hashed), len(table) - 1)
    return np.where(table[place] == hashed, values[place], 0.0)


def features(texts: pa.Array, lexicon: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Dense features of each text: densities, nearness to an address, case, marks, disguises."""
    data, offsets = text_bytes(texts)
    starts, ends, text = word_spans(data, offsets, PUNCTUATION)
    count = len(texts)
    found = list(terms(data, starts, ends))
    weight = np.max([look_up(lexicon, weights, h) for h in found], axis=0) if len(starts) else np.zeros(0)
    insult = look_up(known := word_hashes(INSULTS), np.ones(len(known)), found[0])
    address = look_up(known := word_hashes(ADDRESS), np.ones(len(known)), found[0])
    per_text = lambda values: np.bincount(text, values, count)
    hit = (weight > 0) | (insult > 0)
    reach = np.concatenate([[0], np.cumsum(address)])
    place = np.arange(len(starts))
    near = reach[np.minimum(place + NEAR + 1, len(starts))] - reach[np.maximum(place - NEAR, 0)] > 0
    words = np.maximum(per_text(np.ones(len(starts))), 1)
    most = np.zeros(count)
    np.maximum.at(most, text, weight)

    letter = ~PUNCTUATION[data] & ~((data >= 48) & (data <= 57))
    mark = ~letter & (data > 32)
    inner = np.zeros(len(data), bool)
    inner[1:-1] = mark[1:-1] & letter[:-2] & letter[2:]
    rate = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets]) / np.maximum(np.diff(offsets), 1)
    return np.stack([
        per_text(weight) / words, per_text(weight > 0) / words, np.minimum(per_text(weight), 50), most,
        per_text(insult) / words, np.minimum(per_text(insult), 20), per_text(hit & near) / words,
        rate((data >= 65) & (data <= 90)), rate((data == 33) | (data == 63)), rate(mark), rate(inner), np.log1p(words),
    ], 1)


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Terms far more common in toxic texts (``text``, ``toxic``), with their log odds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            starts, ends, text = word_spans(data, offsets, PUNCTUATION)
            seen = np.unique(np.stack([np.concatenate(list(terms(data, starts, ends))), np.tile(text, 1 + len(STEMS)).astype(np.uint64)]), axis=1) if len(starts) else np.zeros((2, 0), np.uint64)
            toxic = batch.column("toxic").to_numpy()[seen[1].astype(np.int64)]
            term, which = np.unique(seen[0], return_inverse=True)
            counts = [np.bincount(which.reshape(-1), toxic == k, len(term)).astype(np.int64) for k in (1, 0)]
            yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), *map(pa.array, counts)], ["term", "toxic", "clean"])

    counts = labelled.select("text", "toxic").mapInArrow(run, "term bigint, toxic bigint, clean bigint")
    texts = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    odds = F.log((F.col("toxic") + 0.5) / (texts.get(1, 0) + 1)) - F.log((F.col("clean") + 0.5) / (texts.get(0, 0) + 1))
    rows = (
        counts.filter("term <> 0").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter("toxic >= 3").select("term", odds.alias("odds")).filter("odds > 2")
        .orderBy(F.desc("odds"), "term").limit(LEXICON).collect()
    )
    term = np.array([r.term for r in rows], np.int64).view(np.uint64)
    order = np.argsort(term)
    return term[order], np.array([r.odds for r in rows], float)[order]


def score_toxicity(df: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", whole: bool = False) -> DataFrame:
    """Probability that each whole text is toxic: ``key``, ``score`` from 0 to 1.

    With ``whole`` the result has the columns ``row``, a struct of all columns of ``df``, and
    ``score``; no text is shuffled for it.

    ``labels`` has ``key`` and ``toxic`` (1 or 0; others are ignored). At most ``SAMPLE`` labelled
    texts are used. Without labels of both kinds every score is 0. Null and empty texts are scored
    by the same model, as texts without words.
    """
    spark, folder = df.sparkSession, job_folder(df.sparkSession, "toxicity")
    texts = df.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    chosen = (
        labels.filter("toxic in (0, 1)").select(F.col(key).alias("doc"), F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc"), "doc").limit(SAMPLE)
    )
    part = F.pmod(F.xxhash64("doc", F.lit("part")), F.lit(20))
    # at most SAMPLE rows of two numbers
    texts.join(F.broadcast(chosen), "doc").withColumn("part", part).write.parquet(f"{folder}/labelled")
    labelled = spark.read.parquet(f"{folder}/labelled")
    lexicon = spark.sparkContext.broadcast(learn_lexicon(labelled.filter("part < 10")))

    @F.arrow_udf(ArrayType(DoubleType()))
    def described(column: pa.Array) -> pa.Array:
        parts = slices([pa.record_batch([column], ["text"])], "text")
        values = np.concatenate([np.zeros((0, FEATURES)), *(features(p.column("text"), *lexicon.value) for p in parts)])
        return pa.ListArray.from_arrays(np.arange(0, values.size + 1, FEATURES, dtype=np.int32), pa.array(values.ravel()))

    # only texts go to Python, and only once: Spark does not repeat what it takes for nondeterministic
    described = described.asNondeterministic()

    learned = labelled.filter("part >= 10").withColumn("features", array_to_vector(described("text"))).drop("text")
    learned.coalesce(4).write.parquet(f"{folder}/features")
    known = spark.read.parquet(f"{folder}/features").withColumn("label", F.col("toxic").cast("double"))
    fitting, checking = known.filter("part < 17"), known.filter("part >= 17")
    scored = df.select(F.struct("*").alias("row")) if whole else df.select(F.col(key), F.col(text).alias("text"))
    names, column = (["row"], F.col("row").getField(text)) if whole else ([key], F.col("text"))
    if fitting.select("label").distinct().count() < 2:
        return scored.select(*names, F.lit(0.0).alias("score"))
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, seed=1).fit(fitting)
    scored = trees.transform(scored.select(*names, array_to_vector(described(column)).alias("features")))
    if checking.select("label").distinct().count() < 2:
        return scored.select(*names, F.get(F.expr("vector_to_array(probability)"), F.lit(1)).alias("score"))
    output = ["probability", "label"]
    levels = IsotonicRegression(featuresCol="probability", featureIndex=1, predictionCol="score")
    levels = levels.fit(trees.transform(checking).select(*output))
    return levels.transform(scored).select(*names, F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
