import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from vitalspark.llm.language_id import ORDER, Places, identify_languages, learn_languages

#: Made-up sentences.
SENTENCES = {
    "en": ["the house stands near the river", "they were singing all through the night", "nothing is there"],
    "de": ["das Haus steht nahe an dem Fluss", "sie sangen durch die ganze Nacht", "nichts ist da, schön"],
}


def plain_bits(text, known):
    """Cost of a text, byte by byte, from counts over the texts of one language."""
    seen = Counter()
    for data in known:
        padded = bytes(ORDER) + data
        for i in range(len(data)):
            for size in range(ORDER + 1):
                seen[padded[i + ORDER - size : i + ORDER + 1]] += 1
    after = {}
    for string, n in seen.items():
        after.setdefault(string[:-1], {})[string[-1]] = n
    bits, padded = 0.0, bytes(ORDER) + text
    for i in range(len(text)):
        for size in range(ORDER, -1, -1):
            counts = after.get(padded[i + ORDER - size : i + ORDER], {})
            total = sum(counts.values()) + len(counts)
            if n := counts.get(text[i]):
                bits += math.log2(total / n)
                break
            bits += math.log2(total / len(counts)) if counts else 0
        else:
            bits += 8
    return bits


def table(spark):
    return spark.createDataFrame([(x, lang) for lang, texts in SENTENCES.items() for x in texts], "text string, lang string")


def test_code_lengths_equal_plain_ones(spark):
    trees = learn_languages(table(spark))
    texts = ["the night", "", "die nacht ist schön", "häuser\n\0 ???", "zz" * 20]
    found = trees.text_bits(pa.array(texts))
    for i, lang in enumerate(trees.languages):
        known = [t.lower().encode() for t in SENTENCES[lang]]
        assert found[:, i] == pytest.approx([plain_bits(t.encode(), known) for t in texts], rel=1e-5)


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (3, "12 + 4 = 16 !"), (4, "THE RIVER"), (4, "NÄCHTE, IN DENEN SIE SANGEN"), (None, "singing")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as lang", "1 as score")
    learned = table(spark).unionByName(spark.createDataFrame([(None, "en"), ("x", None), ("", "fr")], "text string, lang string"))
    found = [(r.doc_id, r.lang_pred) for r in identify_languages(df, learned).collect()]
    assert found == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (4, "de"), (None, "en")]
    assert identify_languages(df.limit(0), learned).count() == 0
    assert {(r.lang_pred, r.score) for r in identify_languages(df, learned.limit(0)).collect()} == {("und", 0.0)}


def test_accuracy_on_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.col("doc_id") % 5 == 0
    found = identify_languages(documents.filter(held_out), documents.filter(~held_out)).join(documents, "doc_id")
    right, n, low, high = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*"), F.min("score"), F.max("score")).first()
    assert n == documents.filter(held_out).count()
    assert right > 0.97
    assert 0 <= low <= high <= 1


def test_places():
    values = np.unique(np.random.default_rng(1).integers(0, 1 << 40, 50_000).astype(np.uint64))
    places = Places(values)
    assert (places(values) == np.arange(len(values))).all()
    assert (places(values[np.isin(values + np.uint64(1), values, invert=True)] + np.uint64(1)) == -1).all()
    assert Places(values[:0])(values[:3]).tolist() == [-1] * 3
