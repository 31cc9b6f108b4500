"""Small invented documents with the odd rows that real tables hold."""

import random

from pyspark.sql import types as T

SCHEMA = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("id", T.StringType()), T.StructField("a", T.LongType()),
])


def sentence(r, words, vocabulary=400):
    return " ".join(f"w{r.randrange(vocabulary)}é" if r.random() < 0.1 else f"w{r.randrange(vocabulary)}" for _ in range(words))


def documents(spark, texts, first=0):
    """Documents numbered from ``first``, with extra columns whose names clash with the operators' own."""
    rows = [(i + first, t, f"x{i}", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    r = random.Random(5)
    long = sentence(r, 9000, 5000)
    base = [sentence(r, n) for n in (1, 3, 4, 5, 6, 30, 80, 200)]
    return [None, "", "   \t\n", *base, base[6], base[7].replace(" ", "\t", 5), base[7] + " one more end", long, long + " tail", "ß ΑΒΓ 日本 語", "a" * 3000]
