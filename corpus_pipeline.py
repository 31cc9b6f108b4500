"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept and returns those that
go on, with the same columns; the last returns pieces of packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenhouse.llm.decontamination import WINDOW_WORDS, remove_benchmark_passages
from ovenhouse.llm.near_duplicates import drop_near_duplicates
from ovenhouse.llm.packing import pack_documents
from ovenhouse.llm.queries import table
from ovenhouse.llm.secrets import redact_secrets
from ovenhouse.llm.token_ids import tokenizer_file
from ovenhouse.llm.toxicity import fit_toxicity, score_toxicity
from ovenhouse.operators.checkpoints import reliable_checkpoint


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely harmless than toxic, by a model learned from the labels."""
    model = fit_toxicity(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model, score_col="_toxicity").where("_toxicity < 0.5").drop("_toxicity")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage of ten words with the benchmark.

    A shorter item, such as an answer of one word, also stands in texts that have
    nothing to do with the benchmark, so it does not remove a document.
    """
    return remove_benchmark_passages(docs, table(spark, sf_dir, "benchmark"), least_words=WINDOW_WORDS)


def with_secrets_masked(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their credentials replaced by marks."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token ids in sequences of 4,096, one row per piece."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)


STAGES = [
    ("toxicity", without_toxic),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark_passages),
    ("secrets", with_secrets_masked),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read back."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir))
    return docs
