"""One query for each operator: it reads whole tables of a folder and returns the operator's full result."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ovenhouse.llm.centroids import cluster_vectors
from ovenhouse.llm.decontamination import benchmark_overlap
from ovenhouse.llm.fingerprints import fingerprint_text, resemblance, shingle_sketch, with_next_text
from ovenhouse.llm.languages import letter_models, page_languages
from ovenhouse.llm.main_text import extract_main_text
from ovenhouse.llm.near_duplicates import near_duplicates
from ovenhouse.llm.packing import pack_documents
from ovenhouse.llm.secrets import KINDS, scan_secrets
from ovenhouse.llm.simhash import simhash_classes
from ovenhouse.llm.token_files import read_token_files, write_token_files
from ovenhouse.llm.token_ids import tokenizer_file
from ovenhouse.llm.toxicity import fit_toxicity, score_toxicity
from ovenhouse.llm.url_reputation import judge_urls, url_parts
from ovenhouse.operators.checkpoints import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens; one row per piece of a document."""
    pieces = pack_documents(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), end_id=2, special_tokens=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token files and read back; one row per document with its place and checksum."""
    target = f"{checkpoint_root(spark).rstrip('/')}/token-files-{uuid.uuid4().hex}"
    write_token_files(table(spark, folder, "documents"), target, tokenizer_file("byte_bpe_50k.json"), end_id=0, special_tokens=True)
    return read_token_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest document id of its class of near copies."""
    return near_duplicates(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the words and benchmark items it shares with the benchmark."""
    found = benchmark_overlap(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with counts and places of the credentials in its text."""
    found = scan_secrets(table(spark, folder, "documents"))
    joined = {c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",") for c in ("plain", "spans")}
    counts = [F.expr(f"size(filter(plain, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(joined["plain"], 256).alias("base_sha256"), joined["spans"].alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint, held against its next document's and that of an edited copy.

    The copy's second half gives way to the beginning of the next document.
    """
    placed, order = with_next_text(table(spark, folder, "documents"))
    length = F.char_length("text")
    edited = F.concat(F.expr("substring(text, 1, char_length(text) - char_length(text) div 2)"), F.expr("substring(next_text, 1, char_length(text) div 2)"))
    sketched = placed.select("doc_id", *order.columns, length.cast("long").alias("n_chars"), edited.alias("edited"), shingle_sketch("text").alias("sketch"))
    sketched = sketched.withColumns({"next_sketch": F.lead("sketch").over(order.window), "edited_sketch": shingle_sketch("edited")})
    return sketched.where(order.own).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint_text("sketch").alias("fingerprint"),
        fingerprint_text("edited_sketch").alias("edited_fingerprint"), resemblance("sketch", "edited_sketch").alias("near_edited"),
        resemblance("sketch", "next_sketch").alias("near_next"),
    )


#: Rules that settle an address before its host's reputation is asked.
URL_RULES = {
    "com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block",
}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's address with its rule and verdict.

    A page's outcome is known when the document whose number ends its path is
    labelled: it is bad if that document is toxic or of low quality.
    """
    pages, labels = table(spark, folder, "pages"), table(spark, folder, "labels")
    number = F.regexp_extract(url_parts("url")[1], r"([0-9]{1,18})[^/0-9]*/?$", 1).try_cast("long")
    bad = ((F.col("toxic") == 1) | (F.col("quality") == 0)).cast("int").alias("bad")
    outcomes = pages.select("url", number.alias("doc_id")).join(labels.select("doc_id", bad), "doc_id").select("url", "bad")
    return judge_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; a fifth of the labels stays out of training."""
    documents, labels = table(spark, folder, "documents"), table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_toxicity(documents, labels.where(~held_out))
    scored = score_toxicity(documents.select("doc_id", "text"), model, score_col="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def main_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    texts = extract_main_text(table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def page_language_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, with letter models counted over all documents."""
    return page_languages(table(spark, folder, "pages"), letter_models(table(spark, folder, "documents")))


def simhash_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint, with the smallest document id among its near copies."""
    found = simhash_classes(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's cluster and distance, with its centroid's checksum."""
    found = cluster_vectors(table(spark, folder, "embeddings"))
    return found.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    )
