"""The language of web pages, from several kinds of evidence.

Bayes' rule joins the likelihood of the page's text under a letter model of each
language, the language declared in its markup, and a prior of its host.  Host
priors lean on their domain, domains on their suffix, and suffixes on all pages.
How far declarations and hosts can be trusted is counted on the pages themselves,
with the language that the text alone suggests; a page's own count is left out of
its host's prior.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenhouse.llm.textscan import Block, blocks
from ovenhouse.llm.url_reputation import domain_of, suffix_of, url_parts
from ovenhouse.operators.checkpoints import reliable_checkpoint

GRAM_BITS = 14
#: Neighbouring letter groups overlap, so each counts as this much of an independent one.
GRAM_WEIGHT = 0.2
#: Pseudo-pages that a group takes from the one above it.
PRIOR_PAGES = 5.0

_LETTERS = np.full(256, 32, dtype=np.uint32)
_LETTERS[0x61:0x7B] = _LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[^>]*>|&\w+;?", re.DOTALL | re.IGNORECASE)
_DECLARED = re.compile(r"""<html\b[^>]*?\blang\s*=\s*["']?([A-Za-z]{2,3})\b""", re.IGNORECASE)


def letter_groups(block: Block) -> np.ndarray:
    """Hashed groups of three letters from each byte of a block; all other characters count as spaces."""
    x = np.concatenate([_LETTERS[block.data], np.full(2, 32, dtype=np.uint32)])
    return ((x[:-2] | x[1:-1] << np.uint32(8) | x[2:] << np.uint32(16)) * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)


def letter_models(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """Log probabilities of letter groups in each language, counted over all documents with a language."""
    schema = "lang string, counts array<long>"

    def rows(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        if totals:
            yield pa.RecordBatch.from_arrays([pa.array(totals), pa.array(list(totals.values()), pa.list_(pa.int64()))], names=["lang", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_pylist()
            for block in blocks(batch.column(0)):
                grams = letter_groups(block)
                for i, (a, b) in enumerate(zip(block.starts.tolist(), block.ends.tolist(), strict=True)):
                    total = totals.setdefault(names[block.first + i], np.zeros(1 << GRAM_BITS, dtype=np.int64))
                    total += np.bincount(grams[a:b], minlength=1 << GRAM_BITS)
        yield from rows(totals)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals[lang] = totals.get(lang, 0) + counts.values.to_numpy()
        yield from rows(totals)

    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(text_col, lang_col)
    totals = labelled.mapInArrow(count, schema).repartition("lang").mapInArrow(add, schema).collect()  # one row a language
    return {r.lang: np.log((np.array(r.counts) + 0.5) / (sum(r.counts) + 0.5 * (1 << GRAM_BITS))) for r in sorted(totals)}


def page_languages(pages: DataFrame, models: dict[str, np.ndarray], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The most likely language of each page.

    Returns one row per row of ``pages``: its id, ``language``, ``probability``,
    ``text_language`` (by the text alone) and ``declared``.  A page without text is
    judged by its declaration and host; one without any evidence gets the most
    common language.  Repeated rows count each; other columns are not read.  Without
    models (no document has a language) all four are null; an empty table gives no rows.
    """
    names = list(models)
    if not names:
        unknown = (F.lit(None).cast(kind).alias(name) for name, kind in (("language", "string"), ("probability", "double"), ("text_language", "string"), ("declared", "string")))
        return pages.select(id_col, *unknown)
    table = np.array([models[n] for n in names]).T.copy()
    shared = pages.sparkSession.sparkContext.broadcast(table)
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    id_type = source.schema["id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            html = [h or "" for h in batch.column(2).to_pylist()]
            declared = [m[1].lower() if (m := _DECLARED.search(h)) else None for h in html]
            scores = np.zeros((len(html), len(names)))
            for block in blocks(pa.array([_MARKUP.sub(" ", h) for h in html], pa.string())):
                grams = letter_groups(block)
                spaces = np.uint32(((32 | 32 << 8 | 32 << 16) * 2654435761 & 0xFFFFFFFF) >> (32 - GRAM_BITS))
                for k in range(len(names)):
                    sums = np.append(0, np.cumsum(np.where(grams == spaces, 0, shared.value[:, k][grams])))
                    scores[block.first : block.first + len(block), k] = sums[block.ends] - sums[block.starts]
            scores = GRAM_WEIGHT * (scores - scores.max(axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(declared, pa.string()), pa.array(list(scores), pa.list_(pa.float64()))], names=["id", "url", "declared", "scores"])

    seen = source.mapInArrow(read, f"id {id_type}, url string, declared string, scores array<double>")
    host, _ = url_parts("url")
    seen = reliable_checkpoint(seen.select("id", "declared", "scores", host.alias("host"))).withColumns({
        "domain": domain_of(F.col("host")), "suffix": suffix_of(F.col("host")), "declared": F.coalesce("declared", F.lit("")),
        "guess": F.when(F.array_min("scores") < 0, F.array_position("scores", 0.0)).otherwise(0).cast("int"),
    })
    tally = F.array(*(F.count(F.when(F.col("guess") == k + 1, 1)).cast("double") for k in range(len(names))))
    hosts = reliable_checkpoint(seen.groupBy("declared", "suffix", "domain", "host").agg(tally.alias("n")))
    total = F.array(*(F.sum(F.col("n")[k]) for k in range(len(names))))

    def share(counts: Column, own: Column, above: Column) -> Column:
        """Smoothed shares of the languages in a group, without the page's own count."""
        rest = F.zip_with(counts, own, lambda n, o: n - o)
        size = F.aggregate(rest, F.lit(0.0), lambda a, n: a + n)
        return F.zip_with(rest, above, lambda n, p: (n + PRIOR_PAGES * p) / (size + PRIOR_PAGES))

    whole = [(x or 0) + 1 for x in hosts.agg(total.alias("n")).first().n]
    prior = F.array(*(F.lit(x / sum(whole)) for x in whole))
    own = F.array(*((F.col("guess") == k + 1).cast("double") for k in range(len(names))))
    for level in ("suffix", "domain", "host"):
        seen = seen.join(hosts.groupBy(level).agg(total.alias(f"n_{level}")), level)
        seen = seen.withColumn("prior", share(F.col(f"n_{level}"), own, F.col("prior") if level != "suffix" else prior))
    said = hosts.groupBy("declared").agg(total.alias("n_declared"))
    by_declaration = share(F.col("n_declared"), own, prior)
    evidence = F.zip_with(F.zip_with("scores", "prior", lambda s, p: s + F.ln(p)), F.zip_with(by_declaration, prior, lambda d, p: F.ln(d / p)), lambda a, b: a + b)
    judged = seen.join(said, "declared").select("id", "declared", "guess", evidence.alias("e"))
    best = F.array_max("e")
    languages = F.array(*map(F.lit, names))
    return judged.select(
        F.col("id").alias(id_col), languages[F.array_position("e", best).cast("int") - 1].alias("language"),
        (1 / F.aggregate("e", F.lit(0.0), lambda a, x: a + F.exp(x - best))).alias("probability"),
        F.when(F.col("guess") > 0, languages[F.col("guess") - 1]).alias("text_language"), F.nullif("declared", F.lit("")).alias("declared"),
    )
