"""Bottom-k fingerprints of documents, in DataFrame functions alone.

A sketch is the sorted array of the ``SKETCH_SIZE`` smallest hashes among a text's
distinct shingles of five words.  The sketch of two texts' union follows from their
sketches, so parts can be sketched apart and merged.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
_SPACE = " \t\n\x0b\f\r"


def _bottom(hashes: Column) -> Column:
    return F.slice(F.sort_array(hashes), 1, SKETCH_SIZE)


def shingle_sketch(text: str | Column) -> Column:
    """The sketch of a text, lower-cased and split at ASCII white space.

    Fewer than five words make one shingle; a text without words has an empty
    sketch, and a null text a null sketch.
    """
    trimmed = F.btrim(F.lower(text), F.lit(_SPACE))
    words = F.transform(F.split(trimmed, f"[{_SPACE}]+"), lambda w: F.xxhash64(w))

    def shingles(w: Column) -> Column:
        first = F.sequence(F.lit(1), F.greatest(F.size(w) - (SHINGLE_WORDS - 1), F.lit(1)))
        return F.transform(first, lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)))

    # The one-element array binds the word hashes, which are then computed once.
    hashes = F.transform(F.array(words), shingles)[0]
    return F.when(trimmed == "", F.array().cast("array<bigint>")).otherwise(_bottom(F.array_distinct(hashes)))


def merge_sketches(a: str | Column, b: str | Column) -> Column:
    """The sketch of the union of two texts' shingles."""
    return _bottom(F.array_union(a, b))


def resemblance(a: str | Column, b: str | Column) -> Column:
    """The estimated Jaccard similarity of two shingle sets; two empty ones are alike."""
    both = F.array_intersect(F.array_intersect(merge_sketches(a, b), a), b)
    return F.coalesce(F.try_divide(F.size(both), F.size(merge_sketches(a, b))), F.lit(1.0))


def distinct_shingles(a: str | Column) -> Column:
    """The estimated number of distinct shingles, exact below the sketch size."""
    largest = F.element_at(a, -1).cast("double") / 2.0**64 + 0.5
    return F.when(F.size(a) < SKETCH_SIZE, F.size(a).cast("double")).otherwise((SKETCH_SIZE - 1) / largest)


def containment(a: str | Column, b: str | Column) -> Column:
    """The estimated share of a's shingles that b has too; an empty set is contained."""
    common = resemblance(a, b) * distinct_shingles(merge_sketches(a, b))
    return F.least(F.lit(1.0), F.coalesce(F.try_divide(common, distinct_shingles(a)), F.lit(1.0)))


def fingerprint_text(sketch: str | Column) -> Column:
    """A sketch as text, sixteen hexadecimal digits to a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")


@dataclass
class TextOrder:
    """The window over texts in ascending id, the columns it needs, and the rows that are not copies."""

    window: WindowSpec
    columns: tuple[str, ...]
    own: Column


def with_next_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, TextOrder]:
    """Each document's text beside the next one's, in ascending id; the first follows the last.

    The ids' quantiles cut the order into many ranges of like size.  The first text
    of each range is copied to the end of the one before, so that a window over one
    range at a time sees every neighbour and the texts move once.  Null texts count
    as empty; null ids come first; rows that repeat an id are ordered by a hash of the text.  The
    result still holds the copies: leave them out with ``own`` when nothing more is
    to be taken from a neighbour.
    """
    key = F.coalesce(F.col(id_col), F.lit(-(2**63))).cast("long")
    rows = docs.select(id_col, F.coalesce(text_col, F.lit("")).alias("text"), key.alias("_key"))
    side = math.ceil(math.sqrt(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    shares = [i / side**2 for i in range(1, side**2)]
    least, inner = docs.select(key.alias("_key")).agg(F.min("_key"), F.percentile_approx("_key", shares, 100 * side**2)).first()
    bounds = sorted({least, *(inner or [])}) if least is not None else [0]

    # A row's range is found among every side-th bound, then among those that follow it.
    chunks = [bounds[i : i + side] for i in range(0, len(bounds), side)]

    def literal(values: list[int]) -> Column:
        return F.array(*(F.lit(v).cast("long") for v in values))

    chunk = F.size(F.filter(literal([c[0] for c in chunks]), lambda b: b <= F.col("_key"))) - 1
    rows = rows.withColumn("_chunk", chunk)
    near = F.element_at(F.array(*(literal(c) for c in chunks)), F.col("_chunk") + 1)
    own_range = F.col("_chunk") * side + F.size(F.filter(near, lambda b: b <= F.col("_key"))) - 1
    places = F.when(
        F.array_contains(near, F.col("_key")),
        F.array(
            F.struct(own_range.alias("range"), F.lit(0).alias("copy")),
            F.struct(F.when(own_range == 0, len(bounds) - 1).otherwise(own_range - 1).alias("range"), F.lit(1).alias("copy")),
        ),
    ).otherwise(F.array(F.struct(own_range.alias("range"), F.lit(0).alias("copy"))))
    rows = rows.withColumn("_place", F.explode(places)).select(
        id_col, "text", "_key", F.col("_place.range").alias("_range"), F.col("_place.copy").alias("_copy"), F.xxhash64("text").alias("_tie")
    )
    columns = ("_range", "_copy", "_key", "_tie")
    window = Window.partitionBy("_range").orderBy("_copy", "_key", "_tie")
    return rows.withColumn("next_text", F.lead("text").over(window)), TextOrder(window, columns, F.col("_copy") == 0)
