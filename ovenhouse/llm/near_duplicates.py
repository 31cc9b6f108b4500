"""Near-duplicate documents by fast similarity sketching, banding and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ovenhouse.llm.components import connected_components
from ovenhouse.llm.textscan import blocks, mix, seeds, shingle_sets
from ovenhouse.llm.worker_memory import lean
from ovenhouse.operators.checkpoints import reliable_checkpoint

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 50, 7  # texts of similarity 0.75 share a band with probability 0.999
COORDINATES = 704  # the bands take the first ones, estimates of similarity take all
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_ROUND_SEEDS = seeds(2 * COORDINATES, salt=2)
_ROW_STEP = np.uint64(0x9FB21C651E98DF25)


def sketches(sets: list[np.ndarray], coordinates: int = COORDINATES) -> np.ndarray:
    """Fast similarity sketches (Dahlgaard, Knudsen, Thorup 2017) of sets of 64-bit hashes.

    In each of the first ``coordinates`` rounds every element falls into one hashed
    coordinate; in round ``coordinates + j`` all fall into coordinate ``j``.  A
    coordinate keeps its least value, of the first round that reached it.  A set is
    done after the round that fills its last coordinate, so large sets take one or
    two rounds.  Two sets agree in a coordinate with probability equal to their
    Jaccard similarity.  An empty set keeps every coordinate unfilled.
    """
    sketch = np.full((len(sets), coordinates), _EMPTY)
    flat = sketch.reshape(-1)
    elements = np.concatenate([*sets, np.zeros(0, dtype=np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    for r in range(2 * coordinates):
        if not len(elements):
            break
        h = mix(elements ^ _ROUND_SEEDS[r])
        into = ((h >> np.uint64(32)) * np.uint64(coordinates) >> np.uint64(32)).astype(np.int64) if r < coordinates else r - coordinates
        np.minimum.at(flat, owner * coordinates + into, np.uint64(r << 32) | (h & np.uint64(0xFFFFFFFF)))
        if r < 8 or r % 8 == 0 or r >= coordinates:
            open_ = (sketch == _EMPTY).any(axis=1)[owner]
            elements, owner = elements[open_], owner[open_]
    return sketch


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]), pa.array(rows.view(np.int64).ravel()))


def _short_sketches(sketch: np.ndarray) -> np.ndarray:
    """Two bits of each coordinate, 32 coordinates to a number."""
    bits = (sketch & np.uint64(3)).reshape(len(sketch), -1, 32)
    return np.bitwise_or.reduce(bits << (np.arange(32, dtype=np.uint64) * np.uint64(2)), axis=2)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            sets = shingle_sets(block, SHINGLE_WORDS)
            sketch = sketches(sets)
            bands = sketch[:, : BANDS * BAND_ROWS].reshape(len(sets), BANDS, BAND_ROWS)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS)).copy()
            for row in range(BAND_ROWS):
                keys = mix(keys * _ROW_STEP + bands[:, :, row])
            digest = [np.array([mix(s ^ seed).sum(dtype=np.uint64) for s in sets], dtype=np.uint64).view(np.int64) for seed in _ROUND_SEEDS[:2]]
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(block.first, len(block)), pa.array([len(s) for s in sets], pa.int64()), *map(pa.array, digest),
                _lists(keys), _lists(_short_sketches(sketch)),
            ], names=["id", "n_shingles", "digest_a", "digest_b", "bands", "short"])


def _compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each text with the one that leads its group; rows come sorted, the leader first."""
    group, leader = None, None
    for batch in batches:
        for block in blocks(batch.column("text")):
            rows = batch.slice(block.first, len(block))
            keys = zip(rows.column("a").to_pylist(), rows.column("salt").to_pylist(), strict=True)
            found = []
            for key, b, s in zip(keys, rows.column("b").to_pylist(), shingle_sets(block, SHINGLE_WORDS), strict=True):
                if key != group:
                    group, leader = key, s
                else:
                    common = len(np.intersect1d(leader, s, assume_unique=True))
                    found.append((key[0], b, common, len(leader) + len(s) - common))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["a", "b", "common", "total"])


#: Tables of up to so many rows of a few numbers go to all executors, in about 60 MB, to meet texts there.
BROADCAST_ROWS = 1 << 20


def _to_texts(numbers: DataFrame, rows: int) -> DataFrame:
    """``numbers`` for a join with texts: broadcast if they are few, else both sides are shuffled."""
    return F.broadcast(numbers) if rows <= BROADCAST_ROWS else numbers


def compare_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Exact shingle counts of pairs of texts: ``a``, ``b``, ``common`` and ``total`` (of the union).

    ``pairs`` has distinct ``a``, ``b`` and ``parts``, the number of tasks over which
    the partners of ``a`` are dealt.  Each text travels to its group; a task reads
    one text after the other and keeps only the leader's set.
    """
    dealt = pairs.select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("salt"))
    members = dealt.select(F.col("b").alias("id"), "a", "salt", "b")
    leaders = dealt.select(F.col("a").alias("id"), "a", "salt", F.lit(None).cast("long").alias("b")).distinct()
    sent = _to_texts(members.union(leaders), pairs.count()).join(texts, "id").select("a", "salt", "b", "text")
    return sent.repartition("a", "salt").sortWithinPartitions("a", "salt", "b").mapInArrow(lean(_compare_batches), "a long, b long, common long, total long")


def _may_be_similar(similarity: float) -> Column:
    """Whether the short sketches ``p.short`` and ``q.short`` allow the similarity.

    Coordinates of similar texts differ in two bits with probability
    (1 - similarity) * 3 / 4.  A pair is given up when it differs in over 3.5
    standard deviations more, which befalls one pair in 4,000 at that similarity
    and hardly any above it.
    """
    p = (1 - similarity) * 3 / 4
    most = int(COORDINATES * p + 3.5 * math.sqrt(COORDINATES * p * (1 - p)))
    differing = []
    for i in range(COORDINATES // 32):
        x = F.col("p.short")[i].bitwiseXOR(F.col("q.short")[i])
        differing.append(F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555))))
    return reduce(Column.__add__, differing) <= most


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The class of each document under links between texts of ``percent`` similarity or more.

    A text's set holds its distinct shingles of five words (A-Z lower-cased, split at
    ASCII white space); a shorter text makes one shingle, and a text without words
    links with nothing.  Returns one row per row of ``docs``: its id, ``n_shingles``,
    ``component_id`` (the smallest id reachable over links) and ``kept`` (whether that
    is its own).  Rows that repeat an id count as one document.  A null id links with
    nothing and is kept.  Other columns are not read.

    1. Texts with equal sets form one class each; only its smallest id goes on.
    2. Texts that share a band of their sketches are candidates.  Each is compared
       with the smallest id it shares a band with, which joins most copies of a
       text at a cost that grows with their number alone.
    3. In bands that still hold several components, pairs across components are
       compared unless sizes or short sketches rule them out.

    All comparisons count whole shingle sets.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    schema = "id long, n_shingles long, digest_a long, digest_b long, bands array<long>, short array<long>"
    sketched = reliable_checkpoint(texts.mapInArrow(lean(_sketch_batches), schema))
    texts = texts.where("id is not null and text is not null")
    equal = ["digest_a", "digest_b", "n_shingles"]
    least = F.min(F.struct("id", "bands", "short")).alias("least")
    distinct = reliable_checkpoint(sketched.where("id is not null and n_shingles > 0").groupBy(*equal).agg(least).select(*equal, "least.*"))
    classes = distinct.select(*equal, F.col("id").alias("same"))
    if not distinct.groupBy("id").count().where("count > 1").isEmpty():
        distinct = reliable_checkpoint(distinct.dropDuplicates(["id"]))

    in_band = distinct.select("id", F.explode("bands").alias("band"))
    shared = in_band.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("size")).where("size > 1")
    in_band = reliable_checkpoint(in_band.join(shared, "band"))
    # Only these texts are ever compared; taken out once, the others need not move again.
    # Ids and pairs are written before they meet texts: Spark then knows how small they are.
    candidates = reliable_checkpoint(in_band.select("id").distinct())
    texts = reliable_checkpoint(texts.join(candidates, "id", "left_semi"))
    parts = F.expr("1 + max(size) div 512").alias("parts")
    to_first = in_band.where("id != first").groupBy(F.col("id").alias("b")).agg(F.min("first").alias("a"), parts)
    to_first = reliable_checkpoint(to_first)
    similar = f"100 * common >= {percent} * total"
    links = reliable_checkpoint(compare_pairs(to_first, texts).where(similar).select("a", "b"))

    found = connected_components(links).withColumnRenamed("node", "id")
    placed = in_band.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    several = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    open_ = reliable_checkpoint(placed.join(several, "band", "left_semi").join(distinct, "id"))
    pairs = open_.alias("p").join(open_.alias("q"), "band").where(
        (F.col("p.component") != F.col("q.component"))
        & (F.col("p.id") < F.col("q.id"))
        & F.expr(f"100 * least(p.n_shingles, q.n_shingles) >= {percent} * greatest(p.n_shingles, q.n_shingles)")
        & _may_be_similar(percent / 100)
        & F.expr("array_intersect(p.bands, q.bands)[0] = band")  # each pair in one band only
    )
    pairs = reliable_checkpoint(pairs.select(F.col("p.id").alias("a"), F.col("q.id").alias("b"), F.expr("1 + p.size div 512").alias("parts")))
    more = compare_pairs(pairs, texts).where(similar).select("a", "b")

    found = connected_components(links.union(more)).withColumnRenamed("node", "same")
    result = sketched.select("id", *equal).join(classes, equal, "left").join(found, "same", "left")
    component = F.coalesce("component", "same", "id")
    return result.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each class of near copies: the one with the smallest id.

    Of rows that repeat an id one stays; rows with a null id all stay.  Columns stay
    as they are.
    """
    classes = reliable_checkpoint(near_duplicates(docs, percent, id_col, text_col).select(id_col, "kept"))
    repeated = classes.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.count("*").alias("_rows"), F.first("kept").alias("_kept")).where("_rows > 1")
    dropped = classes.where("not kept").select(id_col)
    single = docs.join(_to_texts(dropped, dropped.count()), id_col, "left_anti")
    if not repeated.isEmpty():
        once = docs.join(repeated.where("_kept").select(id_col), id_col, "left_semi").dropDuplicates([id_col])
        single = single.join(repeated.select(id_col), id_col, "left_anti").unionByName(once)
    return single.select(*docs.columns)
