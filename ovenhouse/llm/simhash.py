"""Near copies by SimHash: fingerprints that differ in few bits, found over deletion-variant signatures."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenhouse.llm.components import component_of, connected_components
from ovenhouse.llm.textscan import LOWER, SPACED_WORD, Block, blocks
from ovenhouse.llm.worker_memory import lean
from ovenhouse.operators.checkpoints import reliable_checkpoint

SHINGLE_WORDS = 3
MOST_BITS = 3
#: Above this many fingerprints a signature's group is no longer compared pair by pair.
CROWD = 256
_HASHES_AT_ONCE = 1 << 16


def text_fingerprints(block: Block) -> np.ndarray:
    """The 64-bit SimHash of each text: a bit is set where over half of its shingles' hashes set it.

    Shingles are three words joined by spaces, A-Z lower-cased, repeats included; a
    shorter text makes one shingle, and a text without words has fingerprint 0.
    """
    texts = block.single_spaced(LOWER)
    starts, ends, first_word = texts.spans(SPACED_WORD)
    words = np.diff(first_word)
    shingles = np.where(words > 0, np.maximum(words - (SHINGLE_WORDS - 1), 1), 0)
    owner = np.repeat(np.arange(len(words)), shingles)
    first = np.arange(len(owner)) + np.repeat(first_word[:-1] - (np.cumsum(shingles) - shingles), shingles)
    last = np.minimum(first + SHINGLE_WORDS - 1, first_word[owner + 1] - 1)
    data = memoryview(texts.data)
    ones = np.zeros((len(words), 64), dtype=np.int64)
    for at in range(0, len(owner), _HASHES_AT_ONCE):
        some = slice(at, at + _HASHES_AT_ONCE)
        spans = zip(starts[first[some]].tolist(), ends[last[some]].tolist(), strict=True)
        hashes = np.fromiter((xxhash.xxh64_intdigest(data[a:b], 42) for a, b in spans), dtype=">u8", count=len(owner[some]))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1)
        own, begin = np.unique(owner[some], return_index=True)
        ones[own] += np.add.reduceat(bits, begin, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > shingles[:, None], axis=1).view(">u8").ravel().astype(np.uint64)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(1)):
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(block.first, len(block)), pa.array(text_fingerprints(block).view(np.int64))], names=["id", "fingerprint"]
            )


def _differing(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def _signatures() -> Column:
    """For each half of ``fingerprint`` and each of its bits: the half without that bit, with the bit's number above it.

    Of two fingerprints that differ in at most three bits, one half differs in at most
    one, so they share the signature that leaves this bit out.
    """

    def signature(bit: Column) -> Column:
        half = F.when(bit < 32, F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).otherwise(F.shiftrightunsigned("fingerprint", 32))
        return half.bitwiseAND(F.expr("~shiftleft(1L, cast(bit % 32 as int))")).bitwiseOR(F.expr("shiftleft(bit, 32)"))

    return signature(F.col("bit")).alias("signature")


def _within(bits: int) -> Column:
    """All 64-bit numbers that differ from ``fingerprint`` in at most ``bits`` (1 or 2) bits."""
    masks = [0, *(1 << i for i in range(64)), *((1 << i) | (1 << j) for i in range(64) for j in range(i) if bits == 2)]
    signed = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    return F.transform(F.lit(signed), lambda m: F.col("fingerprint").bitwiseXOR(m))


def _crowd_links(crowded: DataFrame, found: DataFrame) -> DataFrame:
    """The links that crowded signature groups still lack, without comparing all pairs.

    Two fingerprints within three bits have a number between them, one bit from the
    one and two from the other.  All fingerprints of a group list the numbers within
    one bit; those outside the group's largest component also list the numbers within
    two.  At each number all that meet there link to one that is within one bit of it.
    """
    placed = component_of(crowded, found, "fingerprint")
    sizes = placed.groupBy("signature", "component").agg(F.count("*").alias("members"))
    main = sizes.groupBy("signature").agg(F.max_by("component", F.struct("members", "component")).alias("main"), F.count("*").alias("components"))
    open_ = reliable_checkpoint(placed.join(main.where("components > 1"), "signature").select("fingerprint", (F.col("component") != F.col("main")).alias("apart")))
    if open_.isEmpty():
        return open_.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    near = open_.select("fingerprint").distinct().select("fingerprint", F.explode(_within(1)).alias("number"))
    far = open_.where("apart").select("fingerprint").distinct().select("fingerprint", F.explode(_within(2)).alias("number"))
    hubs = near.groupBy("number").agg(F.min("fingerprint").alias("hub")).hint("merge")
    return near.union(far).join(hubs, "number").where("fingerprint != hub").select(F.col("fingerprint").alias("a"), F.col("hub").alias("b")).distinct()


def link_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Components of distinct 64-bit fingerprints under links of at most three differing bits.

    ``fingerprints`` has one column, ``fingerprint``.  Returns ``node`` and
    ``component`` for those that have a link.
    """
    signed = fingerprints.select("fingerprint", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(63).cast("long"))).alias("bit")).select("fingerprint", _signatures())
    shared = signed.groupBy("signature").agg(F.min("fingerprint").alias("first"), F.count("*").alias("size")).where("size > 1")
    # Spark takes the 64 signatures of a fingerprint for no larger than the fingerprint
    # and would broadcast them all, so the joins on listed numbers name their method.
    members = reliable_checkpoint(signed.join(shared.hint("merge"), "signature"))
    few = members.where(F.col("size") <= CROWD).select("signature", "fingerprint").hint("merge")
    pairs = few.withColumnRenamed("fingerprint", "a").join(few.withColumnRenamed("fingerprint", "b"), "signature").where(F.col("a") < F.col("b"))
    pairs = pairs.where(_differing("a", "b") <= MOST_BITS).select("a", "b")
    crowded = members.where(F.col("size") > CROWD)
    to_first = crowded.where(_differing("fingerprint", "first") <= MOST_BITS).select(F.col("fingerprint").alias("a"), F.col("first").alias("b"))
    links = reliable_checkpoint(pairs.union(to_first).where("a != b").distinct())
    found = connected_components(links)
    more = reliable_checkpoint(_crowd_links(crowded.select("signature", "fingerprint"), found))
    return found if more.isEmpty() else connected_components(links.union(more))


def simhash_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's SimHash fingerprint and its class of near copies.

    Fingerprints that differ in at most three bits link.  A null text counts as empty;
    texts without words have fingerprint 0, which links like any other.  Returns one row
    per row of ``docs``: its id, ``fingerprint`` (64 bits in a long) and ``component_id``,
    the smallest id in the component (null ids aside).  Rows that repeat an id are
    judged by their own texts.  Other columns are not read; an empty table gives no rows.
    """
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("fingerprint", T.LongType())])
    found = reliable_checkpoint(docs.select(id_col, text_col).mapInArrow(lean(_fingerprint_batches), schema))
    distinct = reliable_checkpoint(found.groupBy("fingerprint").agg(F.min("id").alias("first"), F.count("*").alias("rows")))
    placed = reliable_checkpoint(component_of(distinct, link_fingerprints(distinct.select("fingerprint")), "fingerprint"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = reliable_checkpoint(placed.join(least, "component").select("fingerprint", "rows", "component_id"))
    # At most 1,000 fingerprints can hold over a thousandth of the rows each; they are
    # broadcast, so that no large group of equal texts meets in one task.
    large = classes.where(F.col("rows") > found.count() / 1000).select("fingerprint", "component_id")
    joined = found.join(F.broadcast(large), "fingerprint").unionByName(
        found.join(F.broadcast(large), "fingerprint", "left_anti").join(classes.select("fingerprint", "component_id"), "fingerprint")
    )
    return joined.select(F.col("id").alias(id_col), "fingerprint", "component_id")
