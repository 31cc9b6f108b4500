"""Token ids in compact binary files: patched frame-of-reference blocks.

A file holds the ids of consecutive documents in blocks of 1,024.  From each
block its smallest id is subtracted; the differences are packed with as many
bits as nine tenths of them need, and the high bits of the rest go to a list of
exceptions.  Positions of all blocks are indexed, so any range of ids can be read
without decoding what lies before it.

Layout, all numbers little-endian: the magic word, the length of each
array in ``_PARTS`` as int64, then these arrays.  A block's 1,024 differences are laid out as 32 rows of
32 lanes; each lane's 32 values share ``width`` consecutive 32-bit words.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ovenhouse.llm.token_ids import encode_column
from ovenhouse.llm.worker_memory import lean

BLOCK = 1024
FILE_IDS = 1 << 22
_MAGIC = b"PFORIDS1"
_COVERED = BLOCK * 9 // 10
_PARTS = {
    "doc_id": "<i8", "doc_known": "u1", "doc_end": "<i8", "low": "<u4", "width": "u1", "word_start": "<i8",
    "patch_start": "<i8", "patch_at": "<u2", "patch_high": "<u4", "words": "<u4",
}


def pack_ids(ids: np.ndarray) -> dict[str, np.ndarray]:
    """The block arrays of a sequence of ids."""
    count = -(-len(ids) // BLOCK)
    padded = np.concatenate([ids, np.repeat(ids[-1:], count * BLOCK - len(ids))]).astype(np.uint32).reshape(count, BLOCK)
    low = padded.min(axis=1) if count else np.zeros(0, np.uint32)
    rest = padded - low[:, None]
    covered = np.partition(rest, _COVERED, axis=1)[:, _COVERED] if count else low
    width = np.ceil(np.log2(covered.astype(np.float64) + 1)).astype(np.uint8)
    word_start = np.append(0, np.cumsum(width.astype(np.int64) * 32))
    high = (rest.astype(np.uint64) >> width[:, None].astype(np.uint64)).astype(np.uint32)
    block, at = np.nonzero(high)
    words = np.zeros(word_start[-1], dtype=np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        which = np.flatnonzero(width == w)
        lanes = (rest[which] & np.uint32((1 << w) - 1)).reshape(-1, 32, 32)
        packed = np.zeros((len(which), w, 32), dtype=np.uint32)
        for row in range(32):
            word, shift = divmod(row * w, 32)
            packed[:, word] |= lanes[:, row] << np.uint32(shift)
            if shift + w > 32:
                packed[:, word + 1] |= lanes[:, row] >> np.uint32(32 - shift)
        words[(word_start[which][:, None] + np.arange(32 * w)).ravel()] = packed.ravel()
    return {
        "low": low, "width": width, "word_start": word_start, "patch_start": np.searchsorted(block, np.arange(count + 1)),
        "patch_at": at, "patch_high": high[block, at], "words": words,
    }


def unpack_ids(parts: dict[str, np.ndarray], first: int, last: int) -> np.ndarray:
    """The ids of blocks ``first`` up to, not including, ``last``."""
    width, low = parts["width"][first:last], parts["low"][first:last]
    out = np.zeros((len(width), 32, 32), dtype=np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        which = np.flatnonzero(width == w)
        starts = parts["word_start"][first + which]
        packed = parts["words"][starts[:, None] + np.arange(32 * w)].reshape(-1, w, 32)
        mask = np.uint32((1 << w) - 1)
        for row in range(32):
            word, shift = divmod(row * w, 32)
            value = packed[:, word] >> np.uint32(shift)
            if shift + w > 32:
                value = value | packed[:, word + 1] << np.uint32(32 - shift)
            out[which, row] = value & mask
    flat = out.reshape(len(width), BLOCK)
    patches = slice(parts["patch_start"][first], parts["patch_start"][last])
    block = np.repeat(np.arange(len(width)), np.diff(parts["patch_start"][first : last + 1]))
    flat[block, parts["patch_at"][patches]] |= parts["patch_high"][patches] << width[block].astype(np.uint32)
    return (flat + low[:, None]).ravel()


def to_bytes(doc_ids: list[int | None], texts: list[np.ndarray]) -> bytes:
    """A whole file: documents' ids with their token ids."""
    parts = pack_ids(np.concatenate(texts)) | {
        "doc_id": np.array([0 if d is None else d for d in doc_ids], dtype=np.int64),
        "doc_known": np.array([d is not None for d in doc_ids]),
        "doc_end": np.cumsum([len(t) for t in texts]),
    }
    arrays = [np.asarray(parts[name]).astype(kind) for name, kind in _PARTS.items()]
    return b"".join([_MAGIC, np.array([len(a) for a in arrays], dtype="<i8").tobytes(), *(a.tobytes() for a in arrays)])


def from_bytes(content: bytes) -> dict[str, np.ndarray]:
    """The arrays of a file, without decoding its ids."""
    if content[: len(_MAGIC)] != _MAGIC:
        raise ValueError("not a token file")
    counts = np.frombuffer(content, "<i8", len(_PARTS), len(_MAGIC))
    parts, at = {}, len(_MAGIC) + counts.nbytes
    for (name, kind), n in zip(_PARTS.items(), counts.tolist(), strict=True):
        parts[name] = np.frombuffer(content, kind, n, at)
        at += parts[name].nbytes
    return parts


def read_range(parts: dict[str, np.ndarray], start: int, stop: int) -> np.ndarray:
    """Ids ``start`` up to ``stop`` of a file, decoding only the blocks that hold them."""
    if stop <= start:
        return np.zeros(0, dtype=np.uint32)
    first = start // BLOCK
    return unpack_ids(parts, first, -(-stop // BLOCK))[start - first * BLOCK : stop - first * BLOCK]


def _store(uri: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
    special_tokens: bool = False,
) -> None:
    """Encodes all documents in ascending order of their ids and writes them to token files.

    ``folder`` must be new and shared by all executors.  Every task sorts one range
    of ids and writes files of about four million token ids; each file appears
    under its name only when complete, and a repeated task writes the same names.
    The table ``<folder>/files`` lists them.  A null or empty text has the end id
    alone.  Rows with a null id come first; repeated ids keep a row each.  Document
    ids are integers.  Other columns are not read.  A special token's string inside a
    text is ordinary text unless ``special_tokens`` is set.
    """

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(f"{root}/tokens")
        task = TaskContext.get().partitionId()
        ids: list[Any] = []
        texts: list[np.ndarray] = []
        files: list[tuple[str, int, int]] = []
        held = 0

        def close() -> None:
            name = f"{root}/tokens/{task:07d}-{len(files):07d}.ids"
            part = f"{name}.{uuid.uuid4().hex}"
            with store.open_output_stream(part) as out:
                out.write(to_bytes(ids, texts))
            store.move(part, name)
            files.append((name.removeprefix(f"{root}/"), len(ids), held))

        for batch in batches:
            keys = batch.column(0)
            for row, tokens in encode_column(batch.column(1), tokenizer, end_id, special_tokens):
                ids.append(keys[row].as_py())
                texts.append(tokens)
                held += len(tokens)
                if held >= FILE_IDS:
                    close()
                    ids, texts, held = [], [], 0
        if ids:
            close()
        if files:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*files, strict=True)], names=["file", "documents", "ids"])

    ordered = docs.select(F.col(id_col).cast("long"), text_col).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col)
    ordered.mapInArrow(lean(tasks, (tokenizer, special_tokens)), "file string, documents long, ids long").write.parquet(f"{folder}/files")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder of token files, decoded.

    One row per document: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (unsigned little-endian 32-bit numbers).  An empty
    folder gives no rows.
    """
    files = spark.read.parquet(f"{folder}/files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    listed = files.select("file", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("start"))

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        for batch in batches:
            for file, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                with store.open_input_file(f"{root}/{file}") as source:
                    parts = from_bytes(source.read())
                ends = parts["doc_end"]
                starts = np.append(0, ends[:-1])
                low = 0
                while low < len(ends):
                    high = max(low + 1, int(np.searchsorted(ends, starts[low] + (FILE_IDS >> 2), side="right")))
                    raw = read_range(parts, int(starts[low]), int(ends[high - 1])).astype("<u4").tobytes()
                    cuts = ((np.append(starts[low:high], ends[high - 1]) - starts[low]) * 4).tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(parts["doc_id"][low:high], mask=parts["doc_known"][low:high] == 0),
                        pa.array(starts[low:high] + start), pa.array(ends[low:high] - starts[low:high]),
                        pa.array([raw[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary()),
                    ], names=["doc_id", "start", "n_tokens", "ids"])
                    low = high

    spread = listed.repartition(max(1, files.count()))
    return spread.mapInArrow(tasks, "doc_id long, start long, n_tokens long, ids binary")
