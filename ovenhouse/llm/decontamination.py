"""Finding benchmark passages in training documents, and removing them."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ovenhouse.llm.textscan import PLAIN_WORD, Block, blocks, sequence_hash, window_starts
from ovenhouse.llm.worker_memory import Task, lean
from ovenhouse.operators.checkpoints import reliable_checkpoint

WINDOW_WORDS = 10
#: Benchmark windows that go to the executors at once, about 100 bytes each.  A
#: larger benchmark takes several passes over the documents.
BROADCAST_WINDOWS = 500_000
_FILTER_BITS = 24


class _Text:
    """A block's words: lower-cased runs of ASCII letters, digits and non-ASCII characters."""

    def __init__(self, block: Block) -> None:
        self.block = block
        self.starts, self.ends, self.first = block.spans(PLAIN_WORD)
        self.hashes = block.span_hash(block.prefix_hash(), self.starts, self.ends)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First words, texts and hashes of all windows of ``length`` words."""
        at, counts = window_starts(self.first, length)
        return at, np.repeat(np.arange(len(self.block)), counts), sequence_hash(self.hashes, at, length)

    def wording(self, at: int, length: int) -> bytes:
        spans = zip(self.starts[at : at + length].tolist(), self.ends[at : at + length].tolist(), strict=True)
        return b" ".join(self.block.data[a:b].tobytes() for a, b in spans).lower()


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        items = batch.column(0).to_pylist()
        for block in blocks(batch.column(1)):
            text = _Text(block)
            sizes = np.diff(text.first)
            rows = [
                (length, h, items[block.first + t], text.wording(a, length))
                for length in range(1, WINDOW_WORDS + 1)
                for a, t, h in zip(*(x.tolist() for x in text.windows(length)), strict=True)
                if length == min(sizes[t], WINDOW_WORDS)
            ]
            if rows:
                lengths, hashes, names, wordings = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(lengths), pa.array(np.array(hashes, dtype=np.uint64).view(np.int64)), pa.array(names, pa.string()), pa.array(wordings)],
                    names=["length", "hash", "item", "wording"],
                )


class _Windows:
    """Benchmark windows, found by hash and confirmed by wording."""

    def __init__(self, rows: list) -> None:
        self.items: dict[bytes, set[str]] = {}
        hashes: dict[int, list[int]] = {}
        for length, h, item, wording in rows:
            self.items.setdefault(bytes(wording), set()).add(item)
            hashes.setdefault(length, []).append(h)
        self.hashes = {n: np.unique(np.array(h, dtype=np.int64).view(np.uint64)) for n, h in hashes.items()}

    def mark(self, text: _Text, inside: np.ndarray, items: list[set[str]]) -> None:
        """Marks the words inside any window, and adds the items whose windows occur in each text."""
        likely = np.zeros(1 << _FILTER_BITS, dtype=bool)
        for known in self.hashes.values():
            likely[known >> np.uint64(64 - _FILTER_BITS)] = True
        for length, known in self.hashes.items():
            at, of, h = text.windows(length)
            near = np.flatnonzero(likely[h >> np.uint64(64 - _FILTER_BITS)])
            near = near[np.isin(h[near], known)]
            for a, t in zip(at[near].tolist(), of[near].tolist(), strict=True):
                if found := self.items.get(text.wording(a, length)):
                    items[t] |= found
                    inside[a : a + length] = True

def _parts(benchmark: DataFrame, item_col: str, text_col: str, least_words: int = 1) -> list[DataFrame]:
    """The benchmark's windows of at least so many words, in parts of bounded size."""
    items = benchmark.select(F.col(item_col).cast("string"), text_col).where(F.col(item_col).isNotNull())
    windows = items.mapInArrow(_item_windows, "length long, hash long, item string, wording binary")
    windows = reliable_checkpoint(windows.where(F.col("length") >= least_words).distinct())
    parts = -(-windows.count() // BROADCAST_WINDOWS)
    return [windows.where(F.pmod("hash", F.lit(parts)) == part) for part in range(parts)]


def _scan_parts(docs: DataFrame, parts: list[DataFrame], scan: Callable[[Broadcast[_Windows]], Task], write_last: bool = False) -> DataFrame:
    """``docs`` after a scan for each part; each result is written before the next part is loaded, so memory holds one part."""
    schema = docs.schema
    for i, part in enumerate(parts):
        shared = docs.sparkSession.sparkContext.broadcast(_Windows(part.collect()))
        docs = docs.mapInArrow(lean(scan(shared)), schema)
        if write_last or i < len(parts) - 1:
            docs = reliable_checkpoint(docs)
            shared.destroy()
    return docs


def _runs(inside: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], inside.astype(np.int8), [0]])))
    return list(zip(edges[0::2].tolist(), edges[1::2].tolist(), strict=True))


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """What each document shares with a benchmark.

    A window is ten consecutive words of an item, or a whole shorter item.  Returns
    one row per document: its id, ``n_words``, ``n_hit`` (words inside any window),
    ``items`` (ids, as sorted strings, of items with a window in the text) and
    ``spans`` (word positions of the shared passages, end exclusive).  Null and
    empty texts have no words; items without id or words have no windows; repeated
    rows are judged one by one; other columns are not read.
    """
    result = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).withColumns({
        "n_words": F.lit(None).cast("long"), "items": F.array().cast("array<string>"), "spans": F.array().cast("array<array<int>>"),
    })
    schema = result.schema

    def scan(shared: Broadcast[_Windows]) -> Task:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in blocks(batch.column(1)):
                    rows, text = batch.slice(block.first, len(block)), _Text(block)
                    inside = np.zeros(len(text.starts), dtype=bool)
                    items = [set(i) for i in rows.column(3).to_pylist()]
                    for first, spans in zip(text.first.tolist(), rows.column(4).to_pylist(), strict=False):
                        for a, b in spans:
                            inside[first + a : first + b] = True
                    shared.value.mark(text, inside, items)
                    cuts = zip(text.first[:-1], text.first[1:], strict=True)
                    yield pa.RecordBatch.from_arrays([
                        rows.column(0), rows.column(1), pa.array(np.diff(text.first)), pa.array([sorted(i) for i in items], pa.list_(pa.string())),
                        pa.array([_runs(inside[a:b]) for a, b in cuts], pa.list_(pa.list_(pa.int32()))),
                    ], names=schema.names)

        return task

    parts = _parts(benchmark, item_col, item_text_col)
    result = _scan_parts(result, parts or [benchmark.limit(0)], scan)
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s[1] - s[0])
    return result.select(F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), "items", "spans")


def remove_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, whole_documents: bool = True, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    least_words: int = 1,
) -> DataFrame:
    """``docs`` without the documents that hold a benchmark window, or without the shared passages alone.

    Windows of fewer than ``least_words`` words, which are whole short items, do not count.
    Cutting is repeated until no window is left, as a cut joins the words around it.
    All columns and all other rows stay as they are.
    """
    at, mark = docs.columns.index(text_col), f"cut_{uuid.uuid4().hex}"

    def scan(shared: Broadcast[_Windows]) -> Task:
        def cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
            kept: list[str | None] = texts.to_pylist()
            hit = np.zeros(len(texts), dtype=bool)
            for block in blocks(texts):
                text = _Text(block)
                inside = np.zeros(len(text.starts), dtype=bool)
                shared.value.mark(text, inside, [set() for _ in range(len(block))])
                for t, (a, b) in enumerate(zip(text.first[:-1], text.first[1:], strict=True)):
                    if runs := _runs(inside[a:b]):
                        hit[block.first + t] = True
                        edges = [block.starts[t], *(e for x, y in runs for e in (text.starts[a + x], text.ends[a + y - 1])), block.ends[t]]
                        kept[block.first + t] = b"".join(block.data[x:y].tobytes() for x, y in zip(edges[0::2], edges[1::2], strict=True)).decode()
            return pa.array(kept, texts.type), hit

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts, hit = cut(batch.column(at))
                if whole_documents:
                    yield batch.filter(pa.array(~hit))
                    continue
                changed = hit
                while hit.any():
                    texts, hit = cut(texts)
                batch = batch.set_column(at, batch.schema.field(at), texts)
                if batch.schema.names[-1] == mark:
                    flags = pa.array(changed | batch.column(mark).to_numpy(zero_copy_only=False))
                    batch = batch.set_column(batch.num_columns - 1, batch.schema.field(mark), flags)
                yield batch

        return task

    parts = _parts(benchmark, item_col, item_text_col, least_words)
    if whole_documents or len(parts) < 2:
        return _scan_parts(docs, parts, scan)
    while True:
        docs = _scan_parts(docs.withColumn(mark, F.lit(False)), parts, scan, write_last=True)
        if docs.where(mark).isEmpty():
            return docs.drop(mark)
