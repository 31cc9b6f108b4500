"""Packing tokenized documents into training sequences by multiway differencing.

Each task packs its own documents in groups of about a million tokens.  Full
sequences are cut from long documents; the remainders of a group are spread over
windows by the Karmarkar-Karp differencing method, which merges partial
partitions so that the heavy windows of one meet the light windows of the other.
The number of windows rises until none exceeds the capacity.  The lightest
windows are then taken apart to fill the small gaps of the others, so every
sequence is exactly full.  What is left moves on to the next group; the last
rest of a task becomes sequences whose lengths are powers of two, which need no
padding.  No shuffle takes place, and memory is bounded by one group or the
longest text.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ovenhouse.llm.token_ids import encode_column
from ovenhouse.llm.worker_memory import lean

GROUP_TOKENS = 1 << 20


@dataclass
class Piece:
    """Consecutive ids of one document."""

    doc: Any
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return replace(self, ids=self.ids[:at]), replace(self, start=self.start + at, ids=self.ids[at:])


def balance(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each item, by largest differencing over ``windows`` windows.

    A partial partition holds its non-empty windows, largest first.  The two with
    the largest spread are merged until one is left.
    """
    heap = [(-size, i, np.array([size]), np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    parent = np.full(2 * len(sizes), -1)
    nodes = order = len(sizes)
    while len(heap) > 1:
        _, _, load, node = heapq.heappop(heap)
        _, _, other_load, other_node = heapq.heappop(heap)
        shared = max(0, len(load) + len(other_load) - windows)
        alone, other_alone = len(load) - shared, len(other_load) - shared
        merged = np.arange(nodes, nodes + shared)
        parent[node[alone:]] = merged
        parent[other_node[other_alone:][::-1]] = merged
        nodes += shared
        node = np.concatenate([node[:alone], merged, other_node[:other_alone]])
        load = np.concatenate([load[:alone], load[alone:] + other_load[other_alone:][::-1], other_load[:other_alone]])
        by_load = np.argsort(-load, kind="stable")
        load, node = load[by_load], node[by_load]
        order += 1
        heapq.heappush(heap, (-(load[0] - (load[-1] if len(load) == windows else 0)), order, load, node))
    window = np.zeros(nodes, dtype=np.int64)
    if heap:
        window[heap[0][3]] = np.arange(len(heap[0][3]))
    for i in range(nodes - 1, -1, -1):
        if parent[i] >= 0:
            window[i] = window[parent[i]]
    return window[: len(sizes)]


def _take(rest: list[Piece], tokens: int) -> Iterator[Piece]:
    """Removes pieces with ``tokens`` ids in all from the end of ``rest``, cutting the last one."""
    while tokens:
        piece = rest.pop()
        if len(piece.ids) > tokens:
            piece, after = piece.cut(tokens)
            rest.append(after)
        tokens -= len(piece.ids)
        yield piece


def fill_windows(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Exactly full sequences from pieces shorter than ``capacity``, and the pieces left over."""
    sizes = [len(p.ids) for p in pieces]
    total = sum(sizes)
    windows = -(-total // capacity)
    while windows:
        window = balance(sizes, windows)
        loads = np.bincount(window, weights=sizes, minlength=windows).astype(np.int64)
        if loads.max() <= capacity:
            break
        windows += max(1, int(np.maximum(loads - capacity, 0).sum()) // capacity)
    contents: list[list[Piece]] = [[] for _ in range(windows)]
    for piece, w in zip(pieces, window if windows else [], strict=True):
        contents[w].append(piece)
    contents.sort(key=lambda c: -sum(len(p.ids) for p in c))
    full = total // capacity
    rest = [p for c in contents[full:] for p in c]
    return [[*c, *_take(rest, capacity - sum(len(p.ids) for p in c))] for c in contents[:full]], rest


def pack_stream(documents: Iterable[tuple[Any, np.ndarray]], capacity: int) -> Iterator[list[Piece]]:
    """Sequences holding every id of the given (document, ids) pairs once."""
    waiting: list[Piece] = []
    tokens = 0
    for doc, ids in documents:
        piece = Piece(doc, len(ids), 0, ids)
        while len(piece.ids) >= capacity:
            full, piece = piece.cut(capacity)
            yield [full]
        if len(piece.ids):
            waiting.append(replace(piece, ids=piece.ids.copy()))
            tokens += len(piece.ids)
        if tokens >= GROUP_TOKENS:
            sequences, waiting = fill_windows(waiting, capacity)
            yield from sequences
            tokens = sum(len(p.ids) for p in waiting)
    sequences, waiting = fill_windows(waiting, capacity)
    yield from sequences
    left = sum(len(p.ids) for p in waiting)
    while left:
        size = 1 << (left.bit_length() - 1)
        yield list(_take(waiting, size))
        left -= size


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text",
    special_tokens: bool = False,
) -> DataFrame:
    """All documents' token ids as pieces of packed sequences.

    Returns one row per piece: the document's id, ``start`` (its ids before the
    piece), ``length``, ``doc_tokens`` (all its ids, ``end_id`` at the end
    included), ``sequence_id``, ``offset`` in the sequence and ``ids`` (unsigned
    little-endian 32-bit numbers).  Every id lies in exactly one piece.  A null or
    empty text has the end id alone.  Rows are packed one by one, so repeated
    rows and null ids keep their own pieces; other columns are not read.  An empty
    table gives no rows.  Sequence ids are unique, not consecutive.  A special token's
    string inside a text is ordinary text unless ``special_tokens`` is set.
    """
    fields = docs.select(id_col).schema.fields
    schema = T.StructType([
        *fields, T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("doc_tokens", T.LongType()), T.StructField("sequence_id", T.LongType()),
        T.StructField("offset", T.LongType()), T.StructField("ids", T.BinaryType()),
    ])

    def tasks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        id_types: list[pa.DataType] = []

        def documents() -> Iterator[tuple[Any, np.ndarray]]:
            for batch in batches:
                id_types.append(batch.column(0).type)
                keys = batch.column(0)
                for row, ids in encode_column(batch.column(1), tokenizer, end_id, special_tokens):
                    yield keys[row], ids

        base = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        held = 0

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            docs_, *numbers, ids = zip(*rows, strict=True)
            columns = [pa.array([d.as_py() for d in docs_], id_types[0]), *(pa.array(n, pa.int64()) for n in numbers), pa.array(ids, pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=schema.names)

        for number, sequence in enumerate(pack_stream(documents(), capacity)):
            offset = 0
            for p in sequence:
                rows.append((p.doc, p.start, len(p.ids), p.doc_tokens, base + number, offset, p.ids.astype("<u4").tobytes()))
                offset += len(p.ids)
            held += offset
            if held >= GROUP_TOKENS:
                yield batch_of(rows)
                rows, held = [], 0
        if rows:
            yield batch_of(rows)

    return docs.select(id_col, text_col).mapInArrow(lean(tasks, (tokenizer, special_tokens)), schema)
