"""Token ids of whole text columns, encoding each distinct word once.

Byte-pair encoders split a text into pieces before merging, and no piece reaches
from a visible character over a following space or line feed, or from an ASCII
letter into punctuation (apostrophes apart).  A text is cut at those points; the
ids of a cut-out word are the same wherever it stands, so they are kept in a
bounded table and looked up by the word's hash.  Only words that are not in the
table go through the tokenizer.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ovenhouse.llm.textscan import EXACT, Block, blocks, byte_class
from ovenhouse.llm.worker_memory import KEPT

_SLOT_BITS = 21
_MOST_IDS = 1 << 23
_CUT_AT = byte_class((0x20, 0x20), (0x0A, 0x0A))
#: Bytes after which a cut is safe: visible ASCII characters.
_VISIBLE = byte_class((0x21, 0x7E))
_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
_PUNCTUATION = byte_class((0x21, 0x26), (0x28, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))
#: First bytes of two-byte characters from U+00C0 on, none of which is white space.
_TWO_BYTE = byte_class((0xC3, 0xDF))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default the one named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordTable:
    """Encodes texts with a tokenizer file, remembering up to two million words.

    Strings of special tokens inside a text are ordinary text, so that no text can
    write a control id; with ``special_tokens`` they give that id, as in the
    tokenizer's plain call.
    """

    def __init__(self, path: str, special_tokens: bool = False) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = not special_tokens
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()] if special_tokens else []
        self._clear()

    def _clear(self) -> None:
        self.key = np.zeros(1 << _SLOT_BITS, dtype=np.uint64)
        self.at = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
        self.count = np.zeros(1 << _SLOT_BITS, dtype=np.int32)
        self.ids = np.zeros(1 << 16, dtype=np.uint32)
        self.used = 0

    def _store(self, new: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        counts = np.fromiter(map(len, new), dtype=np.int64, count=len(new))
        total = int(counts.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(total, len(self.ids)), dtype=np.uint32)])
        self.ids[self.used : self.used + total] = np.fromiter((i for ids in new for i in ids), dtype=np.uint32, count=total)
        at = self.used + np.cumsum(counts) - counts
        self.used += total
        return at, counts

    def encode_special(self, block: Block) -> Iterator[tuple[int, list[int]]]:
        """The texts of a block that hold a special token's string, and their ids."""
        if self.added and any(token in (raw := block.data.tobytes()) for token in self.added):
            for i, (start, end) in enumerate(zip(block.starts.tolist(), block.ends.tolist(), strict=True)):
                if any(raw.find(token, start, end) >= 0 for token in self.added):
                    yield i, self.tokenizer.encode(raw[start:end].decode(), add_special_tokens=False).ids

    def encode(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a block, one after the other, and the number of ids of each."""
        if self.used > _MOST_IDS:
            self._clear()
        data = block.data
        cut = _CUT_AT[data]
        before = _VISIBLE[data]
        before[1:] |= _TWO_BYTE[data[:-1]]
        cut[1:] &= before[:-1]
        cut[1:] |= _PUNCTUATION[data[1:]] & _LETTER[data[:-1]]
        cut[block.ends] = False
        cut[block.starts] = True
        starts = np.flatnonzero(cut)
        first = np.searchsorted(starts, block.starts)
        ends = np.append(starts[1:], len(data))
        ends[np.append(first[1:], len(starts)) - 1] = block.ends
        keys = block.span_hash(block.prefix_hash(EXACT), starts, ends) | np.uint64(1)
        slots = (keys >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        at, counts = self.at[slots], self.count[slots]
        missing = np.flatnonzero(self.key[slots] != keys)
        if len(missing):
            new, where, inverse = np.unique(keys[missing], return_index=True, return_inverse=True)
            raw, where = data.tobytes(), missing[where]
            words = [raw[a:b].decode() for a, b in zip(starts[where].tolist(), ends[where].tolist(), strict=True)]
            new_at, new_counts = self._store([e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)])
            slot = slots[where]
            self.key[slot], self.at[slot], self.count[slot] = new, new_at, new_counts
            at[missing], counts[missing] = new_at[inverse], new_counts[inverse]
        before_word = np.cumsum(counts) - counts
        ids = self.ids[np.repeat(at - before_word, counts) + np.arange(counts.sum())]
        return ids, np.add.reduceat(counts, first) if len(first) else counts


def encode_column(column: pa.Array, path: str, end_id: int, special_tokens: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of the column: its row number and its ids, with ``end_id`` appended.

    The word table stays in ``KEPT`` under the path and ``special_tokens``.
    """
    name = path, special_tokens
    table = KEPT.get(name) or KEPT.setdefault(name, WordTable(path, special_tokens))
    for block in blocks(column):
        ids, counts = table.encode(block)
        # A special token can reach over the cuts, so texts that hold one are encoded whole.
        whole = {i: np.array([*new, end_id], dtype=np.uint32) for i, new in table.encode_special(block)}
        ends = np.cumsum(counts)
        closed = np.insert(ids, ends, np.uint32(end_id))
        ends = ends + np.arange(1, len(ends) + 1)
        for i, (low, high) in enumerate(zip(np.append(0, ends[:-1]).tolist(), ends.tolist(), strict=True)):
            yield block.first + i, whole.get(i, closed[low:high])
