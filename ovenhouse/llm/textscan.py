"""Array-at-a-time scanning of UTF-8 text columns inside Arrow tasks.

A column of texts is cut into blocks of whole texts (about one megabyte, or one
longer text) and copied block by block, so memory stays bounded by the longest text.  Inside a block the
words of all texts are found and hashed together with array operations.  Classes
of bytes decide what a word is: every byte of a non-ASCII character is 0x80 or
higher, so a byte class states any rule that names ASCII characters and treats
all others alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ovenhouse.llm.worker_memory import KEPT

BLOCK_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)  # odd, so it has an inverse modulo 2**64
_STEP = np.uint64(0xA24BAED4963EE407)


def mix(x: np.ndarray) -> np.ndarray:
    """The finalizer of the splitmix64 generator: every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def seeds(count: int, salt: int = 0) -> np.ndarray:
    """``count`` fixed, well-spread 64-bit numbers."""
    return mix((np.arange(1, count + 1, dtype=np.uint64) + np.uint64(salt << 32)) * _GOLDEN)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A table that is true for the bytes in any of the inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Words between ASCII white space.
SPACED_WORD = ~byte_class((0x20, 0x20), (0x09, 0x0D))
#: Runs of ASCII letters and digits and of all non-ASCII characters.
PLAIN_WORD = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))

#: Each byte as itself, or with A-Z lower-cased.
AS_IS = np.arange(256, dtype=np.uint8)
LOWER = AS_IS.copy()
LOWER[0x41:0x5B] = AS_IS[0x61:0x7B]

#: A random number for each byte; in the folded table A-Z share those of a-z.
EXACT = seeds(256, salt=1)
FOLDED = EXACT.copy()
FOLDED[0x41:0x5B] = EXACT[0x61:0x7B]


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the hash base and of its inverse, kept for the rest of a task."""
    up, down = KEPT.get("powers", ((), ()))
    if len(up) < n:
        size = max(n, BLOCK_BYTES + 1)
        up, down = (np.full(size, base) for base in (_BASE, np.uint64(pow(int(_BASE), -1, 1 << 64))))
        for powers in (up, down):
            powers[0] = 1
            np.cumprod(powers, out=powers)
        KEPT["powers"] = up, down
    return up, down


@dataclass
class Block:
    """Consecutive texts of a batch; each is followed by one space in ``data``."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def spans(self, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and for each text its first word (one more at the end)."""
        mask = is_word[self.data]
        edges = np.flatnonzero(mask[1:] != mask[:-1]) + 1
        if len(mask) and mask[0]:
            edges = np.concatenate([[0], edges])
        starts, ends = edges[0::2], edges[1::2]
        return starts, ends, np.append(np.searchsorted(starts, self.starts), len(starts))

    def single_spaced(self, letters: np.ndarray = AS_IS) -> Block:
        """The same texts with one space after each word, no other white space, and bytes replaced by ``letters``."""
        word = SPACED_WORD[self.data]
        keep = word.copy()
        keep[1:] |= word[:-1]
        data = np.where(word[keep], letters[self.data[keep]], np.uint8(0x20))
        before = np.append(0, np.cumsum(keep))
        starts = before[self.starts]
        return Block(self.first, data, starts, np.maximum(before[self.ends + 1] - 1, starts))

    def prefix_hash(self, table: np.ndarray = FOLDED) -> np.ndarray:
        up, _ = _powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(table[self.data] * up[: len(self.data)], out=sums[1:])
        return sums

    @staticmethod
    def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each span's bytes, whatever its position."""
        _, down = _powers(len(sums))
        return mix((sums[ends] - sums[starts]) * down[starts])


def blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow column in blocks; a null counts as an empty text."""
    gap, nothing = pa.scalar(" ", pa.large_string()), pa.scalar("", pa.large_string())
    sizes = pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)
    until = np.append(0, np.cumsum(sizes.astype(np.int64) + 1))
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(until, until[low] + max_bytes, side="right")) - 1)
        texts = pc.fill_null(column.slice(low, high - low).cast(pa.large_string()), "")
        padded = pc.binary_join_element_wise(texts, nothing, gap)
        offsets = np.frombuffer(padded.buffers()[1], dtype=np.int64)[padded.offset : padded.offset + len(padded) + 1]
        data = np.frombuffer(padded.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
        yield Block(low, data, offsets[:-1] - offsets[0], offsets[1:] - offsets[0] - 1)
        low = high


def sequence_hash(words: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` consecutive word hashes from each position in ``first``."""
    total = np.full(len(first), length, dtype=np.uint64)
    for k in range(length):
        total = total * _STEP + words[first + k]
    return mix(total)


def window_starts(first_word: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions from which ``length`` words lie in one text, and the number of them in each text."""
    counts = np.maximum(np.diff(first_word) - (length - 1), 0)
    before = np.cumsum(counts) - counts
    return np.repeat(first_word[:-1] - before, counts) + np.arange(counts.sum()), counts


def shingle_sets(block: Block, length: int = 5) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes; fewer words than ``length`` make one shingle."""
    starts, ends, first_word = block.spans(SPACED_WORD)
    words = block.span_hash(block.prefix_hash(), starts, ends)
    positions, counts = window_starts(first_word, length)
    hashes = sequence_hash(words, positions, length)
    cuts = np.append(0, np.cumsum(counts))
    sizes = np.diff(first_word)
    sets = [np.unique(hashes[cuts[i] : cuts[i + 1]]) for i in range(len(block))]
    for n in range(1, length):
        short = np.flatnonzero(sizes == n)
        for i, h in zip(short, sequence_hash(words, first_word[short], n), strict=True):
            sets[i] = np.array([h], dtype=np.uint64)
    return sets
