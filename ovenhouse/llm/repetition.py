"""Periodic runs of words: passages that repeat themselves back to back.

A suffix automaton of a passage has a tree of suffix links in which the path from a
prefix to the root holds all its endings.  Words are taken in order; each one recolours
its prefix's path with its own place, so every segment of the path still shows where
its endings last stood.  An ending of ``l`` words that last stood ``d`` words earlier,
``d <= l``, makes a square: ``l + d`` words of period ``d``.  The path gives the
longest such ending for each distance, hence squares that reach back as far as they
can, and later words carry them on to the full run.

Only stretches whose words all lie in repeated windows can hold a run; the rest of a
text is ruled out by hashes before any automaton is built.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ovenhouse.llm.textscan import EXACT, SPACED_WORD, Block, blocks, mix, window_starts
from ovenhouse.llm.worker_memory import lean

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _suffix_automaton(words: Sequence[Hashable]) -> tuple[list[int], list[int], list[int]]:
    """Suffix links and longest lengths of all states, and the state of each prefix; state 0 is the empty text."""
    link, length, steps, prefixes = [-1], [0], [{}], []
    last = 0
    for word in words:
        new = len(link)
        link.append(0)
        length.append(length[last] + 1)
        steps.append({})
        state = last
        while state >= 0 and word not in steps[state]:
            steps[state][word] = new
            state = link[state]
        if state >= 0:
            after = steps[state][word]
            if length[after] > length[state] + 1:
                copy = len(link)
                link.append(link[after])
                length.append(length[state] + 1)
                steps.append(steps[after].copy())
                link[after] = copy
                while state >= 0 and steps[state].get(word) == after:
                    steps[state][word] = copy
                    state = link[state]
                after = copy
            link[new] = after
        last = new
        prefixes.append(new)
    return link, length, prefixes


def _heavy_paths(link: list[int], length: list[int]) -> list[int]:
    """The uppermost state of each state's heavy path, so that a walk to the root changes paths few times."""
    downward = np.argsort(np.array(length), kind="stable").tolist()
    size = [1] * len(link)
    for state in reversed(downward[1:]):
        size[link[state]] += size[state]
    heavy = [0] * len(link)
    for state in downward[1:]:
        parent = link[state]
        if not heavy[parent] or size[state] > size[heavy[parent]]:
            heavy[parent] = state
    top = list(range(len(link)))
    for state in downward[1:]:
        if heavy[link[state]] == state:
            top[state] = top[link[state]]
    return top


def periodic_runs(words: Sequence[Hashable], least_words: int = 24, exponent: int = 3) -> list[tuple[int, int, int]]:
    """All runs as (start, length, period), in that order.

    A run is a stretch of consecutive words with smallest period ``period``, at least
    ``least_words`` words and ``exponent`` (2 or more) periods long, that neither
    neighbouring word extends.
    """
    link, length, prefixes = _suffix_automaton(words)
    top = _heavy_paths(link, length)
    # Each heavy path keeps its coloured segments, the one nearest the root last, as (length at its lower end, place).
    segments: dict[int, list[tuple[int, int]]] = {}
    ends: dict[tuple[int, int], int] = {}
    for place, state in enumerate(prefixes):
        below = None
        while state > 0:
            path, reach = segments.setdefault(top[state], []), length[state]
            upper = path[-1][1] if path else None
            while path:
                lower, before = path[-1]
                ending, distance = min(lower, reach), place - before
                if before != below and ending >= (exponent - 1) * distance and ending + distance >= least_words:
                    ends[place + 1 - ending - distance, distance] = place + 1
                if lower <= reach:
                    path.pop()
                if lower >= reach:
                    break
            path.append((reach, place))
            below = upper
            state = link[top[state]]
    return sorted((start, end - start, period) for (start, period), end in ends.items())


def repeated_stretches(texts: Block, starts: np.ndarray, ends: np.ndarray, first_word: np.ndarray, least_words: int, exponent: int) -> list[tuple[int, int]]:
    """Ranges of words, inside single texts, that may hold runs.

    A run without its last period, or without its first, has at least ``window`` words
    and stands in the text twice, one period apart; together the two cover the run.
    """
    window = least_words - least_words // exponent
    at, counts = window_starts(first_word, window)
    hashes = texts.span_hash(texts.prefix_hash(EXACT), starts[at], ends[at + window - 1])
    owner = np.repeat(np.arange(len(counts), dtype=np.uint64), counts)
    hashes = mix(hashes + mix(owner))
    order = np.argsort(hashes, kind="stable")
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    gap = np.full(len(at), np.iinfo(np.int64).max)
    distance = at[order[same + 1]] - at[order[same]]
    for side in (order[same], order[same + 1]):
        gap[side] = np.minimum(gap[side], distance)
    repeated = np.flatnonzero(gap < np.iinfo(np.int64).max)
    low = high = np.zeros(0, dtype=np.int64)
    while len(repeated):
        begin = at[repeated]
        apart = np.append(True, (begin[1:] > begin[:-1] + window) | (owner[repeated[1:]] != owner[repeated[:-1]]))
        group = np.cumsum(apart) - 1
        low, high = begin[apart], np.append(begin[np.flatnonzero(apart)[1:] - 1], begin[-1]) + window
        # A window that recurs only at a distance no run of this stretch can have is of no use.
        useful = gap[repeated] * exponent <= (high - low)[group]
        if useful.all():
            break
        repeated = repeated[useful]
        low = high = np.zeros(0, dtype=np.int64)
    return list(zip(low.tolist(), high.tolist(), strict=True))


def _collapsed(texts: Block, starts: np.ndarray, ends: np.ndarray, first: int, until: int, runs: list[tuple[int, int, int]]) -> str:
    """Words ``first`` to ``until`` joined by spaces, without those that a run repeats."""
    drop = np.zeros(until - first + 1, dtype=np.int64)
    for start, length, period in runs:
        drop[start + period] += 1
        drop[start + length] -= 1
    gone = np.cumsum(drop[:-1]) > 0
    edges = np.flatnonzero(np.diff(gone, prepend=True, append=True))
    kept = [texts.data[starts[first + a] : ends[first + b - 1]].tobytes() for a, b in zip(edges[0::2], edges[1::2], strict=True)]
    return b" ".join(kept).decode()


def find_runs(docs: DataFrame, least_words: int = 24, exponent: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The periodic runs of each document's words, and its text without the repetitions.

    Words are what stands between ASCII white space, compared exactly and numbered from
    0.  Returns one row per row of ``docs``: its id, ``runs`` (array of ``start``,
    ``length``, ``period``, by start, then period) and ``collapsed``: the words joined by
    one space, without those that some run holds after its first period.  A null text,
    or one without words, has no runs and collapses to an empty text.  Null and repeated
    ids are treated like any other; other columns are not read; an empty table gives no
    rows.  Memory grows with the longest text, about 600 bytes for each word of its
    longest repetitive stretch.
    """
    schema = T.StructType([
        T.StructField("id", docs.schema[id_col].dataType), T.StructField("runs", T.ArrayType(RUN)), T.StructField("collapsed", T.StringType()),
    ])
    run_type = pa.list_(pa.struct([(f.name, pa.int64()) for f in RUN.fields]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                texts = block.single_spaced()
                starts, ends, first_word = texts.spans(SPACED_WORD)
                found: dict[int, list[tuple[int, int, int]]] = {}
                for low, high in repeated_stretches(texts, starts, ends, first_word, least_words, exponent):
                    words = texts.data[starts[low] : ends[high - 1]].tobytes().split(b" ")
                    text = int(np.searchsorted(first_word, low, side="right")) - 1
                    shift = low - int(first_word[text])
                    found.setdefault(text, []).extend((shift + s, n, p) for s, n, p in periodic_runs(words, least_words, exponent))
                runs, collapsed = [], []
                for text in range(len(block)):
                    own = sorted(found.get(text, []))
                    runs.append([dict(zip(RUN.names, run, strict=True)) for run in own])
                    collapsed.append(_collapsed(texts, starts, ends, int(first_word[text]), int(first_word[text + 1]), own))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.first, len(block)), pa.array(runs, run_type), pa.array(collapsed, pa.string())], names=["id", "runs", "collapsed"]
                )

    found = docs.select(id_col, text_col).mapInArrow(lean(scan), schema)
    return found.withColumnRenamed("id", id_col)
