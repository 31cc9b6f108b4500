"""Cutting web pages into blocks of text, and labelling the blocks with a recurrent network."""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

from ovenhouse.llm.textscan import PLAIN_WORD, blocks

PATH_SIZE, WORD_SIZE, SHAPE_SIZE = 96, 32, 7
INPUTS = PATH_SIZE + WORD_SIZE + SHAPE_SIZE

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][A-Za-z0-9-]*)((?:[^"'<>]|"[^"]*"|'[^']*')*)>|<[!?/][^>]*>""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
_WORD = re.compile(r"[A-Za-z][a-z]*")
#: Elements whose content is never shown as text of the page.
_HIDDEN = {"script", "style", "noscript", "template", "title", "textarea", "select", "option", "iframe", "object", "svg", "canvas", "button"}
#: Hidden elements in which tags are text, so that only their own closing tag ends them.
_VERBATIM = {"script", "style", "noscript", "title", "textarea", "iframe"}
#: Elements inside a line of text; all others begin and end a block.
_INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "input", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that end when another of their kind begins.
_SELF_CLOSING = {"p", "li", "dt", "dd", "tr", "td", "th"}


@lru_cache(10_000)
def _element_vector(name: str) -> np.ndarray:
    """Signed hashed counts of a tag and of the words in its class, id and role."""
    tag, *rest = name.split(" ", 1)
    vector = np.zeros(PATH_SIZE, dtype=np.float32)
    for token in {f"<{tag}>", *(w.lower() for w in _WORD.findall(rest[0] if rest else ""))}:
        for salt in b"ab":
            h = zlib.crc32(token.encode(), salt)
            vector[h % PATH_SIZE] += 1 if h >> 31 else -1
    return vector


class Element:
    """An open element: its tag with class, id and role, and the sum of all element vectors down to it."""

    def __init__(self, name: str = "", parent: Element | None = None) -> None:
        self.name, self.parent = name, parent
        self.depth = parent.depth + 1 if parent else 0
        self.vector = parent.vector + _element_vector(name) if parent else np.zeros(PATH_SIZE, dtype=np.float32)

    @property
    def tag(self) -> str:
        return self.name.split(" ", 1)[0]


@dataclass
class PageBlock:
    """One run of text between block-level tags, with the innermost element around it."""

    text: str
    element: Element
    linked: int

    @property
    def path(self) -> tuple[str, ...]:
        """The names of all elements around the block, outermost first."""
        names, element = [], self.element
        while element.parent:
            names.append(element.name)
            element = element.parent
        return tuple(reversed(names))


def page_blocks(page: str) -> list[PageBlock]:
    """The text blocks of a page in order, character references decoded and white space joined.

    Markup may be broken: tags left open end with their parents, hidden elements
    too, and a page that stops early ends its last block.
    """
    found: list[PageBlock] = []
    element = Element()
    still_open: Counter[str] = Counter()
    parts: list[str] = []
    linked = links = at = 0
    skip_to = ""
    inside: Counter[str] = Counter()

    def close() -> None:
        nonlocal parts, linked
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                found.append(PageBlock(text, element, linked))
            parts, linked = [], 0

    def leave() -> str:
        nonlocal element
        tag, element = element.tag, element.parent or element
        still_open[tag] -= 1
        return tag

    def ends_hidden(tag: str, closing: bool) -> bool:
        """Whether a tag ends the hidden element it stands in, other than by closing it."""
        if not tag or skip_to in _VERBATIM:
            return False
        if not closing:
            inside[tag] += 1
            return skip_to == "option" and tag in ("option", "optgroup")
        inside[tag] -= 1
        return inside[tag] < 0 and still_open[tag] > 0

    for m in _TAG.finditer(page):
        tag = (m[2] or "").lower()
        closed = bool(skip_to and m[1] and tag == skip_to)
        if skip_to:
            if not closed and not ends_hidden(tag, bool(m[1])):
                continue
            skip_to = ""
        elif m.start() > at:
            parts.append(page[at : m.start()])
            linked += (m.start() - at) * (links > 0)
        at = m.end()
        if closed or not tag:
            continue
        if tag in _HIDDEN:
            if not m[1] and not (tag == "svg" and m[3].endswith("/")):
                skip_to = tag
                inside.clear()
        elif tag == "br":
            parts.append(" ")
        elif tag in _INLINE:
            if tag == "a":
                links = 0 if m[1] else 1
        elif m[1]:
            close()
            while still_open[tag] and leave() != tag:
                pass
        else:
            close()
            if element.tag == "p" or tag in _SELF_CLOSING and element.tag == tag:
                leave()
            if tag not in _EMPTY:
                names = "".join(f" {a or b or c}" for a, b, c in _NAMES.findall(m[3])) if "=" in m[3] else ""
                element = Element(tag + names, element)
                still_open[tag] += 1
    if not skip_to:
        parts.append(page[at:])
    close()
    return found


def block_features(found: list[PageBlock]) -> np.ndarray:
    """One input vector per block: its tag path, its hashed words and its shape."""
    x = np.zeros((len(found), INPUTS), dtype=np.float32)
    if not found:
        return x
    x[:, :PATH_SIZE] = [b.element.vector for b in found]
    for block in blocks(pa.array([b.text for b in found])):
        starts, ends, first = block.spans(PLAIN_WORD)
        h = block.span_hash(block.prefix_hash(), starts, ends) >> np.uint64(40)
        counts = np.diff(first)
        cell = np.repeat(np.arange(len(block)), counts) * WORD_SIZE + (h % np.uint64(WORD_SIZE)).astype(np.int64)
        sums = np.bincount(cell, weights=np.where(h >> np.uint64(23), 1.0, -1.0), minlength=len(block) * WORD_SIZE).reshape(-1, WORD_SIZE)
        x[block.first : block.first + len(block), PATH_SIZE : PATH_SIZE + WORD_SIZE] = sums / np.maximum(np.sqrt((sums**2).sum(axis=1)), 1)[:, None]
    size = np.array([len(b.text) for b in found], dtype=np.float32)
    place = np.linspace(0, 1, len(found))
    x[:, PATH_SIZE + WORD_SIZE :] = np.column_stack([
        np.log1p(size) / 4, size < 25, [min(b.linked / len(b.text), 1) for b in found], [b.text[-1] in ".!?:;\"'" for b in found],
        place, place == 0, [b.element.depth / 8 for b in found],
    ])
    return x


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def run_lstm(x: np.ndarray, mask: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, tape: list | None = None) -> np.ndarray:
    """The outputs of an LSTM over padded sequences (steps x pages x inputs); ``tape`` takes up what training needs."""
    steps, pages, _ = x.shape
    size = u.shape[0]
    h, c = np.zeros((pages, size), dtype=np.float32), np.zeros((pages, size), dtype=np.float32)
    out = np.zeros((steps, pages, size), dtype=np.float32)
    inputs = x.reshape(steps * pages, -1) @ w + b
    inputs = inputs.reshape(steps, pages, -1)
    for t in range(steps):
        gates = inputs[t] + h @ u
        i, f, o = (_sigmoid(gates[:, k * size : (k + 1) * size]) for k in range(3))
        g = np.tanh(gates[:, 3 * size :])
        m = mask[t][:, None]
        new_c = f * c + i * g
        squashed = np.tanh(new_c)
        if tape is not None:
            tape.append((h, c, i, f, o, g, squashed))
        h, c = m * (o * squashed) + (1 - m) * h, m * new_c + (1 - m) * c
        out[t] = h
    return out


def pad_pages(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages' inputs as one array (steps x pages x inputs) with a mask of real steps."""
    steps = max(len(p) for p in pages)
    x, mask = np.zeros((steps, len(pages), INPUTS), dtype=np.float32), np.zeros((steps, len(pages)), dtype=np.float32)
    for j, p in enumerate(pages):
        x[: len(p), j], mask[: len(p), j] = p, 1
    return x, mask


def label_blocks(weights: dict[str, np.ndarray], pages: list[np.ndarray]) -> list[np.ndarray]:
    """Whether each block of each page belongs to its main text, read in both directions."""
    labels = [np.zeros(len(p), dtype=bool) for p in pages]
    order = sorted((i for i in range(len(pages)) if len(pages[i])), key=lambda i: len(pages[i]))
    while order:
        steps = len(pages[order[-1]])
        group = order[-max(1, min(256, 20_000 // steps)) :]
        del order[-len(group) :]
        x, mask = pad_pages([pages[i] for i in group])
        forth = run_lstm(x, mask, weights["w1"], weights["u1"], weights["b1"])
        back = run_lstm(x[::-1], mask[::-1], weights["w2"], weights["u2"], weights["b2"])
        score = np.concatenate([forth, back[::-1], x], axis=2) @ weights["v"] + weights["a"]
        for j, i in enumerate(group):
            labels[i] = score[: len(pages[i]), j] > 0
    return labels
