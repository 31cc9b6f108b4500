"""Trains the network that labels page blocks, on made-up pages of many layouts.

Run ``python -m ovenhouse.llm.train_page_blocks`` to write ``page_blocks.npz`` anew.
"""

from __future__ import annotations

import os
import random

import numpy as np

from ovenhouse.llm.page_blocks import INPUTS, block_features, pad_pages, page_blocks, run_lstm

HIDDEN = 24
WEIGHTS = os.path.join(os.path.dirname(__file__), "page_blocks.npz")
_MAIN, _REST = "", ""  # mark each made-up text with its label

#: Elements that hold the main text, and those around it, by kind.
MAIN = ["article", "article", "article", "main", "div class=content", "div id=content", "div class=post", "div class='entry-content'", "div class='article-body'", "section class=story", "div class=text"]
AROUND = {
    "menu": ["nav", "nav", "div class=menu", "div id=nav", "ul class=navigation", "div class=breadcrumbs", "div class=navbar"],
    "header": ["header", "div class=header", "div id=masthead", "div class='site-header'", "div class=topbar"],
    "footer": ["footer", "footer", "div class=footer", "div id=footer", "div class='site-footer'", "div class=copyright"],
    "sidebar": ["aside", "div class=sidebar", "div id=secondary", "div class=widget", "div class=related", "section class=recommended"],
    "notice": ["div class=notice", "div class='cookie-banner'", "div class=cookie", "div id=gdpr", "div class=alert", "div class=banner", "p class=notice", "div class=consent"],
    "advert": ["div class=ad", "div class=ad", "div class=ads", "div class=advert", "div class=sponsored", "div class=promo", "p class=ad", "div id=ad"],
    "form": ["form", "form class=search", "div class=newsletter", "form id=subscribe", "div class=login"],
    "comments": ["section class=comments", "div id=comments", "div class='comment-list'", "ol class=comments", "div class=comment", "section id=comments"],
    "share": ["div class=share", "div class=social", "ul class=tags", "div class=meta"],
}
PHRASES = {
    "notice": ["We use cookies", "Accept all cookies", "This site uses cookies to improve"], "form": ["Subscribe to our newsletter", "Search", "Your email", "Sign in"],
    "comments": ["Reply", "says", "Comments"], "footer": ["&copy; All rights reserved", "Privacy policy", "Terms of use"], "share": ["Share", "Tweet", "Posted by"],
    "advert": ["Advertisement", "Sponsored", "Buy now"], "menu": ["Home", "About", "Contact", "News"],
}


class PageMaker:
    """Random pages whose texts begin with a mark of their label."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def words(self, least: int, most: int) -> str:
        r = self.random

        def make() -> str:
            return "".join(r.choice(("a", "en", "th", "or", "is", "ch", "lo", "qué", "ü", "re", "s", "tion", "mi", "de")) for _ in range(r.randint(1, 5)))

        text = " ".join(make() for _ in range(r.randint(least, most))).capitalize()
        return text + r.choice([".", ".", ".", "", "!", "?"])

    def element(self, name: str, inner: str) -> str:
        return f"<{name}>{inner}</{name.split()[0]}>"

    def around(self, kind: str) -> str:
        r = self.random
        def text() -> str:
            own = r.choice(PHRASES.get(kind, [""])) if r.random() < 0.3 else self.words(1, r.choice([3, 12, 40]))
            return _REST + (f"<a href='/x'>{own}</a>" if r.random() < (0.8 if kind in ("menu", "share") else 0.15) else own)
        name, pieces = r.choice(AROUND[kind]), r.randint(1, 6 if kind in ("menu", "comments", "sidebar") else 2)
        if kind == "menu" or name.startswith(("ul", "ol")):
            inner = "".join(self.element("li", text()) for _ in range(pieces))
            inner = inner if name.startswith(("ul", "ol")) else self.element("ul", inner)
        elif kind == "comments":
            inner = "".join(self.element(r.choice(["div class=comment", "article class=comment", "p", "li"]), self.element("p", text())) for _ in range(pieces))
        else:
            inner = text() if r.random() < 0.5 else "".join(self.element(r.choice(["p", "div", "h3", "p"]), text()) for _ in range(pieces))
        return self.element(name, inner)

    def main(self) -> str:
        r = self.random
        parts = [self.element("h1", _MAIN + self.words(2, 12))] if r.random() < 0.85 else []
        for _ in range(r.choice([1, 2, 4, 8, 15, 30])):
            text = _MAIN + self.words(1, r.choice([3, 20, 80]))
            if r.random() < 0.15:
                text = text.replace(" ", " <a href='/y'>", 1) + "</a>"
            kind = r.random()
            if kind < 0.75:
                parts.append(r.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}</p>", "<p><b>{}<br>", "<p>{}", "<div>{}</div>"]).format(text))
            elif kind < 0.95:
                parts.append(self.element(r.choice(["h2", "h3", "blockquote", "pre", "figcaption"]), text))
            else:
                parts.append(self.element("ul", "".join(self.element("li", _MAIN + self.words(1, 15)) for _ in range(r.randint(1, 5)))))
            if r.random() < 0.04:
                parts.append(self.around(r.choice(["advert", "form", "sidebar", "share", "notice"])))
        if r.random() < 0.08:
            parts.append(self.around(r.choice(["comments", "footer", "share"])))
        body = self.element(r.choice(MAIN), "".join(parts))
        for _ in range(r.choice([0, 0, 0, 1, 2])):
            body = self.element(r.choice(["div", "main", "div class=wrapper", "div id=page", "div class=container", "section"]), body)
        return body

    def page(self) -> str:
        r = self.random
        before = [self.around(k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if r.random() < (0.6 if k in ("menu", "advert") else 0.3)]
        after = [self.around(k) for k in ("share", "comments", "advert", "sidebar", "form", "notice", "footer") if r.random() < (0.7 if k == "footer" else 0.25)]
        page = f"<!DOCTYPE html><html><head><title>t</title></head><body>{''.join([*before, self.main(), *after])}</body></html>"
        return page[: r.randint(len(page) // 2, len(page))] if r.random() < 0.15 else page

    def sample(self) -> tuple[np.ndarray, np.ndarray]:
        """Inputs and labels of one page's blocks."""
        found = page_blocks(self.page())
        labels = np.array([b.text[0] == _MAIN for b in found], dtype=np.float32)
        for b in found:
            b.text = b.text.replace(_MAIN, "").replace(_REST, "").strip() or "."
        return block_features(found), labels


def _lstm_gradient(x, mask, w, u, tape, d_out):
    """Gradients of an LSTM's weights, backwards through time."""
    size, dw, du, db = u.shape[0], np.zeros_like(w), np.zeros_like(u), np.zeros(w.shape[1], dtype=np.float32)
    dh, dc = np.zeros_like(d_out[0]), np.zeros_like(d_out[0])
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g, squashed = tape[t]
        m = mask[t][:, None]
        dh = dh + d_out[t]
        own, inner = dh * m, dc * m + dh * m * o * (1 - squashed**2)
        gates = np.concatenate([inner * g * i * (1 - i), inner * c * f * (1 - f), own * squashed * o * (1 - o), inner * i * (1 - g**2)], axis=1)
        dw += x[t].T @ gates
        du += h.T @ gates
        db += gates.sum(axis=0)
        dh, dc = gates @ u.T + dh * (1 - m), inner * f + dc * (1 - m)
    return dw, du, db


def train(steps: int = 450, pages: int = 32, seed: int = 7) -> dict[str, np.ndarray]:
    """Adam over fresh made-up pages; the same seed gives the same weights."""
    maker, rng = PageMaker(seed), np.random.default_rng(seed)
    weights = {k: rng.normal(0, 0.1, s).astype(np.float32) for k, s in {
        "w1": (INPUTS, 4 * HIDDEN), "u1": (HIDDEN, 4 * HIDDEN), "w2": (INPUTS, 4 * HIDDEN), "u2": (HIDDEN, 4 * HIDDEN), "v": (2 * HIDDEN + INPUTS,)}.items()}
    weights |= {"b1": np.zeros(4 * HIDDEN, np.float32), "b2": np.zeros(4 * HIDDEN, np.float32), "a": np.zeros(1, np.float32)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in weights.items()}
    for step in range(1, steps + 1):
        batch = [s for s in (maker.sample() for _ in range(pages)) if len(s[1])]
        x, mask = pad_pages([s[0] for s in batch])
        y = np.zeros(mask.shape, dtype=np.float32)
        for j, (_, labels) in enumerate(batch):
            y[: len(labels), j] = labels
        tape1, tape2 = [], []
        forth = run_lstm(x, mask, weights["w1"], weights["u1"], weights["b1"], tape1)
        back = run_lstm(x[::-1], mask[::-1], weights["w2"], weights["u2"], weights["b2"], tape2)
        joined = np.concatenate([forth, back[::-1], x], axis=2)
        p = 1 / (1 + np.exp(-(joined @ weights["v"] + weights["a"])))
        error = (p - y) * mask / mask.sum()
        d = error[:, :, None] * weights["v"][: 2 * HIDDEN]
        gradient = {"v": np.einsum("tp,tpi->i", error, joined), "a": np.array([error.sum()])}
        gradient["w1"], gradient["u1"], gradient["b1"] = _lstm_gradient(x, mask, weights["w1"], weights["u1"], tape1, d[:, :, :HIDDEN])
        gradient["w2"], gradient["u2"], gradient["b2"] = _lstm_gradient(x[::-1], mask[::-1], weights["w2"], weights["u2"], tape2, d[::-1, :, HIDDEN:])
        rate = 0.01 * min(1, 2 * (1 - step / (steps + 1)))
        for k, g in gradient.items():
            first, second = moments[k]
            first += 0.1 * (g - first)
            second += 0.001 * (g**2 - second)
            weights[k] = (weights[k] - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)).astype(np.float32)
        if step % 100 == 0:
            print(step, "wrong blocks:", round(float((((p > 0.5) != y) * mask).sum() / mask.sum()), 5), flush=True)
    return weights


if __name__ == "__main__":
    np.savez_compressed(WEIGHTS, **train())
