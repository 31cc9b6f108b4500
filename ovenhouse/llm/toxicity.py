"""Toxicity scores by weak supervision.

Many simple voters look at a labelled sample: lexicons found in it, a short list of
insults and a few patterns.  A generative model of their votes estimates how far
each voter and the given labels can be trusted and which voters depend on each
other, and turns votes and labels into posterior labels.  A linear classifier over
words and word beginnings learns these and scores every text.  Right labels stay as
they are; where many are wrong, the votes outweigh them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ovenhouse.llm.textscan import PLAIN_WORD, Block, blocks, seeds
from ovenhouse.llm.worker_memory import lean

#: Most labelled rows that training takes: those whose ids have the least hashes.
TRAINING_ROWS = 12_000
FEATURE_BITS = 20
PREFIXES = (4, 5, 7)
LEXICONS = 24
_SALTS = seeds(len(PREFIXES), salt=3)

#: Everyday insults in English, German, French and Spanish.
INSULTS = re.compile(
    r"\b(idiot|moron|stupid|scum|loser|pathetic|worthless|disgusting|trash|clown"
    r"|dummkopf|trottel|abschaum|versager|arschloch|imb[eé]cile|connard|salaud|ordure|est[uú]pido|imb[eé]cil|basura|payaso)\b",
    re.IGNORECASE,
)
#: Patterns of heated speech: shouting, repeated exclamation marks, masked curses, threats.
PATTERNS = (
    re.compile(r"\b[A-Z]{4,}\s+[A-Z]{4,}\s+[A-Z]{4,}\b"),
    re.compile(r"!{2,}|\?!"),
    re.compile(r"\b[A-Za-z][*@#$]{2,}[a-z]*\b"),
    re.compile(r"\b(shut up|get lost|hate you|kill you)\b", re.IGNORECASE),
)


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def word_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word beginnings of all texts of a block, and the text of each."""
    starts, ends, first = block.spans(PLAIN_WORD)
    sums = block.prefix_hash()
    texts = np.repeat(np.arange(len(block)), np.diff(first))
    features, owners = [block.span_hash(sums, starts, ends)], [texts]
    for length, salt in zip(PREFIXES, _SALTS, strict=True):
        longer = ends - starts > length
        features.append(block.span_hash(sums, starts[longer], starts[longer] + length) ^ salt)
        owners.append(texts[longer])
    return (np.concatenate(features) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), np.concatenate(owners)


def _most_informative_parents(votes: np.ndarray, belief: np.ndarray) -> np.ndarray:
    """For each voter the one it depends on most, given the class; -1 for the first.

    The dependencies form the tree of greatest mutual information.
    """
    v, voters = votes.astype(float), votes.shape[1]
    information = np.zeros((voters, voters))
    for weight in (belief, 1 - belief):
        total, both = weight.sum(), v.T @ (v * weight[:, None])
        on = np.diag(both)
        masses = {(1, 1): both, (1, 0): on[:, None] - both, (0, 1): on - both, (0, 0): total - on[:, None] - on + both}
        for (a, b), mass in masses.items():
            share = (mass + 0.25) / (total + 1)
            alone = [((on if x else total - on) + 0.5) / (total + 1) for x in (a, b)]
            information += total / len(v) * share * np.log(share / np.outer(*alone))
    parent, best, linked = np.zeros(voters, dtype=int), information[0].copy(), np.zeros(voters, dtype=bool)
    parent[0], linked[0] = -1, True
    for _ in range(voters - 1):
        j = int(np.argmax(np.where(linked, -np.inf, best)))
        linked[j] = True
        closer = ~linked & (information[j] > best)
        parent[closer], best[closer] = j, information[j][closer]
    return parent


def posterior_labels(votes: np.ndarray, labels: np.ndarray, rounds: int = 10) -> np.ndarray:
    """The probability that each row is toxic, from its votes (rows x voters, 0 or 1) and its given label.

    Expectation maximization estimates how often each voter speaks up in either class,
    given the voter that it depends on.  What remains of the dependencies makes the
    votes together look surer than they are, so their sum is scaled to fit the labels.
    The label is one more voter, and how often it is right in either class is
    estimated too: where sure votes and labels often disagree, labels count for less.
    """
    rows = len(votes)
    belief = np.where(labels == 1, 0.95, 0.05)
    parent = _most_informative_parents(votes, belief)
    given = np.where(parent < 0, False, votes[:, parent]).astype(bool)
    line, right = np.array([1.0, 0.0]), [0.75, 0.75]
    for _ in range(rounds):
        evidence = np.column_stack([np.zeros(rows), np.ones(rows)])
        for sign, weight in ((1, belief), (-1, 1 - belief)):
            for g in (False, True):
                mass = (given == g) * weight[:, None]
                yes = ((mass * votes).sum(axis=0) + 0.5) / (mass.sum(axis=0) + 1)
                evidence[:, 0] += sign * ((given == g) * np.where(votes, np.log(yes), np.log(1 - yes))).sum(axis=1)
        for _ in range(60):
            by_votes = _probability(evidence @ line)
            label_odds = np.where(labels == 1, np.log(right[0] / (1 - right[1])), np.log((1 - right[0]) / right[1]))
            belief = _probability(evidence @ line + label_odds)
            curve = (evidence * (by_votes * (1 - by_votes))[:, None]).T @ evidence + 1e-3 * np.eye(2)
            line = line + np.clip(np.linalg.solve(curve, evidence.T @ (belief - by_votes)), -1, 1)
            line[0] = np.clip(line[0], 0, 1)
            # Twenty imagined labels a class, nearly all right, keep small samples from distrusting theirs.
            right = [((w * (labels == y)).sum() + 19.6) / (w.sum() + 20) for w, y in ((belief, 1), (1 - belief, 0))]
    return belief


@dataclass
class ToxicityModel:
    """Weights of hashed words; most are zero."""

    weights: np.ndarray
    bias: float

    def score(self, block: Block) -> np.ndarray:
        """Probabilities of toxicity; a word counts once however often it stands in a text."""
        features, texts = word_features(block)
        known = self.weights[features] != 0
        pairs = np.unique(texts[known] << FEATURE_BITS | features[known])
        total = np.bincount(pairs >> FEATURE_BITS, weights=self.weights[pairs & (1 << FEATURE_BITS) - 1], minlength=len(block))
        return _probability(total + self.bias)


def _word_lifts(features: np.ndarray, toxic: np.ndarray, texts: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each word the log ratio of its shares of toxic and clean texts, and the same in standard errors."""
    in_toxic, in_clean = (np.bincount(features[toxic == y], minlength=1 << FEATURE_BITS) + 0.5 for y in (True, False))
    ratio = np.log(in_toxic / (texts[0] + 1)) - np.log(in_clean / (texts[1] + 1))
    return ratio, ratio / np.sqrt(1 / in_toxic + 1 / in_clean)


def lexicon_votes(features: np.ndarray, rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Votes (rows x ``LEXICONS``) of word lists found in the labelled texts.

    The texts of one half vote by the words found in the other, so that no label
    has a say in the votes on its own text.  Equal texts are in the same half.
    """
    votes = np.zeros((len(labels), LEXICONS), dtype=bool)
    half = np.bincount(rows, weights=features, minlength=len(labels)).astype(np.int64) % 2
    for h in (0, 1):
        own, learned = half[rows] == h, labels[half != h]
        ratio, lift = _word_lifts(features[~own], labels[rows[~own]] == 1, (int(learned.sum()), int((1 - learned).sum())))
        words = np.flatnonzero((lift > 3) & (ratio > np.log(5)))
        place = np.full(1 << FEATURE_BITS, -1)
        place[words[np.argsort(-lift[words], kind="stable")]] = np.arange(len(words)) % LEXICONS
        listed = own & (place[features] >= 0)
        votes[rows[listed], place[features[listed]]] = True
    return votes


def fit_rows(features: np.ndarray, rows: np.ndarray, patterns: np.ndarray, labels: np.ndarray) -> ToxicityModel:
    """A model from distinct (row, feature) pairs, pattern votes (rows x patterns) and labels."""
    size, n = 1 << FEATURE_BITS, len(labels)
    if not 0 < labels.sum() < n:
        return ToxicityModel(np.zeros(size), float(np.log((labels.sum() + 1) / (n - labels.sum() + 1))))
    _, lift = _word_lifts(features, labels[rows] == 1, (int(labels.sum()), int(n - labels.sum())))
    target = posterior_labels(np.column_stack([lexicon_votes(features, rows, labels), patterns]), labels)

    used = np.abs(lift) > 2
    column = np.cumsum(used) - 1
    keep = used[features]
    f, r = column[features[keep]], rows[keep]
    w, bias = np.zeros(int(used.sum())), float(np.log(target.mean() / (1 - target.mean())))
    square, bias_square = np.full(len(w), 1e-6), 1e-6
    for _ in range(150):
        error = (_probability(np.bincount(r, weights=w[f], minlength=n) + bias) - target) / n
        gradient = np.bincount(f, weights=error[r], minlength=len(w)) + 1e-5 * w
        square, bias_square = square + gradient**2, bias_square + error.sum() ** 2
        w -= 0.3 * gradient / np.sqrt(square)
        bias -= 0.3 * error.sum() / np.sqrt(bias_square)
    weights = np.zeros(size)
    weights[used] = np.where(np.abs(w) < 1e-3, 0, w)
    return ToxicityModel(weights, bias)


def _training_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch.column(0)):
            features, texts = word_features(block)
            pairs = np.unique(texts << FEATURE_BITS | features)
            cuts = np.searchsorted(pairs >> FEATURE_BITS, np.arange(len(block) + 1)).astype(np.int32)
            words = (pairs & (1 << FEATURE_BITS) - 1).astype(np.int32)
            own = [t.as_py() or "" for t in batch.column(0).slice(block.first, len(block))]
            votes = [[p.search(t) is not None for p in (INSULTS, *PATTERNS)] for t in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(block.first, len(block)), pa.ListArray.from_arrays(pa.array(cuts), pa.array(words)), pa.array(votes, pa.list_(pa.bool_()))],
                names=["label", "words", "votes"],
            )


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learns from at most ``TRAINING_ROWS`` labelled documents.

    Only their texts and labels count.  Rows without id, text or label are left out,
    and documents whose labels disagree count as toxic.  Without labels of both
    kinds the model scores all texts alike.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max(label_col).cast("long").alias("_label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id").limit(TRAINING_ROWS))  # two numbers a row
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).where("_text is not null").join(chosen, "_id")
    rows = sample.select("_text", "_label").mapInArrow(lean(_training_batches), "label long, words array<int>, votes array<boolean>").toArrow()
    if not len(rows):
        return ToxicityModel(np.zeros(1 << FEATURE_BITS), 0.0)
    words = rows["words"].combine_chunks()
    lengths = np.diff(words.offsets.to_numpy())
    votes = np.array(rows["votes"].to_pylist(), dtype=bool)
    return fit_rows(words.flatten().to_numpy().astype(np.int64), np.repeat(np.arange(len(rows)), lengths), votes, rows["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that each text is toxic in a last column, ``score_col``.

    Null and empty texts get the score of a text without known words.  A column that
    has the new one's name is replaced.
    """
    docs = docs.drop(score_col)
    at, shared = docs.columns.index(text_col), docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(block) for block in blocks(batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate([*scores, np.zeros(0)]))], names=schema.names)

    return docs.mapInArrow(lean(task), schema)
