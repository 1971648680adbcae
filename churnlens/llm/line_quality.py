"""Document quality from its lines, each read next to its neighbours.

A linear-chain conditional random field labels every line good or bad. It sees
how the line and the two beside it are written: symbols, capitals, repeated
words and lines, lengths. The chance that a line is good, from the
forward-backward pass over the whole document, counts by the line's length. A
logistic curve fitted to the examples turns this share into the score.

Examples are labelled as documents, not by line. In a good document every line
is good; in a bad one only some line has to be bad. Learning maximizes the
chance of just that.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StructType

from churnlens.llm.frames import arrow_rows

CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"
MARKS = b".,;:?'\"()-"
SYMBOLS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b not in MARKS)
OWN = 9  # features of a line by itself
FEATURES = 3 * OWN + 1  # with those of the lines before and after it, and a constant
PENALTY = 0.01
STEPS = 300


def line_features(text: str) -> np.ndarray:
    """How each line of a text is written, in ``OWN`` numbers of about 0 to 1."""
    rows, seen = [], set()
    for line in text.encode().split(b"\n"):
        words = line.split()
        n, size = max(len(words), 1), max(len(line), 1)
        rows.append((min(1.0, (len(line) - len(line.translate(None, SYMBOLS))) / n),
                     min(1.0, 3 * (len(line) - len(line.translate(None, CAPITALS))) / size),
                     (len(line) - len(line.translate(None, DIGITS))) / size,
                     1 - len(set(words)) / n,
                     sum(map(eq, words, words[1:])) / n,
                     1 / n,
                     min(1.0, n / 50),
                     float(line in seen),
                     min(1.0, size / n / 20)))
        if words:
            seen.add(line)
    return np.array(rows)


def with_neighbours(own: np.ndarray) -> np.ndarray:
    """The features of each line beside those of the lines around it, zero beyond the ends."""
    beyond = np.zeros((1, own.shape[1]))
    return np.hstack([own, np.vstack([beyond, own[:-1]]), np.vstack([own[1:], beyond]), np.ones((len(own), 1))])


class Chains:
    """Documents as chains of lines that lie one after the other; ``lengths`` are their numbers of lines."""

    def __init__(self, lengths: np.ndarray):
        start = np.cumsum(lengths) - lengths
        longest_first = np.argsort(-lengths, kind="stable")
        running = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max(initial=0)), side="left")
        self.steps = [start[longest_first[:n]] + i for i, n in enumerate(running)]
        self.doc = np.repeat(np.arange(len(lengths)), lengths)
        self.last = start + lengths - 1

    def read(self, lines: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Forward-backward pass over all chains at once.

        ``lines`` scores each line as good against bad, ``links`` each pair of
        labels in a row. Returns the chance that each line is good, the chances of the
        four label pairs of each line and the next (zero at a chain's end), and
        the logarithm of each chain's sum over all labellings.
        """
        own = np.exp(np.stack([np.zeros(len(lines)), np.clip(lines, -50, 50)], axis=1))
        link = np.exp(links)
        forward, backward = np.ones_like(own), np.ones_like(own)
        scale, pairs = np.ones(len(lines)), np.zeros((len(lines), 2, 2))
        for i, now in enumerate(self.steps):
            reached = own[now] * (forward[now - 1] @ link if i else 1)
            scale[now] = reached.sum(axis=1)
            forward[now] = reached / scale[now, None]
        for now in self.steps[:0:-1]:
            ahead = own[now] * backward[now] / scale[now, None]
            backward[now - 1] = ahead @ link.T
            pairs[now - 1] = forward[now - 1][:, :, None] * link * ahead[:, None, :]
        total = np.bincount(self.doc, np.log(scale), minlength=len(self.last))
        return (forward * backward)[:, 1], pairs, total


class LineModel:
    """Weights of the line features and label pairs, and the curve from a share of good lines to a score."""

    def __init__(self, rate: float):
        self.weights, self.links = np.zeros(FEATURES), np.zeros((2, 2))
        self.curve = np.array([np.log(rate / (1 - rate)), 0.0])

    def good_share(self, features: np.ndarray, sizes: np.ndarray, chains: Chains) -> np.ndarray:
        """Share of each document's bytes that lies in good lines; each line counts one byte more."""
        good = chains.read(features @ self.weights, self.links)[0]
        return np.bincount(chains.doc, good * (sizes + 1)) / np.bincount(chains.doc, sizes + 1)

    def score(self, share: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.curve[0] + self.curve[1] * share, -50, 50)))


def _climb(point: np.ndarray, slope, steps: int, rate: float = 0.1) -> np.ndarray:
    """Gradient ascent with steps scaled to the recent size of each component (Adam)."""
    mean, square = np.zeros_like(point), np.zeros_like(point)
    for i in range(1, steps + 1):
        g = slope(point)
        mean, square = 0.9 * mean + 0.1 * g, 0.99 * square + 0.01 * g * g
        point = point + rate * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return point


def fit(features: np.ndarray, sizes: np.ndarray, lengths: np.ndarray, good: np.ndarray) -> LineModel:
    """Learn from whole documents: ``good`` is 0 or 1 for each, ``lengths`` their numbers of lines."""
    model = LineModel((good.sum() + 0.5) / (len(good) + 1))
    if len(set(good.tolist())) < 2:
        return model
    chains = Chains(lengths)
    inner = np.ones(len(features), bool)
    inner[chains.last] = False
    links_of = np.bincount(chains.doc, inner)
    balance = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean())) / len(good)

    def slope(point: np.ndarray) -> np.ndarray:
        weights, links = point[:FEATURES], point[FEATURES:].reshape(2, 2)
        lines = features @ weights
        chance, pairs, total = chains.read(lines, links)
        # Chance that all lines are good, and how much its logarithm counts for each document.
        all_good = np.minimum(np.bincount(chains.doc, np.clip(lines, -50, 50)) + links_of * links[1, 1] - total, -1e-9)
        pull = balance * np.where(good == 1, 1, np.exp(all_good) / np.expm1(all_good))
        each = pull[chains.doc]
        expected = np.einsum("n,nij->ij", each, pairs)
        expected[1, 1] -= each @ inner
        return np.concatenate([features.T @ (each * (1 - chance)), -expected.ravel()]) - PENALTY * point / 10

    point = _climb(np.zeros(FEATURES + 4), slope, STEPS)
    model.weights, model.links = point[:FEATURES], point[FEATURES:].reshape(2, 2)
    share = model.good_share(features, sizes, chains)
    inputs = np.stack([np.ones(len(share)), share], axis=1)

    def curve_slope(curve: np.ndarray) -> np.ndarray:
        return inputs.T @ (good - 1 / (1 + np.exp(-np.clip(inputs @ curve, -50, 50)))) / len(good) - 1e-4 * curve

    model.curve = _climb(model.curve, curve_slope, 2 * STEPS)
    model.curve[1] = max(model.curve[1], 0)
    return model


BATCH = 500  # documents in one forward-backward pass


@F.arrow_udf(StructType().add("features", ArrayType(FloatType())).add("sizes", ArrayType(FloatType())))
def _describe(texts: pa.Array) -> pa.Array:
    found = [{"features": line_features(text or "").ravel(), "sizes": _line_sizes(text or "")} for text in texts.to_pylist()]
    return pa.array(found, pa.struct([("features", pa.list_(pa.float32())), ("sizes", pa.list_(pa.float32()))]))


def _line_sizes(text: str) -> list[int]:
    return [len(line) for line in text.encode().split(b"\n")]


def _score_texts(model: LineModel, texts: list[str | None]) -> np.ndarray:
    own = [line_features(text or "") for text in texts]
    sizes = np.concatenate([_line_sizes(text or "") for text in texts])
    chains = Chains(np.array([len(lines) for lines in own]))
    return model.score(model.good_share(np.vstack([with_neighbours(lines) for lines in own]), sizes, chains))


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "quality",
          max_examples: int = 5_000, max_lines: int = 1_000) -> LineModel:
    """A model of the documents in ``labels``, which has ``doc_id`` and 0 (bad) or 1 (good).

    Identifiers with both labels, or neither, teach nothing. At most
    ``max_examples`` labelled documents are learned from, those with the
    smallest hashes, and of them those of up to ``max_lines`` lines.
    """
    value = F.col(label)
    chosen = (labels.where(value.isin(0, 1) & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("id"))
              .agg(F.min(value).alias("good"), F.max(value).alias("other")).where("good = other").drop("other")
              .orderBy(F.xxhash64("id"), "id").limit(max_examples))
    short = F.length(F.regexp_replace(text, r"[^\n]", "")) < max_lines
    texts = docs.where(F.col(text).isNull() | short).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    with arrow_rows(docs.sparkSession, 1000):
        examples = (texts.join(F.broadcast(chosen), "id").select("id", "good", _describe("text").alias("lines"))
                    .dropDuplicates(["id"]).orderBy("id").select("good", "lines.*").toArrow())
    if not len(examples):
        return LineModel(0.5)
    sizes = examples["sizes"].combine_chunks()
    lengths = sizes.value_lengths().to_numpy()
    own = examples["features"].combine_chunks().flatten().to_numpy().astype(float).reshape(-1, OWN)
    features = np.vstack([with_neighbours(lines) for lines in np.split(own, np.cumsum(lengths)[:-1])])
    return fit(features, sizes.flatten().to_numpy(), lengths, examples["good"].to_numpy())


def score_quality(docs: DataFrame, model: LineModel, text: str = "text", result: str = "score") -> DataFrame:
    """``docs`` with a ``score`` from 0 (bad) to 1 (good) for every row; a column of that name is replaced.

    A null text counts as empty, and an empty text is one empty line. A model
    that saw one label only, or none, gives every text its share of good examples.
    """
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = [_score_texts(model, texts[i:i + BATCH].to_pylist()) for i in range(0, len(texts), BATCH)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn(result, score(F.col(text)))
