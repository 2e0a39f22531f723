"""Toxicity by a support vector machine over character subsequences.

Two strings are alike if they share sequences of four letters; letters may stand apart, and each
character between them halves what a sequence counts. So an insult with inserted characters, a
changed ending or letters set apart still resembles the plain one. The machine compares sentences with
a few landmark words (Nyström's method). As the kernel is a sum over sequences, what it has learned
folds into one weight for each sequence, and scoring a text takes the same time however many landmarks
there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callwave.llm.exchange import row_schema
from callwave.llm.quality_classifier import held_out
from callwave.llm.words import ends_of
from callwave.sources.tables import read_table
from callwave.workspace import saved

#: A sequence has four letters within six characters; each character between them halves its weight.
SPAN, DECAY = 6, 0.5
_BITS = 20
_SENTENCE = re.compile(r"[^.!?\n]{1,300}")
_PIECE = 1 << 19


def _letter_codes() -> np.ndarray:
    """A random number for each of a sequence's four places (columns) and each letter (rows). Four of
    them add up to the number of the sequence; with anything but a letter the sum is out of range."""
    codes = np.random.default_rng(3).integers(0, 1 << (_BITS - 2), (1 << 16, 4))
    codes[[not chr(i).isalpha() for i in range(1 << 16)]] = 1 << _BITS
    return codes.T.copy()


_CODES = _letter_codes()


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32).astype(np.int64) & 0xFFFF


def _sequences(chars: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
    """For each pattern of gaps: its weight and the number of the sequence that starts at each character."""
    n = len(chars)
    a, b, c, d = (row[np.append(chars, np.zeros(SPAN, np.int64))] for row in _CODES)
    for i in range(1, SPAN - 2):
        two = a[:n] + b[i : i + n]
        for j in range(i + 1, SPAN - 1):
            three = two + c[j : j + n]
            for k in range(j + 1, SPAN):
                yield DECAY ** (k - 3), three + d[k : k + n]


@dataclass(frozen=True)
class Landmarks:
    """Landmark words: ``weights`` has a row for each sequence that one of them holds and a column for
    each word; ``row`` gives the row of every sequence number, 0 for all others."""

    row: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, words: Sequence[str]) -> Landmarks:
        found = [(np.concatenate([s for _, s in x]), np.concatenate([np.full(len(s), w) for w, s in x])) for x in ([*_sequences(_characters(w))] for w in words)]
        numbers = np.unique(np.concatenate([np.zeros(0, np.int64), *(s for s, _ in found)]))
        numbers = numbers[numbers < 1 << _BITS]
        row = np.zeros((1 << _BITS) + 1, np.int32)
        row[numbers] = np.arange(1, len(numbers) + 1)
        weights = np.zeros((len(numbers) + 1, len(words)), np.float32)
        for i, (s, w) in enumerate(found):
            np.add.at(weights[:, i], row[np.minimum(s, 1 << _BITS)], w)
        weights[0] = 0
        return cls(row, weights / np.maximum(np.sqrt((weights**2).sum(0)), 1e-9))

    def alike(self, texts: Sequence[str]) -> np.ndarray:
        """The kernel of each text with each landmark."""
        out = np.zeros((len(texts), self.weights.shape[1]), np.float32)
        chars = [_characters(t + " " * SPAN) for t in texts]
        owner = np.repeat(np.arange(len(texts)), [len(c) for c in chars])
        for weight, numbers in _sequences(np.concatenate([np.zeros(0, np.int64), *chars])):
            rows = self.row[np.minimum(numbers, 1 << _BITS)]
            hit = np.flatnonzero(rows)
            own, first = np.unique(owner[hit], return_index=True)
            if len(own):
                out[own] += weight * np.add.reduceat(self.weights[rows[hit]], first, axis=0)
        return out


@dataclass(frozen=True)
class ToxicityModel:
    """What is learned: a weight for each sequence, the weight that an insult passes, and how a
    document's insults and length make its score."""

    weights: np.ndarray
    enough: float
    calibration: np.ndarray

    def evidence(self, texts: Sequence[str]) -> np.ndarray:
        """For each text: by how much its words pass an insult's weight, how many do, and all words, as logarithms."""
        out = np.zeros((len(texts), 3))
        pieces = [(i, t[at : at + _PIECE]) for i, t in enumerate(texts) for at in range(0, len(t), _PIECE)]
        start = 0
        for end in _full(pieces):
            some = [(i, _characters(t.lower() + " " * SPAN)) for i, t in pieces[start:end]]
            start = end
            chars = np.concatenate([c for _, c in some])
            total = np.zeros(len(chars), np.float32)
            for weight, numbers in _sequences(chars):
                total += weight * self.weights.take(numbers, mode="clip")
            letter = _CODES[0][chars] < 1 << _BITS
            first = np.flatnonzero(letter & ~np.append(False, letter[:-1]))
            if len(first):
                owner = np.repeat([i for i, _ in some], [len(c) for _, c in some])[first]
                over = np.add.reduceat(total, first) - self.enough
                for column, values in enumerate((np.maximum(over, 0), over > 0, np.ones(len(over)))):
                    out[:, column] += np.bincount(owner, values, len(texts))
        return np.log1p(out)

    def score(self, texts: Sequence[str]) -> np.ndarray:
        return _chance(self.evidence(texts), self.calibration)


def _full(pieces: Sequence[tuple[int, str]]) -> Iterator[int]:
    """Where to cut a list of texts so that each part has about as many characters as one piece."""
    ends = ends_of(np.array([len(t) for _, t in pieces], np.int64))[1:]
    return iter(np.flatnonzero(np.diff(ends // _PIECE, append=-1)) + 1) if len(pieces) else iter(())


def _chance(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -500, 500)))


def _fit_margin(x: np.ndarray, toxic: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton's method; the last column of x is constant."""
    side, weights, ridge = np.where(toxic, 1.0, -1.0), np.zeros(x.shape[1]), np.append(np.ones(x.shape[1] - 1), 1e-3)
    for _ in range(20):
        short = 1 - side * (x @ weights)
        inside = short > 0
        scaled = x[inside] * cost[inside, None]
        step = np.linalg.solve(np.diag(ridge) + scaled.T @ x[inside], ridge * weights - scaled.T @ (side[inside] * short[inside]))
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _fit_chance(x: np.ndarray, toxic: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; the last weight is the constant."""
    x, weights = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = _chance(x[:, :-1], weights)
        slope = (x * (cost * p * (1 - p))[:, None]).T @ x + 0.03 * np.eye(len(weights))
        step = np.linalg.solve(slope, x.T @ (cost * (toxic - p)) - 0.03 * weights)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, examples: int) -> tuple[DataFrame, dict[bool, int]]:
    """The texts of at most ``examples`` labelled documents of each class, those with the smallest hash
    of their id, and how many documents each class has."""
    known = labels.where(F.col(label_col).isin(0, 1)).select("doc_id", (F.col(label_col) == 1).alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    chosen = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples) for c in (False, True)]
    texts = docs.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")
    return saved(texts.select("doc_id", "toxic", F.coalesce("text", F.lit("")).alias("text"))), sizes


def _landmark_words(sample: DataFrame, landmarks: int) -> list[str]:
    """The words whose documents are toxic most clearly: many of them, and few that are clean."""
    words = sample.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}{3,24})"), 1))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c")).where("t > 0")
    best = counts.orderBy((F.col("t") * F.log((F.col("t") + 0.5) / (F.col("c") + 0.5))).desc(), "word").limit(landmarks)
    return [r["word"] for r in best.collect()]


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic", examples: int = 1500, landmarks: int = 192, sentences: int = 8,
) -> ToxicityModel | None:
    """Learn from labelled documents; None if one of the classes has no example with a word.

    ``docs`` has doc_id and text, ``labels`` doc_id and ``label_col`` (1: toxic, 0: clean; other rows
    are left out). The model is fitted on a bounded sample: at most ``examples`` documents of each
    class, and of each of them the ``sentences`` that resemble a landmark most. A label holds for the
    document, so of a toxic document's sentences those stay toxic that the machine itself finds
    toxic, or the likeliest one, until that no longer changes.
    """
    sample, sizes = _labelled_sample(docs, labels, label_col, examples)
    words = _landmark_words(sample, landmarks)
    if len(sizes) < 2 or not words:
        return None
    marks = Landmarks.of(words)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, toxic, text in zip(*(batch[c].to_pylist() for c in ("doc_id", "toxic", "text")), strict=True):
                parts, best = _SENTENCE.findall(text.lower()), []
                for at in range(0, len(parts), 2000):
                    like = marks.alike(parts[at : at + 2000])
                    best = sorted([*best, *((float(x.max()), x.tobytes()) for x in like)], reverse=True)[:sentences]
                rows += [(doc, toxic, x) for _, x in best]
            doc, toxic, like = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(toxic, pa.bool_()), pa.array(like, pa.binary())], ["doc_id", "toxic", "alike"])

    few = sample.withColumn("doc_id", F.col("doc_id").cast("long")).repartition(4 * sample.sparkSession.sparkContext.defaultParallelism, "doc_id")
    found = few.mapInArrow(compare, "doc_id long, toxic boolean, alike binary").orderBy("doc_id", "alike").toArrow()
    if not found.num_rows:
        return None
    alike = np.frombuffer(b"".join(found["alike"].to_pylist()), np.float32).reshape(found.num_rows, -1)
    bag, from_toxic = np.unique(found["doc_id"].to_numpy(), return_inverse=True)[1], found["toxic"].to_numpy()
    values, vectors = np.linalg.eigh((marks.weights.T @ marks.weights).astype(float) + 1e-3 * np.eye(len(words)))
    root = vectors / np.sqrt(values) @ vectors.T
    x = np.column_stack([alike @ root, np.ones(len(alike))])
    toxic = from_toxic.copy()
    for _ in range(8):
        share = np.where(toxic, toxic.sum(), (~from_toxic).sum())
        margin = _fit_margin(x, toxic, np.where(toxic | ~from_toxic, 0.05 * len(x) / np.maximum(share, 1), 0))
        side = x @ margin
        likeliest = np.full(bag.max() + 1, -np.inf)
        np.maximum.at(likeliest, bag, side)
        now = from_toxic & ((side > 0) | (side == likeliest[bag]))
        if (now == toxic).all():
            break
        toxic = now
    weights = np.zeros((1 << _BITS) + 1, np.float32)
    held = marks.row > 0
    weights[held] = (marks.weights @ (root @ margin[:-1]))[marks.row[held]]
    model = ToxicityModel(weights, max(-margin[-1], 0.1) / 2, np.zeros(4))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"toxic": batch["toxic"], "evidence": pa.array(list(model.evidence(batch["text"].to_pylist())), pa.list_(pa.float64()))})

    seen = few.mapInArrow(measure, "toxic boolean, evidence array<double>").orderBy("toxic", "evidence").toArrow()
    toxic = seen["toxic"].to_numpy()
    cost = np.where(toxic, sizes[True] / toxic.sum(), sizes[False] / (~toxic).sum())  # classes count by their true sizes
    return ToxicityModel(weights, model.enough, _fit_chance(np.array(seen["evidence"].to_pylist()), toxic, cost * len(toxic) / cost.sum()))


def score_toxicity(docs: DataFrame, model: ToxicityModel | None, keep: Sequence[str] = ("doc_id",), text_col: str = "text") -> DataFrame:
    """Score every whole text from 0 to 1, higher if it is likelier toxic; one row for each input row.

    Returns the columns named in ``keep`` and ``score``. A null or empty text has no insults and gets the
    score of such a text. Without a model every score is 0. Repeated rows score alike; kept columns may
    be null; other columns are ignored.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            yield pa.RecordBatch.from_pydict({"row": batch["row"], "score": model.score(texts) if model else np.zeros(len(texts))})

    return rows.mapInArrow(score, row_schema(rows, score=T.DoubleType())).select("row.*", "score")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, root, "documents")
    model = learn_toxicity(docs, read_table(spark, root, "labels").where(~held_out()))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted"))
