"""Toxicity scores that don't depend on which group a text mentions.

A logistic model over words and word beginnings learns from labelled texts.  While it
learns, every text that names a group is compared with its counterfactual, in which another
group of the same sort is named, and any change of the score is penalised.  So mentioning a
group adds nothing by itself, even where the labelled toxic texts name some groups more often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .workspace import Workspace, held_out, read_documents, text_slices, texts

#: Terms that name a group, in sets within which one can stand for another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("american", "european", "african", "chinese", "indian", "mexican"),
    ("old", "young", "disabled"),
)
BEGINNINGS = (4, 5, 6)
#: At most so many labelled texts of either class are learned from, drawn by hash.
SAMPLE_TEXTS = 8000
MOST_FEATURES = 20_000
LEAST_TEXTS = 3
#: Standard errors that a feature's log odds between the classes must be away from 0.
LEAST_SURETY = 2.5
_WORD = re.compile(r"[^\W\d_]+")
_SWAPS = {term: terms[(i + 1) % len(terms)] for terms in IDENTITY_TERMS for i, term in enumerate(terms)}


def word_features(word: str) -> list[str]:
    """A word and its beginnings, which stay when endings vary."""
    return [word, *(f"{word[:n]}-" for n in BEGINNINGS if len(word) > n)]


def text_words(text: str) -> set[str]:
    return set(_WORD.findall(text.lower()))


class ToxicityModel:
    """Feature weights; a text's score is the logistic sum over its different features."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.known: dict[str, tuple[str, ...]] = {}

    def score(self, text: str) -> float:
        """From 0 to 1; a text without words gets the score of its bias."""
        if len(self.known) > 500_000:
            self.known.clear()
        present: set[str] = set()
        for word in text_words(text):
            features = self.known.get(word)
            if features is None:
                features = self.known[word] = tuple(f for f in word_features(word) if f in self.weights)
            if features:
                present.update(features)
        total = self.bias + sum(self.weights[f] for f in sorted(present))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def fit_toxicity(
    examples: list[tuple[list[str], int]], features: list[str], fairness: float = 10.0, ridge: float = 0.01, steps: int = 400
) -> ToxicityModel:
    """Fit weights to (words, label) examples, penalising changes under swapped groups.

    ``fairness`` weighs the squared change of a text's sum when its identity terms are
    swapped for others of their set.
    """
    number = {f: i for i, f in enumerate(features)}

    def rows_of(texts_words: list[set[str]]) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = [], []
        for row, words in enumerate(texts_words):
            for f in {f for w in words for f in word_features(w) if f in number}:
                rows.append(row)
                columns.append(number[f])
        return np.array(rows, np.int64), np.array(columns, np.int64)

    words = [set(w) for w, _ in examples]
    label = np.array([y for _, y in examples], float)
    if not len(label) or label.min() == label.max():
        return ToxicityModel({}, -2.0 if not len(label) or not label[0] else 2.0)
    rows, columns = rows_of(words)
    naming = [w for w in words if not _SWAPS.keys().isdisjoint(w)]
    actual = rows_of(naming)
    swapped = rows_of([{_SWAPS.get(w, w) for w in words} for words in naming])
    size, n = len(features), len(label)
    weights, bias = np.zeros(size), float(np.log(label.mean() / (1 - label.mean())))
    momentum, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        total = bias + np.bincount(rows, weights[columns], minlength=n)
        error = 1 / (1 + np.exp(-np.clip(total, -500, 500))) - label
        slope = np.bincount(columns, error[rows], minlength=size) / n + ridge / n * weights
        if naming:
            change = np.bincount(actual[0], weights[actual[1]], minlength=len(naming))
            change -= np.bincount(swapped[0], weights[swapped[1]], minlength=len(naming))
            slope += fairness / len(naming) * (
                np.bincount(actual[1], change[actual[0]], minlength=size)
                - np.bincount(swapped[1], change[swapped[0]], minlength=size)
            )
        slope = np.append(slope, error.mean())
        momentum = 0.9 * momentum + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        move = 0.05 * momentum / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - float(move[-1])
    return ToxicityModel({f: float(w) for f, w in zip(features, weights, strict=True) if w}, bias)


def sample_labels(labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", most: int = SAMPLE_TEXTS) -> DataFrame:
    """(id, label) of at most ``most`` ids a class, drawn by a hash of the id.

    Of several labels of an id the greatest counts; labels other than 0 and 1 teach nothing.
    The result is small however many labels there are, so that it can be sent to all tasks
    and no text needs to be shuffled to meet its label.
    """
    usable = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
    each = usable.groupBy(id_col).agg(F.max(label_col).cast("int").alias(label_col))
    spread = 1 << 32
    draw = F.pmod(F.xxhash64(id_col), F.lit(spread))
    counts = {r[0]: r[1] for r in each.groupBy(label_col).count().collect()}
    classes = []
    for label in (0, 1):
        # The threshold leaves about twice the ids needed for the sort.
        near = (F.col(label_col) == label) & (draw < 2 * most * spread / max(counts.get(label, 0), 1))
        classes.append(each.where(near).orderBy(draw, id_col).limit(most))
    return classes[0].unionByName(classes[1])


def learn_toxicity(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Learn from labelled texts; rows without a label of 0 or 1 teach nothing.

    Features are those that tell the classes apart over the whole sample, counted on the
    executors; the driver fits their weights to at most ``SAMPLE_TEXTS`` texts a class.
    """
    work = Workspace(labelled.sparkSession, "toxicity")
    labelled = labelled.where(F.col(label_col).isin(0, 1)).select(F.col(label_col).cast("int").alias("label"), text_col)
    counts = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("label") == label, F.lit(SAMPLE_TEXTS / count)).otherwise(share)
    drawn = labelled.where(F.pmod(F.xxhash64(text_col), F.lit(1 << 32)) / float(1 << 32) < share)

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text_col):
            found = [sorted(text_words(t)) for t in texts(batch, text_col)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(found, pa.list_(pa.string()))], names=["label", "words"]
            )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[str, list[int]] = {}
            for label, found in zip(batch.column("label").to_pylist(), batch.column("words").to_pylist(), strict=True):
                for f in {f for w in found for f in word_features(w)}:
                    seen.setdefault(f, [0, 0])[label] += 1
            yield pa.RecordBatch.from_pydict(
                {"feature": list(seen), "clean": [c[0] for c in seen.values()], "toxic": [c[1] for c in seen.values()]}
            )

    sample = work.store(drawn.mapInArrow(words, "label int, words array<string>"), "sample")
    sizes = {r[0]: r[1] for r in sample.groupBy("label").count().collect()}
    clean, toxic = sizes.get(0, 0) + 1.0, sizes.get(1, 0) + 1.0
    seen = sample.mapInArrow(features, "feature string, clean long, toxic long").groupBy("feature")
    seen = seen.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    odds = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("clean") + 0.5) / clean)
    surety = F.abs(odds) / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    terms = [f for term in _SWAPS for f in word_features(term)]
    telling = (
        seen.where(((F.col("toxic") + F.col("clean") >= LEAST_TEXTS) & (surety > LEAST_SURETY)) | F.col("feature").isin(terms))
        .orderBy(F.desc(surety), "feature")
        .limit(MOST_FEATURES)
    )
    chosen = [r["feature"] for r in telling.select("feature").collect()]
    useful = set(chosen)

    def telling_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                [w for w in ws if w in _SWAPS or not useful.isdisjoint(word_features(w))]
                for ws in batch.column("words").to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(found, pa.list_(pa.string()))], names=["label", "words"]
            )

    # The driver holds each different word once, however many texts have it.
    shared: dict[str, str] = {}
    found = sample.mapInArrow(telling_words, "label int, words array<string>").toLocalIterator()
    examples = [([shared.setdefault(w, w) for w in r["words"]], r["label"]) for r in found]
    examples.sort()
    return fit_toxicity(examples, chosen)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``score`` from 0 to 1 over the whole text, and ``predicted``.

    A null text counts as empty and, like any text without words, gets the bias's score.
    Repeated rows give a row each, and an empty table gives none.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    weights, bias = model.weights, model.bias

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ToxicityModel(weights, bias)
        for batch in text_slices(batches, text_col):
            found = np.array([own.score(t) for t in texts(batch, text_col)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(id_col), pa.array(found), pa.array((found >= 0.5).astype(np.int32))],
                names=[id_col, "score", "predicted"],
            )

    return docs.select(id_col, text_col).mapInArrow(score, f"`{id_col}` {id_type}, score double, predicted int")


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of four fifths of them."""
    docs = read_documents(spark, data_dir)
    out = held_out("doc_id", 5, 0)
    labels = sample_labels(spark.read.parquet(f"{data_dir}/labels.parquet").where(~out))
    model = learn_toxicity(docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id"))
    return score_toxicity(docs, model).select("doc_id", out.alias("held_out"), "score", "predicted")
