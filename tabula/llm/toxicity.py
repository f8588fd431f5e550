"""Toxicity scores from boosted trees over dense features, calibrated to rates.

The features are densities: words of a lexicon, how close they stand to a
second person, capitals, punctuation and obfuscated spelling. The lexicon is a
short list of insults plus words and word beginnings that the labelled sample
shows to mark toxic texts.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.boosting import Isotonic, Trees, fit_isotonic, fit_trees
from tabula.llm.common import settle, utf8
from tabula.sources.tables import read_table

SAMPLE_ROWS = 12_000
TOXIC_FROM = 0.7
REACH = 5

#: Common insults in English, German, French and Spanish.
INSULTS = set("""
idiot idiots moron morons loser losers stupid scum trash worthless pathetic disgusting clown dumb fool jerk imbecile vermin
idioten dumm dummkopf abschaum versager trottel ekelhaft
imbécile abruti crétin stupide ordure minable débile
estúpido imbécil basura escoria inútil asqueroso
""".split())
#: Second-person words in the same languages.
SECOND_PERSON = set("you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split())
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")
EDGES = ".,;:!?\"'()[]«»…-"

#: Feature names with the direction in which each may move the score.
FEATURES = {
    "marked_density": 1, "strongest_mark": 1, "marks": 1, "insult_density": 1, "near_second_person": 1,
    "capital_share": 0, "shouts_per_word": 0, "punctuation_per_word": 0, "obfuscated_share": 0,
}


def spelled(word: str) -> tuple[str, bool]:
    """A word without outer punctuation, in lower case, look-alike characters undone; and if any were."""
    word = word.strip(EDGES).lower()
    plain = word
    if not word.isalpha() and any(c.isalpha() for c in word) and not word.endswith(tuple("0123456789")):
        plain = word.translate(LOOKALIKES).replace("*", "").replace(".", "")
    return plain, plain != word


def terms(word: str) -> list[str]:
    """What the lexicon may know a word by: itself, or how it begins."""
    return [word, *(word[:k] + "*" for k in (4, 5, 6) if len(word) > k)]


class Lexicon:
    """Marks words by their weight in the learned terms; remembers recent words."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights
        self.known: dict[bytes, tuple] = {}

    def look(self, word: bytes) -> tuple:
        """(weight, insult, second person, obfuscated), or () for a plain word."""
        plain, hidden = spelled(word.decode(errors="replace"))
        found = (max(self.weights.get(t, 0.0) for t in terms(plain)), plain in INSULTS, plain in SECOND_PERSON, hidden)
        return found if any(found) else ()

    def features(self, texts: list[bytes]) -> np.ndarray:
        rows = np.zeros((len(texts), len(FEATURES)))
        for i, text in enumerate(texts):
            words = text.split()
            if len(self.known) > 300_000:
                self.known = {}
            for word in set(words):
                if word not in self.known:
                    self.known[word] = self.look(word)
            special = [(k, x) for k, x in enumerate(map(self.known.__getitem__, words)) if x]
            marked = [(k, x[0]) for k, x in special if x[0] or x[1]]
            persons = np.array([k for k, x in special if x[2]])
            near = sum(1 for k, _ in marked if len(persons) and np.abs(persons - k).min() <= REACH)
            tally = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            capitals, small, n = tally[65:91].sum(), tally[97:123].sum(), max(len(words), 1)
            rows[i] = (
                sum(w for _, w in marked) / n, max((w for _, w in marked), default=0), len(marked),
                sum(x[1] for _, x in special) / n, near / n, capitals / max(capitals + small, 1), (tally[33] + tally[63]) / n,
                tally[list(b".,;:'\"()-")].sum() / n, sum(x[3] for _, x in special) / n)
        return rows


def learned_terms(sample: DataFrame, fewest_toxic: int) -> list[tuple[str, list[int]]]:
    """Terms with the number of texts that hold them: [toxic and clean of half 0, then of half 1].

    Leaves out only terms too rare for any :func:`lexicon`, whose parts have ``fewest_toxic`` toxic texts or
    more. As texts are few and a term must be in one of 200, the list is bounded by the sample.
    """

    def count(batches):
        tally: dict[tuple[int, int], Counter] = {(half, toxic): Counter() for half in (0, 1) for toxic in (1, 0)}
        for batch in batches:
            for text, toxic, half in zip(utf8(batch.column("text")), batch.column("toxic").to_pylist(), batch.column("half").to_pylist()):
                words = {spelled(w)[0] for w in text.decode(errors="replace").split()}
                tally[half, toxic].update({t for w in words if w for t in terms(w)})
        toxic_terms = list(tally[0, 1].keys() | tally[1, 1].keys() | tally[0, 0].keys() | tally[1, 0].keys())
        for at in range(0, len(toxic_terms), 10_000):
            part = toxic_terms[at:at + 10_000]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), *(pa.array([tally[k][t] for t in part], pa.int64()) for k in tally)], ["term", "t0", "c0", "t1", "c1"])

    found = (
        sample.mapInArrow(count, "term string, t0 long, c0 long, t1 long, c1 long")
        .groupBy("term").agg(*[F.sum(c).alias(c) for c in ("t0", "c0", "t1", "c1")])
        .where("t0 + t1 > c0 + c1").where(F.col("t0") + F.col("t1") >= max(3, fewest_toxic / 200)).orderBy("term")
    )
    return [(r["term"], [r["t0"], r["c0"], r["t1"], r["c1"]]) for r in found.collect()]


def lexicon(counts: list[tuple[str, list[int]]], toxic: int, clean: int, use: tuple[int, ...]) -> Lexicon:
    """Log odds of the terms that mark at least one in 200 toxic texts (and three), from the halves in ``use``."""
    weights = {}
    for term, n in counts:
        in_toxic, in_clean = sum(n[2 * h] for h in use), sum(n[2 * h + 1] for h in use)
        odds = math.log((in_toxic + 0.5) / (toxic + 1)) - math.log((in_clean + 0.5) / (clean + 1))
        if in_toxic >= max(3, toxic / 200) and odds > 1.5:
            weights[term] = odds
    return Lexicon(weights)


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    trees: Trees
    calibrated: Isotonic


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit lexicon, trees and calibration on at most ``sample_rows`` labelled texts.

    The rows are chosen by a hash of their id; copies of a text count once. Each
    half of the sample is scored with a lexicon and trees learned on the other
    half, and those scores fix the calibration. Without labels every text gets
    the same score.
    """
    chosen = (
        labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    )
    sample = settle(
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most sample_rows ids
        .withColumn("copy", F.xxhash64("text")).dropDuplicates(["copy"])
        .select("text", "toxic", F.pmod("copy", F.lit(2)).cast("int").alias("half"))
    )
    sizes = {(r["half"], r["toxic"]): r["count"] for r in sample.groupBy("half", "toxic").count().collect()}
    counts = learned_terms(sample, min(sizes.get((h, 1), 0) for h in (0, 1)))
    sides = [lexicon(counts, sizes.get((h, 1), 0), sizes.get((h, 0), 0), (h,)).weights for h in (1, 0)]

    def features(batches):
        other = [Lexicon(w) for w in sides]
        for batch in batches:
            half = np.array(batch.column("half").to_pylist(), dtype=int)
            texts = utf8(batch.column("text"))
            table = np.zeros((len(texts), len(FEATURES)))
            for h in (0, 1):
                table[half == h] = other[h].features([t for t, own in zip(texts, half) if own == h])
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("half"), pa.array(list(table), pa.list_(pa.float64()))], ["toxic", "half", "x"])

    rows = sample.mapInArrow(features, "toxic int, half int, x array<double>").toPandas()
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    y, half = rows["toxic"].to_numpy(dtype=float), rows["half"].to_numpy()
    order = np.lexsort((*x.T, y, half))
    x, y, half = x[order], y[order], half[order]
    signs = list(FEATURES.values())
    apart = np.zeros(len(y))
    for h in (0, 1):
        apart[half == h] = fit_trees(x[half != h], y[half != h], signs, trees=40, depth=3).margin(x[half == h])
    everything = lexicon(counts, sum(n for (_, t), n in sizes.items() if t), sum(n for (_, t), n in sizes.items() if not t), (0, 1))
    return ToxicityModel(everything.weights, fit_trees(x, y, signs, trees=40, depth=3), fit_isotonic(apart, y))


def toxicity(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Calibrated score from 0 to 1 of each whole text; null counts as empty."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        marks = _lexicons.get(len(model.weights))
        if marks is None or marks.weights != model.weights:
            marks = _lexicons[len(model.weights)] = Lexicon(model.weights)
        return pa.array(np.clip(model.calibrated(model.trees.margin(marks.features(utf8(column)))), 0, 1))

    return score(text)


_lexicons: dict[int, Lexicon] = {}  # words a Python worker has seen, kept over batches and tasks


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score every text; a third of the ids, by checksum, never lends its labels to the fit.

    One row per row of ``documents``; an empty table gives no rows. ``predicted`` is 1 from 0.7 on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs, labels = (read_table(spark, folder, t) for t in ("documents", "labels"))
    model = fit_toxicity(docs, labels.where(~held_out))
    return (
        docs.select("doc_id", held_out.alias("held_out"), toxicity(model).alias("score"))
        .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
    )
