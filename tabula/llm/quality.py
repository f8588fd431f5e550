"""Quality rules: fixed limits, and boosted trees over document statistics.

The trees learn from a bounded sample of labelled documents. Features that
only ever speak against a text (symbols, repeats, capitals, shouting) may only
lower its score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.boosting import Trees, fit_trees
from tabula.llm.common import small_batches, utf8
from tabula.sources.tables import read_table

SAMPLE_ROWS = 20_000
KEEP_FROM = 0.5

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Feature names with the direction in which each may move the score.
FEATURES = {
    "log_words": 0, "chars_per_word": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
    "capital_share": -1, "digit_share": -1, "shouts_per_word": -1, "marks_per_word": 0, "distinct_share": 0,
    "words_per_line": 0,
}

_BYTE_CLASSES = {
    "space": b" \t\n\r\x0b\x0c", "continued": bytes(range(0x80, 0xC0)), "symbol": b"#*$%&|<>",
    "capital": bytes(range(65, 91)), "small": bytes(range(97, 123)), "digit": b"0123456789", "shout": b"!?",
    "mark": b".,;:'\"()-",
}
_CLASS_OF_BYTE = np.zeros((256, len(_BYTE_CLASSES)), dtype=np.int64)
for _k, _members in enumerate(_BYTE_CLASSES.values()):
    _CLASS_OF_BYTE[list(_members), _k] = 1


def repeated_words(words: list[bytes], window: int = 5) -> int:
    """Words inside windows of ``window`` words that occur twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    word = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, dtype=np.uint64)
    for k in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + word[k:k + n]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not twice.size:
        return 0
    found = np.isin(mixed, twice)
    covered = np.zeros(len(words), dtype=bool)
    for k in range(window):
        covered[k:k + n] |= found
    return int(covered.sum())


def document_statistics(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts (``COUNTS``) and features (``FEATURES``) of each text, one row each."""
    size = len(texts)
    tally = np.zeros((size, 256), dtype=np.int64)
    own = np.zeros((size, 5), dtype=np.int64)  # words, repeated words, lines with a word, repeated lines, distinct words
    for i, text in enumerate(texts):
        tally[i] = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        words = text.split()
        lines = [x for x in text.split(b"\n") if x and not x.isspace()]
        own[i] = len(words), repeated_words(words), len(lines), len(lines) - len(set(lines)), len(set(words))
    kinds = dict(zip(_BYTE_CLASSES, (tally @ _CLASS_OF_BYTE).T))
    words, repeats, lines, dup_lines, distinct = own.T
    word_chars = tally.sum(axis=1) - kinds["continued"] - kinds["space"]
    counts = np.stack([words, word_chars, kinds["symbol"], dup_lines, repeats], axis=1)
    per_word = np.maximum(words, 1)
    features = np.stack([
        np.log1p(words), word_chars / per_word, kinds["symbol"] / per_word, dup_lines / np.maximum(lines, 1),
        repeats / per_word, kinds["capital"] / np.maximum(kinds["capital"] + kinds["small"], 1),
        kinds["digit"] / np.maximum(word_chars, 1), kinds["shout"] / per_word, kinds["mark"] / per_word,
        distinct / per_word, words / np.maximum(lines, 1),
    ], axis=1)
    return counts, features


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Fit the trees on at most ``sample_rows`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 are ignored. Without labels, or with one class
    only, the model gives every document the same score.
    """
    small_batches(docs.sparkSession)
    chosen = (
        labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows)
    )

    def features(batches):
        for batch in batches:
            table = document_statistics(utf8(batch.column("text")))[1]
            yield pa.RecordBatch.from_arrays([batch.column("quality"), pa.array(list(table), pa.list_(pa.float64()))], ["quality", "x"])

    rows = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most sample_rows ids
        .select("quality", "text").mapInArrow(features, "quality int, x array<double>")
        .limit(sample_rows).toPandas()
    )
    x = np.array(rows["x"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    y = rows["quality"].to_numpy(dtype=float)
    order = np.lexsort((*x.T, y))  # the fit must not depend on the order in which tasks end
    return fit_trees(x[order], y[order], list(FEATURES.values()))


def quality(model: Trees, text: str | Column = "text", keep_from: float = KEEP_FROM,
            least_words: int = 10, most_repeated: int = 20) -> Column:
    """Counts, verdicts and score of each whole text, as one struct.

    ``base_failed``: under ``least_words`` words, or more than ``most_repeated``
    percent of them in repeated windows. ``kept``: passes that, and the trees
    give at least ``keep_from``. A null text counts as empty and fails.
    """

    @F.arrow_udf("struct<n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                 "base_failed boolean, kept boolean, quality double>")
    def judge(column: pa.Array) -> pa.Array:
        counts, features = document_statistics(utf8(column))
        failed = (counts[:, 0] < least_words) | (100 * counts[:, 4] > most_repeated * counts[:, 0])
        score = model.probability(features)
        fields = [*counts.T, failed, ~failed & (score >= keep_from), score]
        return pa.StructArray.from_arrays([pa.array(f) for f in fields], [*COUNTS, "base_failed", "kept", "quality"])

    return judge(text)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics, the fixed limits' verdict and the final one.

    One row per row of ``documents``, repeated rows included; an empty table
    gives no rows. Other columns of the table play no part.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", quality(model).alias("found")).select("doc_id", "found.*")


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules, with all their columns."""
    model = fit_quality(docs, read_table(spark, folder, "labels"))
    return docs.where(quality(model, docs["text"])["kept"])
