"""Delete runs of lines that repeat an earlier passage.

Winnowing: of every ``window`` neighbouring lines, the one with the smallest hash
is a fingerprint, so two texts that share that many lines in a row are sure to
share a fingerprint. Where one has occurred before, the match is extended to the
lines before and after it, and what has stood in an earlier place goes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tabula.llm.common import ROW_KEY, join_groups, may_be_in, row_key, settle, utf8, with_texts
from tabula.sources.tables import read_table

WINDOW = 2
LONG_WORDS = 50
LEAST_WORDS = 10
_ODD = np.uint64(0x9E3779B97F4A7C15)


def joined(hashes: np.ndarray, window: int) -> np.ndarray:
    """One hash for every ``window`` neighbouring hashes; none if there are fewer."""
    size = max(0, len(hashes) - window + 1)
    mixed = np.full(size, window, dtype=np.uint64)
    for k in range(window):
        mixed = (mixed ^ hashes[k:k + size]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return mixed


def winnowed(text: bytes, window: int, long_words: int) -> np.ndarray:
    """Fingerprints of a text, one row each: start and end of their window, hash, hash of the lines around, and whether the line is new.

    The window minimum is the fingerprint; the same line may be that of several windows and is new in the first.
    A line of ``long_words`` words is a window of its own. Only lines that hold a word count, outer blanks aside.
    """
    lines = [x for line in text.split(b"\n") if (x := line.strip())]
    hashes = np.fromiter(map(xxh3_64_intdigest, lines), np.uint64, len(lines))
    long = np.array([k for k, x in enumerate(lines) if len(x) >= 2 * long_words - 1 and len(x.split()) >= long_words], dtype=np.int64)
    start = np.arange(max(0, len(lines) - window + 1))
    least = start + (np.lib.stride_tricks.sliding_window_view(hashes, window).argmin(axis=1) if len(start) else 0)
    new = np.diff(least, prepend=-1) != 0
    return np.stack([
        np.concatenate([start, long]), np.concatenate([start + window, long + 1]),
        np.concatenate([hashes[least], hashes[long]]).view(np.int64), np.concatenate([joined(hashes, window), joined(hashes[long], 1)]).view(np.int64),
        np.concatenate([new, np.ones(len(long), dtype=bool)])])


def fingerprints(docs: DataFrame, window: int = WINDOW, long_words: int = LONG_WORDS) -> DataFrame:
    """The :func:`winnowed` fingerprints of every document."""

    def select(batches):
        for batch in batches:
            found = [winnowed(text, window, long_words) for text in utf8(batch.column("text"))]
            at = pa.array(np.repeat(np.arange(len(found)), [f.shape[1] for f in found]))
            start, end, mark, around, new = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(at) for c in (*ROW_KEY, "doc_id")), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                 pa.array(mark), pa.array(around), pa.array(new.astype(bool))],
                [*ROW_KEY, "doc_id", "start", "end", "mark", "around", "new"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*row_key(), "doc_id", "text").mapInArrow(
        select, f"key_a long, key_b int, doc_id {id_type}, start int, end int, mark long, around long, new boolean")


def repeated_lines(docs: DataFrame, window: int = WINDOW, long_words: int = LONG_WORDS) -> DataFrame:
    """Per document (``ROW_KEY``) the windows of lines that repeat an earlier place.

    Most fingerprints occur once and go no further. For the others, the match is extended over the lines of the
    window, on both sides of the fingerprint: the earliest place, by document id and position, with the same lines there is
    the original and every other one a repeat. So a passage in a third of all documents costs one comparison
    for each, and a frequent line hides no run it is part of. Line positions count only lines that hold a word.
    """
    marks = settle(fingerprints(docs, window, long_words))
    shared = settle(marks.where("new").groupBy(F.col("mark").alias("number")).agg(F.count("*").alias("places")).where("places > 1").select("number"))
    likely = settle(marks.where(may_be_in(shared, "mark")).drop("new"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *ROW_KEY, "start")
    match = ["mark", "around"]
    firsts = settle(likely.groupBy(*match).agg(F.count("*").alias("group_rows"), F.min(place).alias("first")).where("group_rows > 1"))
    return (
        join_groups(likely, firsts, match).where(place != F.col("first"))
        .groupBy(*ROW_KEY).agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    )


def without_lines(text: bytes, repeats: list[dict], least_words: int) -> tuple[bytes, int]:
    """The text without its repeated runs of ``least_words`` words or more, and how many lines went."""
    lines = text.split(b"\n")
    numbers = [k for k, line in enumerate(lines) if line.strip()]
    gone: set[int] = set()
    start = end = 0
    for window in [*sorted((r["start"], r["end"]) for r in repeats), (len(numbers) + 1, 0)]:
        if window[0] > end or not end:  # a new run begins
            run = numbers[start:end]
            if sum(len(lines[k].split()) for k in run) >= least_words:
                gone.update(run)
            start, end = window
        end = max(end, window[1])
    return b"\n".join([x for k, x in enumerate(lines) if k not in gone]), len(gone)


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW, long_words: int = LONG_WORDS, least_words: int = LEAST_WORDS) -> DataFrame:
    """Add ``document`` (all columns of ``docs``), its ``clean`` text and ``lines_removed`` for every row.

    A repeated run goes if it has ``window`` lines and ``least_words`` words, or is one line of ``long_words``
    words: a short lone line is often a heading, and a few short ones are often brackets or bullets. Null texts
    stay null. Equal rows count as one document and keep the same lines. An empty table gives no rows.
    """

    @F.arrow_udf("struct<clean string, lines_removed int>")
    def cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
        done = [without_lines(t, r, least_words) if r and t is not None else (t, 0)
                for t, r in zip(texts.cast(pa.binary()).to_pylist(), repeats.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([d[0] for d in done], pa.binary()).cast(pa.string()), pa.array([d[1] for d in done], pa.int32())],
                                          ["clean", "lines_removed"])

    cut = cut.asNondeterministic()  # else a filter on its result would run it a second time
    touched, others = with_texts(docs, settle(repeated_lines(docs, window, long_words)))
    return touched.select("document", cut("document.text", "repeats").alias("found")).select("document", "found.*").unionByName(
        others.select("document", F.col("document.text").alias("clean"), F.lit(0).alias("lines_removed")))


def line_dedup_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's id, the number of lines removed and its remaining text.

    One row per row of ``documents``; see :func:`drop_repeated_lines` for nulls, ties and repeated rows.
    """
    found = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", "lines_removed", F.col("clean").alias("text"))


def keep_new_lines(docs: DataFrame) -> DataFrame:
    """Documents without their repeated runs of lines, columns unchanged; those left without a word go.

    ``n_chars``, if there is one, is brought in line with the shorter text.
    """
    found = drop_repeated_lines(docs).where((F.col("lines_removed") == 0) | F.col("clean").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("clean")} | ({"n_chars": F.when(F.col("lines_removed") > 0, F.length("clean")).otherwise(F.col("document.n_chars"))
                                        .cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return found.select(*[new.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])
