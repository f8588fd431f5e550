"""Count the tokens of every document under a unigram piece model.

A word is cut into the pieces whose log probabilities add up highest. Words
that begin alike share that work: distinct words are put into a trie, the best
score of each prefix is computed once, and the count at the end of a word is
kept for its next occurrence.
"""

from __future__ import annotations

import math
import os
import uuid
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabula.llm.common import small_batches, utf8
from tabula.sources.tables import read_table

WORD_START = "▁"
CACHED_WORDS = 300_000
SLICE_BYTES = 16 << 20


def piece_scores(docs: DataFrame, file: str) -> dict[str, float]:
    """Log probability of each piece of a SentencePiece vocabulary: its share of all pieces in the texts of ``docs``.

    Vocabulary files of merge-based models hold no probabilities, so every text is first cut by the model's own merges.
    A task cuts each of its words once per ``SLICE_BYTES`` of text and sends on one number per piece. Each piece
    counts once more than it occurs, so that those never seen keep a small probability.
    """
    from sentencepiece import SentencePieceProcessor

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=file)
        found = np.zeros(model.get_piece_size(), dtype=np.int64)
        words: Counter[bytes] = Counter()
        read = 0

        def cut() -> None:
            often = np.fromiter(words.values(), np.int64, len(words))
            ids = model.encode([w.decode() for w in words], num_threads=1)
            np.add.at(found, np.fromiter(chain.from_iterable(ids), np.int64), np.repeat(often, [len(i) for i in ids]))
            words.clear()

        for batch in batches:
            for text in utf8(batch.column(0)):
                words.update(text.split())
                read += len(text)
                if read > SLICE_BYTES:
                    cut()
                    read = 0
        cut()
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["piece", "times"])

    model = SentencePieceProcessor(model_file=file)
    small_batches(docs.sparkSession)
    sums = docs.select("text").mapInArrow(count, "piece long, times long").groupBy("piece").agg(F.sum("times").alias("times"))
    times = {r["piece"]: r["times"] for r in sums.collect()}  # one row per piece of the vocabulary at most
    known = {i: model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    total = math.log(sum(times.get(i, 0) + 1 for i in known))
    return {piece: math.log(times.get(i, 0) + 1) - total for i, piece in known.items()}


class PieceTrie:
    """Piece counts of words, from a trie walked depth first.

    In sorted order each word shares its longest known prefix with the word
    before it, so the path of one word, with a forward score and a piece count per node,
    is all of the trie that has to be held. ``counts`` keeps what was found at the words' ends.
    """

    def __init__(self, pieces: dict[str, float]):
        self.pieces = pieces
        self.endings = {p[k:] for p in pieces for k in range(len(p))}
        self.byte_score = min(pieces.values(), default=0.0) - 1.0
        self.counts: dict[bytes, int] = {}

    def insert(self, words: set[bytes]) -> None:
        """Count the pieces of words; a character outside the vocabulary costs one piece per byte."""
        pieces, endings = self.pieces, self.endings
        path, scores, used = "", [0.0], [0]
        for word in sorted(WORD_START + w.decode() for w in words):
            shared = len(os.path.commonprefix((path, word)))
            del scores[shared + 1:], used[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                size = len(word[end - 1].encode())
                best, count = scores[end - 1] + size * self.byte_score, used[end - 1] + size
                for start in range(end - 1, -1, -1):
                    if (piece := word[start:end]) not in endings:
                        break  # no piece ends like this, so no longer one does
                    own = pieces.get(piece)
                    if own is not None and scores[start] + own >= best:
                        best, count = scores[start] + own, used[start] + 1
                scores.append(best)
                used.append(count)
            path = word
            self.counts[word[1:].encode()] = used[-1]

    def __call__(self, words: list[bytes]) -> int:
        """Pieces of all words of a text."""
        if len(self.counts) > CACHED_WORDS:
            self.counts = {}
        missing = {w for w in set(words) if w not in self.counts}
        if missing:
            self.insert(missing)
        return sum(map(self.counts.__getitem__, words))


_tries: dict[str, PieceTrie] = {}  # the newest one is kept by a Python worker from one task to the next


def token_counts(spark: SparkSession, pieces: dict[str, float], text: str | Column = "text") -> Column:
    """Struct of ``n_words`` and ``n_tokens`` of each whole text under ``pieces`` with their log probabilities; null counts as empty."""
    shared, name = spark.sparkContext.broadcast(pieces), uuid.uuid4().hex  # as large as the vocabulary

    @F.arrow_udf("struct<n_words long, n_tokens long>")
    def count(column: pa.Array) -> pa.Array:
        if name not in _tries:
            _tries.clear()
            _tries[name] = PieceTrie(shared.value)
        trie = _tries[name]
        found = np.array([(len(w), trie(w)) for w in map(bytes.split, utf8(column))], dtype=np.int64).reshape(-1, 2)
        return pa.StructArray.from_arrays([pa.array(c) for c in found.T], ["n_words", "n_tokens"])

    return count(text)


def token_report(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Words and tokens of every document, repeated rows included; an empty table gives no rows.

    The documents are read twice: for the piece probabilities, then for the counts.
    ``vocabulary`` is a SentencePiece model file, by default the one in the folder that ``TOKENIZER_DIR`` names.
    """
    file = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", token_counts(spark, piece_scores(docs, file)).alias("found")).select("doc_id", "found.*")
