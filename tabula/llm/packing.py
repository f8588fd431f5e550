"""Pack token sequences by minimum bin slack.

Only lengths matter for the packing, and there are no more lengths than a
sequence has tokens. So the number of pieces per length is counted over the
cluster, the fillings are found on that small table, and each piece looks up
its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabula.llm.common import settle, utf8
from tabula.sources.tables import read_table

CAPACITY = 2048
END_ID = 0
SLICE_ROWS = 250
CACHED_WORDS = 200_000
TEXTS_AT_ONCE = 200


#: How byte-level vocabularies write each byte as one character: printable ones as themselves, others from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {b: 256 + k for k, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}


class WordTokens:
    """Token ids of words, each distinct word tokenized once while it stays cached.

    The tokenizer ignores case and treats white space as a boundary that no token
    crosses, so the ids of a text are those of its words in order. Marks after a
    plain Latin word are tokens of their own, and such a word goes straight to the merge table.
    Marks after anything else can join it in one token, so those words are tokenized whole.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(file)
        self.encode, self.merge = tokenizer.encode_batch_fast, tokenizer.model.tokenize
        self.code = [k.to_bytes(4, "little") for k in range(tokenizer.get_vocab_size())]
        self.recent: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [(text if b"<|" in text else text.lower()).split() for text in texts]  # names of special tokens keep their case
        self.learn(set().union(*split).difference(self.recent))
        done = [b"".join(map(self.recent.__getitem__, words)) for words in split]
        if len(self.recent) > CACHED_WORDS:
            self.older, self.recent = self.recent, {}
        return done

    def learn(self, words: set[bytes]) -> None:
        recent, older, merge, code, others = self.recent, self.older, self.merge, self.code, []
        known = older.keys() & words
        recent.update({word: older[word] for word in known})
        for word in words - known:
            core = word if word.isalpha() else word.rstrip(b".,")
            if (ids := recent.get(core) or older.get(core)) is None:
                if (letters := self.plain(core)) is None:
                    others.append(word)
                    continue
                recent[core] = ids = b"".join([code[unit.id] for unit in merge(letters)])
            elif self.plain(core) is None:  # its marks can join it in one token
                others.append(word)
                continue
            if marks := word[len(core):]:
                if marks not in recent:
                    recent[marks] = self.coded([marks])[0]
                ids += recent[marks]
            recent[word] = ids
        recent.update(zip(others, self.coded(others)))

    def forget(self) -> None:
        """Free the words between tasks: a worker may wait for long while others need the memory."""
        self.recent, self.older = {}, {}

    def plain(self, word: bytes) -> str | None:
        """A word of Latin letters, which is one unit to the tokenizer, as the vocabulary writes it; None for others."""
        word = word.lower()
        text = word.decode()
        if word.isalpha():
            return text
        if not text.isalpha() or max(text) > "\u024f" or text != text.lower():
            return None
        return word.decode("latin-1").translate(BYTE_CHARACTERS)

    def coded(self, words: list[bytes]) -> list[bytes]:
        return [np.array(c.ids, dtype="<u4").tobytes() for c in self.encode([w.decode() for w in words], add_special_tokens=False)]


_tokenizers: dict[str, WordTokens] = {}  # kept by a Python worker from one task to the next


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Token ids of each document with an end id, cut only where they exceed ``capacity``.

    Returns doc_id, ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and
    ``ids`` (little-endian unsigned 32-bit). A null or empty text is its end id alone.
    """

    def pieces(batches):
        words = _tokenizers.get(tokenizer) or _tokenizers.setdefault(tokenizer, WordTokens(tokenizer))
        end, step = np.array([END_ID], dtype="<u4").tobytes(), 4 * capacity
        for batch in (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE)):
            row, start, ids = [], [], []
            for i, coded in enumerate(words(utf8(batch.column("text")))):
                coded += end
                for at in range(0, len(coded), step):
                    row.append(i)
                    start.append(at // 4)
                    ids.append(coded[at:at + step])
            begin = np.array(start, dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array((begin // capacity).astype(np.int32)), pa.array(begin),
                 pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["doc_id", "piece", "start", "length", "ids"])
        words.forget()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pieces, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def fullest(room: int, lengths: list[int], left: dict[int, int]) -> list[int]:
    """The lengths that fill ``room`` best, each used at most as often as it is left.

    Bit s of ``sums`` says that some choice adds up to s. Longer lengths come
    first, which leaves short ones for later gaps.
    """
    sums, steps = 1, []
    every = (1 << (room + 1)) - 1
    for length in lengths[bisect_left(lengths, -room, key=lambda x: -x):]:
        before = sums
        for _ in range(min(left[length], room // length)):
            more = sums | (sums << length & every)
            if more == sums:
                break
            sums = more
        steps.append((length, before))
        if sums >> room & 1:
            break
    at, chosen = sums.bit_length() - 1, []
    for length, before in reversed(steps):
        while not before >> at & 1:
            chosen.append(length)
            at -= length
    return chosen


def fillings(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """How to fill sequences with ``counts[length]`` pieces: (number of sequences, pieces per length).

    Each filling takes the longest piece left and the choice that leaves least
    slack beside it, and is repeated for as long as its pieces last, so the
    number of fillings depends on the number of lengths, not of pieces.
    """
    left = {n: counts[n] for n in sorted(counts, reverse=True) if counts[n]}
    found = []
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = [longest, *fullest(capacity - longest, list(left), left)]
        left[longest] += 1
        used = {n: chosen.count(n) for n in dict.fromkeys(chosen)}
        times = min(left[n] // k for n, k in used.items())
        found.append((times, used))
        for n, k in used.items():
            left[n] -= times * k
            if not left[n]:
                del left[n]
    return found


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens.

    Sequences hold no gaps. Pieces of one length are ranked in slices of about
    ``SLICE_ROWS``, so a length shared by most pieces is no hot spot. Equal
    rows get a place each. ``pieces`` should be a settled table with doc_id, piece and length.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most capacity rows
    starts, base, sequence = [], [], 0
    ranked: dict[int, int] = {}
    for times, used in fillings(counts, capacity):
        offset = 0
        for length, per in used.items():
            first = ranked.get(length, 0)
            starts.append((length, first))
            base.append((sequence, per, offset, first))
            ranked[length] = first + times * per
            offset += length * per
        sequence += times
    order = sorted(range(len(starts)), key=starts.__getitem__)
    keys = np.array([(starts[i][0] << 48) + starts[i][1] for i in order], dtype=np.int64)
    plan = np.array([base[i] for i in order], dtype=np.int64).reshape(-1, 4)

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        size, at = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        first_id, per, offset, first = plan[np.searchsorted(keys, (size << 48) + at, side="right") - 1].T
        return pa.StructArray.from_arrays(
            [pa.array(first_id + (at - first) // per), pa.array(offset + (at - first) % per * size)], ["sequence_id", "offset"])

    slices = {n: -(-c // SLICE_ROWS) for n, c in counts.items() if c > SLICE_ROWS}
    many = F.coalesce(F.create_map(*[F.lit(x).cast("long") for kv in slices.items() for x in kv])[F.col("length")], F.lit(1)) if slices else F.lit(1)
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece", F.monotonically_increasing_id()), many))
    sliced = settle(sliced)
    before = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = settle(
        sliced.groupBy("length", "slice").count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count"))
    within = Window.partitionBy("length", "slice").orderBy("doc_id", "piece")
    return (
        sliced.withColumn("nth", F.row_number().over(within) - 1).join(offsets, ["length", "slice"])
        .withColumn("place", place("length", F.col("before") + F.col("nth")))
        .select(*pieces.columns, "place.*")
    )


def packed_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents with their ``ids``, and where each goes: ``sequence_id`` and ``offset``.

    The ids of a sequence are those of its pieces by offset, as little-endian unsigned 32-bit numbers; ``ids_crc32``
    is their checksum. Without ``with_ids`` only the checksum is kept. ``tokenizer`` is a tokenizer file; by default the
    word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names. A null text is an empty document. Repeated
    rows are packed as often as they occur; an empty table gives no rows.
    """
    file = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(docs, file, capacity).withColumn("ids_crc32", F.crc32("ids"))
    if not with_ids:
        return pack(settle(pieces.drop("ids")), capacity)
    pieces = settle(pieces.withColumn("piece_row", F.monotonically_increasing_id()))
    places = pack(pieces.select("piece_row", "doc_id", "piece", "length"), capacity).select("piece_row", "sequence_id", "offset")
    return pieces.join(places, "piece_row").drop("piece_row")


def packed_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """The packing of the whole ``documents`` table into sequences of at most 2048 tokens, with checksums for ids."""
    return packed_documents(read_table(spark, folder, "documents"), with_ids=False)
