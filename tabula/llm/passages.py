"""Find passages that repeat across documents, word for word or nearly so.

Every long enough paragraph (a line of the text) gets MinHash band keys, tuned
so that hardly any pair above the similarity threshold misses every band.
Paragraphs whose keys collide are compared by the exact Jaccard similarity of
their five-word shingles, and linked ones form one passage, of which all but the first place can go.

Stretches that repeat word for word are found wherever they begin and end, also inside a longer line
or over several lines: of every ``GAP`` neighbouring runs of ``STRETCH_WORDS`` words the one with the
smallest hash is an anchor, so a shared stretch of ``LEAST_WORDS`` words has the same anchor in both places.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_64_intdigest

from tabula.llm.common import Union, bitmap, may_be_in, meeting_blocks, runs, settle, utf8
from tabula.llm.graph import components
from tabula.sources.tables import read_table

LEAST_WORDS = 50
SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
HASHES = 64
BLOCK_ITEMS = 256
SLICE_ROWS = 500
STRETCH_WORDS = 42
GAP = LEAST_WORDS - STRETCH_WORDS + 1
_ODD = np.uint64(0x9E3779B97F4A7C15)
_CONTINUED_BYTES = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character


def band_shape(similarity: float = SIMILARITY, recall: float = RECALL, hashes: int = HASHES) -> tuple[int, int]:
    """(bands, rows): the most selective bands that find a pair at ``similarity`` with probability ``recall``."""
    for rows in range(hashes, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if bands * rows <= hashes:
            return bands, rows
    raise ValueError(f"{hashes} hashes can't reach a recall of {recall} at similarity {similarity}")


def shingle_hashes(words: list[bytes], shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """A 64-bit hash of every ``shingle`` neighbouring words; of all words if there are fewer."""
    word = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    size = max(1, len(word) - shingle + 1)
    mixed = np.zeros(size, dtype=np.uint64)
    for k in range(min(shingle, len(word))):
        mixed = (mixed ^ word[k:k + size]) * _ODD
        mixed ^= mixed >> np.uint64(29)
    return mixed


def band_keys(shingles: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One key per band from the smallest values of ``bands * rows`` hash functions; bands have keys of their own."""
    factors = np.random.default_rng(1).integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), 4096):
        mixed = shingles[at:at + 4096, None] * factors
        least = np.minimum(least, (mixed ^ (mixed >> np.uint64(32))).min(axis=0))
    keys = np.arange(bands, dtype=np.uint64)
    for column in least.reshape(bands, rows).T:
        keys = (keys ^ column) * _ODD
        keys ^= keys >> np.uint64(31)
    return keys.view(np.int64)


def paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Paragraphs of at least ``least_words`` words: doc_id, number, start and end (code points), hash and words."""

    def split(batches):
        for batch in batches:
            row, places, marks, texts = [], [], [], []
            for i, text in enumerate(utf8(batch.column("text"))):
                start = 0
                for number, line in enumerate(text.split(b"\n")):
                    end = start + len(line.translate(None, _CONTINUED_BYTES))
                    words = line.lower().split()
                    if len(words) >= least_words:
                        row.append(i)
                        places.append((number, start, end))
                        texts.append(b" ".join(words))
                        marks.append(xxh3_64_intdigest(texts[-1]))
                    start = end + 1
            number, start, end = np.array(places, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(number), pa.array(start), pa.array(end),
                 pa.array(np.array(marks, dtype=np.uint64).view(np.int64)), pa.array(texts, pa.binary())],
                ["doc_id", "paragraph", "start", "end", "mark", "words"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        split, f"doc_id {id_type}, paragraph long, start long, end long, mark long, words binary")


def bands_of(words: str) -> Column:
    """The band keys of a column of paragraphs."""
    bands, rows = band_shape()

    @F.arrow_udf("array<long>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([band_keys(shingle_hashes(t.split()), bands, rows) for t in texts.to_pylist()], pa.list_(pa.int64()))

    return keys(words)


def similar_links(texts: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Links (a, b) between texts of one ``root`` whose shingle sets agree to at least ``similarity``.

    Within a task, texts that are linked already aren't compared again, which
    keeps large groups of near copies cheap and loses no connection.
    """

    def compare(batches):
        for run in runs(batches, 3):
            joined = Union()
            seen: list[tuple[int, set]] = []
            found = []
            for *_, mark, words in run:
                mine = set(shingle_hashes(words.split()).tolist())
                for other, theirs in seen:
                    if joined.root(mark) != joined.root(other) and min(len(mine), len(theirs)) >= similarity * max(len(mine), len(theirs)):
                        both = len(mine & theirs)
                        if both >= similarity * (len(mine) + len(theirs) - both):
                            joined.join(mark, other)
                            found.append((mark, other))
                seen.append((mark, mine))
            if found:
                a, b = zip(*found)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    keys = ["root", "part_a", "part_b"]
    return (
        meeting_blocks(texts, ["root"], "mark", BLOCK_ITEMS).select(*keys, "mark", "words")
        .repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "a long, b long")
    )


def anchors(words: np.ndarray, size: int = STRETCH_WORDS, gap: int = GAP) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs of ``size`` words that are the smallest of ``gap`` neighbours, all of them on ties."""
    count = len(words) - size + 1
    if count < gap:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    # a polynomial in an odd base: the sum up to a word, less the sum before the run, shifted back to the run's start
    power, back = (np.full(len(words), b, np.uint64) for b in (_ODD, pow(int(_ODD), -1, 1 << 64)))
    power[0] = back[0] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * np.cumprod(power))])
    marks = (sums[size:] - sums[:-size]) * np.cumprod(back[:count])
    marks = (marks ^ (marks >> np.uint64(32))) * _ODD
    marks ^= marks >> np.uint64(29)
    least = marks[:count - gap + 1].copy()
    for k in range(1, gap):
        np.minimum(least, marks[k:k + len(least)], out=least)
    least = np.pad(least, gap - 1)
    most = least[:count].copy()
    for k in range(1, gap):
        np.maximum(most, least[k:k + count], out=most)
    at = np.flatnonzero(most == marks)
    return at, marks[at]


def word_hashes(text: bytes) -> np.ndarray:
    words = text.lower().split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def word_places(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line number, start and end (code points) of every word."""
    raw = np.frombuffer(text, np.uint8)
    blank = np.concatenate([[True], (raw == 32) | ((raw >= 9) & (raw <= 13)), [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    points = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
    return np.cumsum(raw == 10)[edges[::2]], points[edges[::2]], points[edges[1::2]]


def slices(batches):
    """The batches in small parts, so that a task holds few texts and their hashes at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def agreeing(mine: bytes, first: bytes) -> int:
    """Leading words (2 bytes each) on which two neighbourhoods agree."""
    most = min(len(mine), len(first))
    return next((k for k in range(0, most, 2) if mine[k:k + 2] != first[k:k + 2]), most) // 2


def joined_stretches(run: list[tuple]) -> list[list]:
    """Anchors of one document, sorted by position, joined to stretches: start, end, first document's key and id, start and end there."""
    found: list[list] = []
    open_at: dict[int, list] = {}
    for _, at, before, after, first_id, key, first_at, first_before, first_after in run:
        left, right = agreeing(before, first_before), agreeing(after, first_after)
        start, end, first_start, first_end = at - left, at + STRETCH_WORDS + right, first_at - left, first_at + STRETCH_WORDS + right
        last = open_at.get(key)
        if last and start <= last[1] and last[4] <= first_end and first_start <= last[5]:
            last[1], last[4], last[5] = max(end, last[1]), min(first_start, last[4]), max(first_end, last[5])
        else:
            open_at[key] = last = [start, end, key, first_id, first_start, first_end]
            found.append(last)
    return found


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Every place of the stretches of words that repeat an earlier place word for word, in the columns of :func:`repeated_passages`.

    All stretches of ``LEAST_WORDS`` words are found, and some from ``STRETCH_WORDS`` words on.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    arrow_id = to_arrow_type(docs.schema["doc_id"].dataType)
    texts = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", "text")

    def marks(batches):
        for batch in slices(batches):
            found = [anchors(word_hashes(t))[1] for t in utf8(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.uint64), *found]).view(np.int64))], ["number"])

    counts = docs.select("text").mapInArrow(marks, "number long").groupBy("number").agg(F.count("*").alias("places"))
    shared = docs.sparkSession.sparkContext.broadcast(np.frombuffer(bitmap(counts.where("places > 1")), np.uint8))

    def likely(batches):
        known = shared.value
        for batch in slices(batches):
            row, position, mark, before, after = [], [], [], [], []
            for i, text in enumerate(utf8(batch.column("text"))):
                words = word_hashes(text)
                at, found = anchors(words)
                place = found.view(np.int64) % (8 * len(known))
                keep = known[place >> 3] >> (place & 7).astype(np.uint8) & 1 == 1
                short = words.astype(np.uint16)
                for p in at[keep].tolist():
                    before.append(short[max(0, p - GAP + 1):p][::-1].tobytes())
                    after.append(short[p + STRETCH_WORDS:p + STRETCH_WORDS + GAP - 1].tobytes())
                row.append(np.full(keep.sum(), i))
                position.append(at[keep])
                mark.append(found[keep])
            take = pa.array(np.concatenate([np.zeros(0, np.int64), *row]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(take), batch.column("doc_id").take(take), pa.array(np.concatenate([np.zeros(0, np.int64), *position]).astype(np.int32)),
                 pa.array(np.concatenate([np.zeros(0, np.uint64), *mark]).view(np.int64)), pa.array(before, pa.binary()), pa.array(after, pa.binary())],
                ["key", "doc_id", "position", "mark", "before", "after"])

    found = settle(texts.mapInArrow(likely, f"key long, doc_id {id_type}, position int, mark long, before binary, after binary"))
    place = [F.col("doc_id").isNull().alias("no_id"), "doc_id", "key", "position"]
    firsts = settle(found.groupBy("mark").agg(F.count("*").alias("places"), F.min(F.struct(*place, "before", "after")).alias("first"))
                    .where("places > 1").drop("places"))
    apart = (F.col("key") != F.col("first.key")) | (F.col("position") >= F.col("first.position") + STRETCH_WORDS)  # not a place that overlaps itself
    later = found.join(firsts, "mark").where(apart).select(
        "key", "position", "before", "after", *[F.col(f"first.{c}").alias(f"first_{c}") for c in ("doc_id", "key", "position", "before", "after")])

    def join(batches):
        for run in runs(batches, 1):
            rows = []
            for start, end, key, first_id, first_start, first_end in joined_stretches(run):
                passage = xxh3_64_intdigest(np.array([key, first_start, first_end]).tobytes()) - (1 << 63)
                rows += [(run[0][0], start, end, passage, first_id, True), (key, first_start, first_end, passage, first_id, False)]
            yield pa.RecordBatch.from_arrays([pa.array(c) if k != 4 else pa.array(c, arrow_id) for k, c in enumerate(zip(*rows))],
                                             ["key", "begin", "stop", "passage", "first_doc_id", "removable"])

    stretches = later.repartition("key").sortWithinPartitions("key", "position").mapInArrow(
        join, f"key long, begin long, stop long, passage long, first_doc_id {id_type}, removable boolean").distinct()
    lists = settle(stretches.groupBy("key").agg(F.collect_list(F.struct("begin", "stop", "passage", "first_doc_id", "removable")).alias("stretches")))

    @F.arrow_udf("array<struct<paragraph long, start long, end long>>")
    def locate(texts: pa.Array, stretches: pa.Array) -> pa.Array:
        out = []
        for text, wanted in zip(utf8(texts), stretches.to_pylist()):
            line, start, end = word_places(text)
            out.append([{"paragraph": int(line[w["begin"]]), "start": int(start[w["begin"]]), "end": int(end[w["stop"] - 1])} for w in wanted])
        return pa.array(out, pa.list_(pa.struct([("paragraph", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])))

    located = settle(
        texts.where(may_be_in(lists.select(F.col("key").alias("number")), "key")).join(lists, "key")
        .select("doc_id", F.explode(F.arrays_zip("stretches", locate("text", "stretches").alias("places"))).alias("at"))
        .select("doc_id", "at.places.*", "at.stretches.passage", "at.stretches.first_doc_id", "at.stretches.removable"))
    return located.join(located.groupBy("passage").agg(F.count("*").alias("places")), "passage").select(
        "doc_id", "paragraph", "start", "end", "passage", "first_doc_id", "places", "removable")


def repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Every place of every passage that occurs more than once: similar paragraphs, and equal stretches of words across lines.

    ``passage`` names the group of equal or similar paragraphs, ``first_doc_id``
    the document that shows it first (by id, then position), and ``removable`` is
    true for all later places. A stretch can lie inside a similar paragraph or
    span several; ``paragraph`` is then the line it starts in. Documents without a
    repeated passage have no row. Repeated rows count as documents of their own.
    """
    similar = settle(similar_paragraphs(docs, least_words))
    same = [F.col(f"s.{c}").eqNullSafe(F.col(f"p.{c}")) for c in ("doc_id", "start", "end", "removable")]
    known = similar.select("doc_id", "start", "end", "removable").alias("p")
    return similar.unionByName(repeated_stretches(docs).alias("s").join(known, same, "left_anti"))


def similar_paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """The places of equal or similar paragraphs, in the columns of :func:`repeated_passages`."""
    found = settle(paragraphs(docs, least_words).withColumn("keys", bands_of("words")).drop("words"))
    buckets = found.select("mark", F.explode("keys").alias("key"))
    lowest = settle(buckets.groupBy("key").agg(F.min("mark").alias("low"), F.max("mark").alias("high")).where("low < high").drop("high"))
    shared = buckets.where(may_be_in(lowest.select(F.col("key").alias("number")), "key")).distinct()
    colliding = components(shared.join(lowest, "key").where("mark != low"), "mark", "low")
    members = settle(colliding.withColumnRenamed("node", "mark").unionByName(colliding.select(F.col("root").alias("mark"), "root")).distinct())
    # the few texts to compare are read again, which is cheaper than keeping them all
    likely = paragraphs(docs, least_words).select("mark", "words").where(may_be_in(members.select(F.col("mark").alias("number")), "mark"))
    texts = settle(likely.join(members, "mark").groupBy("mark", "root").agg(F.min("words").alias("words")))
    linked = components(similar_links(texts)).withColumnRenamed("node", "mark")
    places = found.select("doc_id", "paragraph", "start", "end", "mark").join(linked, "mark", "left").withColumn("passage", F.coalesce("root", "mark"))
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "paragraph")
    repeated = settle(
        places.groupBy("passage").agg(F.count("*").alias("places"), F.min(place).alias("first")).where("places > 1"))
    return places.join(repeated, "passage").select(
        "doc_id", "paragraph", "start", "end", "passage", F.col("first.doc_id").alias("first_doc_id"), "places",
        (place != F.col("first")).alias("removable"))


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """The repeated passages of the whole ``documents`` table; none if it is empty."""
    return repeated_passages(read_table(spark, folder, "documents"))
