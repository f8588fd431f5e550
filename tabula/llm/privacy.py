"""Find personal data by pattern, and words that give it away by association.

Email addresses, IP addresses, card and phone numbers are found by fixed
patterns. A word that stands beside one such value again and again, in
different surroundings and hardly anywhere else, reveals it even where the
value itself is missing: the corpus tells how many bits the word discloses.
Words above the threshold are generalised, and removed where they are near certain.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tabula.llm.common import ROW_KEY, bitmap, may_be_in, row_key, settle
from tabula.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "linked", "telling")
REACH = 6
LEAST_CONTEXTS = 3
LEAST_SHARE = 0.5
LEAST_BITS = 4.0
REMOVE_SHARE = 0.9
FILTER_BITS = 1 << 22

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^\W\d_]{3,}")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses without overlap, found from each @ so that long words cost no rescans."""
    done = 0
    for match in _DOMAIN.finditer(text):
        at = start = match.start()
        while start > done and (text[start - 1].isascii() and text[start - 1].isalnum() or text[start - 1] in "._%+-"):
            start -= 1
        if start < at:
            done = match.end()
            yield start, done


def passes_luhn(digits: str) -> bool:
    doubled = "0246813579"
    return sum(int(doubled[int(d)]) if k % 2 else int(d) for k, d in enumerate(reversed(digits))) % 10 == 0


def personal_data(text: str) -> list[tuple[int, int, int]]:
    """(start, index into KINDS, end) of every base match of a whole text, in code points, sorted."""
    found = [(a, 0, b) for a, b in emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def neighbours(text: str, start: int, end: int) -> tuple[set[str], int]:
    """The words within ``REACH`` words of a match, and a hash of those surroundings."""
    before, after = text[max(0, start - 200):start], text[end:end + 200]
    near = [*_WORD.findall(before)[-REACH:], *_WORD.findall(after)[:REACH]]
    words = [w.lower() for w in near]
    return set(words), xxh3_64_intdigest(" ".join(words))


def scan(docs: DataFrame) -> DataFrame:
    """Per document its base matches, for each the words beside it, and a hash of the text (``copy``)."""

    def find(batches):
        for batch in batches:
            spans, beside = [], []
            for text in batch.column("text").to_pylist():
                text = text or ""
                found = personal_data(text)
                spans.append([{"start": a, "kind": k, "end": b} for a, k, b in found])
                near = {}
                for a, k, b in found:
                    value = xxh3_64_intdigest(f"{k}:{text[a:b].lower()}") >> 1
                    words, context = neighbours(text, a, b)
                    near.update({(w, value, context >> 1): None for w in words})
                beside.append([{"term": w, "value": v, "context": c} for w, v, c in near])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in (*ROW_KEY, "doc_id", "copy")), pa.array(spans, pa.list_(_SPAN)), pa.array(beside, pa.list_(_BESIDE))],
                [*ROW_KEY, "doc_id", "copy", "base", "beside"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(*row_key(), "doc_id", F.xxhash64("text").alias("copy"), "text").mapInArrow(
        find, f"key_a long, key_b int, doc_id {id_type}, copy long, base array<struct<start:int,kind:int,end:int>>, "
              "beside array<struct<term:string,value:long,context:long>>")


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_BESIDE = pa.struct([("term", pa.string()), ("value", pa.int64()), ("context", pa.int64())])


def associations(scanned: DataFrame) -> DataFrame:
    """Terms that stand beside one value in at least ``LEAST_CONTEXTS`` different surroundings.

    Copies of a text show the same surroundings and count once.
    """
    beside = scanned.select(F.explode("beside").alias("b")).select("b.*").distinct()
    together = beside.groupBy("term", "value").agg(F.count("*").alias("together")).where(F.col("together") >= LEAST_CONTEXTS)
    values = beside.select("value", "context").distinct().groupBy("value").agg(F.count("*").alias("contexts"))
    return together.join(values, "value")


class Listed(dict):
    """The term of each word that may be among ``terms``, else None; remembers recent words.

    A bitmap of fixed size, set from the terms' checksums, lets each task skip
    other words without holding the terms. A join afterwards has to be exact.
    """

    def __init__(self, packed: bytes):
        super().__init__()
        self.bits = np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little").tobytes()

    def __missing__(self, word: str) -> str | None:
        if len(self) > 300_000:
            self.clear()
        term = word.lower()
        found = self[word] = term if self.bits[crc32(term.encode()) % FILTER_BITS] else None
        return found

    @staticmethod
    def packed(terms: DataFrame) -> bytes:
        return bitmap(terms.select(F.crc32("term").alias("number")), FILTER_BITS)


def rare_enough(docs: DataFrame, scanned: DataFrame, linked: DataFrame) -> DataFrame:
    """``linked`` without the terms whose texts are too many for ``LEAST_SHARE``.

    Texts without a copy are counted within each task, so everyday words cost a
    row per task instead of one per document. That count is never above
    the number of different texts, so no term that could pass is lost.
    """
    packed = Listed.packed(linked)
    copied = settle(scanned.groupBy("copy").agg(F.count("*").alias("n")).where("n > 1").select(F.col("copy").alias("number")))

    def table(seen: Counter) -> pa.RecordBatch:
        seen.pop(None, None)
        return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["term", "seen"])

    def count(batches):
        listed, seen = Listed(packed), Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                seen.update(set(map(listed.__getitem__, set(_WORD.findall(text or "")))))
            if len(seen) > 100_000:
                yield table(seen)
                seen = Counter()
        yield table(seen)

    single = docs.select(F.xxhash64("text").alias("copy"), "text").where(~may_be_in(copied, "copy")).select("text")
    seen = single.mapInArrow(count, "term string, seen long").groupBy("term").agg(F.sum("seen").alias("seen"))
    return linked.join(seen, "term", "left").where(F.coalesce("seen", F.lit(0)) * LEAST_SHARE <= F.col("together")).drop("seen")


def places_of(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where the terms occur in all texts: one row per document and term."""
    packed = Listed.packed(terms)

    def find(batches):
        listed = Listed(packed)
        for batch in batches:
            row, terms, spans = [], [], []
            for i, text in enumerate(batch.column("text").to_pylist()):
                if any(map(listed.__getitem__, set(_WORD.findall(text or "")))):
                    own: dict[str, list] = {}
                    for m in _WORD.finditer(text):
                        if term := listed[m[0]]:
                            own.setdefault(term, []).append({"start": m.start(), "end": m.end()})
                    row += [i] * len(own)
                    terms += own
                    spans += own.values()
            at = pa.array(row, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(at) for c in (*ROW_KEY, "copy")), pa.array(terms, pa.string()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))], [*ROW_KEY, "copy", "term", "places"])

    return docs.select(*row_key(), F.xxhash64("text").alias("copy"), "text").mapInArrow(
        find, "key_a long, key_b int, copy long, term string, places array<struct<start:int,end:int>>"
    ).join(terms.select("term").distinct(), "term")


def disclosing_terms(linked: DataFrame, places: DataFrame, texts: int, least_bits: float = LEAST_BITS) -> DataFrame:
    """Terms with the index of their kind: ``linked`` from ``LEAST_SHARE`` on, ``telling`` from ``REMOVE_SHARE``.

    ``share`` is how much of a term's texts show it beside the value, ``bits`` the
    pointwise information the term gives about the value.
    """
    spread = places.groupBy("term").agg(F.countDistinct("copy").alias("texts"))
    share = F.least(F.lit(1.0), F.col("together") / F.col("texts"))
    return (
        linked.join(spread, "term").withColumn("share", share)
        .withColumn("bits", F.log2(F.col("share") * texts / F.col("contexts")))
        .where((F.col("share") >= LEAST_SHARE) & (F.col("bits") >= least_bits))
        .groupBy("term").agg(F.when(F.max("share") >= REMOVE_SHARE, 5).otherwise(4).alias("kind"))
    )


def private_spans(docs: DataFrame, least_bits: float = LEAST_BITS) -> DataFrame:
    """Every document's key and id with its ``base`` and ``added`` spans (start, kind, end).

    Null texts count as empty. Equal rows get the same spans.
    """
    scanned = settle(scan(docs))
    linked = settle(rare_enough(docs, scanned, settle(associations(scanned))))
    places = settle(places_of(docs, linked))
    terms = disclosing_terms(linked, places, scanned.count(), least_bits)
    added = (
        places.join(terms, "term").select(*ROW_KEY, "kind", F.explode("places").alias("p"))
        .groupBy(*ROW_KEY).agg(F.collect_set(F.struct("p.start", "kind", "p.end")).alias("added"))
    )
    return scanned.drop("beside", "copy").join(settle(added), ROW_KEY, "left")


def count_of(spans: Column, kind: int) -> Column:
    """How many of the spans are of the kind with this index."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def written(spans: Column) -> Column:
    """Spans as kind:start:end, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def privacy_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document, with a checksum of the base matches.

    One row per row of ``documents``; an empty table gives no rows.
    """
    found = private_spans(read_table(spark, folder, "documents"))
    counts = [count_of(F.col("base"), k).alias(f"n_{name}") for k, name in enumerate(KINDS[:4])]
    return found.select(
        "doc_id", *counts, F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base", F.coalesce("added", F.array())))).alias("spans"))


def redact(text: bytes | str, spans: list[tuple[int, int, int]]) -> str:
    """The text with each match generalised to its kind, and telling words removed. Overlaps go with the first match."""
    parts, done = [], 0
    for start, kind, end in sorted(spans):
        if start >= done:
            parts += [text[done:start], "" if KINDS[kind] == "telling" else f"[{KINDS[kind]}]"]
            done = end
    return "".join([*parts, text[done:]])


def sanitised(docs: DataFrame, least_bits: float = LEAST_BITS) -> DataFrame:
    """The documents with personal data and disclosing words replaced in ``text``, other columns unchanged."""

    @F.arrow_udf("string")
    def clean(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array([t if t is None else redact(t, [(s["start"], s["kind"], s["end"]) for s in own or ()])
                         for t, own in zip(texts.to_pylist(), spans.to_pylist())], pa.string())

    spans = settle(private_spans(docs, least_bits).dropDuplicates(ROW_KEY).select(*ROW_KEY, F.concat("base", F.coalesce("added", F.array())).alias("spans")))
    document = F.struct(*[docs[c] for c in docs.columns]).alias("document")
    joined = docs.select(*row_key(), document).join(spans, ROW_KEY)
    return joined.select("document", clean("document.text", "spans").alias("clean")).select(
        *[(F.col("clean") if c == "text" else F.col("document").getField(c)).alias(c) for c in docs.columns])
