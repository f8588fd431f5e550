"""The filter audit against filters applied one by one, on documents made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

from tabula.llm import common
from tabula.llm.filter_audit import filter_audit

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def fails(rows: list[tuple]) -> list[set[str]]:
    found = []
    for doc_id, text, *_ in rows:
        text = text or ""
        words = WORDS.findall(text)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
                 "D": re.search(r"[#$%&*|]", text) is not None,
                 "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows)}
        found.append({name for name, failed in tests.items() if failed})
    return found


def one_by_one(rows: list[tuple], good: set[int], toxic: set[int]) -> set[tuple]:
    failed = fails(rows)
    result = []
    for part in {r[2] or "" for r in rows}:
        mine = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [x for x in left if name in x[1]]
                left = [x for x in left if name not in x[1]]
                total[name] += len(gone)
                result.append((part, "".join(order), step, len(left), len(gone), sum(name in f for _, f in mine) - len(gone),
                               sum(f == {name} for _, f in mine), sum(i in good for i, _ in gone), sum(i in toxic for i, _ in gone)))
        # the sums over all orders are known only now
        result = [r if len(r) == 10 or r[0] != part else (*r, total[r[1][r[2] - 1]]) for r in result]
    return set(result)


def made_up(count: int) -> list[tuple]:
    draw = random.Random(4)
    rows = []
    for k in range(count):
        few = draw.random() < 0.3
        text = " ".join(draw.choice(["it", "was", "so"]) if few else f"w{draw.randrange(999)}" for _ in range(draw.choice([3, 49, 50, 80])))
        text = text.upper() if draw.random() < 0.2 else text
        rows.append((k, text + draw.choice(["", "", " 50%", "\n#"]), draw.choice(["a", "b", "", None]), "x"))
    return rows + [(count + k, rows[0][1], "b", "x") for k in range(40)] + [(None, None, "a", None), (-3, None, "a", None), (count + 99, "", None, None), (None, rows[0][1], "b", "x")]


def test_audit_equals_filters_applied_one_by_one(spark, scratch, monkeypatch):
    monkeypatch.setattr(common, "HOT_KEYS", 3)  # so that both kinds of keys occur
    rows = made_up(120)
    spark.createDataFrame(rows, "doc_id long, text string, source string, part string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(k, k % 2, int(k % 5 == 0)) for k in range(0, 150, 3)] + [(3, 1, 0), (None, 1, 1), (6, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = [tuple(r) for r in filter_audit(spark, scratch).collect()]
    assert len(found) == len(set(found)) == 3 * 600
    assert set(found) == one_by_one(rows, {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None})


def test_empty_table_gives_no_rows(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert filter_audit(spark, scratch).count() == 0
