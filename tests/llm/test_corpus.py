"""Corpus operators against brute-force versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

import corpus_pipeline
from tabula.llm import (boosting, graph, line_dedup, mixing, packing, passages, privacy, quality, simhash, token_counts,
                        toxicity, vector_search)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score string, size string"


def prose(seed: int, words: int) -> str:
    """Made-up words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abdegiklmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(words))


def documents(spark, texts: dict[int | None, str | None] | list):
    rows = texts if isinstance(texts, list) else list(texts.items())
    return spark.createDataFrame([(i, t, "en", None if i is None else f"s{i % 3}", len(t or ""), "x", "y") for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, prose(4, 60)), (4, prose(4, 60)), (5, prose(4, 60)), (None, prose(6, 30)),
       (7, "w" * 50_000), (8, prose(8, 12_000)), (9, "Ünïcödé «ß» 中文 " * 20)]


@pytest.fixture(params=["odd", "empty"])
def tables(request, spark, scratch):
    """A folder with awkward documents, or none: nulls, blanks, repeats, very long words and texts, clashing columns."""
    rows = ODD if request.param == "odd" else []
    documents(spark, rows).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(4, 1, 0), (8, 0, 1), (None, None, None)] if rows else [], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, len(rows)


def test_reports_handle_odd_and_empty_tables(spark, tables):
    folder, rows = tables
    for report in (quality.quality_report, token_counts.token_report, mixing.mix_report, toxicity.toxicity_report,
                   line_dedup.line_dedup_report, simhash.near_duplicates, privacy.privacy_report):
        assert report(spark, folder).count() == rows, report.__name__
    places = passages.repeated_passages_report(spark, folder).collect()
    assert {r["doc_id"] for r in places} == ({4, 5} if rows else set())
    assert {r["doc_id"] for r in packing.packed_corpus(spark, folder).collect()} == {i for i, _ in ODD[:rows]}


def test_filtering_stages_handle_odd_and_empty_tables(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for stage in (lambda d: quality.keep_good(spark, d, folder), line_dedup.keep_new_lines, simhash.keep_one_of_each, mixing.mix, privacy.sanitised):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert bool(kept.count()) == bool(rows)


def test_repeated_words_match_brute_force():
    for seed in range(200):
        draw = random.Random(seed)
        words = [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 40))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
        assert quality.repeated_words(words) == len(covered)


def test_document_counts():
    counts, _ = quality.document_statistics(["é# a\nb\n\n b\nb".encode(), b""])
    assert counts.tolist() == [[5, 6, 1, 1, 0], [0, 0, 0, 0, 0]]


def test_trees_learn_and_keep_to_their_signs():
    draw = np.random.default_rng(0)
    x = draw.random((3000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.7)).astype(float)
    model = boosting.fit_trees(x[:2000], y[:2000], [0, 0, 0])
    assert ((model.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.95
    falling = boosting.fit_trees(x, y, [-1, 0, 0])
    grid = np.repeat(x[:200], 20, axis=0)
    grid[:, 0] = np.tile(np.linspace(0, 1, 20), 200)
    assert (np.diff(falling.margin(grid).reshape(200, 20), axis=1) <= 1e-9).all()


def test_isotonic_rates_never_fall():
    draw = np.random.default_rng(1)
    score = draw.normal(size=500)
    fitted = boosting.fit_isotonic(score, (draw.random(500) < 1 / (1 + np.exp(-3 * score))).astype(float))
    assert (np.diff(fitted(np.linspace(-4, 4, 100))) >= 0).all()


def test_piece_counts_match_best_segmentation():
    pieces = {"▁a": -1.0, "▁": -3.0, "a": -2.0, "b": -2.5, "ab": -2.2, "ba": -4.0, "bab": -3.1, "▁ab": -5.0}
    trie = token_counts.PieceTrie(pieces)

    def best(word):
        found = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            size = len(word[end - 1].encode())
            options = [(found[end - 1][0] + size * trie.byte_score, found[end - 1][1] + size)]
            options += [(found[s][0] + pieces[word[s:end]], found[s][1] + 1) for s in range(end) if word[s:end] in pieces]
            found.append(max(options, key=lambda o: o[0]))
        return found[-1][1]

    draw = random.Random(3)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(1, 9))) for _ in range(300)]
    assert trie([w.encode() for w in words]) == sum(best("▁" + w) for w in words)


def test_piece_scores_are_shares_of_the_corpus(spark):
    """Token counts equal a search over all segmentations, under probabilities counted over whole texts."""
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["the cat sat on the mat", "the  the\nthe", "naïve ☃ cats", None, "", "the cat sat on the mat"]
    docs = documents(spark, list(enumerate(texts)))
    scores = token_counts.piece_scores(docs, file)
    model = SentencePieceProcessor(model_file=file)
    times = Counter(p for t in texts if t for w in t.split() for p in model.encode(w, out_type=str))
    total = sum(times.get(p, 0) + 1 for p in scores)
    assert sum(map(math.exp, scores.values())) == pytest.approx(1)
    assert all(scores[p] == pytest.approx(math.log((times.get(p, 0) + 1) / total)) for p in ("▁the", "▁cat", "▁sat", "zz", "s"))

    def fewest(word: str) -> int:
        cuts = [[word[a:b] for a, b in zip((0, *c), (*c, len(word)))] for n in range(len(word)) for c in combinations(range(1, len(word)), n)]
        return len(max((c for c in cuts if all(p in scores for p in c)), key=lambda c: sum(scores[p] for p in c)))

    found = docs.where("doc_id in (0, 1, 4)").select("doc_id", token_counts.token_counts(spark, scores).alias("n")).select("doc_id", "n.*").collect()
    assert {r[0]: tuple(r[1:]) for r in found} == {i: (len(texts[i].split()), sum(fewest("▁" + w) for w in texts[i].split())) for i in (0, 1, 4)}


def test_targets_reshare_what_small_sources_cannot_take(spark):
    sizes = {"a": 10, "b": 1000, "c": 400, "d": 90, None: 500}
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    weight = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    target, free, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 2 * sizes[s]}
        if not over:
            break
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    assert {r["source"]: pytest.approx(r["target"]) for r in rows} == target | share


def test_mix_meets_targets_and_repeats_itself(spark, scratch):
    documents(spark, {i: prose(i, 5 + i % 50) for i in range(3000)}).write.parquet(f"{scratch}/documents.parquet")
    first, again = (sorted(mixing.mix_report(spark, scratch).select("doc_id", "source", "size", "target", "taken").collect()) for _ in range(2))
    assert first == again
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in first)
    for source in {r["source"] for r in first}:
        own = [r for r in first if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 55


def test_toxic_texts_stand_out(spark, scratch):
    """The words with a common beginning are made up and stand for slurs that no word list has."""
    texts = {i: prose(i, 60) + (f" zorg{'aeiou'[i % 5]}t you zorg{'xyz'[i % 3]}" if i % 4 == 0 else "") for i in range(600)}
    documents(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in texts], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    held = toxicity.toxicity_report(spark, scratch).where("held_out").collect()
    assert np.mean([r["predicted"] == (r["doc_id"] % 4 == 0) for r in held]) > 0.95


def test_vector_search_matches_brute_force(spark):
    draw = np.random.default_rng(5)
    vectors = draw.normal(size=(1500, 12)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [float("nan")] * 12), (None, [1.0] * 12), (2002, [1.0])]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), vector_search.F.col("vec_id") % 50 == 0).collect()
    whole = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = [(q, r, int(c), int(whole[q] @ whole[c])) for q in range(0, 1500, 50)
                for r, c in enumerate([c for c in np.lexsort((np.arange(1500), -(whole @ whole[q]))) if c != q][:5], 1)]
    assert sorted(map(tuple, found)) == expected


def test_vector_blocks_are_never_broadcast(spark):
    vectors = spark.range(3000).selectExpr("id AS vec_id", "array(cast(id % 7 AS float), cast(id % 11 AS float)) AS embedding")
    found = vector_search.nearest(vectors, vector_search.F.col("vec_id") % 50 == 0)
    assert found.count() == 300
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_vectors_that_share_an_id_are_candidates_each(spark):
    rows = [(0, [1.0, 0.0]), (1, [0.0, 9.0]), (1, [0.0, 9.0]), (1, [-1.0, 9.5]), (1, [0.5, -9.0]), (2, [0.25, 0.0])]
    found = vector_search.nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), vector_search.F.col("vec_id") == 0, 3).collect()
    assert sorted((r["rank"], r["vec_id"], r["score"]) for r in found) == [(1, 1, 128 * 256), (2, 2, 64 * 256), (3, 1, 0)]


def test_repeated_runs_go_and_lone_lines_stay(spark):
    passage = [prose(k, 8) for k in range(7)]
    texts = {1: "\n".join([prose(10, 5), *passage]), 2: "\n".join([*passage, prose(11, 5)]), 3: "\n".join([prose(12, 5), passage[0], prose(13, 5)]),
             4: "\n".join([prose(14, 5), "", *passage[2:5], prose(15, 5)]), 5: "\n".join(passage)}
    left = {r["doc_id"]: r["text"] for r in line_dedup.keep_new_lines(documents(spark, texts)).collect()}
    assert left == {1: texts[1], 2: prose(11, 5), 3: texts[3], 4: "\n".join([prose(14, 5), "", prose(15, 5)])}


@pytest.mark.parametrize("window, least_words", [(2, 0), (4, 0), (2, 7)])
def test_every_repeated_run_goes_even_if_its_lines_are_frequent(spark, window, least_words):
    draw = random.Random(window)
    texts = {i: "\n".join(f"line {min(draw.randrange(12), draw.randrange(12))}" for _ in range(draw.randrange(1, 12))) for i in range(60)}
    seen, expected = set(), {}
    for i, text in texts.items():
        lines, gone = text.split("\n"), set()
        for k in range(len(lines) - window + 1):
            run = tuple(lines[k:k + window])
            gone |= set(range(k, k + window)) if run in seen else set()
            seen.add(run)
        runs = "".join("x" if k in gone else " " for k in range(len(lines)))
        gone = {k for m in re.finditer("x+", runs) if 2 * len(m[0]) >= least_words for k in range(*m.span())}  # two words a line
        expected[i] = (len(gone), "\n".join(x for k, x in enumerate(lines) if k not in gone))
    found = line_dedup.drop_repeated_lines(documents(spark, texts), window, least_words=least_words).collect()
    assert {r["document"]["doc_id"]: (r["lines_removed"], r["clean"]) for r in found} == expected


def test_a_long_repeated_line_goes_alone(spark):
    long, short = prose(1, 50), prose(2, 49)
    texts = {1: f"{long}\n{prose(3, 5)}\n{short}", 2: f"{prose(4, 5)}\n {long}\n{prose(5, 5)}\n{short}", 3: long, 4: short}
    left = {r["doc_id"]: r["text"] for r in line_dedup.keep_new_lines(documents(spark, texts)).collect()}
    assert left == {1: texts[1], 2: f"{prose(4, 5)}\n{prose(5, 5)}\n{short}", 4: short}


def test_passages_repeat_across_documents(spark):
    shared, words = prose(1, 80), prose(2, 80).split()
    near = " ".join([*words[:40], "changed", *words[41:]])
    texts = {1: prose(3, 90) + "\n" + shared, 2: shared + "\nshort", 3: " ".join(words), 4: "é\n" + near, 5: prose(5, 200)}
    found = {(r["doc_id"], r["first_doc_id"], r["removable"]): texts[r["doc_id"]][r["start"]:r["end"]]
             for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == {(1, 1, False): shared, (2, 1, True): shared, (3, 3, False): texts[3], (4, 3, True): near}


def test_passages_are_found_inside_and_across_lines(spark):
    shared, across = prose(1, 50), prose(2, 90).split()
    lines = "\n".join(" ".join(across[k:k + 9]) for k in range(0, 90, 9))
    texts = {1: f"é {prose(3, 300)} {shared} {prose(4, 200)}", 2: f"{prose(5, 9)}\n{prose(6, 400)} {shared} {prose(7, 30)}",
             3: f"{prose(8, 20)}\n{lines}\n{prose(9, 20)}", 4: f"{prose(10, 70)} {' '.join(across)} {prose(11, 70)}", 5: prose(12, 300)}
    found = {(r["doc_id"], r["first_doc_id"], r["places"], r["removable"]): texts[r["doc_id"]][r["start"]:r["end"]]
             for r in passages.repeated_passages(documents(spark, texts)).collect()}
    assert found == {(1, 1, 2, False): shared, (2, 1, 2, True): shared, (3, 3, 2, False): lines, (4, 3, 2, True): " ".join(across)}


def test_packing_fills_sequences_without_gaps(spark):
    texts = {i: prose(i, 1 + 37 * i % 900) for i in range(150)}
    rows = packing.packed_documents(documents(spark, texts)).collect()
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= packing.CAPACITY
    assert len(by_sequence) <= 1 + -(-sum(r["length"] for r in rows) // packing.CAPACITY)


def test_pipeline_returns_sequences_of_token_ids(spark, tables):
    from tokenizers import Tokenizer

    folder, rows = tables
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert bool(pieces) == bool(rows)
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = {i: t for i, t in ODD if t}
    for doc_id in {r["doc_id"] for r in pieces}:
        own = sorted((r["piece"], r["sequence_id"], r["ids"]) for r in pieces if r["doc_id"] == doc_id)
        first = [ids for k, (piece, _, ids) in enumerate(own) if k == 0 or piece != own[k - 1][0]]
        assert np.frombuffer(b"".join(first), "<u4").tolist() == [*plain.encode(texts[doc_id], add_special_tokens=False).ids, packing.END_ID]


def test_word_ids_equal_the_tokenizers():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["<|x ABC Def, ÄB don't we'll <|endoftext|> İstanbul ΣΑΣ \x1c a\x85b ½ ª ., '' can't. ŉ ǆ", "", "a,b. c., 1234,5 中文。", prose(1, 300)]
    plain = Tokenizer.from_file(file)
    assert [np.frombuffer(x, "<u4").tolist() for x in packing.WordTokens(file)([t.encode() for t in texts])] == [
        plain.encode(t, add_special_tokens=False).ids for t in texts]


def test_word_ids_do_not_depend_on_earlier_texts():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    words = ["(foo)", "50%", "C++", "की", "abcİ", "1234", "né", "foo"]
    coded, plain = packing.WordTokens(file), Tokenizer.from_file(file)
    for text in [" ".join(words), *[w + marks for w in words for marks in (".", ",", ".,")]]:
        assert np.frombuffer(coded([text.encode()])[0], "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_simhash_matches_its_definition():
    for text in ("", "One two", prose(3, 700), "a b c d a b c"):
        words = re.findall(r"[^\x20\x09-\x0D]+", text.lower())
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        assert simhash.simhash(text.encode()) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_brute_force(spark):
    draw = random.Random(4)
    prints = {draw.getrandbits(64) for _ in range(200)}
    for base in list(prints)[:10]:
        for _ in range(60):
            base ^= sum(1 << b for b in draw.sample(range(64), draw.randint(1, 4)))
            prints.add(base)
    items = dict(enumerate(sorted(prints)))
    root = {i: i for i in items}
    for i in items:
        for j in range(i):
            if (items[i] ^ items[j]).bit_count() <= 3 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    rows = [(i, f - (1 << 64) if f >> 63 else f) for i, f in items.items()]
    found = simhash.duplicate_groups(spark.createDataFrame(rows, "doc_id long, fingerprint long")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == root


def test_one_of_each_group_stays_without_unique_ids(spark):
    texts = [prose(k, 60) for k in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (8, texts[3]), (9, texts[4]), (None, texts[5])]
    kept = simhash.keep_one_of_each(documents(spark, rows)).collect()
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r["node"]: r["root"] for r in graph.components(links).collect()} == {i: 0 for i in range(1, 61)} | {101: 100}


def test_personal_data_and_the_words_that_reveal_it(spark):
    """All names, addresses and numbers are made up."""
    mail = "mira.k@example.org"
    texts = {i: prose(i, 40) for i in range(60)}
    texts |= {100 + i: f"{prose(i, 9)} Quorvane writes from {mail} {prose(i + 50, 9)}" for i in range(5)}
    texts |= {200: prose(9, 20) + " Quorvane was here", 201: "card 4111 1111 1111 1111, +49 (30) 123456-78, 10.0.0.300 10.0.0.30"}
    docs = documents(spark, texts)
    clean = {r["doc_id"]: r["text"] for r in privacy.sanitised(docs, least_bits=2.0).collect()}
    assert mail not in " ".join(clean.values()) and "Quorvane" not in clean[200]
    assert clean[201] == "card [card], [phone], 10.0.0.300 [ip]"
    assert all(clean[i] == texts[i] for i in range(60))


def test_base_checksum(spark, scratch):
    documents(spark, {1: "x@y.example a@b", 2: None}).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: (r["n_email"], r["base_sha256"]) for r in privacy.privacy_report(spark, scratch).collect()}
    assert found == {1: (1, hashlib.sha256(b"email:0:11").hexdigest()), 2: (0, hashlib.sha256(b"").hexdigest())}


def test_each_kind_of_personal_data_is_counted(spark, scratch):
    # addresses and numbers made up for the test
    documents(spark, {
        1: "call +49 (30) 5550-1234 or +49 (30) 5550-9876",
        2: "hosts 10.0.0.1 and 10.0.0.2, ask a@b.example",
        3: "card 4111 1111 1111 1111",
        4: "host 10.0.0." + "0" * 5000 + "7",
    }).write.parquet(f"{scratch}/documents.parquet")
    found = {r["doc_id"]: (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) for r in privacy.privacy_report(spark, scratch).collect()}
    assert found == {1: (0, 0, 0, 2), 2: (1, 2, 0, 0), 3: (0, 0, 1, 0), 4: (0, 1, 0, 0)}
