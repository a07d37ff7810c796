"""Corpus operators against plain Python versions, on small made-up rows with odd ones among them."""

import hashlib
import itertools
import os
import random
import re

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from lakemart.llm import licenses, line_dedup, merkle, packing, pieces, pii, vector_search

ODD = [(90, None), (91, ""), (92, " \n\n "), (93, "é 漢字 😀"), (94, "x " * 40_000), (94, "x " * 40_000), (None, "no id")]


def table(spark, rows):
    """Texts with further columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, 7, "s", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, id int, version string, n_chars long")


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = {i: rng.normal(size=6) * 0.3 for i in range(90)}
    rows |= {40: rows[20], 41: rows[20], 60: np.zeros(6)}
    odd = [(200, None), (220, [1.0, None]), (240, [float("nan")]), (260, [float("inf")]), (None, [1.0]), (280, []), (281, [1e6, 3e5]),
           (300, [-2.5e6, 1e7 + 0.3])]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in rows.items()] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=7).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = r.vec_id, r.score
    whole = {i: np.floor(64 * v).astype(int) for i, v in rows.items()} | {
        280: np.zeros(6, int), 281: np.array([64_000_000, 19_200_000] + [0] * 4), 300: np.array([-160_000_000, 640_000_019] + [0] * 4)}
    assert set(got) == {i for i in whole if i % 20 == 0}
    for q, ranks in got.items():
        best = sorted(((-int(v @ whole[q]), i) for i, v in whole.items() if i != q))[:7]
        assert [ranks[k] for k in range(1, 8)] == [(i, -s) for s, i in best]
    assert vector_search.top_k(vectors.limit(0), F.lit(True)).isEmpty()


def passage(name, lines=4):
    return [" ".join(f"{name}{i}w{k}" for k in range(20)) for i in range(lines)]


def test_repeated_passages_are_deleted_from_later_places(spark):
    shared, short = passage("s"), passage("t", 2)
    rows = [(1, passage("a") + shared + short), (2, shared + passage("b")), (3, passage("c", 1) + short), (4, shared),
            (5, passage("d") + passage("d"))]
    docs = table(spark, [(i, "\n".join(x)) for i, x in rows] + ODD)
    out = line_dedup.drop_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    got = {r.doc_id: r for r in out.where("doc_id < 90").collect()}
    want = {1: rows[0][1], 2: passage("b"), 3: rows[2][1], 4: [], 5: passage("d")}
    assert {i: r.text for i, r in got.items()} == {i: "\n".join(x) for i, x in want.items()}
    assert all(r.n_chars == len(r.text) for r in got.values())
    assert sorted(out.where("doc_id >= 90 or doc_id is null").collect(), key=str) == \
        sorted(docs.where("doc_id >= 90 or doc_id is null").collect(), key=str)
    assert line_dedup.drop_repeated_lines(docs.limit(0)).isEmpty()


def test_passages_are_deleted_though_earlier_documents_hold_parts_of_them(spark):
    def line(name, words=30):
        return " ".join(f"{name}w{k}" for k in range(words))

    rows, want = [], {}
    for i in range(0, 120, 10):
        one, two, three = line(f"a{i}"), line(f"b{i}"), line(f"c{i}", 60)
        rows += [(i, [one, line(f"d{i}")]), (i + 1, [line(f"e{i}"), two]), (i + 2, [one, two]), (i + 3, [one, two]),
                 (i + 4, [three]), (i + 5, [line(f"f{i}"), three, "the end"]), (i + 6, [three, "the end", "more"])]
        want |= {i + 2: [one, two], i + 3: [], i + 5: [line(f"f{i}"), "the end"], i + 6: ["more"]}
    out = line_dedup.drop_repeated_lines(table(spark, [(i, "\n".join(x)) for i, x in rows]))
    want = {i: "\n".join(x) for i, x in rows} | {i: "\n".join(x) for i, x in want.items()}
    assert {r.doc_id: r.text for r in out.collect()} == want


def first_places_only(rows, words=50):
    """Delete each line of a shortest run of so many words that stands in an earlier place, by comparing all runs."""
    places, later = {}, set()
    for doc, lines in rows:
        sizes = [len(x.split()) for x in lines]
        runs = {(a, b) for a in range(len(lines)) for b in range(a + 1, len(lines) + 1) if sum(sizes[a:b]) >= words
                and (sum(sizes[a:b - 1]) < words or sum(sizes[a + 1:b]) < words)}
        for a, b in sorted(runs):
            first = places.setdefault(tuple(lines[a:b]), (doc, b))
            if first[0] != doc or first[1] <= a:
                later |= {(doc, i) for i in range(a, b)}
    return {doc: "\n".join(x for i, x in enumerate(lines) if (doc, i) not in later) for doc, lines in rows}


def test_tables_and_repeated_lines_stay_once(spark):
    draw = random.Random(4)
    pool = ["| - | - |", "a b c d e f g h i j", " ".join(f"w{i}" for i in range(25)), "one", *passage("p", 3)]
    rows = [(0, ["| - | - |"] * 60), (1, [pool[2]] * 3), (2, [pool[2]] * 5), (3, ["x", *["| - | - |"] * 30, "y"])]
    rows += [(i, [draw.choice(pool) for _ in range(draw.randint(3, 40))]) for i in range(4, 60)]
    out = line_dedup.drop_repeated_lines(table(spark, [(i, "\n".join(x)) for i, x in rows]))
    got, want = {r.doc_id: r.text for r in out.collect()}, first_places_only(rows)
    assert got == want and len(got[0].split("\n")) == 10 and got[1] == "\n".join([pool[2]] * 3)


def test_fingerprints_follow_equality_and_edits(spark):
    texts = {1: "one two three. " * 30, 2: "four five\n" * 12, 3: "one two three. " * 30} | {i: t for i, t in ODD if i}
    out = {r.doc_id: r for r in merkle.compare_with_edits(table(spark, list(texts.items()) + [(None, "no id")])).collect()}
    order = sorted(texts, reverse=True)
    for doc, following in zip(order, order[1:] + order[:1]):
        text, other = texts[doc] or "", texts[following] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + other[:half]
        assert (out[doc].n_chars, out[doc].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (out[doc].fingerprint == out[doc].edited_fingerprint) == (text == edited)
        assert 0 <= out[doc].near_edited <= 1 and 0 <= out[doc].near_next <= 1
    assert out[1].fingerprint == out[3].fingerprint != out[2].fingerprint
    assert out[90].fingerprint == out[91].fingerprint and None in out


def test_changed_sections_are_located(spark):
    lines = [f"line {i}" for i in range(30)]
    df = spark.createDataFrame([("\n".join(lines), "\n".join(lines[:17] + ["new"] + lines[18:]))], "a string, b string")
    df = merkle.with_fingerprint(merkle.with_fingerprint(df, "a", "x"), "b", "y")
    assert df.select(merkle.changed_sections("x", "y")).first()[0] == [2]


def test_packing_holds_every_word_once(spark):
    docs = table(spark, [(i, f"d{i} " * (i * 37 % 900)) for i in range(60)] + ODD)
    rows = packing.pack(docs, lengths=(64, 256, 1024)).collect()
    words = [w for r in rows for w in r.text.replace(packing.SEPARATOR, " ").split()]
    assert sorted(words) == sorted(w for r in docs.collect() for w in (r.text or "").split())
    for r in rows:
        assert r.used == sum(p.words + 1 for p in r.pieces) == len(r.text.split())
        assert r.capacity == min(c for c in (64, 256, 1024) if c >= r.used)
    assert packing.pack(docs.limit(0)).isEmpty()


def test_best_fit_is_close_to_the_least_cost():
    sizes, lengths = [3, 5, 2, 6, 4], (6, 10)

    def cost(c):
        return c + 1

    def least(rest):
        if not rest:
            return 0
        first, others = rest[0], rest[1:]
        return min(cost(min(c for c in lengths if c >= first + sum(more))) + least([x for k, x in enumerate(others) if k not in picked])
                   for n in range(len(others) + 1) for picked in itertools.combinations(range(len(others)), n)
                   for more in [[others[k] for k in picked]] if first + sum(more) <= max(lengths))

    bins = packing.best_fit(sizes, lengths, cost)
    assert sorted(i for _, items in bins for i in items) == list(range(5))
    assert least(sizes) <= sum(cost(c) for c, _ in bins) <= 1.25 * least(sizes)


def test_licenses_are_found_by_line(spark):
    mit = licenses.TEMPLATES["MIT"][2]
    rows = [(1, "intro\nLicensed under the Apache License, Version 2.0.\nmore"), (2, "code\n" + mit.replace(", ", ",\n")), (3, "licence to cook")]
    got = {r.doc_id: [(m.license, m.first_line) for m in r.licenses] for r in licenses.scan_licenses(table(spark, rows + ODD)).collect()}
    assert got[1] == [("Apache-2.0", 1)] and got[2] == [("MIT", 1)]
    assert all(v == [] for k, v in got.items() if k not in (1, 2))


def test_full_licence_texts_and_notices_within_lines_are_found():
    """The holders and sentences around the licences are made up."""
    ready = licenses.compiled(licenses.TEMPLATES, licenses.THRESHOLD)

    def found(text):
        return [(m["license"], m["first_line"], m["last_line"]) for m in licenses.scan(text, ready)]

    for name in ("Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MIT", "MPL-2.0"):
        text = " ".join(licenses.TEMPLATES[name][-1].replace("COPYRIGHT HOLDER", "EXAMPLE LTD").split())
        assert found(f"Our terms\nCopyright 2020 Example Ltd.\n{text}\nThe end") == [(name, 2, 2)]
    assert found("Copyright 2020 Example Ltd. All rights reserved.") == [("all-rights-reserved", 0, 0)]
    assert found("a\nThe parser, which we wrote in spring, is released under the MIT License. All rights reserved. It reads tables.") == \
        [("MIT", 1, 1), ("all-rights-reserved", 1, 1)]
    assert found("Licensed under CC BY-ND 4.0.") == found("licensed under the GNU General Public License") == []


def test_pieces_match_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor
    path = pieces.model_path(os.environ["TOKENIZER_DIR"])
    library, own = SentencePieceProcessor(model_file=path), pieces.PieceTransducer.load(path)
    for text in ["  Hello   world\n\tx é 漢字 😀 <s> ", "a" * 700, "", " ", "\n", "x\x00y   z", "aaaaab " * 3, "internationalisation!!", "the  the "]:
        assert own.encode(text).tolist() == library.encode(text)
        assert own.decode(own.encode(text)) == text
    out = pieces.encode_texts(table(spark, ODD), path).collect()
    assert len(out) == len(ODD) and all(r.restored and r.n_pieces == len(r.pieces) for r in out)


def exact_spans(text):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    found = []
    for rank, (kind, pattern) in enumerate(kinds.items()):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": all(int(x) <= 255 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return ",".join(f[2] for f in sorted(found))


def test_personal_data_matches_plain_expressions(spark):
    """All addresses and numbers are made up."""
    texts = ["mail a.b@c.example now", "a@b.c_d@e.f x@y", "1.2.3.4.5.6.7.8 300.1.1.1", "4111 1111 1111 1111-2 4111-1111-1111-1111",
             "+1 (456) 555-2186. +12345", "é😀 a.b@c.d.e, +49 30 1234 5678) 5", "9" * 50, "9 " * 5000, "a@b.c " * 500, "item 1234567 of 7654321",
             "10.0.0.1 0.0.0.0 010.000.1.2 0256.0.0.1"]
    docs = table(spark, list(enumerate(texts)) + ODD)
    for r in pii.find_pii(docs).select("id", pii.listed("base").alias("base"), pii.listed("spans").alias("spans")).collect():
        if r.id is not None and r.id < 90:
            assert r.base == exact_spans(texts[r.id])
            assert set(filter(None, r.base.split(","))) <= set(r.spans.split(","))
    masked = {r.doc_id: r.text for r in pii.mask_pii(docs).collect()}
    assert masked[0] == "mail [EMAIL] now" and masked[90] is None and masked[93] == "é 漢字 😀"
    assert pii.mask_pii(docs).columns == docs.columns and pii.find_pii(docs.limit(0)).isEmpty()


def test_personal_data_is_learnt_from_every_candidate(spark):
    """All numbers are made up."""
    texts = spark.range(30_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("item "), F.col("id") + 1_000_000, F.lit(" sold")).alias("text"))
    rows = texts.select(F.col("doc_id").alias("id"), F.lit(0).alias("version"), F.col("doc_id").alias("row"), F.col("text").alias("body"))
    weights = {r.made_up: r.weight for r in pii.examples(pii._located(pii._matches(rows))).groupBy("made_up").agg(F.sum("weight").alias("weight")).collect()}
    assert weights[False] == 30_000 and weights[True] > 0


def test_personal_data_beyond_the_exact_formats(spark):
    """All addresses and numbers are made up."""
    texts = {"call 020 7946 0958 now": "call [NUMBER] now", "my number is (415) 555-0134": "my number is [NUMBER]",
             "write to anna (at) example.org": "write to [CONTACT]", "bob [at] example [dot] com is mine": "[CONTACT] is mine",
             "IBAN DE89 3704 0044 0532 0130 00 ok": "IBAN [ACCOUNT] ok"}
    texts |= {t: t for t in ("order 12345678 shipped", "we sold apples @ 3.50 each", "on 2024-01-15 12 we met", "until 03.04.2021 or 2022/10/11", "key 681c09b8e9075180f595f646")}
    many = " ".join(f"name{i}@host.example, 10.0.{i % 256}.1" for i in range(20_000))
    docs = table(spark, list(enumerate(texts)) + [(50, many), (50, many), (51, "é" * 1500 + " a@b.example " + "ü" * 1100)])
    masked = {r.doc_id: r.text for r in pii.mask_pii(docs).collect()}
    assert [masked[i] for i in range(len(texts))] == list(texts.values())
    assert masked[50] == " ".join(["[EMAIL], [IP]"] * 20_000)
    assert masked[51] == "é" * 1500 + " [EMAIL] " + "ü" * 1100


def test_the_trees_take_their_split_points_from_all_candidates(spark, monkeypatch):
    """The seed only matters where Spark ML draws a sample of the rows. The candidates are made up."""
    others = [F.lit(0.0)] * (len(pii.FEATURES) - 1)
    located = spark.range(16_000).select(
        "id", F.lit(0).alias("version"), F.lit(0).alias("start"), F.lit(1).alias("end"), F.lit("number").alias("kind"),
        F.array(F.col("id").cast("double"), *others).alias("features"), (F.col("id") > 8_003).alias("touches"))
    found = []
    for seed in (1, 2):
        monkeypatch.setattr(pii, "GBTClassifier", lambda s=seed, **given: GBTClassifier(**given | {"seed": s, "maxIter": 1}))
        found.append(re.findall(r"feature \d+ <= [\d.E]+", pii.fit(located).trees.trees[0].toDebugString))
    assert found[0] == found[1] != []
