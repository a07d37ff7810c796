import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from lakemart.llm.hard_negatives import hard_negatives
from lakemart.llm.simhash import LEAF, close_links, similar_documents
from lakemart.llm.spelling import document_words, spelling_variants
from lakemart.llm.whole_numbers import as_longs, scaled
from tests.llm.test_near_dedup import smallest_reachable


def one_edit(x, y):
    """Whether exactly one letter was inserted, deleted or replaced."""
    if len(x) > len(y):
        x, y = y, x
    if len(x) == len(y):
        return sum(a != b for a, b in zip(x, y)) == 1
    return len(y) == len(x) + 1 and any(y[:i] + y[i + 1:] == x for i in range(len(y)))


def brute_variants(counts):
    out = {}
    for w, n in counts.items():
        near = sorted((-m, v) for v, m in counts.items() if one_edit(w, v))
        form = near[0][1] if near and -near[0][0] >= 2 * n else None
        out[w] = form, n, len(near), -near[0][0] if form else None
    for w in out:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w] = (out[w][0], root, *out[w][1:])
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    draw = random.Random(5)
    counts = Counter()
    for _ in range(120):
        word = "".join(draw.choice("abé") for _ in range(draw.randint(5, 8)))
        for _ in range(6):
            counts[word] = draw.choice([3, 5, 6, 12, 24, 100])
            if len(word) < 5:
                break
            i = draw.randrange(len(word))
            word = draw.choice([word[:i] + word[i + 1:], word[:i] + "b" + word[i:], word[:i] + "é" + word[i + 1:]])
    counts = {w: n for w, n in counts.items() if len(w) >= 5}
    rows = [(w, n - 1) for w, n in counts.items()] + [(w, 1) for w in counts] + [("rares", 2), ("four", 9), (None, 50)]
    got = {r.word: tuple(r)[1:] for r in spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}
    assert got == brute_variants(counts)
    assert any(v[0] and v[1] != v[0] for v in got.values())


def test_words_are_runs_of_latin_letters(spark):
    texts = [(1, "Über ÜBER über x2y naïve×2 don't"), (2, None), (3, ""), (None, "a a"), (5, "日本 ß÷ß " + "long " * 300_000)]
    got = {(r.doc_id, r.word): r.n for r in document_words(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    want = Counter((i, w.translate({c: c + 32 for c in range(65, 91)})) for i, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert got == want


def test_no_words_have_no_variants(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).isEmpty()


def plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, seed=42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_a_comparison_of_all_documents(spark):
    draw = random.Random(3)
    rows = [(1000, None), (1001, " \n"), (1002, "One"), (1003, "one "), (1004, "Été  à\tla plage"), (None, "one"), (1005, "a b " * 70_000)]
    for group in range(12):
        words = [f"w{draw.randrange(900)}" for _ in range(draw.choice([40, 400]))]
        for _ in range(12):
            rows.append((len(rows), " ".join(words)))
            words[draw.randrange(len(words))] = draw.choice(["new", "other"])
    prints = [plain_fingerprint(t) for _, t in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    tops = smallest_reachable(links)
    smallest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            smallest[tops.get(i, i)] = min(doc, smallest.get(tops.get(i, i), doc))
    want = sorted((str(doc), f"{prints[i]:016x}", smallest.get(tops.get(i, i))) for i, (doc, _) in enumerate(rows))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string")
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in similar_documents(docs).collect()) == want
    assert similar_documents(docs.limit(0)).isEmpty()


def test_trees_find_every_link_in_several_shards(spark, monkeypatch):
    """Small shards and leaves, random fingerprints and a dense group of close ones."""
    for name, value in {"SHARD": 1 << 9, "SAMPLE_LEAF": 16, "SAMPLE_SHARE": 1 / 4}.items():
        monkeypatch.setattr(f"lakemart.llm.simhash.{name}", value)
    draw = random.Random(8)
    points = {draw.getrandbits(64) - 2**63 for _ in range(1500)}
    near = draw.getrandbits(62)
    for _ in range(4 * LEAF):
        points |= {near ^ sum(1 << b for b in draw.sample(range(62), draw.randint(0, 6)))}
    for p in list(points)[:200]:
        points |= {p ^ 5, p ^ 2}
    listed = sorted(points)
    links = [(x, y) for i, x in enumerate(listed) for y in listed[:i] if ((x ^ y) % 2**64).bit_count() <= 2]
    found = close_links(spark.createDataFrame([(p,) for p in listed], "fingerprint long"), 2).collect()
    assert smallest_reachable([tuple(r) for r in found]) == smallest_reachable(links)


def brute_negatives(rows, every):
    """rows: id -> (label, whole numbers)"""
    out = []
    for a, (label, v) in rows.items():
        if a % every:
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i, lab) for i, (lab, w) in rows.items() if i != a)
        for s, p, _ in [r for r in scores if r[2] == label][:5]:
            fit = [r for r in scores if r[2] != label and 50 * -s <= 100 * -r[0] <= 95 * -s][:3]
            out += [(a, p, n + 1, i, -s, -t) for n, (t, i, _) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("size, factor", [(700, 1), (60, 1e6)])
def test_negatives_equal_a_comparison_of_all_vectors(spark, monkeypatch, size, factor):
    monkeypatch.setattr("lakemart.llm.hard_negatives.TREE", 150)
    monkeypatch.setattr("lakemart.llm.hard_negatives.LEAF", 8)
    draw = random.Random(size)
    vectors = []
    for i in range(size):
        label = draw.choice([0, 0, 0, 1, 2, 30 + i % 9])
        values = [draw.choice([-1, .2, .7, 1]) * factor ** draw.randint(0, 1) + label % 2 / 3 for _ in range(draw.choice([5, 6]))]
        vectors.append((i, values, label))
    whole = {i: (lab, [(lambda n, d: n * 256 // d)(*float(x).as_integer_ratio()) for x in v]) for i, v, lab in vectors}
    want = brute_negatives(whole, 10)
    odd = [(1000, None, 1), (1010, [None, 1.0], 1), (1020, [float("nan")], 1), (1030, [1.0], None), (None, [1.0], 1), (1040, [float("inf")], 0)]
    got = hard_negatives(spark.createDataFrame(vectors + odd + vectors[:5], "vec_id long, embedding array<double>, label int"), F.col("vec_id") % 10 == 0)
    got = sorted(tuple(r) for r in got.collect())
    assert got == want and got


def test_no_vectors_have_no_negatives(spark):
    assert hard_negatives(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"), F.col("vec_id") % 10 == 0).isEmpty()


def test_huge_components_stay_whole():
    values = scaled(np.array([[1e308, -0.001], [3e15 + 0.5, 2.0]]), 256)
    assert values.tolist() == [[int(1e308) * 256, -1], [(2 * int(3e15) + 1) * 128, 512]]
    assert as_longs(values @ np.array([1, 0], object)).tolist() == [2**63 - 1, (2 * int(3e15) + 1) * 128]
