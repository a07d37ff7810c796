import random

import pytest

from lakemart.llm.components import components, joined
from lakemart.llm.near_dedup import near_duplicates
from lakemart.llm.shingles import shingle_sets


def smallest_reachable(links):
    top = {}

    def find(x):
        while top.setdefault(x, x) != x:
            x = top[x]
        return x

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        top[b] = a
    return {x: find(x) for x in list(top)}


@pytest.mark.parametrize("links", [
    [(i, i + 1) for i in range(60)],                                  # a chain
    [(0, i) for i in range(1, 50)] + [(100, 101), (101, 101)],        # a hub, a loop
    [(random.Random(4).randrange(80), (i * 37) % 97) for i in range(70)],
])
def test_components_match_union_find(spark, links):
    random.Random(1).shuffle(links)
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = smallest_reachable([x for x in links if x[0] != x[1]])
    assert got == want


def test_components_of_no_links_are_empty(spark):
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_joined_merges_components_and_adds_new_ids(spark):
    labels = spark.createDataFrame([(1, 1), (2, 1), (5, 5), (6, 5)], "id long, component long")
    more = spark.createDataFrame([(1, 5), (8, 9)], "a long, b long")
    assert {tuple(r) for r in joined(labels, more).collect()} == {(1, 1), (2, 1), (5, 1), (6, 1), (8, 8), (9, 8)}


def test_shingles_of_short_and_blank_texts():
    assert [len(s) for s in shingle_sets([b"", b" \n\t", b"one", b"a b c d e", b"a b c d e f", b"x x x x x x x"])] == [0, 0, 1, 1, 2, 1]
    a, b, c = shingle_sets([b"A  b\nC", b"a B c", b"a b"])
    assert a.tolist() == b.tolist() != c.tolist()


def brute_force(rows, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        grams = {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())
        sets[i] = grams
    links = [(i, j) for i in sets for j in sets if i < j and sets[i]
             and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    tops = smallest_reachable(links)
    return {i: (len(s), tops.get(i, i)) for i, s in sets.items()}


def test_groups_match_brute_force(spark):
    """Made-up texts: copies, chains of edited copies, unrelated and odd rows."""
    draw = random.Random(8)

    def words(n):
        return [f"w{draw.randrange(3000)}" for _ in range(n)]

    rows, i = [], 0
    for _ in range(12):
        base = words(draw.choice([6, 40, 150]))
        for _ in range(draw.choice([1, 2, 14])):
            text = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 3])):
                text[draw.randrange(len(text))] = "new" + str(draw.randrange(9999))
            if draw.random() < 0.3:
                base = text
            rows.append((i, " ".join(text)))
            i += 1
    rows += [(900, None), (901, ""), (902, " "), (903, "one two"), (904, "One\ttwo"), (905, "x " * 30_000)]
    docs = spark.createDataFrame([(a, b, 1) for a, b in rows], "doc_id long, text string, component long")
    for percent in (80, 85):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, percent).collect()}
        assert got == brute_force(rows, percent)


def test_one_document_of_each_group_is_kept(spark):
    docs = spark.createDataFrame([(3, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (1, "a b c d e f")],
                                 "doc_id long, text string")
    got = sorted(((r.doc_id or 0), r.component_id, r.kept) for r in near_duplicates(docs).collect())
    assert got == [(0, None, True), (1, 1, True), (1, 1, True), (3, 1, False)]
    assert near_duplicates(docs.limit(0)).isEmpty()
