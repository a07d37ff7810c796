"""The network, the classifiers and their scores, on small made-up texts."""

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from lakemart.llm import quality, shingles, toxicity
from lakemart.llm.gated_net import GatedNet

RUDE = ("grumblebug", "snotwaffle")   # made-up insults


def prose(rng, n, rude=False):
    words = [f"word{rng.integers(400)}" for _ in range(n)]
    for at in range(rng.integers(12), n, 25) if rude else ():
        words[at] = RUDE[rng.integers(2)]
    return " ".join(words)


def test_gradients_match_differences():
    net = GatedNet.fresh()
    net.p = {k: v.astype(float) for k, v in net.p.items()}
    tokens, windows, _ = toxicity.tokenize([b"the cat sat on the mat " * 9, b"one two"])
    labels = np.arange(len(windows)) % 2.0

    def loss():
        return np.mean(np.log1p(np.exp(-net.forward(net.inputs(tokens), windows) * (2 * labels - 1))))

    for name, gradient in net.gradients(tokens, windows, labels).items():
        at = np.unravel_index(np.argmax(np.abs(gradient)), gradient.shape)
        net.p[name][at] += 1e-3
        above = loss()
        net.p[name][at] -= 2e-3
        below = loss()
        net.p[name][at] += 1e-3
        assert (above - below) / 2e-3 == pytest.approx(gradient[at], abs=1e-4), name


def test_every_word_of_a_text_is_in_a_window():
    text = " ".join(f"w{i}" for i in range(61)).encode()
    tokens, windows, owner = toxicity.tokenize([b"", text, b"!!", b"x"])
    seen = set(windows[owner == 1].ravel().tolist()) - {0}
    assert len(seen) == 61 and set(owner.tolist()) == {1, 3}


def test_toxic_texts_are_told_from_clean_ones():
    rng = np.random.default_rng(5)
    marks = np.arange(360) % 3 == 0
    texts = [prose(rng, int(rng.integers(5, 200)), rude).encode() for rude in marks]
    model = toxicity.train(texts[:240], marks[:240].astype(int), steps=160)
    right = (model.score(texts[240:]) >= 0.5) == marks[240:]
    assert right.mean() > 0.95
    assert (model.score([b"", b" ", b"?!"]) < 0.5).all()


def test_scores_do_not_depend_on_how_many_windows_are_scored_at_once(monkeypatch):
    rng = np.random.default_rng(7)
    texts, net = [prose(rng, n).encode() for n in (3, 900, 40)] + [b""], GatedNet.fresh()
    whole = toxicity.document_logits(net, texts)
    monkeypatch.setattr(toxicity, "WINDOWS", 5)
    assert toxicity.document_logits(net, texts) == pytest.approx(whole, abs=1e-5)


def test_hash_tables_do_not_travel_with_functions():
    list(shingles.shingle_sets([b"a b c d e f" * 500_000]))
    assert len(cloudpickle.dumps(toxicity.document_logits)) < 1_000_000


def test_models_without_labels_score_everything_alike(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    good = docs.select(quality.score(quality.fit(docs, labels)).alias("s")).collect()
    assert [r.s for r in good] == pytest.approx([0.5, 0.5], abs=0.01)
    bad = docs.select(toxicity.score(toxicity.fit(docs, labels)).alias("s")).collect()
    assert all(0 <= r.s < 0.5 for r in bad)


def test_long_texts_leave_room_for_others_to_learn_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TEXT_BYTES", 20_000)
    monkeypatch.setattr(toxicity, "train", lambda texts, labels: (texts, labels.tolist()))
    rows = [(i, "long " * 5000 if i % 5 == 0 else f"text {i}", i % 2) for i in range(100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    docs, labels = table.drop("toxic"), table.select("doc_id", "toxic")
    texts, marks = toxicity.fit(docs, labels)
    short = table.where(~quality.held_out() & (F.col("doc_id") % 5 != 0)).collect()
    assert sorted(zip(texts, marks)) == sorted((r.text.encode(), r.toxic) for r in short)
    with pytest.raises(ValueError, match="toxic = 1"):
        toxicity.fit(docs, labels.where("toxic = 0 or doc_id % 5 = 0"))


def test_quality_of_held_out_documents(spark):
    rng = np.random.default_rng(2)
    rows = [(i, prose(rng, 60) + "." if i % 3 else "BUY NOW!!! " * 30, int(i % 3 > 0)) for i in range(600)]
    rows += [(1000, None, 1), (1001, "", 0), (None, "x", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(table.drop("quality"), table.select("doc_id", "quality"))
    out = table.where(quality.held_out() & F.col("text").isNotNull()).select("quality", quality.score(model).alias("s")).collect()
    assert len(out) > 80 and all((r.s >= 0.3) == (r.quality == 1) for r in out)


def test_isotonic_curve_rises():
    x, y = quality.isotonic(np.arange(5.0), np.array([0, 1, 0, 1, 1.0]), np.ones(5))
    assert x.tolist() == [0, 0, 1, 2, 3, 4]
    assert y.tolist() == [0, 0, 0.5, 0.5, 1, 1]
