"""Spelling variants: words that differ by one letter, grouped under their commonest form.

Words meet by asymmetric chunks. The shorter word of a pair gives two disjoint chunks,
its first and its last half; the other gives the positional grams of the same lengths at
the places where such a chunk can stand. One edit touches one half only, so the other is
found in the longer word, at its own place or one place beside it. The touched half in turn
keeps one of its own two halves; a key holds both, so that few words share it. Pairs that
meet are verified by their edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.tables import stored, utf8

LETTERS = re.compile("[a-zÀ-ÿ]+")
ROWS = 1 << 18   # rows handed on at a time


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, sizes, words, counts = [], [], [], []

    def listed() -> pa.RecordBatch:
        rows = pa.array(np.repeat(np.arange(len(ids)), sizes))
        return pa.record_batch([pa.array(ids, pa.int64()).take(rows), pa.array(words, pa.string()),
                                pa.array(counts, pa.int64())], ["doc_id", "word", "n"])

    for batch in batches:
        for doc, text in zip(*batch.columns):
            found = Counter(map(itemgetter(0), LETTERS.finditer(text.as_py().lower().decode())))
            ids.append(doc.as_py())
            sizes.append(len(found))
            words.extend(found)
            counts.extend(found.values())
            if len(words) > ROWS:
                yield listed()
                ids, sizes, words, counts = [], [], [], []
    if words:
        yield listed()


def document_words(docs: DataFrame) -> DataFrame:
    """The words of every whole text with their counts: (doc_id, word, n), one row per document row and word.

    Words are maximal runs of the letters A-Z, a-z and U+00C0 to U+00FF; only A-Z are
    lower-cased. Null and empty texts have none. Memory grows with the distinct words of a text.
    """
    return docs.select(F.col("doc_id").cast("long"), utf8()).mapInArrow(_count_words, "doc_id long, word string, n long")


def _chunks(size: str) -> list[tuple[str, str]]:
    """Lengths of the beginning and the end that stay if one edit strikes one of the other quarters of a word."""
    half, quarter = f"({size} div 2)", f"(({size} - {size} div 2) div 2)"
    return [(f"{half} + {quarter}", "0"), (half, quarter), (quarter, half), ("0", f"{half} + {quarter}")]


def _keys(word: str, size: str):
    """The numbered chunks of a word of the given size; of a longer word, the grams in their places."""
    return F.explode(F.expr("array(" + ", ".join(
        f"struct({size} as size, {i} as kept, concat(left({word}, {a}), right({word}, {b})) as chunk)"
        for i, (a, b) in enumerate(_chunks(size))) + ")"))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All ordered pairs of words that differ by one inserted, deleted or replaced letter.

    ``vocabulary`` has distinct words and their counts n. Returns (word, near, near_n), each pair once.
    """
    short = vocabulary.select("word", "n", _keys("word", "length(word)").alias("k")).select("word", "n", "k.*")
    long = vocabulary.selectExpr("word as near", "n as near_n", "explode(array(length(word), length(word) - 1)) as size")
    long = long.select("near", "near_n", _keys("near", "size").alias("k")).select("near", "near_n", "k.*")
    # two words may share several chunks; they meet by the first
    shared = " ".join(f"when left(word, {a}) = left(near, {a}) and right(word, {b}) = right(near, {b}) then {i}"
                      for i, (a, b) in enumerate(_chunks("size")))
    return (short.join(long, ["size", "kept", "chunk"])
            .where(f"(length(near) > size or word < near) and levenshtein(word, near, 1) = 1 and kept = case {shared} end")
            .selectExpr("inline(array(struct(word, near, near_n), struct(near as word, word as near, n as near_n)))"))


def roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form: (word, root). Each round doubles the steps taken."""
    led = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = led.select(F.col("word").alias("root"), F.col("root").alias("next"))
        led = stored(led.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                             F.col("next").isNotNull().alias("moved")))
        if led.where("moved").isEmpty():
            return led.select("word", "root")


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Give each word its commoner near word as form, and the last of such forms as root.

    ``words`` has word and n; rows of the same word are summed, other columns and null words are
    ignored. Words below ``least_letters`` or ``least_count`` take no part. Returns word, form (the
    near word with the largest n, ties to the smallest, if that n is at least twice the word's own;
    else null), root (the word itself if it has no form), n, n_near and form_n. A form is always
    commoner than its word, so following forms ends.
    """
    vocabulary = stored(words.where(F.length("word") >= least_letters).groupBy("word").agg(F.sum("n").alias("n"))
                        .where(F.col("n") >= least_count))
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("top"))
    commoner = -F.col("top.less") >= 2 * F.col("n")
    found = stored(vocabulary.join(near, "word", "left").select(
        "word", F.when(commoner, F.col("top.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(commoner, -F.col("top.less")).alias("form_n")))
    last = roots(found.where("form is not null"))
    return found.join(last, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"),
                                                   "n", "n_near", "form_n")
