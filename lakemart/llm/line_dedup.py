"""Delete passages of whole lines that an earlier document already holds.

Winnowing over line hashes: every run of lines with at least ``MIN_WORDS`` words
selects its least fingerprint, a hash over the lines that make up about half of
it. Two documents that share such a run select the same fingerprint, wherever it
stands. Around fingerprints that occur more than once, the shortest runs of
enough words are joined with the first place that holds the whole run, and the
later copies are deleted. As every line of a longer repeated run lies in such a
shortest run, the whole passage goes, whichever documents hold parts of it.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.tables import map_batches, stored, utf8, with_texts

MIN_WORDS = 50
SALTS = 16


def line_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A hash and a word count for each line; white space at a line's ends doesn't count."""
    lines = text.split(b"\n")
    hashes = b"".join(blake2b(x.strip(), digest_size=8).digest() for x in lines)
    return np.frombuffer(hashes, np.int64), np.array([len(x.split()) for x in lines], np.int32)


def _run_ends(total: np.ndarray, words: int) -> np.ndarray:
    """For each line the end of the shortest run from it with so many words, or -1."""
    ends = np.searchsorted(total, total[:-1] + words)
    return np.where(ends < len(total), ends, -1)


def fingerprints(hashes: np.ndarray, words: np.ndarray, min_words: int = MIN_WORDS) -> dict[int, int]:
    """The selected fingerprints by the line at which they begin."""
    total = np.concatenate([[0], np.cumsum(words)])
    runs, grams = _run_ends(total, min_words), _run_ends(total, (min_words + 1) // 2)
    keys = {i: int.from_bytes(blake2b(hashes[i:grams[i]].tobytes(), digest_size=8).digest(), "little", signed=True)
            for i in np.flatnonzero((words > 0) & (grams > 0)).tolist()}
    chosen = {}
    for i in np.flatnonzero((words > 0) & (runs > 0)).tolist():
        inside = [j for j in range(i, runs[i]) if j in keys and grams[j] <= runs[i]]
        least = min(inside, key=lambda j: (keys[j], -j))
        chosen[least] = keys[least]
    return chosen


def _fingerprinted(batch: pa.RecordBatch) -> pa.RecordBatch:
    marks, places, hashes, words = [], [], [], []
    for text in batch.column(2).to_pylist():
        h, w = line_hashes(text)
        found = fingerprints(h, w)
        marks.append(list(found.values()))
        places.append(list(found))
        hashes.append(h.tobytes())
        words.append(w.tobytes())
    return pa.record_batch(
        [*batch.columns[:2], pa.array(marks, pa.list_(pa.int64())), pa.array(places, pa.list_(pa.int32())),
         pa.array(hashes, pa.binary()), pa.array(words, pa.binary())],
        ["id", "version", "marks", "places", "hashes", "words"])


def shortest_runs(words: np.ndarray, places: list[int], min_words: int = MIN_WORDS) -> list[tuple[int, int]]:
    """The runs [start, end) that hold a fingerprint from one of ``places`` and can't lose lines at one of their ends.

    Each line of a run with enough words is in a shortest run within it.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(total))
    ends, starts = _run_ends(total, min_words), np.searchsorted(total, total - min_words, "right") - 1
    runs = np.unique(np.concatenate([np.column_stack([lines[:-1], ends])[ends >= 0],
                                     np.column_stack([starts, lines])[starts >= 0]]), axis=0)
    marked = np.sort(np.array(places, np.int64))
    grams = _run_ends(total, (min_words + 1) // 2)[marked]
    at = np.searchsorted(marked, runs[:, 0])
    inside = (at < len(marked)) & (grams[np.minimum(at, len(marked) - 1)] <= runs[:, 1])
    return [(a, b) for a, b in runs[inside].tolist()]


def _with_runs(batch: pa.RecordBatch) -> pa.RecordBatch:
    out = []
    for hashes, words, places in zip(*(c.to_pylist() for c in batch.columns[2:5])):
        out.append([{"run": int.from_bytes(blake2b(hashes[8 * a:8 * b], digest_size=8).digest(), "little", signed=True),
                     "start": a, "end": b} for a, b in shortest_runs(np.frombuffer(words, np.int32), places)])
    kind = pa.list_(pa.struct([("run", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
    return pa.record_batch([*batch.columns[:2], pa.array(out, kind)], ["id", "version", "runs"])


def _merged(batch: pa.RecordBatch) -> pa.RecordBatch:
    out = []
    for runs in batch.column(2).to_pylist():
        merged: list[dict] = []
        for r in sorted(runs, key=lambda r: r["start"]):
            if merged and r["start"] <= merged[-1]["end"]:
                merged[-1]["end"] = max(merged[-1]["end"], r["end"])
            else:
                merged.append(r)
        out.append(merged)
    return pa.record_batch([*batch.columns[:2], pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                           ["id", "version", "runs"])


def _salted(keys: DataFrame) -> DataFrame:
    """Repeat keys for each salt: a passage that a third of all documents hold is spread over several join keys."""
    return keys.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The runs of lines to delete: (id, version, runs)."""
    salt = F.pmod(F.hash("id"), F.lit(SALTS)).alias("salt")
    marked = stored(map_batches(docs.where("doc_id is not null")
                                .select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"),
                                        utf8().alias("body")).distinct(), _fingerprinted,
                                "id long, version long, marks array<long>, places array<int>, hashes binary, words binary"))
    seen = marked.select("id", "version", salt, F.explode(F.arrays_zip("marks", "places")).alias("at")).select(
        "id", "version", "salt", F.col("at.marks").alias("mark"), F.col("at.places").alias("place"))
    common = seen.groupBy("mark").agg(F.count("*").alias("uses")).where("uses > 1").select("mark")
    places = seen.join(_salted(common), ["mark", "salt"]).groupBy("id", "version").agg(F.collect_list("place").alias("places"))
    near = marked.select("id", "version", "hashes", "words").join(places, ["id", "version"])
    runs = stored(map_batches(near, _with_runs, "id long, version long, runs array<struct<run: long, start: int, end: int>>"))
    runs = runs.select("id", "version", salt, F.explode("runs").alias("r")).select("id", "version", "salt", "r.*")
    first = (runs.groupBy("run").agg(F.min(F.struct("id", "version", "start", "end")).alias("first"), F.count("*").alias("uses"))
             .where("uses > 1").select("run", "first"))
    later = (runs.join(_salted(first), ["run", "salt"])
             .where("id <> first.id or (version = first.version and start >= first.end)")
             .groupBy("id", "version").agg(F.collect_list(F.struct("start", "end")).alias("runs")))
    return map_batches(later, _merged, "id long, version long, runs array<struct<start: int, end: int>>")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """Return ``docs`` without the passages that stand in an earlier place.

    A passage is a run of whole lines with at least 50 words. Earlier means a
    smaller doc_id, or a place in the same document that ends before this one begins,
    so a table of equal rows keeps its first 50 words. All rows and
    columns stay; text loses its repeated lines, and n_chars, if present, follows.

    Null and empty texts stay as they are. Rows that repeat both doc_id and text
    are one document: none of them counts as the earlier one. Versions of a
    document under one doc_id are not compared with each other. Rows without doc_id are not compared.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("version"),
                       F.struct("*").alias("row"))

    def repeated(i):
        return F.exists("runs", lambda r: (i >= r["start"]) & (i < r["end"]))

    shorter = F.array_join(F.filter(F.split("row.text", "\n", -1), lambda _, i: ~repeated(i)), "\n")
    out = (rows.join(stored(repeated_passages(docs)), ["id", "version"], "left")
           .select("row", F.col("runs").isNull().alias("same"), F.when(F.col("runs").isNull(), F.col("row.text")).otherwise(shorter).alias("text")))
    return with_texts(out, docs.columns)
