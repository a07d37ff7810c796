"""Pack documents into training sequences of several permitted lengths.

Every task packs the documents it reads, some thousand at a time, so nothing is
shuffled and memory is bounded. Pieces go, longest first, into the open sequence
they fill best. If none has room, a new one is opened in the length with the
least cost for each word it is likely to hold; at the end every sequence shrinks
to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.tables import utf8

LENGTHS = (512, 1024, 2048, 4096, 8192)
SEPARATOR = "<|endoftext|>"
BATCH_BYTES = 24_000_000

SCHEMA = ("capacity int, used int, pieces array<struct<doc_id: long, part: int, words: int>>, text string")


def sequence_cost(length: int) -> float:
    """Relative cost of training on one sequence: its words, attention over them, a fixed part."""
    return length + length * length / 65536 + 64


def best_fit(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS,
             cost: Callable[[int], float] = sequence_cost) -> list[tuple[int, list[int]]]:
    """Pack items into bins of the permitted lengths; return (length, item numbers) for each bin.

    Every size must be at most the largest length.
    """
    lengths = sorted(lengths)
    left = sum(sizes)
    room: list[tuple[int, int]] = []  # (free space, bin), sorted
    bins: list[list[int]] = []
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            fitting = lengths[bisect_left(lengths, size):]
            free = min(fitting, key=lambda c: (cost(c) / min(c, left), c))
            number = len(bins)
            bins.append([])
        bins[number].append(item)
        left -= size
        if free > size:
            insort(room, (free - size, number))
    return [(lengths[bisect_left(lengths, sum(sizes[i] for i in items))], items) for items in bins]


def cut(text: str, most: int) -> list[tuple[str, int]]:
    """Cut a text into pieces of at most ``most`` words that join to the whole text."""
    words = len(text.split())
    if words <= most:
        return [(text, words)] if words else []
    pieces = re.findall(r"\s*(?:\S+\s*){1,%d}" % most, text)
    return [(p, len(p.split())) for p in pieces]


def _packed(pieces: list[tuple[int, int, str, int]], lengths, cost) -> pa.RecordBatch:
    rows = []
    for length, items in best_fit([p[3] + 1 for p in pieces], lengths, cost):
        held = [pieces[i] for i in items]
        rows.append({"capacity": length, "used": sum(p[3] + 1 for p in held),
                     "pieces": [{"doc_id": d, "part": k, "words": n} for d, k, _, n in held],
                     "text": "".join(f"{t} {SEPARATOR} " for _, _, t, _ in held)})
    piece = pa.struct([("doc_id", pa.int64()), ("part", pa.int32()), ("words", pa.int32())])
    kinds = {"capacity": pa.int32(), "used": pa.int32(), "pieces": pa.list_(piece), "text": pa.string()}
    return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in kinds.items()], list(kinds))


def pack(docs: DataFrame, lengths: Sequence[int] = LENGTHS,
         cost: Callable[[int], float] = sequence_cost) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences; every word lands in exactly one.

    Lengths count words between white space and one separator after each piece.
    Returns sequence_id, capacity (one of ``lengths``), used, pieces (doc_id, part
    counted from 0, words) in the order they stand in, and text. A document longer
    than the largest sequence is cut between words. Null, empty and blank texts hold nothing to
    train on and appear in no sequence. Repeated rows are packed as often as they occur; a null
    doc_id stays null.
    """
    most = max(lengths) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for doc, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = body.as_py().decode("utf-8", "replace")
                waiting += [(doc, k, t, n) for k, (t, n) in enumerate(cut(text, most))]
                size += len(text)
                if size >= BATCH_BYTES:
                    yield _packed(waiting, lengths, cost)
                    waiting, size = [], 0
        if waiting:
            yield _packed(waiting, lengths, cost)

    packed = docs.select(F.col("doc_id").cast("long"), utf8().alias("body")).mapInArrow(run, SCHEMA)
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")
