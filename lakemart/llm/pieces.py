"""Encode texts into the pieces of a SentencePiece model, and back.

The model is compiled into a weighted transducer: the normaliser writes blanks as
a visible sign, an arc reads the characters of one piece, and characters outside
the vocabulary fall back to arcs for their bytes. Composed with an input it gives
a lattice, whose shortest path in the tropical semiring is the encoding.

In a model made by pair merging, one piece may only follow another if merging
their characters would part them at that very place; any other step has infinite
weight. Exactly one path is then finite: the one that merging finds.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.tables import utf8

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"
REMEMBERED = 500_000   # segments and steps that a task keeps


class PieceTransducer:
    """Pieces, their merge order and byte arcs of one model."""

    def __init__(self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], size: int):
        self.pieces, self.byte_ids = pieces, byte_ids
        ends: dict[str, set[int]] = {}
        for piece in pieces:
            ends.setdefault(piece[-2:], {1}).add(len(piece))
        self.sizes = {end: tuple(sorted(sizes, reverse=True)) for end, sizes in ends.items()}
        self.codes = {piece: np.int32(i).tobytes() for piece, (i, _) in pieces.items()}
        self.outputs = [b""] * size
        for piece, (i, _) in pieces.items():
            self.outputs[i] = piece.encode()
        for byte, i in enumerate(byte_ids):
            self.outputs[i] = bytes([byte])
        self.steps: dict[tuple[str, str], float] = {}
        self.edges: dict[tuple[str, int], list[tuple[str, float, float]]] = {}
        self.known: dict[str, bytes] = {}
        # texts part at line ends, tabs and before blanks, as no piece crosses these places
        if any(re.search(f"[\\n\\t]|[^{BLANK}]{BLANK}", p) for p in pieces):
            raise ValueError("the model has pieces that cross words")
        self.segments = re.compile(f"{BLANK}*[^{BLANK}\\n\\t]+|{BLANK}+|[\\n\\t]").findall

    @classmethod
    def load(cls, path: str) -> PieceTransducer:
        """Read a model file of the pair-merging kind with byte fallback."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        plain, byte_ids = {}, [0] * 256
        for i in range(len(model)):
            if model.is_byte(i):
                byte_ids[int(model.id_to_piece(i)[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                plain[model.id_to_piece(i)] = i, model.get_score(i)
        return cls(plain, byte_ids, len(model))

    def __getstate__(self):
        return self.pieces, self.byte_ids, len(self.outputs)

    def __setstate__(self, state):
        self.__init__(*state)

    def merged(self, text: str, most: int = 1) -> list[str]:
        """Merge characters pair by pair, the best piece first, until ``most`` parts are left or none fit."""
        parts = list(text)
        while len(parts) > most:
            pairs = [(-self.pieces[a + b][1], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not pairs:
                break
            _, i = min(pairs)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def edge(self, piece: str, side: int) -> list[tuple[str, float, float]]:
        """What stands at a piece's left (0) or right (-1) end while it is merged: part, and its turns of birth and end."""
        if (piece, side) not in self.edges:
            stages, end = [], math.inf
            part = piece
            while len(part) > 1:
                birth = -self.pieces[part][1]
                stages.append((part, birth, end))
                part, end = self.merged(part, most=2)[side], birth
            self.edges[piece, side] = [*stages, (part, -math.inf, end)]
        return self.edges[piece, side]

    def weight(self, before: str, piece: str) -> float:
        """Weight of the step from one piece to the next: infinite if merging would join parts of both."""
        step = before, piece
        if step not in self.steps:
            if len(self.steps) >= REMEMBERED:
                self.steps.clear()
            self.steps[step] = 0.0
            for left, left_birth, left_end in self.edge(before, -1):
                for right, right_birth, right_end in self.edge(piece, 0):
                    if left_birth < right_end and right_birth < left_end and left + right in self.pieces:
                        turn = -self.pieces[left + right][1]
                        if turn < left_end and turn <= right_end:  # of equal merges the left one comes first
                            self.steps[step] = math.inf
        return self.steps[step]

    def extend(self, last: list[str], segment: str) -> bool:
        """Follow the lattice to the segment's end: ``last`` gets the piece that the one finite path to each position ends with."""
        pieces, steps, sizes = self.pieces, self.steps, self.sizes
        for end in range(len(last), len(segment) + 1):
            for size in sizes.get(segment[max(0, end - 2):end], (1,)):
                if size <= end:
                    piece = segment[end - size:end]
                    if piece in pieces or size == 1:
                        step = last[end - size], piece
                        weight = steps.get(step)
                        if size == end or (self.weight(*step) if weight is None else weight) == 0.0:
                            break  # every other path to this position has infinite weight
            else:
                return False
            last.append(piece)
        return True

    def learn(self, segments: Iterable[str]) -> None:
        """Encode the segments that aren't known yet.

        In sorted order, a segment shares the beginning of its lattice with the one before and goes on from there.
        """
        if len(self.known) >= REMEMBERED:
            self.known.clear()
        before, last = "", [""]
        for segment in sorted(set(segments).difference(self.known)):
            shared = 0
            for a, b in zip(before, segment):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:]
            if self.extend(last, segment):
                path, end = [], len(segment)
                while end:
                    path.append(last[end])
                    end -= len(last[end])
                path.reverse()
            else:  # merges that come out of turn can leave no finite path
                path = self.merged(segment)
            self.known[segment] = b"".join([self.codes.get(piece) or self.byte_codes(piece) for piece in path])
            before = segment

    def byte_codes(self, character: str) -> bytes:
        """The byte pieces of a character outside the vocabulary."""
        return np.array([self.byte_ids[b] for b in character.encode()], np.int32).tobytes()

    def split(self, text: str) -> list[str]:
        """The segments of a text, which are encoded one by one."""
        return self.segments(BLANK + text.replace(" ", BLANK)) if text else []

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text's pieces."""
        segments = self.split(text)
        try:
            ids = b"".join(map(self.known.__getitem__, segments))
        except KeyError:
            self.learn(segments)
            ids = b"".join(map(self.known.__getitem__, segments))
        return np.frombuffer(ids, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no UTF-8 become replacement characters."""
        text = b"".join(map(self.outputs.__getitem__, ids.tolist())).decode("utf-8", "replace").replace(BLANK, " ")
        return text.removeprefix(" ")


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and decode the result again.

    Returns doc_id, n_pieces, pieces (an array of ids) and restored, whether decoding gives
    back the text. It doesn't for texts that hold the blank sign U+2581 itself. Null and empty
    texts have no pieces. ``path`` names a model file that the driver can read.
    """
    transducer = PieceTransducer.load(path or model_path())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            transducer.learn({s for t in whole.column(1) for s in transducer.split(t.as_py().decode("utf-8", "replace"))})
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                texts = [t.decode("utf-8", "replace") for t in batch.column(1).to_pylist()]
                ids = [transducer.encode(t) for t in texts]
                offsets = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
                pieces = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
                restored = pa.array([transducer.decode(i) == t for i, t in zip(ids, texts)])
                yield pa.record_batch([batch.column(0), pa.array(np.diff(offsets)), pieces, restored],
                                      ["doc_id", "n_pieces", "pieces", "restored"])

    return docs.select(F.col("doc_id").cast("long"), utf8().alias("body")).mapInArrow(
        run, "doc_id long, n_pieces int, pieces array<int>, restored boolean")
