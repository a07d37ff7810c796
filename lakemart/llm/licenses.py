"""Find licence texts and notices inside documents.

Windows of words are compared with licence templates by the Dice coefficient over
their word bigrams, wherever they begin and end. A window can only reach the
threshold if it shares enough bigrams with the template within a bounded length,
which rules out most templates without a comparison.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemart.llm.tables import map_batches, utf8

def _full_texts() -> dict[str, str]:
    texts = {p.stem: p.read_text("utf-8") for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    # this licence is the GPL with another name, preamble and section 13
    texts["AGPL-3.0"] = re.sub("(?i)gnu general", "GNU Affero General", texts["GPL-3.0"])
    return texts


_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the {{%s}} as published by "
        "the Free Software Foundation, either {{version %s}} of the License, or (at your option) any later version.")

# Public licence notices and texts, by SPDX identifier where there is one. A match must hold the phrases in double braces.
TEMPLATES = {
    "MIT": [
        "Released under the {{MIT License}}.",
        "Licensed under the {{MIT License}}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
        "notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    ],
    "Apache-2.0": [
        "Licensed under the {{Apache License, Version 2.0}}.",
        "Licensed under the {{Apache License, Version 2.0}} (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "GPL-3.0": ["This work is licensed under the {{GNU General Public License, version 3}}.",
                _GNU % ("GNU General Public License", "3")],
    "GPL-2.0": ["This work is licensed under the {{GNU General Public License, version 2}}.",
                _GNU % ("GNU General Public License", "2")],
    "LGPL-3.0": ["This work is licensed under the {{GNU Lesser General Public License, version 3}}.",
                 _GNU % ("GNU Lesser General Public License", "3")],
    "LGPL-2.1": ["This work is licensed under the {{GNU Lesser General Public License, version 2.1}}.",
                 _GNU % ("GNU Lesser General Public License", "2.1")],
    "AGPL-3.0": ["This work is licensed under the {{GNU Affero General Public License, version 3}}.",
                 _GNU % ("GNU Affero General Public License", "3")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {{Mozilla Public License, v. 2.0}}."],
    "BSD-3-Clause": ["Licensed under the {{BSD 3-Clause License}}.", "Use of this source code is governed by a {{BSD-style license}}."],
    "BSD-2-Clause": ["Licensed under the {{BSD 2-Clause License}}."],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "CC-BY-4.0": ["Licensed under {{CC BY 4.0}}.",
                  "This work is licensed under a Creative Commons {{Attribution 4.0}} International License."],
    "CC-BY-SA-4.0": ["Licensed under {{CC BY-SA 4.0}}.",
                     "This work is licensed under a Creative Commons {{Attribution-ShareAlike 4.0}} International License."],
    "CC-BY-NC-4.0": ["Licensed under {{CC BY-NC 4.0}}.",
                     "This work is licensed under a Creative Commons {{Attribution-NonCommercial 4.0}} International License."],
    "CC0-1.0": ["To the extent possible under law, the author has {{waived all copyright}} and related rights to this work."],
    "all-rights-reserved": ["All rights reserved."],
}
for _name, _text in _full_texts().items():
    TEMPLATES.setdefault(_name, []).append(_text)
THRESHOLD = 0.8

_WORD = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")


def normalised(text: str) -> list[str]:
    """Lower-cased words and version numbers, without punctuation."""
    return _WORD.findall(text.lower())


@dataclass
class Template:
    license: str
    size: int
    copies: dict[int, int]     # how often it holds each bigram
    phrases: list[list[int]]   # as bigrams


@dataclass
class Templates:
    numbers: dict[tuple[str, str], int]   # of all bigrams
    holds: np.ndarray                     # whether a template (column) holds a bigram (row)
    least: np.ndarray                     # bigrams that a match shares with each template at least
    each: list[Template]
    threshold: float


def compiled(templates: dict[str, list[str]], threshold: float) -> Templates:
    numbers: dict[tuple[str, str], int] = {}

    def numbered(text: str) -> list[int]:
        words = normalised(text)
        return [numbers.setdefault(pair, len(numbers)) for pair in zip(words, words[1:])]

    each = []
    for name, texts in templates.items():
        for text in texts:
            pairs = numbered(text)
            if pairs:
                phrases = [numbered(p) for p in re.findall(r"\{\{(.*?)\}\}", text)]
                each.append(Template(name, len(pairs), dict(Counter(pairs)), phrases))
    holds = np.zeros((len(numbers), len(each)), bool)
    for i, t in enumerate(each):
        holds[list(t.copies), i] = True
    least = np.array([np.ceil(t.size * threshold / (2 - threshold) - 1e-9) for t in each])
    return Templates(numbers, holds, least, each, threshold)


def _windows(template: Template, places: np.ndarray, pairs: np.ndarray, least: float, threshold: float) -> list[tuple]:
    """For each start the best window that reaches the threshold: (-rank, first word, last word, license, score).

    ``places`` are the positions of the bigrams ``pairs``, all of which the template holds.
    """
    # A bigram adds to what a window shares unless the window already holds as many copies as the template.
    n = len(pairs)
    order = np.argsort(pairs, kind="stable")
    ranked, index = pairs[order], np.arange(n)
    copies = np.array([template.copies[p] for p in ranked.tolist()])
    before, after = np.full(n, -1), np.full(n, n)
    back, on = index - copies, index + copies
    same = (back >= 0) & (ranked[np.maximum(back, 0)] == ranked)
    before[order[same]] = order[back[same]]
    same = (on < n) & (ranked[np.minimum(on, n - 1)] == ranked)
    after[order[same]] = order[on[same]]
    if (before < 0).sum() < least:
        return []

    stops = np.searchsorted(places, places + int(template.size * (2 - threshold) / threshold + 1e-9))
    begins = stops - index >= least
    # a start right after another shared bigram is never better than that one, unless that bigram can be one too many
    begins[1:] &= (places[1:] != places[:-1] + 1) | (after[:-1] < stops[1:])
    reach = index.copy()   # the first end at which a window holds all phrases
    for phrase in template.phrases:
        at = np.flatnonzero(pairs == phrase[0])
        for k, pair in enumerate(phrase[1:], 1):
            at = at[at + k < n]
            at = at[(pairs[at + k] == pair) & (places[at + k] == places[at] + k)]
        ends = np.append(at + len(phrase) - 1, n)
        reach = np.maximum(reach, ends[np.searchsorted(at, index)])
    found = []
    for a in np.flatnonzero(begins & (reach < stops)).tolist():
        shared = np.cumsum(before[a:stops[a]] < a)[reach[a] - a:]
        scores = 2 * shared / (places[reach[a]:stops[a]] - places[a] + 1 + template.size)
        b = int(scores.argmax())
        if scores[b] >= threshold:
            found.append((-float(scores[b] * shared[b]), int(places[a]), int(places[reach[a] + b]) + 1, template.license, float(scores[b])))
    return found


def scan(text: str, templates: Templates) -> list[dict]:
    """The best matches that share no word: license, score, first_line and last_line (from 0).

    Of overlapping matches the one that shares most with its template comes first, so a full text wins over the notices inside it.
    """
    words = normalised(text)
    pairs = np.fromiter(map(templates.numbers.get, zip(words, words[1:]), repeat(-1)), np.int64, max(len(words) - 1, 0))
    places = np.flatnonzero(pairs >= 0)
    pairs = pairs[places]
    chosen: list[tuple] = []
    spaces = [(0, len(words))]
    while spaces:
        found = []
        for first, end in spaces:
            a, b = np.searchsorted(places, (first, end - 1))
            if b - a < templates.least.min(initial=np.inf):
                continue
            holds = templates.holds[pairs[a:b]]
            for i in np.flatnonzero(holds.sum(axis=0) >= templates.least).tolist():
                own = holds[:, i]
                found += _windows(templates.each[i], places[a:b][own], pairs[a:b][own], templates.least[i], templates.threshold)
        new: list[tuple] = []   # by first word
        for rank, first, last, name, score in sorted(found):
            at = bisect(new, (first, last))
            if (at == 0 or new[at - 1][1] < first) and (at == len(new) or last < new[at][0]):
                new.insert(at, (first, last, name, score))
        # a match that overlapped a better one may have a shorter form beside it
        gaps = []
        for first, end in spaces:
            inside = new[bisect(new, (first,)):bisect(new, (end,))]
            if inside:
                gaps += zip([first, *[m[1] + 1 for m in inside]], [*[m[0] for m in inside], end])
        spaces = gaps
        chosen += new
    if not chosen:
        return []
    ends = np.cumsum([len(normalised(x)) for x in text.split("\n")])
    return [{"license": name, "score": score, "first_line": int(np.searchsorted(ends, first, "right")),
             "last_line": int(np.searchsorted(ends, last, "right"))} for first, last, name, score in sorted(chosen)]


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Return doc_id and licenses, an array of matches, for each row of ``docs`` (doc_id, text).

    A match has license, score (the Dice coefficient), first_line and last_line. Documents without a
    licence, null and empty texts included, have an empty array; repeated rows give repeated results.
    """
    ready = compiled(templates, threshold)
    kind = pa.list_(pa.struct([("license", pa.string()), ("score", pa.float64()), ("first_line", pa.int32()), ("last_line", pa.int32())]))

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [scan(t.decode("utf-8", "replace"), ready) for t in batch.column(1).to_pylist()]
        return pa.record_batch([batch.column(0), pa.array(found, kind)], ["doc_id", "licenses"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), utf8().alias("body")), run,
                       "doc_id long, licenses array<struct<license: string, score: double, first_line: int, last_line: int>>")
