"""Licence notices in documents, found by shared word runs and confirmed by alignment.

The notices' runs of three words are winnowed to a few fingerprints each, held in an inverted
index. Every run of three words in a text is looked up there. Where a text shares fingerprints
with a notice, the words around them are aligned with the whole notice inside a narrow band,
so changed, missing or added words only lower the coverage. Words that tell licences apart, such
as name and version, must be there as they are. A full licence text is found by its heading.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimflow.llm.tables import documents
from claimflow.llm.words import Words, slices, windows, words

RUN_WORDS = 3
WINDOW = 4
BAND = 8
COVERED_PERCENT = 70

#: Public notices and permission texts that mark a licence.
NOTICES = {
    "apache-2.0-line": "Licensed under the Apache License, Version 2.0.",
    "apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
    "mit-line": "Released under the MIT License.",
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "gpl-3.0-line": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-3.0": """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation, either version 3 of the License, or (at
        your option) any later version.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met:""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "mpl-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "cc-by-4.0-line": "Licensed under CC BY 4.0.",
    "cc-by-sa-4.0-line": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4.0-line": "Licensed under CC BY-NC 4.0.",
    "all-rights-reserved": "All rights reserved.",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software""",
    "apache-2.0-text": """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS
        FOR USE, REPRODUCTION, AND DISTRIBUTION""",
    "gpl-2.0-text": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl-3.0-text": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl-2.1-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl-3.0-text": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl-3.0-text": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl-2.0-text": "Mozilla Public License Version 2.0 1. Definitions",
    "cc0-1.0-text": "Creative Commons Legal Code CC0 1.0 Universal",
}
_GNU_NOTICE = """This {what} is free software: you can redistribute it and/or modify it under the terms of the {name} as
    published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
    version."""
for _key, _name, _version in (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
):
    NOTICES[_key] = _GNU_NOTICE.format(what="program", name=_name, version=_version)

#: Names by which one line can refer to a licence.
NAMES = {
    "apache-2.0": "Apache License, Version 2.0",
    "mit": "MIT License",
    "isc": "ISC License",
    "bsd": "BSD License",
    "bsd-2-clause": "BSD 2-Clause License",
    "bsd-3-clause": "BSD 3-Clause License",
    "gpl": "GNU General Public License",
    "gpl-2.0": "GNU General Public License, version 2",
    "gpl-3.0": "GNU General Public License, version 3",
    "lgpl": "GNU Lesser General Public License",
    "lgpl-2.1": "GNU Lesser General Public License, version 2.1",
    "lgpl-3.0": "GNU Lesser General Public License, version 3",
    "agpl-3.0": "GNU Affero General Public License, version 3",
    "mpl-2.0": "Mozilla Public License, version 2.0",
    "epl-2.0": "Eclipse Public License, version 2.0",
    "unlicense": "Unlicense",
    "cc0-1.0": "CC0 1.0",
    **{f"cc-{x}-{v}": f"CC {x.upper()} {v}" for x in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd") for v in ("3.0", "4.0")},
}
#: Words that a match must have side by side, for notices that differ in little else.
TELLING = {
    "apache-2.0": ["Apache License", "2.0"],
    "gpl-2.0": ["GNU General Public License", "version 2"],
    "gpl-3.0": ["GNU General Public License", "version 3"],
    "lgpl-2.1": ["Lesser General Public License", "version 2.1"],
    "lgpl-3.0": ["Lesser General Public License", "version 3"],
    "agpl-3.0": ["Affero General Public License", "version 3"],
    "mpl-2.0": ["Mozilla Public License", "2.0"],
}


class Notice(NamedTuple):
    license: str
    text: str
    telling: list[str]


def known_notices() -> list[Notice]:
    """All notices, with the usual ways to name a licence in one line."""
    found = []
    for key, text in NOTICES.items():
        name = NAMES.get(key.removesuffix("-line")) if key.endswith("-line") else None
        found.append(Notice(key, text, [name] if name else TELLING.get(key.removesuffix("-text"), [])))
    for key, name in NAMES.items():
        article = "" if name.startswith("CC") else "the "
        for start in ("Licensed under", "Released under", "This work is licensed under"):
            found.append(Notice(f"{key}-line", f"{start} {article}{name}", [name]))
    return found


#: Punctuation separates words here, so that marks around or inside a notice don't matter.
_PLAIN = bytes(x if x > 127 or chr(x).isalnum() else (x if x in b"\t\n\v\f\r" else 32) for x in range(256))


def plain_words(texts: pa.Array) -> Words:
    return words(pa.array([(x or "").encode().translate(_PLAIN).decode() for x in texts.to_pylist()], pa.string()))


def side_by_side(phrase: list[int], text: list[int]) -> bool:
    return any(text[i : i + len(phrase)] == phrase for i, x in enumerate(text) if x == phrase[0])


class Match(NamedTuple):
    matched: int
    first: int
    last: int


def winnowed(runs: np.ndarray, window: int = WINDOW) -> list[int]:
    """Places of the smallest hash in each window of runs, of equal ones the last."""
    if len(runs) <= window:
        return list(range(len(runs)))
    spans = np.lib.stride_tricks.sliding_window_view(runs, window)
    return sorted({i + window - 1 - int(np.argmin(x[::-1])) for i, x in enumerate(spans)})


def align(notice: np.ndarray, text: np.ndarray, shift: int, band: int = BAND) -> Match | None:
    """Most words of `notice` that `text` has in the same order, near `text` place = place + shift."""
    width = 2 * band + 1
    best: list[Match] = [Match(0, -1, -1)] * width
    for i, word in enumerate(notice.tolist()):
        row: list[Match] = []
        for k in range(width):
            # Cell k of a row stands for text place i + shift + k - band.
            at = i + shift + k - band
            options = [best[k + 1]] if k + 1 < width else []
            if k:
                options.append(row[k - 1])
            before = best[k]
            if 0 <= at < len(text) and text[at] == word:
                options.append(Match(before.matched + 1, at if before.first < 0 else before.first, at))
            row.append(max(options or [before], key=lambda m: (m.matched, m.first - m.last)))
        best = row
    found = max(best, key=lambda m: (m.matched, m.first - m.last))
    return found if found.matched else None


class Scanner:
    def __init__(self, notices: list[Notice]):
        self.names = [x.license for x in notices]
        found = plain_words(pa.array([x.text for x in notices], pa.string()))
        self.notices = [found.hashes[a:b] for a, b in zip(found.first, found.first[1:], strict=False)]
        self.telling = [[plain_words(pa.array([y])).hashes.tolist() for y in x.telling] for x in notices]
        index: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for k, notice in enumerate(self.notices):
            runs = windows(notice, RUN_WORDS)
            for place in winnowed(runs):
                index[int(runs[place])].append((k, place))
        self.index = dict(index)
        self.keys = np.array(sorted(index), np.uint64)

    def best(self, found: Words) -> list[tuple[int, int, float, int, int]]:
        """Matches of `scan` that do not overlap one with more of its notice's words."""
        kept: dict[int, list[tuple[int, int, float, int, int]]] = defaultdict(list)
        for match in sorted(self.scan(found), key=lambda m: (-m[2] * len(self.notices[m[1]]), -m[2], m)):
            if all(match[4] < x[3] or match[3] > x[4] for x in kept[match[0]]):
                kept[match[0]].append(match)
        return sorted(x for matches in kept.values() for x in matches)

    def scan(self, found: Words) -> Iterator[tuple[int, int, float, int, int]]:
        """(text, notice, coverage, first word, last word) of each match; words count over the batch."""
        runs = windows(found.hashes, RUN_WORDS)
        hits = np.flatnonzero(np.isin(runs, self.keys))
        owners = np.searchsorted(found.first, hits, "right") - 1
        seen: dict[tuple[int, int], int] = {}
        for at, text in zip(hits.tolist(), owners.tolist(), strict=True):
            a, b = int(found.first[text]), int(found.first[text + 1])
            if at + RUN_WORDS > b:
                continue
            for k, place in self.index[int(runs[at])]:
                # One alignment takes in all fingerprints up to the end of its match.
                if seen.get((text, k), -1) >= at:
                    continue
                # Nothing outside of this span can be in the match.
                begin = max(a, at - place - BAND)
                near = found.hashes[begin : min(b, at - place + len(self.notices[k]) + BAND)].tolist()
                if not all(side_by_side(x, near) for x in self.telling[k]):
                    continue
                match = align(self.notices[k], found.hashes[a:b], at - a - place)
                coverage = match.matched / len(self.notices[k]) if match else 0.0
                if 100 * coverage < COVERED_PERCENT:
                    continue
                inside = found.hashes[a + match.first : a + match.last + 1].tolist()
                if all(side_by_side(x, inside) for x in self.telling[k]):
                    seen[text, k] = a + match.last
                    yield text, k, coverage, a + match.first, a + match.last


def find_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Each place where a document has at least 70 % of a notice's words in order.

    Returns doc_id, license, coverage (0 to 1), and the match's start and stop as UTF-8 byte
    offsets in the text. A text may match several notices, and the same one again further on; of
    matches that overlap, the one with the most words of its notice counts. Case and punctuation do
    not count. Null, empty and clean texts have no rows; repeated rows match each; other columns are ignored.
    """
    given = [Notice(k, x, []) for k, x in notices.items()] if notices else known_notices()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(given)
        for batch in batches:
            for part in slices(batch, "text"):
                found = plain_words(part.column("text"))
                whole = words(part.column("text"))
                matches = scanner.best(found)
                sizes = part.column("text").fill_null("").cast(pa.large_binary())
                begins = np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]
                begins = begins - begins[0]
                texts, kinds, coverage, first, last = zip(*matches, strict=True) if matches else ([],) * 5
                texts, first, last = (np.array(x, np.int64) for x in (texts, first, last))
                # Marks that touch the first or last word belong to the match.
                first = np.searchsorted(whole.starts, found.starts[first], "right") - 1
                last = np.searchsorted(whole.starts, found.starts[last], "right") - 1
                yield pa.record_batch(
                    [
                        part.column("doc_id").take(pa.array(texts)),
                        pa.array([scanner.names[k] for k in kinds], pa.string()),
                        pa.array(coverage, pa.float64()),
                        pa.array(whole.starts[first] - begins[texts]),
                        pa.array(whole.ends[last] - begins[texts]),
                    ],
                    names=["doc_id", "license", "coverage", "start", "stop"],
                )

    schema = "doc_id long, license string, coverage double, start long, stop long"
    return docs.select("doc_id", "text").mapInArrow(rows, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(documents(spark, folder))
