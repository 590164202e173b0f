"""Licence scans by patience alignment.

A licence template is aligned with a text the way a careful reader would: words that occur exactly once in both are
anchors, the longest run of anchors in the same order is kept, and the gaps between them are aligned in the same way.
The share of the template's words that find their place is its coverage.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COVERAGE = 0.8
UNKNOWN = "LicenseRef-Unknown"
WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")

# A text that says so is under some licence, whether or not its name is known.
UNDER_A_LICENCE = re.compile(
    r"\b(?:licensed|released|distributed|published|available)\s+under\s+(?:an?\s+|the\s+)?(?:[^\s.;]+\s+){0,8}?"
    r"(?:license|creative\s+commons|cc|a?l?gpl)(?![^\W_])")

BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
       "the following conditions are met")
BSD_CLAUSES = (BSD + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions "
               "and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
               "notice, this list of conditions and the following disclaimer in the documentation and/or other "
               "materials provided with the distribution.")
BSD_ADVERTISING = ("3. All advertising materials mentioning features or use of this software must display the following "
                   "acknowledgement: This product includes software developed by the copyright holder.")
BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission.")
MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
       "documentation files (the \"Software\"), to deal in the Software without restriction")


def gnu(name: str, version: str) -> list[str]:
    """The short and the long notice of a GNU licence."""
    return [f"This work is licensed under the {{GNU {name}, version {version}}}",
            "This program is free software: you can redistribute it and/or modify it under the terms of the "
            f"{{GNU {name}}} as published by the Free Software Foundation, either {{version {version}}} of the License"]


def creative_commons(kind: str, title: str, version: str) -> list[str]:
    """The short notice, the long notice and the address of a Creative Commons licence."""
    return [f"Licensed under {{CC {kind} {version}}}",
            f"licensed under a {{Creative Commons {title} {version}}} International License",
            f"{{creativecommons.org/licenses/{kind}/{version}}}"]


# Notices by which texts state their licence, by SPDX identifier. Words in braces name the licence: a text must have
# them all, with no other word between. Where licences share their opening, the fullest notice of a place tells them apart.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0}",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the {MIT License}",
        MIT,
        MIT + ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject "
        "to the following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ],
    "GPL-2.0": gnu("General Public License", "2"),
    "GPL-3.0": gnu("General Public License", "3"),
    "LGPL-2.1": gnu("Lesser General Public License", "2.1"),
    "LGPL-3.0": gnu("Lesser General Public License", "3"),
    "AGPL-3.0": gnu("Affero General Public License", "3"),
    "MPL-2.0": [
        "Licensed under the {Mozilla Public License, version 2.0}",
        "This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}",
    ],
    "EPL-2.0": [
        "Licensed under the {Eclipse Public License, version 2.0}",
        "made available under the terms of the {Eclipse Public License 2.0}",
    ],
    "BSD-2-Clause": ["Licensed under the {BSD 2-Clause License}", BSD_CLAUSES],
    "BSD-3-Clause": ["Licensed under the {BSD 3-Clause License}", f"{BSD_CLAUSES} 3. {BSD_NAMES}"],
    "BSD-4-Clause": ["Licensed under the {BSD 4-Clause License}", f"{BSD_CLAUSES} {BSD_ADVERTISING} 4. {BSD_NAMES}"],
    "LicenseRef-BSD": [BSD, "Licensed under the {BSD License}"],  # its clauses are missing, so it may be any of them
    "ISC": [
        "Released under the {ISC License}",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Zlib": [
        "Released under the {Zlib License}",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
        "alter it and redistribute it freely, subject to the following restrictions",
    ],
    "Unlicense": [
        "Released under the {Unlicense}",
        "This is free and {unencumbered software} released into the public domain",
    ],
    "LicenseRef-All-Rights-Reserved": ["All {rights reserved}"],
    "CC0-1.0": ["Licensed under {CC0 1.0}", "{creativecommons.org/publicdomain/zero/1.0}"],
    **{f"CC-{kind}-{version}": creative_commons(kind, title, version) for version in ("3.0", "4.0") for kind, title in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))},
}


def lower_case(text: str) -> str:
    """``text`` in lower case and one spelling of "license", with every character at its place."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters change length
        lower = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    return lower.replace("licence", "license")


def same_word(word: str) -> str:
    """One form of words that say the same in a licence's name: ``v`` and ``version``, ``2.0`` and ``2``."""
    return "version" if word == "v" else word.removesuffix(".0")


def words_of(text: str) -> list[str]:
    return [same_word(word) for word in WORD.findall(lower_case(text))]


def align(template: list[str], words: list[str]) -> list[tuple[int, int]]:
    """Pairs of places (in template, in text) of equal words, both rising."""
    found, open_ = [], [(0, len(template), 0, len(words))]
    while open_:
        a, b, c, d = open_.pop()
        while a < b and c < d and template[a] == words[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and template[b - 1] == words[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        ours, theirs = Counter(template[a:b]), Counter(words[c:d])
        place = {word: i for i, word in enumerate(words[c:d], c) if theirs[word] == 1}
        anchors = [(i, place[word]) for i, word in enumerate(template[a:b], a) if ours[word] == 1 and word in place]
        edges = [(a - 1, c - 1), *longest_rising(anchors), (b, d)]
        if len(edges) > 2:
            found += edges[1:-1]
            open_ += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(found)


def longest_rising(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The longest run of pairs whose second members rise, by patience sorting; first members rise already."""
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for i, (_, value) in enumerate(pairs):
        pile = bisect_left(tops, value)
        tops[pile:pile + 1] = [value]
        piles[pile:pile + 1] = [i]
        before.append(piles[pile - 1] if pile else -1)
    run, i = [], piles[-1] if piles else -1
    while i >= 0:
        run.append(pairs[i])
        i = before[i]
    return run[::-1]


def holds(words: list[str], part: list[str]) -> bool:
    """Whether ``part`` stands in ``words`` without a gap."""
    return any(words[i:i + len(part)] == part for i in range(len(words) - len(part) + 1))


def licence_scanner(notices: dict[str, list[str]], coverage: float = COVERAGE):
    """A column function: for each notice that a text holds, ``struct<licence, coverage, begin, end>``.

    ``begin`` and ``end`` are places in characters. Every place of a text at which a template's rarest word stands is
    aligned with the template around it, so texts of any length are read in full and each occurrence is found. A text that
    states a licence which no template names gets ``LicenseRef-Unknown`` with a coverage of 0.
    """
    templates = []
    spread = Counter(w for forms in notices.values() for form in forms for w in set(words_of(form)))
    for name, forms in notices.items():
        for form in forms:
            words = words_of(form)
            named = [words_of(part) for part in re.findall(r"\{(.*?)\}", form)]
            # A name begins with its most telling word. Without a name, too few words can be missing for all of these to be.
            keys = [named[0][0]] if named else sorted(set(words), key=lambda w: (spread[w], -len(w), w))[
                :len(words) - ceil(len(words) * coverage) + 1]
            templates.append((name, words, keys, named))
    rare = re.compile("|".join(re.escape(w) for w in sorted({w for t in templates for w in t[2]})))

    def scan(text: str | None) -> list[dict]:
        lower = lower_case(text or "")
        unnamed = [m.span() for m in UNDER_A_LICENCE.finditer(lower)]
        if not unnamed and not rare.search(lower):
            return []
        tokens = [(m.start(), m.end()) for m in WORD.finditer(lower)]
        words = [same_word(lower[begin:end]) for begin, end in tokens]
        places: dict[str, list[int]] = {}
        for i, word in enumerate(words):
            places.setdefault(word, []).append(i)
        best: list[tuple[float, int, int, int, str]] = []
        for name, template, keys, named in templates:
            slack = int(len(template) * (1 - coverage)) + 1
            windows = {i - template.index(key) for key in keys for i in places.get(key, ())}
            done = -1
            for start in sorted(windows):
                if start <= done:
                    continue
                begin, end = max(0, start - slack), min(len(words), start + len(template) + slack)
                pairs = align(template, words[begin:end])
                if len(pairs) >= coverage * len(template):
                    first, last = begin + pairs[0][1], begin + pairs[-1][1]
                    around = words[max(0, first - pairs[0][0]):last + len(template) - pairs[-1][0]]
                    if last - first < len(template) + slack and all(holds(around, part) for part in named):
                        best.append((len(pairs) / len(template), len(template), first, last, name))
                        done = start + len(template) // 2
        kept: list[tuple[float, int, int, int, str]] = []
        for hit in sorted(best, key=lambda h: (-h[0] * h[1], -h[0], h[2], h[4])):  # the fullest notice of a place wins
            if all(hit[3] < other[2] or hit[2] > other[3] for other in kept):
                kept.append(hit)
        found = [(tokens[h[2]][0], tokens[h[3]][1], h[4], h[0]) for h in kept]
        found += [(begin, end, UNKNOWN, 0.0) for begin, end in unnamed
                  if all(end <= other[0] or begin >= other[1] for other in found)]
        return [{"licence": name, "coverage": share, "begin": begin, "end": end} for begin, end, name, share in sorted(found)]

    kind = pa.list_(pa.struct([("licence", pa.string()), ("coverage", pa.float64()), ("begin", pa.int64()),
                               ("end", pa.int64())]))

    @F.arrow_udf("array<struct<licence: string, coverage: double, begin: long, end: long>>")
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text.as_py()) for text in texts], kind)

    return found


def scan_licences(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per row of ``docs``: its id as ``doc_id``, ``licences`` (distinct, sorted) and ``notices`` in order.

    Null, empty and unlicensed texts have empty lists. Other input columns are left out.
    """
    return docs.select(F.col(doc_id).alias("doc_id"), licence_scanner(NOTICES)(text).alias("notices")).select(
        "doc_id", F.array_sort(F.array_distinct(F.col("notices.licence"))).alias("licences"), "notices")


def document_licences(spark, data_dir: str) -> DataFrame:
    """The licences that each document states."""
    return scan_licences(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
