"""Find license notices in documents by patience alignment.

A notice and a passage are aligned on the words that are unique in both: their longest increasing
subsequence anchors the alignment, and the gaps between anchors are aligned in the same way. Coverage
is the share of the notice's words that are aligned.

A passage with the needed coverage holds that many words of the notice, so only passages with enough of
them are aligned; whole texts are searched. Several copies of a notice are found one by one.

Words that tell licenses apart (names, versions, variants such as "Lesser") must all be aligned, and a
passage may hold no variant word that its notice lacks. Of notices that overlap, the one that fits best
is reported. A license's full text is found by its title or its opening words, and its place is theirs.

Nulls and odd rows: a null or empty text holds no notice. Case and punctuation around words are ignored.
Repeated rows are reported each. Added columns replace ones of the same name.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Licenses with versions: identifier without version, name, versions.
VERSIONED = [
    ("GPL", "GNU General Public License", ["1.0", "2.0", "3.0"]),
    ("LGPL", "GNU Library General Public License", ["2.0"]),
    ("LGPL", "GNU Lesser General Public License", ["2.1", "3.0"]),
    ("AGPL", "GNU Affero General Public License", ["3.0"]),
    ("GFDL", "GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
    ("Apache", "Apache License", ["1.1", "2.0"]),
    ("MPL", "Mozilla Public License", ["1.0", "1.1", "2.0"]),
    ("EPL", "Eclipse Public License", ["1.0", "2.0"]),
    ("CDDL", "Common Development and Distribution License", ["1.0", "1.1"]),
    ("EUPL", "European Union Public Licence", ["1.1", "1.2"]),
    ("BSL", "Boost Software License", ["1.0"]),
]
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _notices() -> dict[str, str]:
    found = {}
    for short, name, versions in VERSIONED:
        for version in versions:
            key = f"{short}-{version}"
            for v in {version, version.removesuffix(".0")}:
                found |= {
                    f"{key}/named {v}": f"{name} version {v}",
                    f"{key}/v {v}": f"{name} v {v}",
                    f"{key}/v{v}": f"{name} v{v}",
                    f"{key}/of {v}": f"version {v} of the {name}",
                    f"{key}/work {v}": f"This work is licensed under the {name}, version {v}",
                    f"{key}/short {v}": f"{short} v{v}",
                    f"{key}/joined {v}": f"{short}v{v}",
                }
                if name.startswith("GNU"):
                    found[f"{key}/header {v}"] = f"{name} as published by the Free Software Foundation; either version {v} of the License"
            for end in ("", "-only", "-or-later"):
                found[f"{key}/tag{end}"] = f"SPDX-License-Identifier: {key}{end}"
    for short, name in CREATIVE_COMMONS.items():
        for version in ("2.0", "2.5", "3.0", "4.0"):
            key = f"CC-{short}-{version}"
            found |= {
                f"{key}/named": f"Creative Commons {name} {version}",
                f"{key}/work": f"This work is licensed under a Creative Commons {name} {version} International License",
                f"{key}/short": f"CC {short} {version}",
                f"{key}/licensed": f"Licensed under CC {short} {version}",
                f"{key}/joined": key,
            }
    return found


#: Wording of each notice, under its license. What follows a slash tells wordings of one license apart.
NOTICES = _notices() | {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "MIT": "Released under the MIT License",
    "MIT/named": "MIT License",
    "MIT/tag": "SPDX-License-Identifier: MIT",
    "MIT/grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "BSL-1.0/grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "BSD-2-Clause": "BSD 2-Clause License",
    "BSD-2-Clause/turned": "2-Clause BSD License",
    "BSD-2-Clause/tag": "SPDX-License-Identifier: BSD-2-Clause",
    "BSD-3-Clause": "BSD 3-Clause License",
    "BSD-3-Clause/turned": "3-Clause BSD License",
    "BSD-3-Clause/tag": "SPDX-License-Identifier: BSD-3-Clause",
    "ISC": "ISC License",
    "ISC/grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "0BSD": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software",
    "Unlicense": "This is free and unencumbered software released into the public domain",
    "CC0-1.0": "CC0 1.0 Universal",
    "Artistic-2.0": "Artistic License 2.0",
}
#: Words that make another license of one that is named without them.
VARIANTS = {"lesser", "library", "affero", "noncommercial", "sharealike", "noderivatives", "noderivs", "non-commercial"}
#: Names, versions and variants, which a passage must share with its notice.
DECISIVE = re.compile(
    r"v?\d.*|.*v\d.*|attribution.*|by-.*|gnu|apache|mozilla|eclipse|boost|european|mit|bsd|isc|artistic|free|documentation|" + "|".join(sorted(VARIANTS))
)
COVERAGE = 0.9
FOUND = "array<struct<license: string, coverage: double, start_word: int, n_words: int>>"
_EDGES = "\"'()*,.:;<>[]_`{|}!?#$%&"


def words(text: str | None) -> list[str]:
    return [w.strip(_EDGES) for w in (text or "").lower().split()]


def align(a: list, b: list) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, rising in both lists."""
    pairs, todo = [], [(0, len(a), 0, len(b))]
    while todo:
        a0, a1, b0, b1 = todo.pop()
        while a0 < a1 and b0 < b1 and a[a0] == b[b0]:
            pairs.append((a0, b0))
            a0, b0 = a0 + 1, b0 + 1
        in_a, in_b = Counter(a[a0:a1]), Counter(b[b0:b1])
        place = {w: i for i, w in enumerate(b[b0:b1], b0) if in_b[w] == 1}
        common = [(i, place[w]) for i, w in enumerate(a[a0:a1], a0) if in_a[w] == 1 and w in place]
        tops, piles, back = [], [], {}
        for i, j in common:  # patience sorting: each pile remembers the top of the pile before it
            k = bisect_left(tops, j)
            back[i, j] = piles[k - 1] if k else None
            tops[k : k + 1], piles[k : k + 1] = [j], [(i, j)]
        anchor, end = (piles[-1] if piles else None), (a1, b1)
        while anchor:
            pairs.append(anchor)
            todo.append((anchor[0] + 1, end[0], anchor[1] + 1, end[1]))
            anchor, end = back[anchor], anchor
        if piles:
            todo.append((a0, end[0], b0, end[1]))
    return sorted(pairs)


class Notices:
    """Notices prepared for scanning."""

    def __init__(self, notices: dict[str, str], coverage: float):
        self.names, self.texts = list(notices), [words(t) for t in notices.values()]
        self.coverage = coverage
        self.number: dict[str, int] = {}
        for t in self.texts:
            for w in t:
                self.number.setdefault(w, len(self.number) + 1)
        self.member = np.zeros((len(self.texts), len(self.number) + 1), np.int32)
        for row, t in zip(self.member, self.texts):
            row[[self.number[w] for w in t]] = 1
        self.decisive = [{i for i, w in enumerate(t) if DECISIVE.fullmatch(w)} for t in self.texts]
        self.needed = [{self.number[t[i]] for i in d} for t, d in zip(self.texts, self.decisive)]

    def _fits(self, k: int, pairs: list[tuple[int, int]], passage: list[str]) -> bool:
        """Whether all decisive words are aligned and the passage adds no variant."""
        aligned = {j for _, j in pairs}
        added = (w for j, w in enumerate(passage[: pairs[-1][1]]) if j > pairs[0][1] and j not in aligned)
        return self.decisive[k] <= {i for i, _ in pairs} and VARIANTS.isdisjoint(added)

    def scan(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(license, coverage, first word, words) of each notice in the text, in order of place."""
        found, tokens = [], words(text)
        ids = np.array([self.number.get(w, 0) for w in tokens], np.int64)
        places = np.flatnonzero(ids)
        present = set(ids[places].tolist())
        for k, (name, notice, member) in enumerate(zip(self.names, self.texts, self.member)):
            if not self.needed[k] <= present:
                continue
            need, reach = int(np.ceil(self.coverage * len(notice))), len(notice) + len(notice) // 2
            hits = places[member[ids[places]] == 1]
            if len(hits) < need:
                continue
            after = 0
            for first in hits[: len(hits) - need + 1][hits[need - 1 :] - hits[: len(hits) - need + 1] < reach].tolist():
                if first < after:
                    continue
                passage = tokens[first : first + reach]
                pairs = align(notice, passage)
                if len(pairs) >= need and self._fits(k, pairs, passage):
                    start, last = first + pairs[0][1], first + pairs[-1][1]
                    size = last - start + 1
                    fit = 3 * len(pairs) - len(notice) - size  # aligned words less those that only one side has
                    found.append((-fit, start, size, name.split("/")[0], len(pairs) / len(notice)))
                    after = last + 1
        best, taken = [], set()
        for _, start, size, name, share in sorted(found):
            if taken.isdisjoint(range(start, start + size)):
                taken.update(range(start, start + size))
                best.append((name, share, start, size))
        return sorted(best, key=lambda x: x[2])


def scan(docs: DataFrame, notices: dict[str, str] | None = None, coverage: float = COVERAGE) -> DataFrame:
    """Add ``licenses``: the notices in each document with coverage and place."""
    prepared = Notices(notices or NOTICES, coverage)

    @F.pandas_udf(FOUND)
    def search(texts: pd.Series) -> pd.Series:
        names = ("license", "coverage", "start_word", "n_words")
        return pd.Series([[dict(zip(names, x)) for x in prepared.scan(t)] for t in texts], dtype=object)

    return docs.withColumn("licenses", search("text"))
