"""License notices in text, found by patience alignment with templates.

Words that occur once in both the text and a template are anchors; the longest run of
anchors in the same order is kept, and the gaps between them are aligned the same way.
The share of the template's words that align is its coverage.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution. "
)
_BSD_NAMES = (
    "3. [Neither the name] of the copyright holder nor the names of its contributors may be used to endorse or promote products "
    "derived from this software without specific prior written permission. "
)
_BSD_DISCLAIMER = (
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not limited to, "
    "the implied warranties of merchantability and fitness for a particular purpose are disclaimed."
)

#: Notices of common licenses, one per line, as their licenses or their users word them.  Words in
#: brackets tell licenses apart: they must stand in the text as they are, one after the other.
NOTICES = {
    "Apache-2.0": """Licensed under the [Apache License, Version 2.0]
        under the [Apache License 2.0]
        [Apache License Version 2.0]
        SPDX-License-Identifier: [Apache-2.0]""",
    **{
        name: f"""under the terms of the [GNU {kind} Public License] as published by the Free Software Foundation; either [version {version}] of the License
        under the terms of the [GNU {kind} Public License version {version}] as published by the Free Software Foundation
        licensed under the [GNU {kind} Public License, version {version}]
        [GNU {kind} Public License version {version}]
        [GNU {kind} Public License v{version}]
        under the [GNU {short} v{version}]
        under the [{short}v{version}]
        under the [{short} {version}]
        SPDX-License-Identifier: [{short}-{number}]"""
        for name, kind, short, version, number in (
            ("GPL-3.0", "General", "GPL", "3", "3.0"),
            ("GPL-2.0", "General", "GPL", "2", "2.0"),
            ("LGPL-3.0", "Lesser General", "LGPL", "3", "3.0"),
            ("LGPL-2.1", "Lesser General", "LGPL", "2.1", "2.1"),
            ("AGPL-3.0", "Affero General", "AGPL", "3", "3.0"),
        )
    },
    "MIT": """Released under the [MIT License]
        Licensed under the [MIT License]
        Distributed under the [MIT License]
        under the terms of the [MIT License]
        under the [MIT License]
        [The MIT License]
        [MIT License] Copyright
        SPDX-License-Identifier: [MIT]""",
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software"
    ),
    "BSD-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
    ),
    "BSD-2-Clause-text": _BSD_TERMS + _BSD_DISCLAIMER,
    "BSD-3-Clause-text": _BSD_TERMS + _BSD_NAMES + _BSD_DISCLAIMER,
    "BSD": """Licensed under the [BSD License]
        Use of this source code is governed by a [BSD style license]
        under the [BSD License]
        under a [BSD style license]
        under the [BSD 2-Clause] License
        under the [BSD 3-Clause] License
        SPDX-License-Identifier: [BSD-2-Clause]
        SPDX-License-Identifier: [BSD-3-Clause]""",
    "ISC": """under the [ISC License]
        SPDX-License-Identifier: [ISC]""",
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
    ),
    "CC-BY-NC-4.0": """Licensed under [CC BY-NC 4.0]
        under a [Creative Commons Attribution-NonCommercial 4.0] International License
        SPDX-License-Identifier: [CC-BY-NC-4.0]""",
    "CC-BY-SA-4.0": """Licensed under [CC BY-SA 4.0]
        under a [Creative Commons Attribution-ShareAlike 4.0] International License
        SPDX-License-Identifier: [CC-BY-SA-4.0]""",
    "CC-BY-4.0": """Licensed under [CC BY 4.0]
        under a [Creative Commons Attribution 4.0] International License
        SPDX-License-Identifier: [CC-BY-4.0]""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]
        under the [Mozilla Public License, Version 2.0]
        under the [Mozilla Public License 2.0]
        SPDX-License-Identifier: [MPL-2.0]""",
    "EPL-2.0": """made available under the terms of the [Eclipse Public License 2.0]
        made available under the terms of the [Eclipse Public License v2.0]
        under the [Eclipse Public License 2.0]
        under the [Eclipse Public License v2.0]
        [Eclipse Public License v 2.0]
        SPDX-License-Identifier: [EPL-2.0]""",
    "CC0-1.0": """to the extent possible under law, the author has [dedicated all copyright and related and neighboring rights] to this software to the public domain worldwide
        to the extent possible under law, the person who associated CC0 with this work has [waived all copyright and related or neighboring rights] to this work
        under [CC0 1.0] Universal
        [Creative Commons Zero v1.0] Universal
        SPDX-License-Identifier: [CC0-1.0]""",
    "Unlicense": """This is free and unencumbered software [released into the public domain]
        under [The Unlicense]
        SPDX-License-Identifier: [Unlicense]""",
    "BSL-1.0": """Distributed under the [Boost Software License, Version 1.0]
        [Boost Software License Version 1.0]
        SPDX-License-Identifier: [BSL-1.0]""",
    "BSL-1.0-text": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
        "covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare "
        "derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so"
    ),
    "Zlib": """under the [zlib License]
        [zlib/libpng License]
        SPDX-License-Identifier: [Zlib]""",
    "Zlib-text": (
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions: 1. The origin of this software must not be misrepresented; "
        "you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation "
        "would be appreciated but is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being "
        "the original software. 3. This notice may not be removed or altered from any source distribution."
    ),
}
#: Words that must align, as a share of the template's and of the text's between the first and the last.
COVERAGE = 0.9

_WORDS = bytes(c + 32 if 65 <= c < 91 else c if 48 <= c < 58 or 97 <= c < 123 or c > 127 else 32 for c in range(256))


def license_words(text: str) -> list[bytes]:
    """Words of letters and digits, with A-Z in lower case."""
    return text.encode().translate(_WORDS).split()


def align(text: list[bytes], template: list[bytes]) -> list[tuple[int, int]]:
    """Pairs of positions of equal words, ascending on both sides, by patience alignment."""
    found: list[tuple[int, int]] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        a, b, c, d = gaps.pop()
        while a < b and c < d and text[a] == template[c]:
            found.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and text[b - 1] == template[d - 1]:
            b, d = b - 1, d - 1
            found.append((b, d))
        if a == b or c == d:
            continue
        anchors = _longest_rise(_once_in_both(text, template, a, b, c, d))
        edges = [(a - 1, c - 1), *anchors, (b, d)]
        found += anchors
        if anchors:
            gaps += [(p + 1, r, q + 1, s) for (p, q), (r, s) in zip(edges, edges[1:])]
    return sorted(found)


def _once_in_both(text, template, a: int, b: int, c: int, d: int) -> list[tuple[int, int]]:
    places: dict[bytes, list[int]] = {}
    for side, words, start, end in ((0, template, c, d), (1, text, a, b)):
        for i in range(start, end):
            if side == 0:
                places.setdefault(words[i], [0, i, 0, 0])[0] += 1
            elif (entry := places.get(words[i])) is not None:
                entry[2:] = entry[2] + 1, i
    return sorted((i, j) for n, j, m, i in places.values() if n == m == 1)


def _longest_rise(pairs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Longest subsequence whose second positions rise, by patience sorting."""
    tops: list[int] = []
    ends: list[int] = []
    before: list[int] = []
    for k, (_, j) in enumerate(pairs):
        pile = bisect_left(tops, j)
        before.append(ends[pile - 1] if pile else -1)
        tops[pile : pile + 1], ends[pile : pile + 1] = [j], [k]
    out, k = [], ends[-1] if ends else -1
    while k >= 0:
        out.append(pairs[k])
        k = before[k]
    return out[::-1]


@dataclass(frozen=True)
class Template:
    """Words of a notice, and the runs of words (start, end) that must stand in the text as they are."""

    words: list[bytes]
    fixed: list[tuple[int, int]]

    @classmethod
    def of(cls, notice: str) -> Template:
        words: list[bytes] = []
        fixed = []
        for k, part in enumerate(notice.replace("]", "[").split("[")):
            found = license_words(part)
            if k % 2 and found:
                fixed.append((len(words), len(words) + len(found)))
            words += found
        return cls(words, fixed)

    def match(self, text: list[bytes], coverage: float) -> tuple[float, int, int] | None:
        """Coverage, first and last aligned word of the notice in a stretch of text, if enough aligns."""
        pairs = align(text, self.words)
        share = len(pairs) / max(len(self.words), pairs[-1][0] - pairs[0][0] + 1) if pairs else 0
        if share < coverage:
            return None
        place = {c: a for a, c in pairs}
        for start, end in self.fixed:
            if any(place.get(c, -1) != place.get(start, -2) + c - start for c in range(start, end)):
                return None
        return share, pairs[0][0], pairs[-1][0]


def templates_of(notices: dict[str, str]) -> dict[str, list[Template]]:
    """Templates of each license, one per line of its notices."""
    return {name: [Template.of(line) for line in lines.splitlines() if license_words(line)] for name, lines in notices.items()}


def find_notices(text: str | None, notices: dict[str, list[Template]], coverage: float = COVERAGE) -> list[tuple[str, float, int, int]]:
    """Notices in a text by place: name, coverage, and the first and last aligned word.

    Matches of a license that overlap a better one of the same license are left out.
    """
    words = license_words(text or "")
    known = {w for templates in notices.values() for t in templates for w in t.words}
    times = Counter(w for w in words if w in known)
    out = []
    for name, templates in notices.items():
        found: set[tuple[float, int, int]] = set()
        for template in templates:
            size = len(template.words)
            missing = int(size * (1 - coverage) + 1e-9)
            if sum(w not in times for w in template.words) > missing or any(w not in times for a, b in template.fixed for w in template.words[a:b]):
                continue
            # A word that must align marks every notice; of others, one more than may be missing.
            sure = {w for a, b in template.fixed for w in template.words[a:b]}
            marks = sorted(sure or set(template.words), key=lambda w: (times[w], w))[: 1 if sure else missing + 1]
            spare = int(size / coverage + 1e-9) - size
            for mark in marks:
                at = -1
                for _ in range(times[mark]):
                    at = words.index(mark, at + 1)
                    for place in (i for i, w in enumerate(template.words) if w == mark):
                        start = max(0, at - place - spare)
                        if match := template.match(words[start : at - place + size + spare], coverage):
                            found.add((match[0], start + match[1], start + match[2]))
        taken: list[int] = []  # first and last words of the kept matches, in order
        for share, first, last in sorted(found, key=lambda m: (-m[0], m[1] - m[2], m[1])):
            at = bisect_left(taken, first)
            if at % 2 == 0 and at == bisect_right(taken, last):
                taken[at:at] = first, last
                out.append((name, share, first, last))
    return sorted(out, key=lambda m: (m[2], m[3], m[0]))


def license_notices(text: Column | str, notices: dict[str, str] | None = None, coverage: float = COVERAGE) -> Column:
    """License notices in each whole text: array of (name, coverage, first_word, last_word).

    A notice that occurs several times is found at each place.  Null or empty texts have none.
    `notices` holds the notices of each license as NOTICES does.
    """
    templates = templates_of(notices or NOTICES)

    @F.arrow_udf("array<struct<name:string,coverage:double,first_word:int,last_word:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        keys = ("name", "coverage", "first_word", "last_word")
        kind = pa.struct([("name", pa.string()), ("coverage", pa.float64()), ("first_word", pa.int32()), ("last_word", pa.int32())])
        return pa.array([[dict(zip(keys, n)) for n in find_notices(t, templates, coverage)] for t in texts.to_pylist()], pa.list_(kind))

    return scan(text)
