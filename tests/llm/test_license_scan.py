from __future__ import annotations

import re

from brainframe.llm import license_scan
from brainframe.llm.license_templates import LICENSE_TEXTS

MIT = next(t for name, t in LICENSE_TEXTS if name == "MIT" and len(t) > 500)
TEXTS = [
    None, "", "word", "A plain text that talks about licenses and permission in general.",
    "Intro line.\nLicensed under CC BY-NC 4.0.\nMore text.", "prose before. Released under the MIT license! And after",
    "Title\n\n" + MIT.replace("\n", "  \n") + "\n\nint main() {}", MIT.upper(), MIT.replace("Software", "Program", 3),
    "This work is licensed under the GNU General Public License, version 2.",
    "Released under the MIT License.\nLicensed under the Apache License, Version 2.0.\nReleased under the MIT License.",
    "filler " * 50_000 + "\nReleased under the MIT License.",
]


def plain_pairs(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(words, words[1:], strict=False))


def plain_scan(text):
    """Every run of lines and sentences against every template, without bounds."""
    pieces = [p for p in re.split(r"(?<=\n)|(?<=[.!?;:])(?=[^\S\n])", text) if re.search(r"[^\W_]", p)]
    found, best = [], {}
    for first in range(len(pieces)):
        for last in range(first, len(pieces)):
            own = plain_pairs("".join(pieces[first:last + 1]))
            for name, t in LICENSE_TEXTS if own else []:
                common, total = len(own & plain_pairs(t)), len(own) + len(plain_pairs(t))
                if 2 * common / total >= 0.8:
                    found.append((2 * common - total / 2, 2 * common / total, name, first, last))
    chosen = []
    for match in sorted(found, reverse=True):
        if all(match[3] > c[4] or match[4] < c[3] for c in chosen):
            chosen.append(match)
    for _, value, name, _, _ in chosen:
        best[name] = max(best.get(name, 0), value)
    return {(name, round(value, 9)) for name, value in best.items()}


def test_equals_comparing_everything(spark):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, license string")
    found = license_scan.find_licenses(table)
    assert found.columns == ["doc_id", "text", "license", "similarity", "passage"]
    got = sorted((r["doc_id"], r["license"], round(r["similarity"], 9)) for r in found.collect())
    assert got == sorted((i, *hit) for i, t in enumerate(TEXTS) if t for hit in plain_scan(t))
    assert {i for i, _, _ in got} == {4, 5, 6, 7, 8, 9, 10, 11}
    assert license_scan.find_licenses(table.limit(0)).count() == 0


def test_usual_layouts_inside_longer_documents(spark):
    mit = MIT.replace("conditions:\n", "conditions:\n\n").replace("\nSoftware.\n", " Software.\n\n")
    assert mit.count("\n\n") == 2
    gpl = next(t for name, t in LICENSE_TEXTS if name == "GPL-3.0-or-later")
    comment = "".join(f" * {line}\n" for line in ["tool.c: reads a file", "", *gpl.split("\n"), "", "Set the size below before use."])
    prose = "Some words about the tool and how it is used by the people who like it.\n\n" * 20
    table = spark.createDataFrame([(1, prose + mit + "\n\n" + prose), (2, f"/*\n{comment} */\n" + "int main() {}\n" * 50)],
                                  "doc_id long, text string")
    found = {r["doc_id"]: r for r in license_scan.find_licenses(table).collect()}
    assert {i: (r["license"], r["similarity"]) for i, r in found.items()} == {1: ("MIT", 1), 2: ("GPL-3.0-or-later", 1)}
    assert found[1]["passage"] == mit


# The notices as the licences' authors recommend them, and the BSD texts with a named holder.
GNU = """This {} is free software{} you can redistribute it and/or modify
it under the terms of the GNU {}General Public License as published by
the Free Software Foundation{} either version {} of the License, or
(at your option) any later version."""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
{}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE
FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER
CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY,
OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
THIRD = """
3. Neither the name of Example University nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_each_notice_has_its_own_name(spark):
    notices = {
        "GPL-2.0-or-later": GNU.format("program", ";", "", ";", "2"), "GPL-3.0-or-later": GNU.format("program", ":", "", ",", "3"),
        "LGPL-2.1-or-later": GNU.format("library", ";", "Lesser ", ";", "2.1"),
        "LGPL-3.0-or-later": GNU.format("program", ":", "Lesser ", ",", "3"),
        "AGPL-3.0-or-later": GNU.format("program", ":", "Affero ", ",", "3"),
        "BSD-2-Clause": BSD.format(""), "BSD-3-Clause": BSD.format(THIRD),
    }
    table = spark.createDataFrame([(name, f"A tool.\n\n{text}\n\nint main() {{}}") for name, text in notices.items()],
                                  "expected string, text string")
    found = [(r["expected"], r["license"]) for r in license_scan.find_licenses(table).collect()]
    assert sorted(found) == sorted((name, name) for name in notices)
