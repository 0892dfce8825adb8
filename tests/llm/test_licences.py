"""Licence rules on small texts written for the test."""

import re
import textwrap

import pytest
from starstream.llm.licences import RULES, SENTENCES, licence_scan

MIT = """3) Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""


def test_rules(spark):
    texts = {
        1: (MIT, "MIT"), 2: ("\n".join(reversed(MIT.split("\n\n"))), None), 3: (None, None), 4: ("", None),
        5: ("Some words\nLicensed under CC BY-NC 4.0.\nMore words.", "CC-BY-NC-4.0"),
        6: ("Intro. RELEASED under the  MIT license! Licensed under CC0 1.0.", "MIT"),
        7: ("It is not licensed under the MIT License at all.", None), 8: ("2.0. v. 2.0.", None),
        9: ("word. " * 50_000 + "This work is licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
    }
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in texts.items()], "doc_id long, text string, sentence string")
    got = {r.doc_id: r for r in licence_scan(docs).collect()}
    assert {i: r.licence for i, r in got.items()} == {i: name for i, (_, name) in texts.items()}
    assert got[6].licences == ["MIT", "CC0-1.0"] and got[2].sentence_ids == ["mit-condition", "mit-grant"]
    assert licence_scan(docs.limit(0)).count() == 0


def test_every_rule_finds_its_own_wordings(spark):
    wording = dict(reversed(SENTENCES))
    docs = spark.createDataFrame([(i, ".\n".join(wording[s] for s in ids) + ".") for i, (_, ids) in enumerate(RULES)],
                                 "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licence_scan(docs).collect()}
    assert got == {i: name for i, (name, _) in enumerate(RULES)}


GPL = """This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {} as published
by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} for more details."""


@pytest.mark.parametrize("prefix", ["", "# ", " * "])
def test_notices_of_any_line_width(spark, prefix):
    notices = {
        "GPL-3.0-or-later": GPL.format(":", "General Public License", ",", 3, "General Public License"),
        "GPL-2.0-or-later": GPL.format(";", "General Public License", ";", 2, "General Public License"),
        "LGPL-2.1-or-later": GPL.format(";", "Lesser General Public License", ";", 2.1, "Lesser General Public License"),
        "AGPL-3.0-or-later": GPL.format(":", "Affero General Public License", ",", 3, "Affero General Public License"),
        "MIT": MIT,
        "Zlib": "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
                "be held liable.\n\nPermission is granted to anyone to use this software for any purpose, including "
                "commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
        "EPL-2.0": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                   "License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    }
    rows = []
    for name, notice in notices.items():
        for width in (30, 60, 72, 80, 10_000):
            lines = "\n\n".join(textwrap.fill(part, width, break_long_words=False) for part in re.split(r"\n\n", notice))
            rows.append((len(rows), name, textwrap.indent("Copyright (C) 2020 Some Author\n" + lines, prefix)))
    docs = spark.createDataFrame(rows, "doc_id long, name string, text string")
    got = {r.doc_id: r.licence for r in licence_scan(docs).collect()}
    assert got == {i: name for i, name, _ in rows}


def test_very_many_quoted_notices(spark):
    bsd = dict(reversed(SENTENCES))
    incomplete = ".\n".join(bsd[i] for i in ("bsd-grant", "bsd-source")) + ".\n"
    docs = spark.createDataFrame([(1, incomplete * 5000), (2, incomplete * 5000 + bsd["bsd-binary"])], "doc_id long, text string")
    got = {r.doc_id: (r.licence, len(r.sentence_ids)) for r in licence_scan(docs).collect()}
    assert got == {1: (None, 10_000), 2: ("BSD-2-Clause", 10_001)}
