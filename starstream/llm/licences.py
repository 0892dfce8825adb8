"""Find licence texts by their sentences.

Known licence sentences have short identifiers.  A text is normalised to words
and breaks, a break being the end of a line or a sentence.  Wherever a known
sentence stands between two breaks its identifier is noted, however its lines
are wrapped.  The identifiers, in text order, are matched against ordered rules.
The first rule whose identifiers all occur in that order names the licence, so
longer rules stand before the short statements they contain.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starstream.llm.texts import read_table

# Notices of the GNU licences differ in what they cover, the licence's name and its version.
GNU_NOTICES = tuple(
    (identifier, f"{subject} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} "
                 f"as published by the Free Software Foundation, either version {version} of the License, or (at your "
                 "option) any later version")
    for identifier, name, version in (
        ("gpl-free", "General Public License", "3"), ("gpl2-free", "General Public License", "2"),
        ("lgpl3-free", "Lesser General Public License", "3"), ("lgpl21-free", "Lesser General Public License", "2.1"),
        ("agpl-free", "Affero General Public License", "3"))
    for subject in ("This program", "This library", "This software"))

# Identifier and wording of sentences that make up public licence texts and notices.
SENTENCES = (
    ("apache-notice", "Licensed under the Apache License, Version 2.0"),
    ("apache-notice", 'Licensed under the Apache License, Version 2.0 (the "License")'),
    ("apache-comply", "You may not use this file except in compliance with the License"),
    ("apache-basis", 'Unless required by applicable law or agreed to in writing, software distributed under the '
                     'License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
                     'either express or implied'),
    ("apache-basis", 'Unless required by applicable law or agreed to in writing, software distributed under the '
                     'License is distributed on an "AS IS" BASIS'),
    ("mit-notice", "Released under the MIT License"),
    ("mit-notice", "Licensed under the MIT License"),
    ("mit-notice", "This project is licensed under the MIT License"),
    ("mit-grant", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and '
                  'associated documentation files (the "Software"), to deal in the Software without restriction, '
                  'including without limitation the rights to use, copy, modify, merge, publish, distribute, '
                  'sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is '
                  'furnished to do so, subject to the following conditions'),
    ("mit-condition", "The above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the Software"),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
                  "fee is hereby granted, provided that the above copyright notice and this permission notice appear "
                  "in all copies"),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer"),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution"),
    ("bsd-names", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
                  "or promote products derived from this software without specific prior written permission"),
    ("gpl3-notice", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl3-notice", "Licensed under the GNU General Public License, version 3"),
    ("gpl-hope", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without "
                 "even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE"),
    ("gpl2-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License version 2 as published by the Free Software Foundation"),
    ("gpl2-only", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                  "General Public License as published by the Free Software Foundation; version 2 of the License"),
    ("gpl2-title", "GNU General Public License Version 2, June 1991"),
    ("gpl3-title", "GNU General Public License Version 3, 29 June 2007"),
    ("lgpl21-title", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("lgpl3-title", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("agpl-title", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("gnu-verbatim", "Everyone is permitted to copy and distribute verbatim copies of this license document, but "
                     "changing it is not allowed"),
    ("mpl-notice", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("mpl-title", "Mozilla Public License Version 2.0"),
    ("mpl-contributor", '"Contributor" means each individual or legal entity that creates, contributes to the creation '
                        'of, or owns Covered Software'),
    ("apache-title", "Apache License Version 2.0, January 2004"),
    ("apache-terms", "Terms and conditions for use, reproduction, and distribution"),
    ("epl2-notice", "This program and the accompanying materials are made available under the terms of the Eclipse "
                    "Public License 2.0 which is available at"),
    ("epl2-notice", "This program and the accompanying materials are made available under the terms of the Eclipse "
                    "Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0"),
    ("epl2-notice", "This program and the accompanying materials are made available under the terms of the Eclipse "
                    "Public License v2.0"),
    ("epl1-notice", "This program and the accompanying materials are made available under the terms of the Eclipse "
                    "Public License v1.0 which accompanies this distribution, and is available at"),
    ("epl1-notice", "This program and the accompanying materials are made available under the terms of the Eclipse "
                    "Public License v1.0 which accompanies this distribution, and is available at "
                    "http://www.eclipse.org/legal/epl-v10.html"),
    ("epl2-title", "Eclipse Public License - v 2.0"),
    ("epl1-title", "Eclipse Public License - v 1.0"),
    ("epl-terms", 'The accompanying program is provided under the terms of this Eclipse Public License ("Agreement")'),
    ("unlicense-release", "This is free and unencumbered software released into the public domain"),
    ("unlicense-free", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either "
                       "in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and "
                       "by any means"),
    ("zlib-warranty", "This software is provided 'as-is', without any express or implied warranty"),
    ("zlib-grant", "Permission is granted to anyone to use this software for any purpose, including commercial "
                   "applications, and to alter it and redistribute it freely, subject to the following restrictions"),
    ("cc-by-notice", "Licensed under CC BY 4.0"),
    ("cc-by-notice", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa-notice", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc-notice", "Licensed under CC BY-NC 4.0"),
    ("cc0-notice", "This work is dedicated to the public domain under CC0 1.0"),
    ("cc0-notice", "Licensed under CC0 1.0"),
    *GNU_NOTICES,
)

# Licence and the sentence identifiers that must occur in this order; earlier rules win.
RULES = (
    ("AGPL-3.0-only", ("agpl-title", "gnu-verbatim")),
    ("LGPL-3.0-only", ("lgpl3-title", "gnu-verbatim")),
    ("LGPL-2.1-only", ("lgpl21-title", "gnu-verbatim")),
    ("GPL-3.0-only", ("gpl3-title", "gnu-verbatim")),
    ("GPL-2.0-only", ("gpl2-title", "gnu-verbatim")),
    ("Apache-2.0", ("apache-title", "apache-terms")),
    ("MPL-2.0", ("mpl-title", "mpl-contributor")),
    ("EPL-2.0", ("epl2-title", "epl-terms")),
    ("EPL-1.0", ("epl1-title", "epl-terms")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("MIT", ("mit-grant", "mit-condition")),
    ("GPL-3.0-or-later", ("gpl-free", "gpl-hope")),
    ("Apache-2.0", ("apache-notice", "apache-comply", "apache-basis")),
    ("Unlicense", ("unlicense-release", "unlicense-free")),
    ("Zlib", ("zlib-warranty", "zlib-grant")),
    ("AGPL-3.0-or-later", ("agpl-free",)),
    ("LGPL-3.0-or-later", ("lgpl3-free",)),
    ("LGPL-2.1-or-later", ("lgpl21-free",)),
    ("GPL-3.0-or-later", ("gpl-free",)),
    ("GPL-2.0-or-later", ("gpl2-free",)),
    ("GPL-2.0-only", ("gpl2-only",)),
    ("EPL-2.0", ("epl2-notice",)),
    ("EPL-1.0", ("epl1-notice",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-notice",)),
    ("GPL-3.0-only", ("gpl3-notice",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-notice",)),
    ("MPL-2.0", ("mpl-notice",)),
    ("Apache-2.0", ("apache-notice",)),
    ("MIT", ("mit-notice",)),
    ("ISC", ("isc-grant",)),
    ("CC-BY-4.0", ("cc-by-notice",)),
    ("CC0-1.0", ("cc0-notice",)),
)

# Words of a sentence by which texts are searched for places where it may start.
OPENING_WORDS = 3


def normalise(text: Column) -> Column:
    """Lower-case words and numbers with single spaces between them, and ``\\n`` where a line or sentence ends."""
    ended = F.regexp_replace(F.lower(text), r"[.:;!?]+(?=\s|$)|\r", "\n")
    return F.regexp_replace(F.regexp_replace(ended, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*| $", "\n")


def known_sentences() -> dict[str, str]:
    """Identifier of every known sentence, by its words with single spaces."""
    return {" ".join(re.findall(r"[^\W_]+", wording.lower())): identifier for identifier, wording in SENTENCES}


def possible_starts(text: Column, sentences: list[str]) -> Column:
    """Array of the stretches of a normalised text that open like a known sentence after a break.

    Each is long enough for the longest sentence and the character after it.
    List marks such as ``3)`` or ``b.`` may stand in front.
    """
    openings = sorted({tuple(sentence.split()[:OPENING_WORDS]) for sentence in sentences})
    opening = "|".join("[ \\n]".join(words) for words in openings)
    pattern = rf"(?s)(?:^ ?|\n)(?:(?:[0-9]{{1,2}}|[a-z]) )?(?=((?:{opening})\b.{{0,{max(map(len, sentences))}}}))"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(1))


def in_order(found: str, identifiers: tuple[str, ...]) -> Column:
    """Whether the array ``found`` holds all identifiers in this order, others between them or not; one pass."""
    wanted = F.array(*map(F.lit, identifiers))
    met = F.aggregate(found, F.lit(0), lambda n, item: n + F.when(item == F.get(wanted, n), 1).otherwise(0))
    return met == len(identifiers)


def licence_scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: ``doc_id``, ``licence``, all matching ``licences``, and ``sentence_ids`` in text order.

    ``licence`` is null and the lists are empty where no rule matches; sentence
    identifiers without a matching rule are still listed.  Of known sentences
    that start at one place the longest counts.  Null and empty texts have no
    sentences.  Ids are unique; an empty table gives an empty result.
    """
    sentences = known_sentences()
    # The known sentences are a constant of this module and small enough to hand to every task.
    known = F.broadcast(docs.sparkSession.createDataFrame(
        [(" ".join(s.split()[:OPENING_WORDS]), s, i) for s, i in sentences.items()],
        "opening string, sentence string, sentence_id string"))
    words = F.translate("stretch", "\n", " ")
    length = F.length("sentence")
    found = (docs.select(F.col(id_column).alias("found_id"),
                         F.posexplode(possible_starts(normalise(F.col(text_column)), list(sentences)))
                         .alias("position", "stretch"))
             .withColumn("opening", F.substring_index(words, " ", OPENING_WORDS)).join(known, "opening")
             .where(F.startswith(words, F.col("sentence")) & F.substring("stretch", length + 1, F.lit(1)).isin("", "\n"))
             .groupBy("found_id", "position").agg(F.max_by("sentence_id", length).alias("sentence_id"))
             .groupBy("found_id").agg(F.array_sort(F.collect_list(F.struct("position", "sentence_id"))).alias("found"))
             .select("found_id", F.col("found.sentence_id").alias("sentence_ids")))
    matches = F.array_distinct(F.array_compact(F.array(*[
        F.when(in_order("sentence_ids", identifiers), F.lit(name)) for name, identifiers in RULES])))
    nothing = F.array().cast("array<string>")
    return (docs.select(F.col(id_column).alias("doc_id")).join(found, F.col("doc_id") == F.col("found_id"), "left")
            .withColumn("licences", F.coalesce(F.when(F.col("found_id").isNotNull(), matches), nothing))
            .select("doc_id", F.get("licences", F.lit(0)).alias("licence"), "licences",
                    F.coalesce("sentence_ids", nothing).alias("sentence_ids")))


def licence_scan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in all ``documents`` of ``folder``."""
    return licence_scan(read_table(spark, folder, "documents"))
