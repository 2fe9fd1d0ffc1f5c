"""Licence notices in texts, by rules over known sentences.

A text is cut into sentences, each is reduced to its words, and the known ones are replaced
by short marks. Known licence sentences are cut in the same way, so one with a colon in it is
a run of marks. A licence is recognised when the sentences of one of its rules follow each
other; sentences that are not known may stand between them. Everything is
one projection over the table: nothing is shuffled and no Python runs on the executors.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inkprint.llm.tables import read_table

# Sentences of licence notices as their authors publish them, by identifier.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0",
    "apache-header": 'Licensed under the Apache License, Version 2.0 (the "License")',
    "apache-comply": "you may not use this file except in compliance with the License",
    "mit-short": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 'associated documentation files (the "Software"), to deal in the Software without restriction, '
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the Software",
    "gpl3-short": "This work is licensed under the GNU General Public License, version 3",
    # the sentences before these name the program
    "gpl3-free": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                 "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                 "later version",
    "gpl2-free": "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                 "published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
                 "later version",
    "gpl2-only": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 "
                 "as published by the Free Software Foundation",
    "lgpl2.1-free": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License "
                    "as published by the Free Software Foundation; either version 2.1 of the License, or (at your "
                    "option) any later version",
    "lgpl3-free": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                  "later version",
    "agpl3-free": "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
                  "published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
                  "later version",
    "gpl-warranty": "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE",
    "mpl2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
           "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa-4": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "bsd-conditions": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                      "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and "
                  "the following disclaimer",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution",
    "bsd-names": "nor the names of its contributors may be used to endorse or promote products derived from this "
                 "software without specific prior written permission",
}

# Licences that a line `SPDX-License-Identifier: <name>` may name.
SPDX_NAMES = ["AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0",
              "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC", "LGPL-2.1-or-later",
              "LGPL-3.0-or-later", "MIT", "MPL-2.0"]
SENTENCES |= {f"spdx-{name}": f"SPDX-License-Identifier: {name}" for name in SPDX_NAMES}

# Licences and the identifiers that must follow each other, most specific rule first.
RULES = [
    ("BSD-3-Clause", ["bsd-conditions", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-conditions", "bsd-source", "bsd-binary"]),
    ("GPL-3.0-or-later", ["gpl3-free", "gpl-warranty"]),
    ("GPL-2.0-or-later", ["gpl2-free", "gpl-warranty"]),
    ("GPL-2.0-only", ["gpl2-only", "gpl-warranty"]),
    ("LGPL-2.1-or-later", ["lgpl2.1-free", "gpl-warranty"]),
    ("LGPL-3.0-or-later", ["lgpl3-free", "gpl-warranty"]),
    ("AGPL-3.0-or-later", ["agpl3-free", "gpl-warranty"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("Apache-2.0", ["apache-header", "apache-comply"]),
    ("Apache-2.0", ["apache-short"]),
    ("MIT", ["mit-short"]),
    ("MIT", ["mit-licensed"]),
    ("GPL-3.0-only", ["gpl3-short"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("MPL-2.0", ["mpl2"]),
    ("ISC", ["isc"]),
    *((name, [f"spdx-{name}"]) for name in SPDX_NAMES),
]


def words_only(sentence: str) -> str:
    """A sentence in lower case with one space for all that is neither letter nor digit."""
    return re.sub("[^a-z0-9]+", " ", sentence.lower()).strip()


# Where a sentence ends: after a mark and before white space, or at a line that is empty or
# holds only comment marks. Up to three marks that start a line are those of a comment and
# end nothing. What follows the holder's name in "Neither the name of ... nor the names of its
# contributors" is a sentence of its own, so that any name may stand there.
SENTENCE_END = r"\s+(?=(?i:nor[\W_]+the[\W_]+names[\W_]+of)\b)|(?<=[.:;!?])(?<!\n[;!])(?<!\n[;!]{2})(?<!\n[;!]{3})\s+|\n[\s#*/;%!<>\"'-]*\n"


def _parts(sentence: str) -> list[str]:
    """Words of the pieces into which a text that holds this sentence is cut."""
    return [part for part in map(words_only, re.split(SENTENCE_END, sentence)) if part]


def _known_parts(text: Column, parts: dict[str, str]) -> Column:
    """Marks of the known parts of a text, in their order, as one string.

    A line can be a sentence without an end mark, so the lines of a sentence are looked up
    before the whole. What this or the text repeats at once counts as one.
    """
    starts = "|".join(sorted({part.split()[0] for part in parts}))
    lines = F.flatten(F.transform(F.split(text, SENTENCE_END), lambda s: F.when(
        s.contains("\n"), F.concat(F.split(s, "\n"), F.array(s))).otherwise(F.array(s))))
    likely = F.filter(lines, lambda s: s.rlike(rf"(?i)^[^a-z0-9]*(?:{starts})\b"))
    plain = F.transform(likely, lambda s: F.trim(F.regexp_replace(F.lower(s), "[^a-z0-9]+", " ")))
    known = F.create_map(*[F.lit(x) for pair in parts.items() for x in pair])
    marks = F.array_join(F.transform(plain, lambda s: known[s]), "")
    return F.coalesce(F.regexp_replace(marks, r"(<\d+>)\1+", "$1"), F.lit(""))


def scan_licenses(docs: DataFrame, sentences: dict[str, str] | None = None,
                  rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """`doc_id`, `sentences` and `licenses` for every row of `docs`.

    `sentences` holds the identifiers of the known licence sentences of `text`, each once, and
    `licenses` the licences whose rules they meet, each once, in the order of the rules.
    Sentences that meet a rule do not count for a shorter one of another licence that is part
    of it. Both are empty for a null or empty text; other columns are ignored.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    parts = {part: f"<{i}>" for i, part in enumerate(dict.fromkeys(
        part for s in sentences.values() for part in _parts(s)))}
    keys = {name: "".join(parts[part] for part in _parts(s)) for name, s in sentences.items()}
    found = docs.select("doc_id", _known_parts(F.col("text"), parts).alias("found"))
    row = F.col("found")
    places = F.array(*[F.struct(F.instr(row, key).alias("at"), F.lit(name).alias("name")) for name, key in keys.items()])
    met = []
    for i, (name, ids) in enumerate(rules):
        key, left = "".join(keys[x] for x in ids), row
        for other, longer in rules[:i]:
            taken = "".join(keys[x] for x in longer)
            if key in taken and other != name:
                left = F.replace(left, F.lit(taken), F.lit("|"))
        met.append(F.when(left.contains(key), F.lit(name)))
    return found.select("doc_id", F.array_sort(F.filter(places, lambda p: p["at"] > 0))["name"].alias("sentences"),
                        F.array_distinct(F.array_compact(F.array(*met))).alias("licenses"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every text of `documents`."""
    return scan_licenses(read_table(spark, folder, "documents"))
