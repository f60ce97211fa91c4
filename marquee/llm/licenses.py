"""Licences of files: TF-IDF matches of their text, and inheritance down the tree.

Templates are whole short licences, the openings of long ones, standard file headers and
one-line notices. Each has a word that it cannot lack. Wherever a file has that word, as
many words as the template has are cut out around it, so that both line up whatever the
line breaks, comment signs and paragraphs. Their words are weighted by inverse document
frequency over the templates, so that a file gets the same answer in any corpus, and
compared by sparse cosine. A file without a
licence of its own takes that of the licence file in its nearest ancestor
directory, found by joining each directory's path with its ancestors'.

A null or empty text has no licence of its own; a null path inherits none. Ties go to the
licence that comes first by name, and to the licence file whose path comes first. A long
licence is not recognised by a later part alone. Long texts are read whole. Repeated rows get equal results, an empty
table an empty one. Extra columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.common import stored

WARRANTY = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer. 2.
Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. """
BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software. THE
SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.
IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH
REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT
SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

#: Licence, the word to line up by, other words it needs, words it cannot have, and the wording.
TEMPLATES = [
    ("Apache-2.0", "apache", "2", "", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache", "2", "", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-2-Clause", "redistribution", "", "endorse", BSD_2 + WARRANTY),
    ("BSD-3-Clause", "redistribution", "endorse", "", BSD_2 + BSD_3 + WARRANTY),
    ("BSD-3-Clause", "bsd", "", "", "Use of this source code is governed by a BSD-style license"),
    ("CC-BY-4.0", "attribution", "4", "noncommercial sharealike noderivatives",
     "Licensed under the Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "nc", "by 4", "sa nd", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "noncommercial", "attribution 4", "sharealike noderivatives",
     "Licensed under the Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("CC-BY-4.0", "cc", "by 4", "nc sa nd", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "sa", "by 4", "nc", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "sharealike", "attribution 4", "noncommercial",
     "Licensed under the Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("ISC", "permission", "fee", "", ISC),
    ("ISC", "isc", "", "", "Released under the ISC License"),
    ("MIT", "permission", "sublicense", "", MIT),
    ("MIT", "mit", "", "", "Released under the MIT License"),
    ("MIT", "mit", "", "", "Licensed under the terms of the MIT license"),
    ("MPL-2.0", "mozilla", "2", "",
     "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("Unlicense", "unencumbered", "", "", "This is free and unencumbered software released into the public domain"),
    ("MPL-2.0", "mozilla", "2", "", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor"),
]
for _licence, _kind, _version, _date in (
    ("GPL-2.0", "General", "2", "June 1991"),
    ("GPL-3.0", "General", "3", "29 June 2007"),
    ("LGPL-2.1", "Lesser General", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General", "3", "19 November 2007"),
):
    _name = f"GNU {_kind} Public License"
    _needs = f"{_kind} {_version}".lower().replace(".", " ")
    _lacks = "" if " " in _kind else "lesser affero"
    TEMPLATES += [
        (_licence, "gnu", _needs, _lacks, wording)
        for wording in (
            f"This work is licensed under the {_name}, version {_version}",
            f"{_name} Version {_version}, {_date} Copyright (C) Free Software Foundation, Inc.",
            "you can redistribute it and/or modify it under the terms of the "
            f"{_name} as published by the Free Software Foundation, either version {_version} of the License",
        )
    ]
#: Licences that an SPDX line names, and what else their names may not hold.
for _licence, _lacks in {
    "AGPL-3.0": "", "Apache-2.0": "", "BSD-2-Clause": "", "BSD-3-Clause": "", "CC-BY-4.0": "nc sa nd",
    "CC-BY-NC-4.0": "sa nd", "CC-BY-SA-4.0": "nc", "GPL-2.0": "", "GPL-3.0": "", "ISC": "", "LGPL-2.1": "",
    "LGPL-3.0": "", "MIT": "", "MPL-2.0": "", "Unlicense": "",
}.items():
    _needs = f"spdx {_licence}".lower().replace("-", " ").replace(".", " ")
    TEMPLATES.append((_licence, "identifier", _needs, _lacks, f"SPDX-License-Identifier: {_licence}"))
LEAST_COSINE = 0.6
#: File names that hold the licence of their whole directory.
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"


def word_list(text):
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def word_weights() -> tuple[dict[str, float], float]:
    """Inverse document frequency of the templates' words, and that of any other word."""
    held = Counter(word for *_, terms in template_rows() for word in terms)
    rarity = {word: math.log((1 + len(TEMPLATES)) / n) + 1 for word, n in held.items()}
    return rarity, math.log(1 + len(TEMPLATES)) + 1


def template_rows() -> list[tuple]:
    """``template, licence, anchor, before, size, needs, lacks, terms`` of each template."""
    rows = []
    for i, (licence, anchor, needs, lacks, wording) in enumerate(TEMPLATES):
        words = re.findall(r"[^\W_]+", wording.lower())
        terms = sorted(set(words))
        rows.append((i, licence, anchor, words.index(anchor), len(words), needs.split(), lacks.split(), terms))
    return rows


def windows(files: DataFrame) -> DataFrame:
    """``path, template, line``: the words of each file that line up with a template's."""
    rows = template_rows()
    anchors = sorted({r[2] for r in rows})
    shapes = ", ".join(
        f"named_struct('t', {t}, 'anchor', '{anchor}', 'before', {before}, 'size', {size})"
        for t, _, anchor, before, size, *_ in rows
    )
    quoted = ", ".join(f"'{a}'" for a in anchors)
    cut = "array_join(slice(words, greatest(h.i + 1 - s.before, 1), s.size), ' ')"
    found = F.expr(
        f"array_distinct(flatten(transform(filter(transform(words, (w, i) -> struct(w, i)), "
        f"x -> x.w IN ({quoted})), h -> transform(filter(array({shapes}), s -> s.anchor = h.w), "
        f"s -> struct(s.t AS template, {cut} AS line)))))"
    )
    return (
        files.where(F.col("text").rlike(rf"(?i)(?<![\p{{L}}\p{{N}}])({'|'.join(anchors)})(?![\p{{L}}\p{{N}}])"))
        .select("path", word_list(F.col("text")).alias("words"))
        .select("path", F.explode(found).alias("found"))
        .select("path", "found.template", "found.line")
    )


def own_licences(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``path, licence, cosine``: the best template of each file that matches one."""
    # One row per template: a few dozen.
    templates = spark.createDataFrame(
        template_rows(),
        "template int, licence string, anchor string, before int, size int, "
        "needs array<string>, lacks array<string>, own array<string>",
    ).select("template", "licence", "needs", "lacks", "own")
    rarity, unknown = word_weights()
    # A few hundred words.
    weights = F.broadcast(spark.createDataFrame(list(rarity.items()), "word string, w double"))
    # Stored, so that the texts are read once.
    lines = stored(windows(files).groupBy("path", "template", "line").agg(F.count(F.lit(1)).alias("times")), "notices")
    distinct = lines.select("template", "line").distinct()
    terms = distinct.select("template", "line", F.explode(F.array_distinct(F.split("line", " "))).alias("word"))
    weighted = terms.join(weights, "word", "left").withColumn("w", F.coalesce("w", F.lit(unknown)))
    norms = [(t, math.sqrt(sum(rarity[w] ** 2 for w in own))) for t, *_, own in template_rows()]
    norms = spark.createDataFrame(norms, "template int, tn double")
    shared = F.when(F.array_contains("own", F.col("word")), F.col("w") ** 2).otherwise(0.0)
    held = F.split("line", " ")
    best = (
        weighted.join(F.broadcast(templates.select("template", "own")), "template")
        .groupBy("template", "line")
        .agg(F.sum(shared).alias("dot"), F.sqrt(F.sum(F.col("w") ** 2)).alias("ln"))
        .join(F.broadcast(norms), "template")
        .join(F.broadcast(templates.drop("own")), "template")
        .withColumn("cosine", F.col("dot") / F.col("ln") / F.col("tn"))
        .where(F.col("cosine") >= LEAST_COSINE)
        .where(F.size(F.array_except("needs", held)) == 0)
        .where(~F.arrays_overlap("lacks", held))
        .select("template", "line", F.struct((-F.col("cosine")).alias("col1"), "licence").alias("m"))
    )
    return (
        lines.join(best, ["template", "line"])
        .groupBy("path")
        .agg(F.min("m").alias("m"))
        .select("path", F.col("m.licence").alias("licence"), (-F.col("m.col1")).alias("cosine"))
    )


def scan(spark: SparkSession, files: DataFrame) -> DataFrame:
    """``path, licence, cosine, found_in`` for every row of ``files`` (``path, text``).

    ``found_in`` is the path that states the licence: the file's own, or that of
    the licence file it inherits from. Files without either have nulls.
    """
    own = own_licences(spark, files)
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    granted = (
        own.where(F.col("path").rlike(LICENCE_FILE))
        .groupBy(folder.alias("folder"))
        .agg(F.min(F.struct("path", "licence", "cosine")).alias("grant"))
    )
    folders = files.where(F.col("path").isNotNull()).select(folder.alias("of")).distinct()
    parts = F.split("of", "/")
    ancestors = folders.select(
        "of",
        F.explode(
            F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
                n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("folder")
            ))
        ).alias("up"),
    ).select("of", "up.depth", "up.folder")
    inherited = (
        ancestors.join(granted, "folder")
        .groupBy("of")
        .agg(F.max(F.struct("depth", "grant")).alias("nearest"))
        .select("of", "nearest.grant")
    )
    return (
        files.select("path", folder.alias("of"))
        .join(own, "path", "left")
        .join(inherited, "of", "left")
        .select(
            "path",
            F.coalesce("licence", "grant.licence").alias("licence"),
            F.coalesce("cosine", "grant.cosine").alias("cosine"),
            F.when(F.col("licence").isNotNull(), F.col("path"))
            .otherwise(F.col("grant.path"))
            .alias("found_in"),
        )
    )
