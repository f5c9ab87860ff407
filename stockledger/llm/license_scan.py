"""Licence detection by recognising known licence sentences and the order they come in.

A text is cut into sentences, and each is normalised to lower-case words. The
sentences that licences are made of have identifiers; all others are ignored.
What is left is a short sequence of identifiers, in which each licence has its
own pattern. A notice may stand on one line of a page or be wrapped over
several, so sentences are read both ways.

Everything happens inside the row: no text is shuffled, and a document of any
length is read whole. The work per sentence grows with the number of known
sentences, which is a fixed list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Sentences of public licences and of their usual notices, by identifier. A sentence that texts are cut
# within, as at a semicolon, stands here in its pieces.
SENTENCES = {
    "apache2-notice": "Licensed under the Apache License, Version 2.0.",
    "apache2-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache2-use": "you may not use this file except in compliance with the License.",
    "apache2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0.",
    "apache2-at": "You may obtain a copy of the License at:",
    "apache2-url": "http://www.apache.org/licenses/LICENSE-2.0.",
    "apache2-asis": 'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-keep": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "mit-asis": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.',
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-endorse": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-asis": 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.',
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software;",
    "gpl-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation;",
    "gpl2-version": "either version 2 of the License, or (at your option) any later version.",
    "gpl3-version": "either version 3 of the License, or (at your option) any later version.",
    "gpl2-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;",
    "gpl-implied": "without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "mpl2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-notice": "Licensed under CC BY 4.0.",
    "cc-by-sa-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "reserved": "All rights reserved.",
}

# Which sentences in a row, other text left out, make which licence.
RULES = [
    ("Apache-2.0", ["apache2-notice"]),
    ("Apache-2.0", ["apache2-grant", "apache2-use"]),
    ("Apache-2.0", ["apache2-use", "apache2-copy"]),
    ("Apache-2.0", ["apache2-use", "apache2-at", "apache2-url"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-keep", "mit-asis"]),
    ("ISC", ["isc-grant"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-asis"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"]),
    ("GPL-3.0", ["gpl3-notice"]),
    ("GPL-3.0", ["gpl3-terms", "gpl-warranty"]),
    ("GPL-3.0", ["gpl-terms", "gpl3-version", "gpl-warranty"]),
    ("GPL-2.0", ["gpl2-terms", "gpl-warranty"]),
    ("GPL-2.0", ["gpl-terms", "gpl2-version", "gpl-warranty"]),
    ("MPL-2.0", ["mpl2-terms"]),
    ("CC-BY-4.0", ["cc-by-notice"]),
    ("CC-BY-4.0", ["cc-by-work"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-work"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-work"]),
    ("Unlicense", ["unlicense"]),
    ("All-Rights-Reserved", ["reserved"]),
]


# Every sentence above has one of these, so a text without them holds none.
TRIGGERS = ["licen", "permission", "redistribut", "warrant", "reserved", "public domain", "endorse", "free software"]


# What ends a sentence or a piece of one; the point of "v. 2.0" does not.
STOP = r"(?<!\bv)[.:;!?]+(?=\s|$)"
# Lines without a word part paragraphs, also in comments, and so do copyright lines.
PART = r"\n\W*\n|(?<=\n|^)\W{0,4}copyright (?!notice|holder|owner)[^\n]*\n"


def _sentences(text: Column, wrapped: bool) -> Column:
    """Sentences of a text as lower-case words; ``wrapped`` reads line breaks as spaces, but for those that part paragraphs."""
    ends = f"{STOP}|{PART}" if wrapped else rf"{STOP}|\n"
    marked = F.regexp_replace(F.lower(text), ends, "\x01")
    return F.split(F.regexp_replace(marked, "[^a-z0-9.+\x01]+", " "), " ?\x01 ?")


def _known(sentences: Column) -> Column:
    """The identifiers of the known sentences, in order, with a space around each."""
    pairs = []
    for name, sentence in SENTENCES.items():
        # The list is normalised by the same expression as the texts.
        pairs += [F.trim(F.element_at(_sentences(F.lit(sentence), True), 1)), F.lit(name)]
    names = F.create_map(*pairs)
    found = F.array_compact(F.transform(sentences, lambda s: F.element_at(names, F.trim(s))))
    return F.transform(found, lambda name: F.concat(F.lit(" "), name, F.lit(" ")))


def scan_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the licences named or granted in each text.

    ``licenses`` lists the licences whose sentences stand in the text in
    order, by name, each once; ``license_sentences`` lists the known sentences
    in reading order. Both are empty for a NULL or empty text and for one
    without licence sentences. All rows stay; columns of these two names are
    replaced.
    """
    lowered = F.lower(F.col(text))
    hinted = reduce(lambda a, b: a | b, [F.contains(lowered, F.lit(word)) for word in TRIGGERS])
    lines, flowing = _known(_sentences(F.col(text), False)), _known(_sentences(F.col(text), True))
    # Both readings of the text; a text without licence words has neither.
    out = documents.withColumn("_known", F.when(hinted, F.array(lines, flowing)))
    rules = F.array(*[F.struct(F.lit(name), F.lit("".join(f" {i} " for i in ids))) for name, ids in RULES])
    matched = F.transform(
        "_known", lambda ids: F.filter(rules, lambda rule: F.contains(F.array_join(ids, ""), rule["col2"]))
    )
    names = F.array_sort(F.array_distinct(F.transform(F.flatten(matched), lambda rule: rule["col1"])))
    fuller = F.array_max(F.transform("_known", lambda ids: F.struct(F.size(ids).alias("n"), ids.alias("ids"))))["ids"]
    empty = F.array().cast("array<string>")
    return (
        out.withColumn("licenses", F.coalesce(names, empty))
        .withColumn("license_sentences", F.coalesce(F.transform(fuller, lambda name: F.trim(name)), empty))
        .drop("_known")
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licences found in each document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return scan_licenses(documents).drop("text")
