import re
import textwrap

from stockledger.llm.license_scan import RULES, SENTENCES, TRIGGERS, scan_licenses


def found(spark, *texts):
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    return [(r.licenses, r.license_sentences) for r in rows]


def test_each_licence_is_found_in_its_own_sentences(spark):
    texts = [" ".join(SENTENCES[s] for s in sentences) for _, sentences in RULES]
    for (name, sentences), (licenses, known) in zip(RULES, found(spark, *texts)):
        assert name in licenses and known == sentences


def test_wrapped_quoted_and_single_line_notices(spark):
    full = " ".join(SENTENCES[s] for s in ("mit-grant", "mit-keep", "mit-asis"))
    texts = [
        "Copyright (c) 2020 A. Author\n" + "\n".join(textwrap.wrap(full, 70)),
        "text without an end\nReleased under the MIT License.\nmore text",
        "Notice. Licensed under the Apache License, Version 2.0. More follows.",
        # Out of order, the sentences make no licence.
        " ".join(SENTENCES[s] for s in ("mit-asis", "mit-keep", "mit-grant")),
        "A licence to read, with permission.",
    ]
    assert [licenses for licenses, _ in found(spark, *texts)] == [["MIT"], ["MIT"], ["Apache-2.0"], [], []]


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software
distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and
limitations under the License."""

GPL3 = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""

GPL2 = GPL3.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")

MPL2 = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""

MIT = "\n\n".join(SENTENCES[s] for s in ("mit-grant", "mit-keep", "mit-asis"))


def test_published_notices_are_found_at_any_line_width_and_in_comments(spark):
    def layouts(notice):
        paragraphs = re.split(r"\n\n", notice)
        for width in (40, 55, 66, 72, 79, 100, 1000):
            lines = "\n\n".join(textwrap.fill(" ".join(p.split()), width) for p in paragraphs).split("\n")
            yield "\n".join(lines)
            yield "Copyright 2020 A. Author\n\n" + "\n".join(lines) + "\n\nimport os"
            yield "# Copyright 2020 A. Author\n#\n" + "\n".join(f"# {line}".rstrip() for line in lines)
            yield "/*\n" + "\n".join(f" * {line}".rstrip() for line in lines) + "\n */\nint main;"

    foundation = APACHE.replace("Licensed under", "The ASF licenses this file to You under")
    notices = {APACHE: "Apache-2.0", foundation: "Apache-2.0", GPL3: "GPL-3.0", GPL2: "GPL-2.0", MPL2: "MPL-2.0", MIT: "MIT"}
    cases = [(text, [name]) for notice, name in notices.items() for text in (notice, *layouts(notice))]
    lesser = GPL2.replace("GNU General", "GNU Lesser General")
    cases += [(text, []) for text in layouts(lesser)]
    got = found(spark, *[text for text, _ in cases])
    assert [(text, licenses) for (text, _), (licenses, _) in zip(cases, got)] == cases


def test_every_known_sentence_is_one_piece():
    assert not [s for s in SENTENCES.values() if re.search(r"(?<!\bv)[.:;!?]\s", s)]


def test_every_sentence_has_a_trigger_word():
    assert all(any(word in sentence.lower() for word in TRIGGERS) for sentence in SENTENCES.values())


def test_odd_rows_have_empty_lists(odd_documents):
    rows = scan_licenses(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert all(r.licenses == [] and r.license_sentences == [] for r in rows)
    assert scan_licenses(odd_documents.limit(0)).count() == 0
