"""Licences recognised from sentences."""

from __future__ import annotations

import re

from parcelflow.llm.licences import _SIGNS, RULES, SENTENCES, licence_scan
from parcelflow.sources.tables import read_table

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. x
"""


def test_every_sentence_has_a_sign_and_every_rule_known_sentences():
    assert all(re.search(_SIGNS, s) for s in SENTENCES.values())
    assert all(name in SENTENCES for _, names in RULES for name in names)


def test_rules_in_order(spark):
    say = lambda *names: ". ".join(SENTENCES[n] for n in names) + "."
    three = say("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")
    rows = [
        (1, three, ["BSD-3-Clause"]),
        (2, three + " " + say("bsd-grant", "bsd-source", "bsd-binary"), ["BSD-3-Clause", "BSD-2-Clause"]),
        (3, say("bsd-source", "bsd-grant", "bsd-binary"), []),
        (4, "Some words\nReleased under the MIT License\nmore words", ["MIT"]),
        (5, "Words. Licensed under CC BY-NC 4.0. Licensed under the\nApache License, Version 2.0.", ["Apache-2.0", "CC-BY-NC-4.0"]),
        (6, "We talk about the MIT license.", []),
        (7, None, []),
        (None, "", []),
        (8, BSD * 2000, []),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, licences string")
    assert {r.doc_id: r.licences for r in licence_scan(docs).collect()} == {i: x for i, _, x in rows}
    assert licence_scan(docs.limit(0)).count() == 0


def test_notices_in_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    want = {r.doc_id for r in docs.where("text like '%Released under the MIT License.%'").collect()}
    assert {r.doc_id for r in licence_scan(docs).where("array_contains(licences, 'MIT')").collect()} == want and want


def test_usual_notices(spark):
    gnu = "This program is free software{} you can redistribute it and/or modify\nit under the terms of the GNU {} as published by\nthe Free Software Foundation{} either version {} of the License, or\n(at your option) any later version.\n"
    three = ". ".join(SENTENCES[n] for n in ("bsd-grant", "bsd-source", "bsd-binary")) + ".\n3. Neither the name of the University nor the names of its\n   contributors may be used to endorse or promote products derived\n   from this software without specific prior written permission."
    rows = [
        ("This project is licensed under the MIT License.", ["MIT"]),
        ("## License\n\nThis project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", ["MIT"]),
        (gnu.format(":", "General Public License", ",", 3), ["GPL-3.0"]),
        (gnu.format(";", "General Public License", ";", 2), ["GPL-2.0"]),
        (gnu.format(";", "Lesser General Public License", ";", 2.1), ["LGPL-2.1"]),
        (gnu.format(":", "Affero General Public License", ",", 3), ["AGPL-3.0"]),
        (three, ["BSD-3-Clause"]),
        ("/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy of the MPL was not distributed */", ["MPL-2.0"]),
        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies.", ["ISC"]),
        ("This program and the accompanying materials are made available under the\nterms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/", ["EPL-2.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        ("// SPDX-License-Identifier: Apache-2.0", ["Apache-2.0"]),
        ("This project is not licensed under the MIT License.", []),
        ("Ask whether the code is licensed under the MIT License.", []),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    assert {r.doc_id: r.licences for r in licence_scan(docs).collect()} == {i: x for i, (_, x) in enumerate(rows)}
