"""Licences that documents state, recognised from known sentences.

A text is cut into sentences, each normalised sentence is looked up among the
known ones, and the identifiers found, in the order of the text, are held
against licence rules. Rules are tried in order, longer ones first; the
sentences that a rule has used are not there for the next, so a text with the
three clauses of one licence is not also taken for its two-clause sister.

Parts that vary between copies of a sentence, such as what is licensed or who
holds the rights, are replaced before the lookup, in known sentences as well.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.sources.tables import read_table

# Sentences of public licence texts and notices, in lower case, without punctuation.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "apache-notice-the": "licensed under the apache license version 2 0 the license",
    "apache-condition": "you may not use this file except in compliance with the license",
    "mpl2-notice": "this source code form is subject to the terms of the mozilla public license v",
    "mpl2-notice-line": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-grant-and": "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
}

# Licence and the sentences that state it, in their order.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-notice-the", "apache-condition"]),
    ("MPL-2.0", ["mpl2-notice"]),
    ("MPL-2.0", ["mpl2-notice-line"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("Unlicense", ["unlicense-grant"]),
]

# How notices name a licence: "licensed under ...".
NAMES = {
    "MIT": ["mit license", "mit"],
    "Apache-2.0": ["apache license version 2 0", "apache 2 0 license", "apache 2 0", "apache software license version 2 0"],
    "BSD-3-Clause": ["bsd 3 clause license", "bsd 3 clause", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "BSD-2-Clause": ["bsd 2 clause license", "bsd 2 clause", "2 clause bsd license", "simplified bsd license"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0 mpl 2 0", "mpl 2 0"],
    "ISC": ["isc license", "isc"],
    "EPL-2.0": ["eclipse public license version 2 0", "epl 2 0"],
    "EPL-1.0": ["eclipse public license version 1 0", "epl 1 0"],
    "Unlicense": ["unlicense", "unlicense license"],
    "CC-BY-NC-4.0": ["cc by nc 4 0", "creative commons attribution noncommercial 4 0 international license"],
    "CC-BY-SA-4.0": ["cc by sa 4 0", "creative commons attribution sharealike 4 0 international license"],
    "CC-BY-4.0": ["cc by 4 0", "creative commons attribution 4 0 international license"],
    "CC0-1.0": ["cc0 1 0", "cc0 1 0 universal"],
}

# The GNU licences share one notice. A semicolon may cut it before the version.
_GNU = {"GPL": ("general public license", ["3 0", "2 0"]), "LGPL": ("lesser general public license", ["3 0", "2 1"]), "AGPL": ("affero general public license", ["3 0"])}
for _short, (_name, _versions) in _GNU.items():
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_name} as published by the free software foundation"
    SENTENCES[f"{_short.lower()}-terms"] = _terms
    for _version in _versions:
        _licence, _plain = f"{_short}-{_version.replace(' ', '.')}", f"version {_version} of the license"
        NAMES[_licence] = [f"{form}{later}" for form in (f"gnu {_name} version {_version}", f"{_short.lower()} {_version}", f"gnu {_short.lower()} {_version}") for later in ("", " or later", " only")]
        for _end, _text in (("later", f"either {_plain} or at your option any later version"), ("only", _plain)):
            SENTENCES[f"{_licence}-{_end}"] = f"{_terms} {_text}"
            SENTENCES[f"version-{_version.replace(' ', '.')}-{_end}"] = _text
            RULES += [(_licence, [f"{_licence}-{_end}"]), (_licence, [f"{_short.lower()}-terms", f"version-{_version.replace(' ', '.')}-{_end}"])]
for _licence, _names in NAMES.items():
    for _number, _name in enumerate(_names):
        SENTENCES[f"{_licence}-notice-{_number}"] = f"licensed under the {_name}"
        RULES.append((_licence, [f"{_licence}-notice-{_number}"]))

# Parts of normalised sentences that vary, and what stands for them.
_VARIABLE = [
    (r"licence", "license"),
    (r"^[0-9]+ (?=neither |redistributions )", ""),
    (r"^(?:neither )?the names? of .{1,300} be used to endorse or promote .*$", "names not used to endorse"),
    (r"^.{0,150}?\bfree software (?=you can redistribute )", ""),
    (r"^spdx license identifier ", "licensed under "),
    (
        r"^(?!(?:.* )?(?:if|not|never|no|unless|whether|were|which|what) .*\bunder )(?:.{1,150}? (?:is|are) )?(?:(?:hereby|also|now|open source and) )?"
        r"(?:licensed|released|distributed|made available|available|provided|published) under (?:the )?(?:terms (?:and conditions )?of (?:the )?)?",
        "licensed under ",
    ),
    (r" (?:please )?(?:see|refer to) (?:the )?(?:file |accompanying |included |attached )*(?:license|copying|unlicense|notice)\b.*$", ""),
    (r" (?:which (?:is available|accompanies)|available at|https?) .*$", ""),
    (r"\b(?:version |v ?)(?=[0-9])", ""),
    (r"(?<=[0-9]) 0\b", ""),
]

# Every known sentence holds one of these, so a text without them needs no cutting.
_SIGNS = "(?i)licen[sc]e|permission|redistribut|copyright|public domain|(?:released|distributed|available|provided|published)\\s+under"


def _identifiers(pieces: Column, sentences: dict[str, str]) -> Column:
    """``<identifier>`` of each piece that is a known sentence, joined in order."""
    names: dict[str, str] = {}
    for name, text in sentences.items():
        for pattern, constant in _VARIABLE:
            text = re.sub(pattern, constant, text)
        names[text] = f"{names[text]}><{name}" if text in names else name
    known = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])

    def normalised(piece: Column) -> Column:
        piece = F.trim(F.regexp_replace(F.lower(piece), "[^a-z0-9]+", " "))
        for pattern, constant in _VARIABLE:
            piece = F.regexp_replace(piece, pattern, constant)
        return piece

    plain = F.transform(F.filter(pieces, lambda s: s.rlike(_SIGNS)), normalised)
    found = F.filter(F.transform(plain, lambda s: F.element_at(known, s)), lambda name: name.isNotNull())
    return F.concat_ws("", F.transform(found, lambda name: F.concat(F.lit("<"), name, F.lit(">"))))


def _apply_rules(identifiers: Column, rules: list[tuple[str, list[str]]]) -> Column:
    """Licences whose rules the identifiers meet, in the order of the rules."""
    table = F.array(*[F.struct(F.lit(name).alias("licence"), F.lit("<" + ">(.*)<".join(names) + ">").alias("pattern"), F.lit("".join(f"${i}" for i in range(1, len(names)))).alias("rest")) for name, names in rules])
    start = F.struct(identifiers.alias("left"), F.array().cast("array<string>").alias("found"))

    def step(state: Column, rule: Column) -> Column:
        used = F.struct(F.regexp_replace(state["left"], rule["pattern"], rule["rest"]).alias("left"), F.array_append(state["found"], rule["licence"]).alias("found"))
        return F.when(F.rlike(state["left"], rule["pattern"]), used).otherwise(state)

    found = F.array_distinct(F.aggregate(table, start, step, lambda state: state["found"]))
    return F.when(identifiers == "", F.array().cast("array<string>")).otherwise(found)


def licence_scan(docs: DataFrame, sentences: dict[str, str] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """(doc_id, licences, sentences) of every row of ``docs`` (doc_id, text).

    licences names each licence stated, in the order of the rules; sentences
    has the identifiers of the known sentences found. Both are empty for texts
    that state none, and for null or empty ones. A sentence ends at a full
    stop, question or exclamation mark or semicolon before a blank; as notices
    often stand on a line without one, whole lines are looked up as well.
    """
    text = F.coalesce("text", F.lit(""))
    by_sentence = _identifiers(F.split(text, r"(?<=[.;:!?])\s+"), sentences)
    by_line = _identifiers(F.split(text, r"\s*[\r\n]+\s*"), sentences)
    none = F.array().cast("array<string>")
    found = docs.select(
        F.col("doc_id"),
        F.when(text.rlike(_SIGNS), F.struct(by_sentence.alias("sentence"), by_line.alias("line"))).alias("ids"),
    )
    listed = F.array_distinct(F.regexp_extract_all(F.concat("ids.sentence", "ids.line"), F.lit("<([^>]+)>"), F.lit(1)))
    stated = F.array_union(_apply_rules(F.col("ids.sentence"), rules), _apply_rules(F.col("ids.line"), rules))
    return found.select("doc_id", F.when(F.col("ids").isNull(), none).otherwise(stated).alias("licences"), F.when(F.col("ids").isNull(), none).otherwise(listed).alias("sentences"))


def licences_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each of the ``documents`` states."""
    return licence_scan(read_table(spark, data_dir, "documents"))
