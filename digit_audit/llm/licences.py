"""Recognising licences by the order of their sentences.

A text is split into sentences, which are normalised to lower-case words and
looked up among known licence sentences.  The identifiers found, in order, are
then matched against rules: a rule lists the identifiers that a licence's text
has one after the other, other sentences between them allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from digit_audit.llm.shared import text_or_empty

# Sentences of public licence texts, normalised by ``normalised``.
SENTENCES = {
    "apache-not-use": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at http www apache org licenses license 2 0",
    "apache-url": "http www apache org licenses license 2 0",
    "apache-title": "apache license version 2 0 january 2004 http www apache org licenses",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice-kept": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-intro": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names": "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "gnu-how-to-apply-program": "how to apply these terms to your new programs",
    "gnu-how-to-apply-library": "how to apply these terms to your new libraries",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "lgpl21-title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3-title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3-title": "gnu affero general public license version 3 19 november 2007",
    "mpl2-title": "mozilla public license version 2 0",
    "mpl2-notice": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "epl2-title": "eclipse public license v 2 0",
    "cc-by-4-title": "attribution 4 0 international",
    "cc-by-nc-4-title": "attribution noncommercial 4 0 international",
    "cc-by-sa-4-title": "attribution sharealike 4 0 international",
    "cc0-title": "cc0 1 0 universal",
    "unlicense": "this is free and unencumbered software released into the public domain",
}

# SPDX names with the sentences that follow each other in them. Several rules may give one licence.
RULES = (
    ("Apache-2.0", ("apache-not-use", "apache-copy")),
    ("Apache-2.0", ("apache-not-use", "apache-url")),
    ("Apache-2.0", ("apache-title",)),
    ("MIT", ("mit-grant", "mit-notice-kept")),
    ("ISC", ("isc-grant",)),
    ("BSD-3-Clause", ("bsd-intro", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-intro", "bsd-source", "bsd-binary")),
    ("GPL-2.0-only", ("gpl2-title",)),
    ("GPL-3.0-only", ("gpl3-title",)),
    ("LGPL-2.1-only", ("lgpl21-title",)),
    ("LGPL-3.0-only", ("lgpl3-title",)),
    ("AGPL-3.0-only", ("agpl3-title",)),
    ("MPL-2.0", ("mpl2-title",)),
    ("MPL-2.0", ("mpl2-notice",)),
    ("EPL-2.0", ("epl2-title",)),
    ("CC-BY-4.0", ("cc-by-4-title",)),
    ("CC-BY-NC-4.0", ("cc-by-nc-4-title",)),
    ("CC-BY-SA-4.0", ("cc-by-sa-4-title",)),
    ("CC0-1.0", ("cc0-title",)),
    ("Unlicense", ("unlicense",)),
)

# What notices call a licence after "licensed under the", without "license" at the end.
COMMON_NAMES = {
    "MIT": ("mit", "mit x11", "expat"),
    "Apache-2.0": ("apache license version 2 0", "apache license 2 0", "apache license v2 0", "apache license v2", "apache 2 0", "apache 2", "apache v2"),
    "BSD-3-Clause": ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd", "revised bsd"),
    "BSD-2-Clause": ("bsd 2 clause", "2 clause bsd", "simplified bsd"),
    "ISC": ("isc",),
    "MPL-2.0": ("mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0", "mpl 2 0", "mpl v2 0"),
    "EPL-2.0": ("eclipse public license version 2 0", "eclipse public license v 2 0", "eclipse public license 2 0", "epl 2 0"),
    "BSL-1.0": ("boost software license version 1 0", "boost software license 1 0"),
    "Zlib": ("zlib",),
    "Unlicense": ("unlicense",),
    "CC0-1.0": ("cc0 1 0", "cc0 1 0 universal", "cc0", "creative commons zero v1 0 universal"),
    "CC-BY-4.0": ("cc by 4 0", "creative commons attribution 4 0 international", "creative commons attribution 4 0"),
    "CC-BY-NC-4.0": ("cc by nc 4 0", "creative commons attribution noncommercial 4 0 international"),
    "CC-BY-SA-4.0": ("cc by sa 4 0", "creative commons attribution sharealike 4 0 international"),
}

# The GNU licences: name, versions, and what notices call them.
GNU = (
    ("GPL", ("2.0", "3.0"), ("gnu general public license", "gnu gpl", "gpl")),
    ("LGPL", ("2.1", "3.0"), ("gnu lesser general public license", "gnu lgpl", "lgpl")),
    ("AGPL", ("3.0",), ("gnu affero general public license", "gnu agpl", "agpl")),
)
LATER = "or at your option any later version"

# A licence whose sentences all occur in another one is not reported beside it.
CONTAINED = {"BSD-2-Clause": "BSD-3-Clause"}

# Every known sentence has one of these words, so texts and sentences without them need no closer look.
CUES = r"(?i)licen[cs]e|permi(?:ssion|tted)|redistribut|public|copyright|apply|attribution|cc0| under "

# An expression such as "(MIT OR Apache-2.0)" after the tag that source files carry.
SPDX_NAME = r"[(]*[A-Za-z0-9.+-]+[)]*"
SPDX_TAG = rf"SPDX-License-Identifier:[\x20\t]*({SPDX_NAME}(?:[\x20\t]+(?:AND|OR|WITH)[\x20\t]+{SPDX_NAME})*)"

# "This project is made available under the terms of the" and the like.
NOTICE_START = (
    r"^(?:(?:this|the|all|our) (?:[\p{L}\p{N}]+ ){1,4}?(?:is|are) |[\p{L}\p{N}]+ (?:is|are) )?"
    r"(?:licensed|released|distributed|published|provided|(?:made )?available) "
    r"under (?:the )?(?:terms (?:and conditions )?of )?(?:the |an? )?"
)
NOTICE_END = r"^(licensed under .*?)(?: license)?(?: (?:the license|see|a copy of|which can be found)\b.*)?$"


def gnu_notices() -> dict[str, str]:
    """Normalised notices of the GNU licences with the licence that each names."""
    notices = {}
    for family, versions, names in GNU:
        for version in versions:
            only, later = f"{family}-{version}-only", f"{family}-{version}-or-later"
            number = version.removesuffix(".0").replace(".", " ")
            dotted = version.replace(".", " ")
            terms = f"you can redistribute it and or modify it under the terms of the {names[0]}"
            published = "as published by the free software foundation"
            notices[f"{terms} {published} either version {number} of the license {LATER}"] = later
            notices[f"{terms} {published} version {number} of the license"] = only
            notices[f"{terms} version {number} {published}"] = only
            for name in names:
                for form in {f" version {number}", f" version {dotted}", f" v{number}", f" v{dotted}", f" {number}", f" {dotted}", f"v{number}"}:
                    notices[f"licensed under {name}{form}"] = only
                    for more in ("or later", "or any later version", LATER):
                        notices[f"licensed under {name}{form} {more}"] = later
    return notices


def spdx_names() -> dict[str, str]:
    """Lower-case names of SPDX expressions, the outdated GNU ones included, with today's names."""
    names = {name for name, _ in RULES} | set(COMMON_NAMES)
    known = {name.lower(): name for name in names}
    for family, versions, _ in GNU:
        for v in versions:
            only, later = f"{family}-{v}-only", f"{family}-{v}-or-later"
            known |= {f"{family}-{v}".lower(): only, f"{family}-{v}+".lower(): later, only.lower(): only, later.lower(): later}
    return known


def known_identifiers() -> dict[str, str]:
    """Every known normalised sentence with its identifier; notices have ``notice:`` and the licence's name."""
    notices = gnu_notices() | {f"licensed under {n}": name for name, names in COMMON_NAMES.items() for n in names}
    return {s: i for i, s in SENTENCES.items()} | {s: f"notice:{name}" for s, name in notices.items()}


# Stands where a sentence goes on in the next line.
WRAP = "\x1f"


def lookup(table: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in table.items() for x in pair])


def normalised(sentence: Column) -> Column:
    """Lower-case words with single spaces; the many ways to begin and end a notice become one."""
    words = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    words = F.regexp_replace(words, r"\blicence", "license")
    words = F.regexp_replace(words, r"^this (?:[\p{L}\p{N}]+ )?is free software (?=you can )", "")
    return F.regexp_replace(F.regexp_replace(words, NOTICE_START, "licensed under "), NOTICE_END, "$1")


def known_sentences(text: Column) -> Column:
    """The identifiers of the known sentences of a text, in text order and with repeats.

    A sentence may be wrapped over lines or be a line of its own after one without an end sign.
    """
    by_sentence = lookup(known_identifiers())

    def known(s: Column) -> Column:
        return F.when(s.rlike(CUES), by_sentence[normalised(s)])

    # The point in "v. 2.0" and the semicolon in "Foundation; either version 2" end no sentence.
    text = F.regexp_replace(text, r"(?<=\b[vV])\.[\x20\t*#/]*\n?[\x20\t*#/]*(?=\d)", " ")
    text = F.regexp_replace(text, r"(?i)(?<=\bfoundation);(?=[\s*#/]{1,80}(?:either|version)\b)", ",")
    joined = F.regexp_replace(text, r"(?<![.!?;:\s])[\x20\t*#/]*\n[\x20\t*#/]*(?=\S)", WRAP)

    def whole_or_lines(s: Column) -> Column:
        lines = F.when(F.contains(s, F.lit(WRAP)), F.transform(F.split(s, WRAP), known))
        return F.concat(F.array(known(s)), F.coalesce(lines, F.array().cast("array<string>")))

    return F.array_compact(F.flatten(F.transform(F.split(joined, r"[.!?;:](?=\s)|\n"), whole_or_lines)))


def tagged_licences(text: Column) -> Column:
    """Identifiers, ``tag:`` and the name, of the licences in the SPDX tags of a text."""
    by_name = lookup({n: f"tag:{name}" for n, name in spdx_names().items()})
    names = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(SPDX_TAG), F.lit(1)), lambda e: F.split(e, r"[\s()]+")))
    return F.array_compact(F.transform(names, lambda n: by_name[F.lower(n)]))


def follows(found: Column, identifiers: tuple[str, ...]) -> Column:
    """Whether ``found``, identifiers joined by commas, has ``identifiers`` in this order."""
    return found.rlike("(?:^|,)" + ",(?:.*,)?".join(identifiers) + "(?:,|$)")


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``licences`` by name and ``sentences``, each identifier found, by first place.

    Licences are named by sentences of their texts, by notices ("licensed under the
    MIT license") and by SPDX tags, whose identifiers come last.  The full text of a
    GNU licence counts as that version only: the notice in its instructions is a
    pattern for others.  Both arrays are empty for texts without a known sentence,
    missing texts included.  Repeated rows are each reported; other columns are ignored.
    """
    text = text_or_empty(text_col)
    nothing = F.array().cast("array<string>")
    found = F.when(text.rlike(CUES), F.concat(known_sentences(text), tagged_licences(text))).otherwise(nothing)
    joined = F.regexp_replace(F.array_join("sentences", ","), r"(gnu-how-to-apply-\w+),notice:[^,]*", "$1")
    named = F.regexp_extract_all(joined, F.lit("(?:notice|tag):([^,]*)"), F.lit(1))
    by_rule = F.array_compact(F.array(*[F.when(follows(joined, ids), name) for name, ids in RULES]))
    names = F.array_sort(F.array_distinct(F.concat(named, by_rule)))
    for part, whole in CONTAINED.items():
        names = F.when(F.array_contains(names, whole), F.array_remove(names, part)).otherwise(names)
    return docs.select(F.col(id_col), found.alias("sentences")).select(
        id_col,
        F.when(F.size("sentences") > 0, names).otherwise(nothing).alias("licences"),
        F.array_distinct("sentences").alias("sentences"),
    )
