import re

import pytest

from digit_audit.llm.licences import CONTAINED, CUES, RULES, SENTENCES, find_licences, known_identifiers

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
NAMES = """3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
"""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
GPL3 = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * This program is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU General Public License for more details.
"""
GPL2 = GPL3.replace("software: you", "software; you").replace("version 3", "version 2")
MPL = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
GPL3_TITLE = """                    GNU GENERAL PUBLIC LICENSE
                       Version 3, 29 June 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
"""
GPL3_HOW = """
            How to Apply These Terms to Your New Programs

  If you develop a new program, and you want it to be of the greatest
possible use to the public, the best way to achieve this is to make it
free software which everyone can redistribute and change under these terms.

"""
LGPL21_TITLE = """                  GNU LESSER GENERAL PUBLIC LICENSE
                       Version 2.1, February 1999

 Copyright (C) 1991, 1999 Free Software Foundation, Inc.
"""
GPL2_SEMICOLONS = """This program is free software; you can redistribute it and/or
modify it under the terms of the GNU General Public License
as published by the Free Software Foundation; either version 2
of the License, or (at your option) any later version.
"""
LGPL21 = """This library is free software; you can redistribute it and/or
modify it under the terms of the GNU Lesser General Public
License as published by the Free Software Foundation; either
version 2.1 of the License, or (at your option) any later version.
"""
APACHE_TITLE = """
                                 Apache License
                           Version 2.0, January 2004
                        http://www.apache.org/licenses/

   TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION
"""
CC = "This work is licensed under a Creative Commons {} 4.0 International License."


def licences(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [r["licences"] for r in find_licences(docs).orderBy("doc_id").collect()]


def test_rules_and_cues_fit_the_sentences():
    assert {x for _, ids in RULES for x in ids} <= set(SENTENCES)
    assert all(re.search(CUES, s) for s in known_identifiers())
    assert all(s == re.sub("[^a-z0-9]+", " ", s).strip() for s in known_identifiers())
    assert {*CONTAINED, *CONTAINED.values()} <= {name for name, _ in RULES}


@pytest.mark.parametrize(
    "text, expected",
    [
        ("and and and\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
        ("This work is licensed under the GNU General Public License, version 3.\nMore.", ["GPL-3.0-only"]),
        ("Text. LICENSED under the Apache License, Version 2.0.", ["Apache-2.0"]),
        ("Released under the MIT License.\nLicensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0", "MIT"]),
        (BSD, ["BSD-2-Clause"]),
        (BSD + NAMES, ["BSD-3-Clause"]),
        (NAMES + "\n".join(reversed(BSD.split("\n\n"))), []),
        (APACHE, ["Apache-2.0"]),
        (APACHE.split(";")[1], ["Apache-2.0"]),
        (MIT, ["MIT"]),
        (ISC, ["ISC"]),
        (GPL3, ["GPL-3.0-or-later"]),
        (GPL2, ["GPL-2.0-or-later"]),
        (GPL3.replace("software: you", "software, you").replace("WARRANTY;", "WARRANTY,"), ["GPL-3.0-or-later"]),
        (MPL, ["MPL-2.0"]),
        (MPL.replace("v. 2.0", "v.\n2.0"), ["MPL-2.0"]),
        (CC.format("Attribution"), ["CC-BY-4.0"]),
        (CC.format("Attribution-NonCommercial"), ["CC-BY-NC-4.0"]),
        (CC.format("Attribution-ShareAlike"), ["CC-BY-SA-4.0"]),
        ("This is free and unencumbered software released into the public domain.", ["Unlicense"]),
        # One sentence wrapped and the other on a line of its own, either way round.
        (" ".join(MIT.split("\n\n")[1].split()).join([MIT.split("\n\n")[0] + "\n\n", "\n"]), ["MIT"]),
        ("MIT License\n" + " ".join(MIT.split("\n\n")[0].split()) + "\n\n" + MIT.split("\n\n")[1], ["MIT"]),
        # The second notice shares its last sentence with the first.
        (GPL3 + "\n" + GPL2, ["GPL-2.0-or-later", "GPL-3.0-or-later"]),
        (GPL3_TITLE, ["GPL-3.0-only"]),
        (GPL3_TITLE + GPL3_HOW + GPL3, ["GPL-3.0-only"]),
        (LGPL21_TITLE, ["LGPL-2.1-only"]),
        (GPL2_SEMICOLONS, ["GPL-2.0-or-later"]),
        (LGPL21, ["LGPL-2.1-or-later"]),
        (LGPL21 + "\n" + GPL2_SEMICOLONS, ["GPL-2.0-or-later", "LGPL-2.1-or-later"]),
        (APACHE_TITLE, ["Apache-2.0"]),
        ("Mozilla Public License Version 2.0\n==================================\n\n1. Definitions", ["MPL-2.0"]),
        ("This software is licensed under the MIT license.", ["MIT"]),
        ("This project is licensed under the MIT License - see the [LICENSE.md](LICENSE.md) file for details.", ["MIT"]),
        ("The source code is made available under the terms of the\n3-clause BSD licence.", ["BSD-3-Clause"]),
        ("Distributed under the GPLv3 or later.", ["GPL-3.0-or-later"]),
        ("Code is released under Apache 2.0.", ["Apache-2.0"]),
        ("This software is not licensed under the MIT license.", []),
        ("# SPDX-License-Identifier: MIT", ["MIT"]),
        ("/* SPDX-License-Identifier: GPL-2.0 WITH Linux-syscall-note */\nint x;", ["GPL-2.0-only"]),
        ("// SPDX-License-Identifier: (GPL-2.0+ OR mit) AND ISC\nBSL-1.0", ["GPL-2.0-or-later", "ISC", "MIT"]),
        ("SPDX-License-Identifier: Unheard-Of", []),
        ("The MIT License is discussed here.", []),
        ("", []),
        (None, []),
        ("word " * 100_000 + "\nReleased under the MIT License.", ["MIT"]),
    ],
)
def test_texts(spark, text, expected):
    assert licences(spark, [text]) == [expected]


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "Released under the MIT License."), (1, None), (1, None)], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 AS sentences", "2 AS licences")
    got = find_licences(docs)
    assert got.columns == ["doc_id", "licences", "sentences"] and got.count() == 3
    assert find_licences(docs.limit(0)).collect() == []


def test_notices_in_a_table(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.01/documents.parquet"))
    notices = {"Apache-2.0": "Licensed under the Apache License, Version 2.0.", "MIT": "Released under the MIT License."}
    for r in docs.join(find_licences(docs), "doc_id").collect():
        for name, notice in notices.items():
            assert (notice in r["text"].split("\n")) == (name in r["licences"])
