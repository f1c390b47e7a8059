"""Address rules and licence statements."""

import re

import pytest

from keyfold.llm.license_texts import TEXTS
from keyfold.llm.licenses import scan_licenses
from keyfold.llm.url_rules import RuleTrie, judge_urls

ALLOW, BLOCK = ["org/", "com/fr/", "b.net/x/y", "same.net/"], ["example.org/es/", "example.org/en/1", "com/de/", "same.net/"]
URLS = [
    ("http://A.Example.org/en/17?x#y", "a.example.org", "/en/17", "example.org/en/1", "block"),
    ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("x://example.org/es", "example.org", "/es", "org/", "allow"),
    ("x://example.org/es/", "example.org", "/es/", "example.org/es/", "block"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("http://a.com/fr", "a.com", "/fr", None, "review"),
    ("http://a.com/de/1#/fr/", "a.com", "/de/1", "com/de/", "block"),
    ("http://same.net/", "same.net", "/", "same.net/", "block"),
    ("http://b.net/x/yz", "b.net", "/x/yz", "b.net/x/y", "allow"),
    ("http://org?/es/", "org", "", None, "review"),
    ("http://a..org/", "a..org", "/", "org/", "allow"),
    ("no address", "", "", None, "review"),
    (None, "", "", None, "review"),
    ("", "", "", None, "review"),
]


def test_the_longest_rule_decides(spark):
    pages = spark.createDataFrame([(k, url[0], "x") for k, url in enumerate([*URLS, URLS[0]])], "page_id long, url string, host string")
    found = [tuple(row)[1:] for row in judge_urls(pages, ALLOW, BLOCK, otherwise="review").orderBy("page_id").collect()]
    assert found == [url[1:] for url in [*URLS, URLS[0]]]
    assert judge_urls(pages.limit(0), ALLOW, BLOCK).count() == 0
    with pytest.raises(ValueError, match="host"):
        RuleTrie(["no-path"], [])


BSD = "/*\n * Redistribution and use in source and binary forms, with or without\n * modification, are permitted"
# Text, its labels by statement, and its phrases as (word, label).
LICENSED = [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"], []),
    ("This work is licensed under the GNU General Public License, version 3.", ["gpl-3.0"], [(7, "gpl")]),
    ("Released under the MIT License. All Rights\nReserved", ["mit"], [(5, "reserved")]),
    ("Licensed under CC BY-NC 4.0 and cc-by", ["cc-by-nc-4.0", "cc-by"], [(2, "cc-by"), (8, "cc-by")]),
    ("SPDX-License-Identifier: GPL-2.0-or-later", ["gpl-2.0"], []),
    ("GNU Lesser General Public License v2.1", ["lgpl-2.1"], [(2, "gpl")]),
    ("Wir fahren mit dem Zug; Apache is under fire", [], []),
    ("all all rights reserved éé", [], [(1, "reserved")]),
    ("It is released under the GPL v2.", ["gpl-2.0"], []),
    ("See the BSD license", ["bsd"], []),
    ("Creative Commons Attribution 4.0 International License", ["cc-by-4.0"], []),
    ("# GNU Lesser General\n# Public License", ["lgpl"], [(2, "gpl")]),
    (f"{BSD} provided that the following conditions are met:", ["bsd-2-clause"], []),
    (f"{BSD} provided that ... Neither the name of X may be used to endorse or promote products", ["bsd-3-clause"], []),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files", ["mit"], []),
    ("SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only", ["mit", "apache-2.0", "gpl-2.0"], []),
    ("Dual licensed under the MIT and GPL licenses.", ["mit", "gpl"], []),
    ("It is licensed under the MIT license or the Apache License, Version 2.0", ["mit", "apache-2.0"], []),
    ("license: mit", ["mit"], []),
    ('"license": "MIT",', ["mit"], []),
    ("GPL-3.0-only", ["gpl-3.0"], []),
    ("Licensed under the MIT License and built by Apache", ["mit"], []),
    ("/* This program is free; see <https://www.gnu.org/licenses/old-licenses/gpl-2.0.html> */", ["gpl-2.0"], []),
    ("Permission to deal with the Software without\n * restriction, including without limitation", ["ncsa"], []),
    ("It is governed by the CeCILL-B license under French law", ["cecill-b"], []),
    ("The Accompanying Program is provided under the terms of this Eclipse Public License", ["epl"], []),
    ("Unauthorized copying of this file, via any medium is strictly prohibited", ["proprietary"], []),
    ("He had no license to deal with the software of his bank", [], []),
    (None, [], []),
    ("", [], []),
]


def test_every_known_sentence_holds_the_word_it_is_looked_up_by():
    for label, word, pattern in TEXTS:
        assert word in re.sub(r"\[.*?\]|\\", "", pattern), label


def test_statements_and_phrases(spark):
    docs = spark.createDataFrame([(k, text, 1) for k, (text, _, _) in enumerate(LICENSED)], "doc_id long, text string, score int")
    found = scan_licenses(docs).orderBy("doc_id").collect()
    for row, (text, labels, phrases) in zip(found, LICENSED, strict=True):
        assert [s.label for s in row.statements] == labels
        assert [tuple(p) for p in row.phrases] == phrases
        assert row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower()))
        assert (row.score > 0) == bool(labels or phrases)
    assert scan_licenses(docs.limit(0)).count() == 0
