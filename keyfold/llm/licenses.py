"""License statements in documents, found by ordered signature rules.

A rule is a regular expression with words that a text must hold before the
expression is tried, and a priority. Where detections overlap, one that lies inside
another of at least its priority is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyfold.llm.license_texts import TEXTS

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
IN_WORD = np.array([c >= 0x80 or chr(c).isdigit() or chr(c).islower() for c in range(256)])

# Phrases whose words must stand consecutively, and the labels they give.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Licence families: label, a word that every spelling of the pattern holds, pattern of its name, versions.
FAMILIES = [
    ("agpl", "affero", r"(?:gnu )?affero general public licen[sc]e", ["1.0", "3.0"]),
    ("apache", "apache", r"apache(?: software)?(?: licen[sc]e)?", ["1.0", "1.1", "2.0"]),
    ("apsl", "apple", r"apple public source licen[sc]e", ["1.0", "1.1", "1.2", "2.0"]),
    ("artistic", "artistic", r"artistic licen[sc]e", ["1.0", "2.0"]),
    ("bsd-2-clause", "bsd", r"(?:bsd[ -]2[ -]clause|2[ -]clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?", []),
    ("bsd-3-clause", "bsd", r"(?:bsd[ -]3[ -]clause|3[ -]clause bsd|(?:new|revised|modified) bsd)(?: licen[sc]e)?", []),
    ("bsd-4-clause", "bsd", r"(?:bsd[ -]4[ -]clause|4[ -]clause bsd|original bsd)(?: licen[sc]e)?", []),
    ("bsl", "boost", r"boost software licen[sc]e", ["1.0"]),
    ("busl", "business", r"business source licen[sc]e", ["1.0", "1.1"]),
    ("cc-by", "by", r"cc[ -]by", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-nc", "nc", r"cc[ -]by[ -]nc", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-nc-nd", "nd", r"cc[ -]by[ -]nc[ -]nd", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-nc-sa", "sa", r"cc[ -]by[ -]nc[ -]sa", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-nd", "nd", r"cc[ -]by[ -]nd", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-sa", "sa", r"cc[ -]by[ -]sa", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cc0", "cc0", r"cc0", ["1.0"]),
    ("cddl", "development", r"common development and distribution licen[sc]e", ["1.0", "1.1"]),
    ("cpl", "common", r"common public licen[sc]e", ["1.0"]),
    ("epl", "eclipse", r"eclipse public licen[sc]e", ["1.0", "2.0"]),
    ("eupl", "european", r"european union public licen[sc]e", ["1.0", "1.1", "1.2"]),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e", ["1.1", "1.2", "1.3"]),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e", ["1.0", "2.0", "3.0"]),
    ("isc", "isc", r"isc(?: licen[sc]e)?", []),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e", ["2.0", "2.1", "3.0"]),
    ("lppl", "latex", r"latex project public licen[sc]e", ["1.0", "1.2", "1.3"]),
    ("mit", "mit", r"mit(?: licen[sc]e)?", []),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", ["1.0", "1.1", "2.0"]),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e", []),
    ("odbl", "database", r"open (?:data commons open )?database licen[sc]e", ["1.0"]),
    ("ofl", "font", r"(?:sil )?open font licen[sc]e", ["1.0", "1.1"]),
    ("osl", "software", r"open software licen[sc]e", ["1.0", "2.0", "2.1", "3.0"]),
    ("psf", "python", r"python software foundation licen[sc]e", ["2.0"]),
    ("unlicense", "unlicense", r"unlicense", []),
    ("wtfpl", "wtfpl", r"wtfpl", ["1.0", "2.0"]),
    ("zlib", "zlib", r"zlib(?: licen[sc]e)?", []),
    ("zpl", "zope", r"zope public licen[sc]e", ["1.1", "2.0", "2.1"]),
    # Other spellings and abbreviations.
    ("agpl", "agpl", r"(?:gnu )?agpl(?: licen[sc]e)?", ["1.0", "3.0"]),
    ("bsd", "bsd", r"bsd(?:[ -](?:style|like))?(?: licen[sc]e)?", []),
    ("cc-by", "creative", r"creative commons[ -]attribution", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-nc", "creative", r"creative commons[ -]attribution[ -]non-?commercial", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-nc-nd", "creative", r"creative commons[ -]attribution[ -]non-?commercial[ -]no-?deriv(?:ative)?s?(?: works)?", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-nc-sa", "creative", r"creative commons[ -]attribution[ -]non-?commercial[ -]share[ -]?alike", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-nd", "creative", r"creative commons[ -]attribution[ -]no-?deriv(?:ative)?s?(?: works)?", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cc-by-sa", "creative", r"creative commons[ -]attribution[ -]share[ -]?alike", ["1.0", "2.0", "2.5", "3.0", "4.0"]),
    ("cddl", "cddl", r"cddl(?: licen[sc]e)?", ["1.0", "1.1"]),
    ("epl", "epl", r"epl(?: licen[sc]e)?", ["1.0", "2.0"]),
    ("eupl", "eupl", r"eupl(?: licen[sc]e)?", ["1.0", "1.1", "1.2"]),
    ("gfdl", "fdl", r"(?:gnu fdl|gfdl)(?: licen[sc]e)?", ["1.1", "1.2", "1.3"]),
    ("gpl", "gpl", r"(?:gnu )?gpl(?: licen[sc]e)?", ["1.0", "2.0", "3.0"]),
    ("isc", "internet", r"internet (?:systems|software) consortium licen[sc]e", []),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?: licen[sc]e)?", ["2.0", "2.1", "3.0"]),
    ("lgpl", "library", r"(?:gnu )?library general public licen[sc]e", ["2.0"]),
    ("mit", "expat", r"expat(?: licen[sc]e)?", []),
    ("mpl", "mpl", r"mpl(?: licen[sc]e)?", ["1.0", "1.1", "2.0"]),
    ("odbl", "odbl", r"odbl(?: licen[sc]e)?", ["1.0"]),
    ("ofl", "ofl", r"(?:sil )?ofl(?: licen[sc]e)?", ["1.0", "1.1"]),
]
# Sentences of licence texts and standard headers: label, a word they hold, pattern. They name no licence, or name it elsewhere.
BSD = r"redistribution and use in source and binary forms,? with or without modification,? (?:are|is) permitted"
BSD_REST = r"(?:(?!redistribution and use|advertising materials)(?s:.)){0,1200}?"
PUBLISHED = r",? as published by the free software foundation[,;:]? (?:either )?version "
BODIES = [
    ("0bsd", "hereby", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted\."),
    ("agpl-3.0", "affero", rf"(?:gnu )?affero general public licen[sc]e{PUBLISHED}3"),
    ("apache-2.0", "apache", r"apache\.org/licenses/license-2\.0"),
    ("beerware", "retain", r"as long as you retain this notice you can do whatever you want with this stuff"),
    ("bsd-2-clause", "redistribution", rf"{BSD}(?!{BSD_REST}(?:endorse or promote|advertising materials))"),
    ("bsd-3-clause", "redistribution", rf"{BSD}{BSD_REST}endorse or promote"),
    ("bsd-4-clause", "advertising", rf"{BSD}{BSD_REST}advertising materials mentioning features or use"),
    ("bsl-1.0", "hereby", r"permission is hereby granted, free of charge, to any person or organi[sz]ation obtaining a copy of the software and accompanying documentation"),
    ("cc0-1.0", "waived", r"waived all copyright and related or neighbou?ring rights"),
    ("cc0-1.0", "creativecommons", r"creativecommons\.org/publicdomain/zero/1\.0"),
    *[(f"cc-{kind}-{v}", "creativecommons", rf"creativecommons\.org/licenses/{kind}/{re.escape(v)}") for kind in ("by", "by-nc", "by-nc-nd", "by-nc-sa", "by-nd", "by-sa") for v in ("1.0", "2.0", "2.5", "3.0", "4.0")],
    *[(f"gpl-{v}.0", "general", rf"(?:gnu )?general public licen[sc]e{PUBLISHED}{v}") for v in "123"],
    *[(f"{kind}-{v}", "gpl-", rf"(?<![\w-]){kind}-{re.escape(v)}-(?:only|or-later)(?![\w-])") for kind, versions in (("gpl", ("1.0", "2.0", "3.0")), ("lgpl", ("2.0", "2.1", "3.0")), ("agpl", ("1.0", "3.0"))) for v in versions],
    ("hpnd", "hereby", r"permission to use, copy, modify,? (?:and )?distribute(?:,? and sell)? this software and its documentation for any purpose (?:and|is hereby granted) without fee"),
    ("isc", "hereby", r"permission to use, copy, modify,? and(?:/or)? distribute this software for any purpose with or without fee is hereby granted, provided"),
    ("json", "evil", r"the software shall be used for good, not evil"),
    *[(f"lgpl-{v}", "general", rf"(?:gnu )?(?:lesser|library) general public licen[sc]e{PUBLISHED}{re.escape(v).removesuffix(chr(92) + '.0')}") for v in ("2.0", "2.1", "3.0")],
    ("mit", "hereby", r"permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "opensource", r"opensource\.org/licenses?/mit"),
    ("mpl-2.0", "mozilla", r"mozilla\.org/mpl/2\.0"),
    ("postgresql", "hereby", r"for any purpose, without fee, and without a written agreement is hereby granted"),
    ("public-domain", "domain", r"(?:released|placed|dedicated) (?:in|into|to) the public domain"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", "fuck", r"do what the fuck you want to public licen[sc]e"),
    ("zlib", "as-is", r"this software is provided ['\"‘“]as-is['\"’”],? without any express or implied warranty\. in no event will the authors? be held liable"),
]
BODY_SCORE = 0.9
# Signs that begin the lines of a comment.
COMMENT = re.compile(r"^[ \t]*(?:[*#;%]+|//+|/\*+|--+)", re.MULTILINE)
# Ways to state a licence: words to look for first, pattern around the name, priority and how sure it is.
GRANT = r"(?:licen[sc]ed|released|distributed|published|available|provided)\s+under\s+(?:(?:the|an?)\s+)?(?:terms\s+of\s+)?(?:(?:the|an?)\s+)?"
STATEMENTS = [
    ("spdx", r"spdx-license-identifier:[\s(]*{spdx}(?![\w.-])", 3, 1.0),
    ("under", GRANT + r"{name}(?![\w-]|\.\d)", 2, 0.9),
    ("licen", r"(?<![\w-])licen[sc]e['\"]?\s{{0,3}}[:=]\s{{0,3}}['\"]?(?:the\s+)?{name}(?![\w-]|\.\d)", 2, 0.8),
    ("licen", r"(?<![\w-])(?:{title}|{name}\s+licen[sc]e)(?![\w-]|\.\d)", 1, 0.6),
]
PHRASE_SCORE = 0.5
# What stands between the licences of a list, and between the identifiers of an expression.
NEXT_NAME = re.compile(r"(?:\s+licen[sc]es?)?(?:\s*[,/&]\s*|\s+)(?:(?:and|or)\s+)?(?:(?:the|an?)\s+)?")
NEXT_IDENTIFIER = re.compile(r"[\s()]+(?:or|and)[\s()]+")


@dataclass(frozen=True)
class Rule:
    label: str
    needs: tuple[str, ...]
    pattern: re.Pattern
    priority: int
    score: float
    # What follows in a list: separator, and the licence as it is written there.
    more: re.Pattern | None = None
    again: re.Pattern | None = None


def signature_rules() -> list[Rule]:
    """Licence texts, and every family and version in every way to state it, in order of priority."""
    rules = [Rule(label, (word,), re.compile(re.sub(r" (?![^\[\]]*\])", r"\\s+", body)), 3, BODY_SCORE) for label, word, body in [*BODIES, *TEXTS]]
    for label, word, name, versions in FAMILIES:
        for version in [None, *versions]:
            number = re.escape(version).removesuffix(r"\.0") + (r"(?:\.0)?" if version.endswith(".0") else "") if version else ""
            written = name.replace(" ", r"\s+") + (rf",?[\s-]*(?:version\s*|v\.?\s*)?{number}" if version else "")
            full = f"{label}-{version}" if version else label
            for need, around, priority, score in STATEMENTS:
                spdx = re.escape(full) + r"(?:-only|-or-later)?"
                needs = (need,) if need == "spdx" else (word, need)
                # Without words around it, a name needs its last word.
                title = written.replace(r"(?:\s+licen[sc]e)?", r"\s+licen[sc]e")
                pattern = re.compile(around.format(spdx=spdx, name=written, title=title))
                if need == "spdx":
                    again, more = re.compile(spdx + r"(?![\w.-])"), NEXT_IDENTIFIER
                else:
                    again, more = (re.compile(written + r"(?![\w-]|\.\d)"), NEXT_NAME) if need == "under" else (None, None)
                rules.append(Rule(full, needs, pattern, priority, score, more, again))
    return sorted(rules, key=lambda rule: -rule.priority)


def detections(text: str, rules: list[Rule], words: set[str]) -> list[tuple[str, int, int, float]]:
    """(label, start, end, score) of the statements in a lower-case text, without contained ones.

    ``words`` are all that the rules need.
    """
    present = {word for word in words if word in text}
    if present:
        text = COMMENT.sub(lambda signs: " " * len(signs[0]), text)
    found = [
        (match.start(), -match.end(), -rule.priority, rule)
        for rule in rules
        if present.issuperset(rule.needs)
        for match in rule.pattern.finditer(text)
    ]
    for _, end, _, rule in found:
        # ``found`` grows while it is read, so each licence of a list leads to the next one.
        follows = rule.more.match(text, -end) if rule.more else None
        if follows:
            named = [(match, other) for other in rules if other.more is rule.more and (match := other.again.match(text, follows.end()))]
            longest = max((match.end() for match, _ in named), default=0)
            found += [(match.start(), -match.end(), -other.priority, other) for match, other in named if match.end() == longest]
    kept: list[tuple[str, int, int, float]] = []
    reach: dict[int, int] = {}  # priority -> furthest end of what is kept
    for start, end, priority, rule in sorted(found, key=lambda x: x[:3]):
        if all(-end > reach.get(p, -1) for p in range(rule.priority, 4)):
            kept.append((rule.label, start, -end, rule.score))
            reach[rule.priority] = max(reach.get(rule.priority, -1), -end)
    return kept


def phrase_places(text: str, phrases: dict[str, str]) -> Iterator[tuple[int, str]]:
    """(number of its first word, label) for each place where a phrase's words follow one another."""
    split = {phrase: phrase.split() for phrase in phrases}
    if not any(all(word in text for word in words) for words in split.values()):
        return
    words = WORD.findall(text)
    for phrase, own in split.items():
        at = -1
        for _ in range(words.count(own[0])):
            at = words.index(own[0], at + 1)
            if words[at : at + len(own)] == own:
                yield at, phrases[phrase]


def count_words(text: str) -> int:
    inside = IN_WORD[np.frombuffer(text.encode(errors="replace"), np.uint8)]
    return int(inside[:1].sum() + (inside[1:] & ~inside[:-1]).sum())


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_words, phrases, statements, score.

    ``phrases`` lists (word, label) for each place of a phrase, ``statements`` lists
    (label, start, end) with positions in the text, ``score`` from 0 to 1 says how
    sure the surest find is. A null text is an empty one: no words, no finds, score 0.
    Other columns are ignored.
    """

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rules = signature_rules()  # compiled once for all texts of a task
        words = {word for rule in rules for word in rule.needs}
        for texts in batches:
            rows = []
            for text in texts:
                text = text.encode().lower().decode()  # A-Z only
                places, found = list(phrase_places(text, phrases)), detections(text, rules, words)
                score = max([PHRASE_SCORE * bool(places), *(x[3] for x in found)])
                rows.append((count_words(text), places, [x[:3] for x in found], score))
            yield pd.DataFrame(rows, columns=["n_words", "phrases", "statements", "score"])

    schema = "n_words long, phrases array<struct<word: long, label: string>>, statements array<struct<label: string, start: int, end: int>>, score double"
    scanned = F.pandas_udf(scan, schema)
    return docs.select(F.col(id_col), scanned(F.coalesce(text_col, F.lit(""))).alias("found")).select(id_col, "found.*")
