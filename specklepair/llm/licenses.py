"""License and copyright notices in documents.

Texts are reduced to their lower-cased words, and ordered signature rules look for
phrases among these. A rule has a label, keywords, a priority and a pattern; a document
is searched with a rule only if it contains the rule's keywords, be it inside of words, as
in "gplv3". Short names such as "mit" are also common words, so they count only where a
license is invoked, as in "licensed under mit or apache 2 0". Detections overlap, since
"apache license version 2 0" also reads as "apache license": a detection that lies inside
one of higher or equal priority is suppressed.

Three base phrases are always reported, whatever the rules say about the place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from specklepair.llm.common import documents

BASE = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Label, keyword, and the license's name as a pattern over words. Optional words follow
#: the ways the name is written.
LICENSES = (
    ("apache-2.0", "apache", r"apache(?: software)?(?: license| licence)?(?: version| v| ) ?2(?: 0)?"),
    ("apache-1.1", "apache", r"apache (?:software )?license(?: version| v)? ?1 1"),
    ("apache", "apache", r"apache (?:software )?license"),
    ("mit", "mit", r"mit license"),
    ("mit-0", "mit", r"mit no attribution"),
    ("x11", "x11", r"x11 license"),
    ("isc", "isc", r"isc license"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|freebsd|bsd 2 clause|2 clause bsd)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: license)?"),
    ("0bsd", "bsd", r"(?:zero clause bsd|0bsd|bsd zero clause)(?: license)?"),
    ("bsd", "bsd", r"bsd(?: style)? license"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public license(?: version| v)? ?3(?: 0)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public license"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?3(?: 0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public license(?: version| v)? ?2 1"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public license(?: version| v)? ?2(?: 0)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public license"),
    ("gpl-3.0", "general", r"(?:gnu )?general public license(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "general", r"(?:gnu )?general public license(?: version| v)? ?2(?: 0)?"),
    ("gpl-1.0", "general", r"(?:gnu )?general public license(?: version| v)? ?1(?: 0)?"),
    ("gpl", "general", r"(?:gnu )?general public license"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-1.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?1(?: 0)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl ?(?:version |v)?3(?: 0)?"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?2 1"),
    ("lgpl-2.0", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?2(?: 0)?"),
    ("mpl-2.0", "mpl", r"mpl ?(?:version |v)?2 0"),
    ("mpl-1.1", "mpl", r"mpl ?(?:version |v)?1 1"),
    ("epl-2.0", "epl", r"epl ?(?:version |v)?2 0"),
    ("epl-1.0", "epl", r"epl ?(?:version |v)?1 0"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation license(?: version \d(?: \d)?)?"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? ?1 1"),
    ("mpl", "mozilla", r"mozilla public license"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl", "eclipse", r"eclipse public license"),
    ("cddl", "cddl", r"cddl(?: license)?"),
    ("cddl", "distribution", r"common development and distribution license(?: version \d \d)?"),
    ("eupl", "union", r"european union public licen[cs]e(?: version \d \d)?"),
    ("bsl-1.0", "boost", r"boost software license(?: version)?(?: 1 0)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? license"),
    ("artistic-2.0", "artistic", r"artistic license(?: version)? 2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic license"),
    ("psf", "python", r"python software foundation license(?: version 2)?"),
    ("php", "php", r"php license(?: version 3 0\d)?"),
    ("ruby", "ruby", r"ruby license"),
    ("perl", "perl", r"same terms as perl(?: itself)?"),
    ("postgresql", "postgresql", r"postgresql license"),
    ("openssl", "openssl", r"openssl license"),
    ("curl", "curl", r"curl license"),
    ("icu", "icu", r"icu license"),
    ("unicode", "unicode", r"unicode (?:terms of use|license(?: agreement| v3)?)"),
    ("ofl-1.1", "font", r"(?:sil )?open font license(?: version)?(?: 1 1)?"),
    ("upl", "universal", r"universal permissive license(?: version)?(?: 1 0)?"),
    ("ms-pl", "microsoft", r"microsoft public license"),
    ("ms-rl", "microsoft", r"microsoft reciprocal license"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source license"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("unlicense", "unlicense", r"unlicense"),
    ("vim", "vim", r"vim license"),
    ("json", "evil", r"shall be used for good not evil"),
    ("beerware", "beerware", r"beerware license"),
    ("sspl", "server", r"server side public license(?: version)?(?: 1)?"),
    ("bsl-1.1", "business", r"business source license(?: version)?(?: 1 1)?"),
    ("elastic-2.0", "elastic", r"elastic license(?: version)?(?: 2 0)?"),
    ("odbl", "database", r"open (?:data commons open )?database license(?: version)?(?: 1 0)?"),
    ("odc-by", "commons", r"open data commons attribution license(?: version)?(?: 1 0)?"),
    ("pddl", "dedication", r"public domain dedication and license"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("openrail", "responsible", r"responsible ai license"),
    ("llama", "llama", r"llama \d(?: \d)? community license"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: \d \d)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: \d \d)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: \d \d)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: \d \d)?"),
    ("cc-by", "cc", r"cc by(?: \d \d)?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:atives|s)(?: \d \d)?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike(?: \d \d)?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial(?: \d \d)?"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:atives|s)(?: \d \d)?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike(?: \d \d)?"),
    ("cc-by", "commons", r"creative commons attribution(?: \d \d)?"),
)
#: How a license is invoked around its name: priority of such a detection, a phrase that it
#: always has, and its pattern.
FORMS = (
    (40, "spdx license identifier", r"spdx license identifier {name}"),
    (30, " under ", r"(?:released|licensed|distributed|available|published|provided) under (?:the )?"
         r"(?:terms of (?:the )?)?{name}"),
    (30, "subject to", r"subject to (?:the )?(?:terms of (?:the )?)?{name}"),
    (30, "governed by", r"governed by (?:the )?(?:terms of (?:the )?)?{name}"),
    (20, "", r"{name}"),
)
#: What may stand before short names, which "or" and "and" join to further ones.
INVOKED = re.compile(r"(?<= )(?:(spdx license identifier )|(?:released|licensed|distributed) under (?:the )?"
                     r"(?:terms of (?:the )?)?)")
JOINED = re.compile(r" (?:license )?(?:with (?:\w+ ){1,5}?)?(?:or|and) (?:the )?")
#: Short names that are not the license's label.
OTHER_NAMES = (("psf", "python"), ("bsl-1.1", "busl 1 1"), ("unicode", "unicode dfs"), ("cc0-1.0", "cc0"))
#: Notices that name no license, and sentences that open a well-known license text.
NOTICES = (
    ("mit", "permission", 35, r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", 35, r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", 35, r"redistribution and use in source and binary forms with or without modification"),
    ("unlicense", "unencumbered", 35, r"this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", 35, r"this software is provided as is without any express or implied warranty"),
    ("public-domain", "domain", 25, r"(?:released|placed|dedicated) (?:in ?to|to|in) the public domain"),
    ("reserved", "reserved", 15, r"(?:copyright (?:c )?(?:\d{4} )*(?:\w+ ){0,6})?all rights reserved"),
    ("reserved", "reserved", 15, r"(?:no|some) rights reserved"),
    ("other", "spdx", 10, r"spdx license identifier \w+"),
    ("copyright", "copyright", 10, r"copyright (?:c )?\d{4}(?: \d{4})*"),
    ("proprietary", "confidential", 25, r"proprietary and confidential"),
    ("proprietary", "permission", 25, r"(?:may|must) not be (?:reproduced|copied|redistributed) without"
                                      r"(?: \w+){0,3} permission"),
)
#: Priority of a base phrase, and the highest that a rule has.
BASE_PRIORITY, MOST = 15, 40

#: Bytes of a text to those of its words: A-Z in lower case, other ASCII signs as spaces.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
                   for c in range(256))
SCHEMA = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
          "base_labels array<string>, labels array<string>, score double, "
          "notices array<struct<label:string,priority:int,first:int,words:int>>")


class Rule(NamedTuple):
    label: str
    keywords: tuple[str, ...]
    priority: int
    pattern: re.Pattern


def rules() -> list[Rule]:
    """All signature rules, highest priority first, else in the order of the tables."""
    texts = [(label, (phrase, word), priority, form.format(name=name))
             for label, word, name in LICENSES for priority, phrase, form in FORMS]
    texts += [(label, (word,), priority, text) for label, word, priority, text in NOTICES]
    return sorted((Rule(label, words, priority, re.compile(f"(?<= ){text}(?= )"))
                   for label, words, priority, text in texts), key=lambda r: -r.priority)


def _short_names() -> tuple[re.Pattern, list[str]]:
    """A pattern with one group for each short name, and the labels of its groups.

    Labels are short names themselves. Names with a version come first, then longer ones.
    """
    names = []
    for label in dict.fromkeys(label for label, *_ in LICENSES):
        name, _, version = label.rpartition("-")
        major, dot, minor = version.partition(".")
        if dot:
            last = "(?: 0)?" if minor == "0" else f" {minor}"
            names.append((label, f"{name.replace('-', ' ')} ?(?:version |v)?{major}{last}", 0))
        else:
            names.append((label, label.replace("-", " "), 1))
    names += [(label, name, 1) for label, name in OTHER_NAMES]
    names.sort(key=lambda n: (n[2], -len(n[1])))
    any_version = r"(?: ?(?:version |v)?\d{1,2}(?: \d{1,2})?)?"
    return re.compile("(?:" + "|".join(f"({name}{any_version * free})(?= )" for _, name, free in names) +
                      ")(?: only| or later)?(?= )"), [label for label, *_ in names]


SHORT, SHORT_LABELS = _short_names()


def invoked_names(line: str) -> list[tuple[int, int, int, str]]:
    """Detections (priority, start, end, label) of short names where a license is invoked."""
    found = []
    for m in INVOKED.finditer(line):
        start, at = m.start(), m.end()
        while name := SHORT.match(line, at):
            found.append((40 if m[1] else 30, start, name.end(), SHORT_LABELS[name.lastindex - 1]))
            more = JOINED.match(line, name.end())
            if not more:
                break
            start = at = more.end()
    return found


def unsuppressed(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Detections (priority, start, end, label) not inside one of higher or equal priority.

    Of equal intervals with equal priority the first stays.
    """
    kept: list[tuple[int, int, int, str]] = []
    for level in sorted({f[0] for f in found}, reverse=True):
        new = [f for f in found if f[0] == level]
        reach, more = -1, []
        for old, f in sorted([(0, k) for k in kept] + [(1, n) for n in new],
                             key=lambda x: (x[1][1], -x[1][2], x[0])):
            if old and f[2] > reach:
                more.append(f)
            reach = max(reach, f[2])
        kept += more
    return sorted(kept, key=lambda f: f[1:])


def scan_words(words: list[bytes], ordered: list[Rule]) -> tuple[list, list]:
    """(base phrases as (first word, label), notices as (label, priority, first, words))."""
    line = b" ".join([b"", *words, b""]).decode("utf-8", "replace")
    index = lambda at: line.count(" ", 0, at) - 1
    base = []
    for phrase, label in BASE.items():
        at = line.find(f" {phrase} ")
        while at >= 0:
            base.append((index(at + 1), label))
            at = line.find(f" {phrase} ", at + 1)
    present = {word for word in {w for r in ordered for w in r.keywords} if word in line}
    found = [(r.priority, m.start(), m.end(), r.label) for r in ordered if present.issuperset(r.keywords)
             for m in r.pattern.finditer(line)]
    found += invoked_names(line)
    return sorted(base), [(label, priority, index(start), line.count(" ", start, end) + 1)
                          for priority, start, end, label in unsuppressed(found)]


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ordered = rules()
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            words = (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()
            base, notices = scan_words(words, ordered)
            base_labels = sorted({label for _, label in base})
            labels = sorted({*base_labels, *(n[0] for n in notices)})
            score = max([n[1] for n in notices] + [BASE_PRIORITY] * bool(base), default=0) / MOST
            rows.append((None if pd.isna(doc_id) else int(doc_id), len(words), len(base),
                         base[0][0] if base else None, base[-1][0] if base else None,
                         base_labels, labels, score, notices))
        yield pd.DataFrame(rows, columns=["doc_id", "n_words", "n_base", "first_word", "last_word",
                                          "base_labels", "labels", "score", "notices"]
                           ).astype({c: "Int64" for c in ("doc_id", "first_word", "last_word")})


def find_licenses(docs: DataFrame) -> DataFrame:
    """License notices of every document.

    ``docs``: doc_id, text; other columns are ignored. Returns doc_id, n_words, n_base,
    first_word and last_word (places of the base phrases; null without one), base_labels,
    labels, score (the strongest notice's priority, 0 without one to 1) and notices. Words are
    numbered from 0. Null and empty texts have no words; repeated rows are returned as often as
    they come; an empty table gives an empty result.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInPandas(_scan, SCHEMA)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices of all documents, labels comma-joined."""
    return find_licenses(documents(spark, folder)).select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"), "score")
