r"""License detection with ordered signature rules.

A text is reduced to lower-case words joined by single spaces, so that
punctuation and line breaks don't matter.  A rule runs only if the text holds
its keyword, the beginning of a word that every match of the rule contains.
Every match is an interval of words.  Matches are taken by priority, then
longest first, and one that lies inside an interval already taken is suppressed:
the ``GPL`` within ``LGPL version 3``'s notice, say, isn't reported again.

Rules come from two sources: signatures written out below, and the licenses'
names combined with the ways in which texts refer to a license.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Lower-cases A-Z; everything in ASCII but letters and digits becomes a space.
WORDS_ONLY = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in bytes(range(256)).lower())

#: Places of these phrases are always counted and always give their label.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Label, keyword, and the license's name as it reads after reduction to words.
NAMES = (
    ("mit", "mit", r"(?:the )?mit(?: expat)?"),
    ("mit-0", "mit", r"mit (?:0|no attribution)"),
    ("x11", "x11", r"(?:mit )?x11"),
    ("isc", "isc", r"isc"),
    ("apache-1.1", "apache", r"apache(?: software)?(?: license)?(?: version)? 1 1"),
    ("apache-2", "apache", r"apache(?: software)?(?: license)?(?: version| v)? ?(?:v2|2)(?: 0)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|(?:simplified|freebsd|2 clause) bsd)"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|(?:new|revised|modified|3 clause) bsd)"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|(?:original|4 clause) bsd)"),
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "zero", r"zero clause bsd"),
    ("gpl-2", "gpl", r"(?:gnu )?gpl(?: version)? ?(?:v2|2)(?: 0)?(?: only| or later)?"),
    ("gpl-2", "gnu", r"gnu general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?2"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl(?: version)? ?(?:v3|3)(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gnu", r"gnu general public license(?: as published by the free software foundation)?(?: either)? (?:version|v) ?3"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl(?: version)? ?(?:v2|2) 1(?: only| or later)?"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public license (?:version|v) ?2 1"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl(?: version)? ?(?:v3|3)(?: 0)?(?: only| or later)?"),
    ("lgpl-3", "lesser", r"gnu lesser general public license (?:version|v) ?3"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl(?: version)? ?(?:v3|3)(?: 0)?(?: only| or later)?"),
    ("agpl-3", "affero", r"gnu affero general public license(?: (?:version|v) ?3)?"),
    ("gfdl", "gnu", r"gnu free documentation license(?: version 1 [123])?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: version| v)? 1 1"),
    ("mpl-2", "mpl", r"mpl(?: version| v)? ?2(?: 0)?"),
    ("mpl-2", "mozilla", r"mozilla public license(?: version| v)? ?2(?: 0)?"),
    ("epl-1", "eclipse", r"eclipse public license(?: version| v)? ?1(?: 0)?"),
    ("epl-2", "eclipse", r"eclipse public license(?: version| v)? ?2(?: 0)?"),
    ("cddl-1", "cddl", r"cddl(?: version)?(?: 1 [01])?"),
    ("eupl-1.2", "eupl", r"eupl(?: version| v)?(?: 1 [12])?"),
    ("artistic-2", "artistic", r"artistic(?: license)? 2(?: 0)?"),
    ("bsl-1", "boost", r"boost software(?: license)?(?: version)?(?: 1 0)?"),
    ("busl-1.1", "business", r"business source(?: license)?(?: 1 1)?"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("wtfpl", "wtfpl", r"wtfpl(?: version 2)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("psf-2", "python", r"python software foundation(?: license)?(?: version 2)?"),
    ("php-3", "php", r"php(?: license)?(?: version)? 3(?: 01?)?"),
    ("ruby", "ruby", r"ruby"),
    ("postgresql", "postgresql", r"postgresql"),
    ("ofl-1.1", "sil", r"sil open font(?: license)?(?: version)?(?: 1 1)?"),
    ("odbl-1", "odbl", r"odbl(?: 1 0)?"),
    ("odbl-1", "database", r"open database(?: license)?(?: 1 0)?"),
    ("sspl-1", "server", r"server side public(?: license)?(?: 1)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc", r"cc by(?: [1234] [05])?(?! n[cd]| sa)"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1234] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1234] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1234] [05])?(?! nd| sa)"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1234] [05])?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1234] [05])?"),
    ("cc-by", "creative", r"creative commons attribution(?: [1234] [05])?(?! no| share)"),
    ("cc-by-sa", "creative", r"creative commons attribution share ?alike(?: [1234] [05])?"),
    ("cc-by-nd", "creative", r"creative commons attribution no ?deriv(?:ative)?s(?: [1234] [05])?"),
    ("cc-by-nc", "creative", r"creative commons attribution non ?commercial(?: [1234] [05])?(?! no| share)"),
    ("cc-by-nc-sa", "creative", r"creative commons attribution non ?commercial share ?alike(?: [1234] [05])?"),
    ("cc-by-nc-nd", "creative", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1234] [05])?"),
)

#: Ways to refer to a license: priority (lower goes first), confidence, pattern around the name.
FORMS = (
    (1, 0.99, r"spdx license identifier {name}"),
    (2, 0.95, r"(?:licen[sc]ed|released|distributed|published|available|provided|redistributed?) "
              r"(?:to you )?under (?:the )?(?:terms of )?(?:the )?{name}(?: licen[sc]e)?"),
    (3, 0.9, r"(?:under|subject to|governed by|covered by) (?:the )?(?:terms of )?(?:the )?{name} licen[sc]e"),
    (4, 0.8, r"licen[sc]e (?:is )?(?:the )?{name}"),
    (5, 0.7, r"{name} licen[sc]e"),
)

#: Sentences that occur in one license's own text only.
SIGNATURES = (
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", r"permission to use copy modify and or distribute this software for any purpose with or without fee"),
    ("bsd-3-clause", "endorse", r"neither the name of [^ ]+(?: [^ ]+){0,8} may be used to endorse or promote products"),
    ("bsd-2-clause", "redistribution", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("apache-2", "apache", r"apache license(?: version)? 2 0 the license you may not use this file except in compliance with the license"),
    ("apache-2", "apache", r"apache org licenses license 2 0"),
    ("gpl-3", "gnu", r"gnu general public license as published by the free software foundation either version 3"),
    ("gpl-2", "gnu", r"gnu general public license as published by the free software foundation either version 2"),
    ("mpl-2", "mozilla", r"this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("zlib", "altered", r"altered source versions must be plainly marked as such"),
    ("bsl-1", "boost", r"boost org license 1 0 txt"),
    ("cc0", "creativecommons", r"creativecommons org publicdomain zero"),
    ("cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd"),
    ("cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa"),
    ("cc-by-nc", "creativecommons", r"creativecommons org licenses by nc(?! n| s)"),
    ("cc-by-nd", "creativecommons", r"creativecommons org licenses by nd"),
    ("cc-by-sa", "creativecommons", r"creativecommons org licenses by sa"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by(?! n| s)"),
    ("all-rights-reserved", "reserved", r"all rights reserved"),
)


class Rule(NamedTuple):
    label: str
    keyword: bytes
    priority: int
    confidence: float
    pattern: re.Pattern


def build_rules() -> list[Rule]:
    """All rules, first priority first; a match begins and ends at word borders."""
    def rule(label, keyword, priority, confidence, pattern):
        return Rule(label, f" {keyword}".encode(), priority, confidence,
                    re.compile(f" {pattern}(?= )".encode()))

    rules = [rule(label, keyword, 0, 1.0, text) for label, keyword, text in SIGNATURES]
    rules += [rule(label, keyword, priority, confidence, form.format(name=f"(?:{name})"))
              for priority, confidence, form in FORMS for label, keyword, name in NAMES]
    return sorted(rules, key=lambda r: r.priority)


class Detection(NamedTuple):
    label: str
    first_word: int
    end_word: int
    confidence: float


def reduce_to_words(text: str | None) -> tuple[bytes, int]:
    """The words with a space before, between and after them, and their number."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(WORDS_ONLY).split()
    return b" %b " % b" ".join(words), len(words)


def detect(words: bytes, rules: list[Rule]) -> list[Detection]:
    """Detections that no interval taken earlier contains, in the order taken."""
    present = {k for k in {r.keyword for r in rules} if k in words}
    found = [(r.priority, m.start() - m.end(), m.start(), m.end(), r)
             for r in rules if r.keyword in present for m in r.pattern.finditer(words)]
    taken: list[tuple[int, int, Rule]] = []
    reach: list[tuple[int, int]] = []
    for _, _, start, end, r in sorted(found, key=lambda f: f[:4]):
        if not any(a <= start and end <= z for a, z in reach):
            taken.append((start, end, r))
            reach.append((start, end))
    return [Detection(r.label, words.count(b" ", 0, a), words.count(b" ", 0, z), r.confidence)
            for a, z, r in taken]


def phrase_places(words: bytes, phrase: str) -> list[int]:
    """Word positions at which the phrase's words stand consecutively, overlaps included."""
    needle, places, at = f" {phrase} ".encode(), [], -1
    while (at := words.find(needle, at + 1)) >= 0:
        places.append(words.count(b" ", 0, at))
    return places


FOUND = ("doc_id long, n_words long, base array<struct<label: string, first_word: long>>, "
         "detections array<struct<label: string, first_word: long, end_word: long, confidence: double>>")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = BASE_PHRASES) -> DataFrame:
    """The places of ``phrases`` and the rules' detections in every row of ``docs``.

    Uses doc_id and text; other columns are ignored.  A null text counts as
    empty and gives no places and no detections.  Repeated rows are scanned
    each for itself; an empty table gives an empty result.
    """
    def run(batches):
        rules = build_rules()
        for b in batches:
            rows = []
            for doc_id, text in zip(b.column("doc_id").to_pylist(), b.column("text")):
                words, n = reduce_to_words(text.as_py())
                rows.append({"doc_id": doc_id, "n_words": n,
                             "base": [{"label": label, "first_word": w} for phrase, label in phrases.items()
                                      for w in phrase_places(words, phrase)],
                             "detections": [d._asdict() for d in detect(words, rules)]})
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([
        ("doc_id", pa.int64()), ("n_words", pa.int64()),
        ("base", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))),
        ("detections", pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()),
                                           ("end_word", pa.int64()), ("confidence", pa.float64())])))])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, FOUND)


def license_report(found: DataFrame) -> DataFrame:
    """One summary row per scanned document: counts, first and last place, labels and a score.

    The score is the surest detection's confidence, 1 where a base phrase
    stands, and 0 where nothing was found.
    """
    names = F.transform("base", lambda b: b["label"])
    places = F.transform("base", lambda b: b["first_word"])
    own = F.transform("detections", lambda d: d["label"])
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    surest = F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(places).alias("first_word"), F.array_max(places).alias("last_word"),
        joined(names).alias("base_labels"), joined(F.concat(names, own)).alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0)).otherwise(surest).alias("score"))
