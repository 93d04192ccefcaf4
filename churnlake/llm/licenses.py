"""License mentions found by ordered signature rules.

A text becomes its lower-case words.  Hundreds of signatures, composed from
license families, versions and ways to state a license, each run only where a
keyword of theirs occurs.  Rules are ordered; a match inside the span of an
earlier rule's match is suppressed.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that always count, with their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Family label, keyword that must occur, name pattern, versions.
FAMILIES = (
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", ("1", "2", "3")),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e", ("2 1", "3")),
    ("lgpl", "library general", r"(?:gnu )?library general public licen[cs]e", ("2",)),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", ("1 1", "1 2", "1 3")),
    ("gpl", "general public", r"(?:gnu )?general public licen[cs]e", ("1", "2", "3")),
    ("apache", "apache", r"apache (?:software )?licen[cs]e", ("1 0", "1 1", "2 0", "2")),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", r"eclipse public licen[cs]e", ("1 0", "2 0")),
    ("cddl", "common development", r"common development and distribution licen[cs]e", ("1 0", "1 1")),
    ("cpl", "common public", r"common public licen[cs]e", ("1 0",)),
    ("eupl", "european union", r"european union public licen[cs]e", ("1 0", "1 1", "1 2")),
    ("artistic", "artistic", r"artistic licen[cs]e", ("1 0", "2 0")),
    ("bsl", "boost", r"boost software licen[cs]e", ("1 0",)),
    ("bsd", "bsd", r"(?:(?:2|3|4|two|three|four) clause |new |modified |simplified )?bsd licen[cs]e", ("2", "3")),
    ("isc", "isc", r"isc licen[cs]e", ()),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e", ()),
    ("wtfpl", "want to public", r"do what the fuck you want to public licen[cs]e", ("2",)),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", ("1 0", "1 1")),
    ("odbl", "open database", r"open database licen[cs]e", ("1 0",)),
    ("python", "python", r"python (?:software foundation )?licen[cs]e", ("2",)),
    ("mit", "mit", r"mit (?:x11 )?licen[cs]e", ()),
    ("mit", "expat", r"expat licen[cs]e", ()),
    ("unlicense", "unlicense", r"(?:the )?unlicense", ()),
    ("cc0", "cc0", r"(?:creative commons )?cc0(?: 1 0)?(?: universal)?", ()),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "cc by nc", r"cc by nc", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "cc by nd", r"cc by nd", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "cc by sa", r"cc by sa", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "cc by", r"cc by", ("2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "creative commons attribution", r"creative commons attribution(?: international)?(?: licen[cs]e)?", ("2 0", "2 5", "3 0", "4 0")),
)
#: Identifiers that follow an SPDX tag, by label.
IDENTIFIERS = (
    ("agpl", r"agpl [13] 0(?: only| or later)?"),
    ("lgpl", r"lgpl (?:2 0|2 1|3 0)(?: only| or later)?"),
    ("gfdl", r"gfdl 1 [123](?: no invariants| invariants)?(?: only| or later)?"),
    ("gpl", r"gpl [123] 0(?: only| or later)?"),
    ("apache", r"apache (?:1 0|1 1|2 0)"),
    ("mpl", r"mpl (?:1 0|1 1|2 0)(?: no copyleft exception)?"),
    ("epl", r"epl [12] 0"),
    ("cddl", r"cddl 1 [01]"),
    ("cpl", r"cpl 1 0"),
    ("eupl", r"eupl 1 [012]"),
    ("artistic", r"artistic [12] 0(?: perl| cl8)?"),
    ("bsl", r"bsl 1 0"),
    ("bsd", r"(?:0bsd|bsd [1234] clause(?: patent| clear| lbnl| attribution| views| uc)?)"),
    ("isc", r"isc"),
    ("zlib", r"zlib"),
    ("wtfpl", r"wtfpl"),
    ("ofl", r"ofl 1 [01](?: no rfn| rfn)?"),
    ("odbl", r"odbl 1 0"),
    ("python", r"(?:python 2 0(?: 1)?|psf 2 0)"),
    ("mit", r"mit(?: 0)?"),
    ("unlicense", r"unlicense"),
    ("cc0", r"cc0 1 0"),
    ("cc-by-nc-nd", r"cc by nc nd [1234] [05]"),
    ("cc-by-nc-sa", r"cc by nc sa [1234] [05]"),
    ("cc-by-nc", r"cc by nc [1234] [05]"),
    ("cc-by-nd", r"cc by nd [1234] [05]"),
    ("cc-by-sa", r"cc by sa [1234] [05]"),
    ("cc-by", r"cc by [1234] [05]"),
)
#: A tag may join so many licenses by "or" and "and".
JOINED = 4
#: How a license is stated around its name, from the surest to the vaguest, with the confidence.
STATEMENTS = (
    (r"spdx license identifier {}", 1.0),
    (r"(?:is |are |was |be )?(?:licensed|released|distributed|published|available|provided) under (?:the |a )?(?:terms (?:and conditions )?of )?(?:the )?{}", 0.95),
    (r"(?:subject to|under|accept) the (?:terms (?:and conditions )?of the )?{}", 0.8),
    (r"{}", 0.6),
)
#: Short forms, as in "GPLv3", "Apache 2.0 license" and "MIT licensed": label, keyword, pattern.
SHORT_FORMS = (
    ("agpl", "agpl", r"(?:gnu )?agpl ?v?(?:ersion )?[13](?: 0)?(?: only| or later| licen[cs]ed?)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl ?v?(?:ersion )?(?:2 1|2|3)(?: 0)?(?: only| or later| licen[cs]ed?)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl ?v?(?:ersion )?[123](?: 0)?(?: only| or later| licen[cs]ed?)?"),
    ("apache", "apache", r"apache v?(?:ersion )?(?:1 0|1 1|2 0|2) licen[cs]ed?"),
    ("mpl", "mpl", r"mpl ?v?(?:ersion )?(?:1 0|1 1|2 0|2)(?: licen[cs]ed?)?"),
    ("agpl", "agpl", r"(?:gnu )?agpl licen[cs]ed?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl licen[cs]ed?"),
    ("gpl", "gpl", r"(?:gnu )?gpl licen[cs]ed?"),
    ("apache", "apache", r"apache licen[cs]ed"),
    ("bsd", "bsd", r"bsd (?:style )?licen[cs]ed?"),
    ("mit", "mit", r"mit licen[cs]ed"),
    ("isc", "isc", r"isc licen[cs]ed"),
)
#: Wording of license texts and notices, which often do not name the license: label, keyword, pattern, confidence.
WORDINGS = (
    ("bsl", "permission is hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy", 1.0),
    ("ofl", "font software", r"permission is hereby granted free of charge to any person obtaining a copy of the font software", 1.0),
    ("mit", "permission is hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy", 1.0),
    ("mit", "this permission notice", r"the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies", 1.0),
    ("isc", "permission to use copy modify", r"permission to use copy modify and or distribute this software for any purpose", 1.0),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted", 1.0),
    ("bsd", "endorse or promote", r"neither the names? of (?:[^ ]+ ){1,20}?may be used to endorse or promote products derived from this software", 1.0),
    ("bsd", "copyright holders and contributors", r"this software is provided by the copyright holders and contributors as is", 1.0),
    ("apache", "required by applicable law", r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis", 1.0),
    ("apache", "apache org licenses", r"apache org licenses license (?:1 0|1 1|2 0)", 1.0),
    ("zlib", "without any express or implied warranty", r"this software is provided as is without any express or implied warranty in no event will the authors be held liable", 1.0),
    ("unlicense", "unencumbered software", r"this is free and unencumbered software released into the public domain", 1.0),
    ("wtfpl", "what the fuck", r"you just do what the fuck you want to", 1.0),
    ("cc0", "to the extent possible under law", r"to the extent possible under law (?:[^ ]+ ){1,20}?waived all copyright and related or neighboring rights", 1.0),
    ("python", "psf", r"psf is making python available to licensee", 1.0),
    ("public-domain", "public domain", r"(?:dedicated|released|placed) (?:in)?to the public domain", 0.9),
    ("proprietary", "all rights reserved", r"all rights reserved", 0.4),
)
#: Rules below this confidence only speak where no other license is found.
LAST_RESORT = 0.5

# Bytes to words: digits, a-z and bytes above 0x7F stay, capitals become small, all others part words.
_WORDS = bytes(b if b > 0x7F or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))


@dataclass(frozen=True)
class Rule:
    """A signature; rules apply in the order of the list that holds them."""

    label: str
    keyword: bytes
    pattern: re.Pattern
    confidence: float


def signature_rules() -> list[Rule]:
    """All rules, surest first: fixed wordings, SPDX tags, short forms, then statements with a version, then without one."""
    found = [(label, key, pattern, sure) for label, key, pattern, sure in WORDINGS if sure >= 0.9]
    tag, known = "spdx license identifier", "|".join(name for _, name in IDENTIFIERS)
    for before in range(JOINED):  # the first license of a tag, then the second with the first in its span, and so on
        others = rf"(?:(?:{known})(?: with(?: [a-z0-9]+){{1,4}}? exception(?: [0-9] [0-9])?)? (?:or|and) ){{{before}}}"
        found += [(label, tag, rf"{tag} {others}{name}", 1.0) for label, name in IDENTIFIERS]
    found += [(label, key, pattern, 0.9) for label, key, pattern in SHORT_FORMS]
    for statement, sure in STATEMENTS:
        for label, key, name, versions in FAMILIES:
            for version in versions:
                found.append((label, key, statement.format(rf"{name}(?: version| v)? v?{version}(?: 0)?"), sure))
            found.append((label, key, statement.format(name), sure))
    found += [(label, key, pattern, sure) for label, key, pattern, sure in WORDINGS if sure < 0.9]
    return [Rule(label, key.encode(), re.compile(rb" (?:" + pattern.encode() + rb")(?= )"), sure) for label, key, pattern, sure in found]


class LicenseScanner:
    """The compiled rules, grouped by keyword."""

    def __init__(self) -> None:
        self.rules = signature_rules()
        self.keywords = sorted({r.keyword for r in self.rules})

    def scan(self, text: bytes | None) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str, float]]]:
        """Number of words, base phrases as (first word, label), and rule matches as (first word, end word, label, confidence)."""
        words = (text or b"").translate(_WORDS).split()
        line = b" " + b" ".join(words) + b" "
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
        base = []
        for phrase, label in PHRASES.items():
            sought = b" " + phrase.encode() + b" "
            at = line.find(sought)
            while at >= 0:
                base.append((int(np.searchsorted(spaces, at)), label))
                at = line.find(sought, at + 1)
        present = {k for k in self.keywords if k in line}
        taken: list[tuple[int, int, str, float]] = []
        starts, reach = [], []  # of the spans taken so far: where each begins, and how far it and those before it go
        for rule in self.rules if present else ():
            if rule.keyword in present and not (rule.confidence < LAST_RESORT and (taken or base)):
                fresh = []
                for match in rule.pattern.finditer(line):
                    before = bisect_right(starts, match.start())
                    if not before or reach[before - 1] < match.end():
                        fresh.append((match.start(), match.end(), rule.label, rule.confidence))
                if fresh:
                    taken = sorted(taken + fresh)
                    starts, reach = [t[0] for t in taken], list(accumulate((t[1] for t in taken), max))
        spans = [(int(np.searchsorted(spaces, a)), int(np.searchsorted(spaces, b)), label, sure) for a, b, label, sure in taken]
        return len(words), sorted(base), sorted(spans)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License mentions of every row of ``docs`` (doc_id, text), whole texts read.

    Returns ``doc_id``, ``n_words``, ``phrases`` (array of start and label for
    every place of a base phrase) and ``matches`` (array of first word, end
    word, label and confidence).  Word numbers start at 0.  NULL, empty and
    word-less texts have empty arrays.
    """
    phrase = pa.struct([("start", pa.int64()), ("label", pa.string())])
    match = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("label", pa.string()), ("confidence", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner()
        for batch in batches:
            found = [scanner.scan(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([f[0] for f in found], pa.int64()),
                    pa.array([[{"start": s, "label": x} for s, x in f[1]] for f in found], pa.list_(phrase)),
                    pa.array([[{"start": a, "stop": b, "label": x, "confidence": c} for a, b, x, c in f[2]] for f in found], pa.list_(match)),
                ],
                names=["doc_id", "n_words", "phrases", "matches"],
            )

    schema = "doc_id long, n_words long, phrases array<struct<start:long,label:string>>, matches array<struct<start:long,stop:long,label:string,confidence:double>>"
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)
