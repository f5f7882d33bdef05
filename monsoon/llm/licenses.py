"""License mentions in texts: ordered signature rules behind a keyword prefilter."""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monsoon.llm.batches import map_rows

# Phrases that are always reported, and their labels.
PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

# Full names, which count wherever they stand: label, keyword that a text must contain, and a pattern over lower-case words.
TITLES = (
    ("agpl-1.0", "affero", r"affero general public licen[sc]e (?:version |v)?1(?: 0)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[sc]e(?: (?:version |v)?3(?: 0)?)?"),
    ("lgpl-2.0", "general public", r"(?:gnu )?(?:lesser|library) general public licen[sc]e (?:version |v)?2(?: 0)?"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[sc]e (?:version |v)?2 1"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[sc]e (?:version |v)?3(?: 0)?"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[sc]e"),
    ("gpl-1.0", "general public", r"(?:gnu )?(?<!affero )(?<!lesser )(?<!library )general public licen[sc]e (?:version |v)?1(?: 0)?"),
    ("gpl-2.0", "general public", r"(?:gnu )?(?<!affero )(?<!lesser )(?<!library )general public licen[sc]e (?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "general public", r"(?:gnu )?(?<!affero )(?<!lesser )(?<!library )general public licen[sc]e (?:version |v)?3(?: 0)?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[sc]e(?: (?:version |v)?1 [123])?"),
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e (?:version |v)?1 1"),
    ("apache-2.0", "apache", r"apache(?: software)? licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[sc]e (?:version |v)?1 1"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[sc]e (?:version |v)?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    ("cddl-1.0", "common development", r"common development and distribution licen[sc]e"),
    ("eupl-1.2", "european union", r"european union public licen[sc]e"),
    ("artistic-2.0", "artistic", r"artistic licen[sc]e(?: (?:version |v)?2(?: 0)?)?"),
    ("bsl-1.0", "boost", r"boost software licen[sc]e"),
    ("psf-2.0", "python", r"python software foundation licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("ofl-1.1", "open font", r"(?:sil )?open font licen[sc]e"),
    ("odbl-1.0", "open database", r"open (?:data commons )?open database licen[sc]e|open database licen[sc]e"),
    ("cc-by-nc-nd", "attribution", r"creative commons attribution non ?commercial no ?deriv(?:ative)?(?:s| works)"),
    ("cc-by-nc-sa", "attribution", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", "attribution", r"creative commons attribution non ?commercial"),
    ("cc-by-sa", "attribution", r"creative commons attribution share ?alike"),
    ("cc-by-nd", "attribution", r"creative commons attribution no ?deriv(?:ative)?(?:s| works)"),
    ("cc-by", "attribution", r"creative commons attribution(?: [1-4] [05])?"),
    ("cc0-1.0", "cc0", r"cc0 1 0 universal"),
    ("cc0-1.0", "creative commons zero", r"creative commons zero(?: v?1 0)?"),
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?v2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?v3(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v2 1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?v3(?: 0)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl ?v3(?: 0)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "public licen", r"do what the fuck you want to public licen[sc]e"),
)

# Short names and SPDX identifiers, which count only where a text speaks of a license.
SHORT_NAMES = (
    ("gpl-2.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?3(?: 0)?"),
    ("apache-2.0", "apache", r"apache 2(?: 0)?"),
    # "mit" is also a German word, often before an article.
    ("mit", "mit", r"mit(?: x11)?(?! (?:de[mnr]|eine[mnr]?) )"),
    ("isc", "isc", r"isc"),
    ("bsd", "bsd", r"bsd"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("0bsd", "bsd", r"(?:zero clause bsd|0bsd)"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by-nc-nd", "by nc nd", r"(?:cc|creative commons) by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "by nc sa", r"(?:cc|creative commons) by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc", "by nc", r"(?:cc|creative commons) by nc(?: [1-4] 0)?"),
    ("cc-by-nd", "by nd", r"(?:cc|creative commons) by nd(?: [1-4] 0)?"),
    ("cc-by-sa", "by sa", r"(?:cc|creative commons) by sa(?: [1-4] 0)?"),
    ("agpl-1.0", "agpl", r"(?:gnu )?agpl ?(?:version |v)?1(?: 0)?"),
    ("agpl-3.0", "agpl", r"(?:gnu )?agpl(?: ?(?:version |v)?3(?: 0)?)?"),
    ("lgpl-2.0", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?2(?: 0)?"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?2 1"),
    ("lgpl-3.0", "lgpl", r"(?:gnu )?lgpl ?(?:version |v)?3(?: 0)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl"),
    ("gpl-1.0", "gpl", r"(?:gnu )?gpl ?(?:version |v)?1(?: 0)?"),
    ("gpl", "gpl", r"(?:gnu )?gpl"),
    ("gfdl", "gfdl", r"(?:gnu )?gfdl(?: ?(?:version |v)?1 [123])?"),
    ("apache-1.1", "apache", r"apache 1 1"),
    ("mpl-1.1", "mpl", r"mpl ?(?:version |v)?1 1"),
    ("mpl-2.0", "mpl", r"mpl(?: ?(?:version |v)?2(?: 0)?)?"),
    ("epl-1.0", "epl", r"epl ?(?:version |v)?1(?: 0)?"),
    ("epl-2.0", "epl", r"epl(?: ?(?:version |v)?2(?: 0)?)?"),
    ("cddl-1.0", "cddl", r"cddl(?: ?(?:version |v)?1(?: 0)?)?"),
    ("eupl-1.2", "eupl", r"eupl(?: ?(?:version |v)?1 2)?"),
    ("bsl-1.0", "bsl", r"bsl 1 0"),
    ("ofl-1.1", "ofl", r"(?:sil )?ofl(?: ?(?:version |v)?1 1)?"),
    ("odbl-1.0", "odbl", r"odbl(?: ?(?:version |v)?1(?: 0)?)?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] 0)?"),
)

# SPDX identifiers that are also names of products.
PRODUCT_IDS = (
    ("psf-2.0", "python", r"python 2 0"),
    ("psf-2.0", "psf", r"psf 2 0"),
    ("postgresql", "postgresql", r"postgresql"),
    ("openssl", "openssl", r"openssl"),
    ("artistic-2.0", "artistic", r"artistic 2 0"),
)

# How a text may state a license: pattern around the name, priority, confidence. An identifier may follow others,
# as in "MIT OR Apache-2.0"; the detection is the named group alone, so that it doesn't swallow those.
SPDX_FORM = (r"spdx license identifier (?:(?:[a-z0-9]+ ){{1,6}}?(?:or|and|with) )*?(?P<name>{name})", 5, 1.0)
STATEMENTS = (
    (r"(?:re)?licen[sc]ed (?:to you )?under (?:the |a )?(?:terms of (?:the )?)?{name}", 4, 0.95),
    (r"(?:released|distributed|published|available|provided) under (?:the |a )?{name}", 4, 0.9),
    (r"(?:subject to|terms of|conditions of) (?:the )?{name}", 3, 0.8),
)
TITLE_FORMS = (*STATEMENTS, (r"(?:under|see) (?:the )?{name}", 2, 0.7), (r"{name}", 1, 0.6))
SHORT_FORMS = (
    SPDX_FORM,
    *((form + r"(?: licen[sc]e)?", priority, confidence) for form, priority, confidence in STATEMENTS),
    (r"(?:under|see) (?:the )?{name} licen[sc]e", 2, 0.7),
    (r"{name} licen[sc]e", 1, 0.6),
    (r"licen[sc]e {name}", 1, 0.6),
)

# Texts of licenses themselves and notices: label, keyword, pattern, priority, confidence.
NOTICES = (
    ("mit", "permission is hereby", r"permission is hereby granted free of charge to any person obtaining a copy", 5, 0.95),
    ("isc", "permission to use", r"permission to use copy modify and or distribute this software for any purpose", 5, 0.95),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms", 5, 0.9),
    ("warranty", "without warranty", r"without warranty of any kind", 2, 0.5),
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)[0-9]{2}", 2, 0.5),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain", 2, 0.6),
    ("proprietary", "proprietary", r"proprietary and confidential", 3, 0.8),
)

# Words without which no rule can match, searched first.
GATE = (b"licen", b"creative commons", b"copyright", b"rights", b"cc", b"spdx", b"under", b"terms", b"permission", b"warranty",
        b"redistribution", b"domain", b"proprietary", b"conditions", b"subject", b"gpl")

# Bytes outside ASCII letters and digits separate words; bytes of other characters belong to them.
_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


@dataclass(frozen=True)
class Rule:
    """One signature; it runs only on texts that contain its keyword."""

    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    confidence: float


def compile_rules() -> list[Rule]:
    """Every name in each form that can hold it, then the notices, highest priority first."""
    tables = ((TITLES, TITLE_FORMS), (SHORT_NAMES, SHORT_FORMS), (PRODUCT_IDS, (SPDX_FORM,)))
    rows = [
        (label, key, form.format(name=f"(?:{name})"), p, c)
        for names, forms in tables
        for label, key, name in names
        for form, p, c in forms
    ]
    rules = [
        Rule(label, key.encode(), re.compile(rf"(?<= )(?:{pattern})(?= )".encode()), priority, confidence)
        for label, key, pattern, priority, confidence in [*rows, *NOTICES]
    ]
    return sorted(rules, key=lambda rule: -rule.priority)


def resolve(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """Drop detections that lie inside one of higher priority, or inside a longer one of the same."""
    kept: list[tuple[int, int, Rule]] = []
    starts: list[int] = []
    reach: list[int] = []
    ordered = sorted(found, key=lambda f: (-f[2].priority, f[0], -f[1]))
    for _, group in groupby(ordered, key=lambda f: f[2].priority):
        furthest = -1
        for start, end, rule in group:
            # How far the detections of higher priority reach that start no later than this one.
            before = bisect_right(starts, start)
            if end > furthest and (before == 0 or end > reach[before - 1]):
                kept.append((start, end, rule))
                furthest = end
        spans = sorted((start, end) for start, end, _ in kept)
        starts, reach = [start for start, _ in spans], list(accumulate((end for _, end in spans), max))
    return kept


def scan_text(text: str, rules: list[Rule]) -> tuple[int, list[int], set[str], set[str], float]:
    """Words of a text, word positions of the fixed phrases, their labels, all labels and a score."""
    words = text.encode().translate(_WORD_BYTES).split()
    line = b" ".join(words)
    if not any(word in line for word in GATE):
        return len(words), [], set(), set(), 0.0
    line = b" %b " % line
    places, fixed = [], set()
    for phrase, label in PHRASES.items():
        at, counted, place = line.find(b" %b " % phrase), 0, 0
        while at >= 0:
            place += line.count(b" ", counted, at)
            places.append(place)
            fixed.add(label)
            at, counted = line.find(b" %b " % phrase, at + 1), at
    found = [
        (*m.span(m.lastgroup or 0), rule) for rule in rules if rule.keyword in line for m in rule.pattern.finditer(line)
    ]
    kept = resolve(found)
    score = max([0.5 if fixed else 0.0, *(rule.confidence for _, _, rule in kept)])
    return len(words), places, fixed, fixed | {rule.label for _, _, rule in kept}, score


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License labels of every whole text, one row for each row of ``docs``.

    Columns: ``doc_id``; ``n_words``; of the fixed phrases ``n_base`` places, ``first_word`` and
    ``last_word`` (positions from 0, null without any) and ``base_labels``; ``labels`` with those of the
    rules too; ``score``, the confidence of the surest detection. Labels are distinct, sorted and
    joined by commas. Null and empty texts have no words. Ties and repeated rows need no care, as
    each row stands alone; other columns are left out.
    """

    def make():
        rules = compile_rules()

        def scan(ids, texts):
            rows = [scan_text(text or "", rules) for text in texts]
            return {
                "doc_id": ids,
                "n_words": [n for n, *_ in rows],
                "n_base": [len(places) for _, places, *_ in rows],
                "first_word": [min(places, default=None) for _, places, *_ in rows],
                "last_word": [max(places, default=None) for _, places, *_ in rows],
                "base_labels": [",".join(sorted(fixed)) for _, _, fixed, *_ in rows],
                "labels": [",".join(sorted(labels)) for *_, labels, _ in rows],
                "score": [score for *_, score in rows],
            }

        return scan

    schema = (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double"
    )
    return map_rows(docs.select(F.col("doc_id").cast("long"), "text"), make, schema)
