"""Find license notices in texts by ordered signature rules.

A text is read as its words. A rule is a regular expression over the words, joined by
single spaces, with a label, a priority and the keywords that every match contains.
A rule runs only on texts that have all its keywords, which rules out almost all
texts without running any expression. Where matches overlap, one that lies within a match of
higher priority is dropped: a license named inside a full notice is not a finding of
its own. Everything runs as built-in expressions, without a shuffle.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict, dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What separates words: all ASCII but letters and digits.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
PLACE = "start:long,end:long,label:string"
NOTICE = f"{PLACE},priority:int,weight:double"


@dataclass(frozen=True)
class Rule:
    """``pattern`` is a regular expression over words joined by single spaces, without groups that capture."""
    label: str
    pattern: str
    keywords: tuple[str, ...]  # words of every match, the rarest first
    priority: int  # 1 is the highest
    weight: float  # how surely a match tells that the text carries this license


# Plain phrases, which are reported wherever they stand.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Label, the license's name as a regular expression over words, and words that every form of the name contains.
NAMES = [
    ("afl", "academic free license(?: v? ?[0-9] [0-9])?", "academic license"),
    ("agpl-3", "(?:gnu )?affero general public license(?: (?:version |v ?)?3(?: 0)?)?", "affero"),
    ("apache-1.1", "apache (?:software )?license (?:version |v ?)?1 1", "apache license"),
    ("apache-2.0", "apache (?:software )?license(?: (?:version |v ?)?2(?: 0)?)?", "apache license"),
    ("artistic", "artistic license(?: (?:version |v ?)?[12](?: 0)?)?", "artistic license"),
    ("beerware", "beerware license", "beerware"),
    ("bsd-2-clause", "(?:simplified bsd|bsd 2 clause|2 clause bsd) license", "bsd"),
    ("bsd-2-clause", "freebsd license", "freebsd"),
    ("bsd-3-clause", "(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd) license", "bsd"),
    ("bsd", "(?:original |4 clause )?bsd(?: style)? license", "bsd"),
    ("bsl-1.0", "boost software license(?: (?:version |v ?)?1(?: 0)?)?", "boost license"),
    ("busl", "business source license(?: 1 1)?", "business source license"),
    ("cddl", "common development and distribution license(?: 1 [01])?", "distribution license"),
    ("cpl", "common public license(?: 1 0)?", "common license"),
    ("epl", "eclipse public license(?: (?:version |v ?)?[12] 0)?", "eclipse license"),
    ("eupl", "european union public licen[cs]e(?: (?:version |v ?)?1 [012])?", "european union public"),
    ("gfdl", "(?:gnu )?free documentation license(?: (?:version |v ?)?1 [0-3])?", "documentation license"),
    ("lgpl", "(?:gnu )?(?:lesser|library) general public license(?: (?:version |v ?)?[23](?: [01])?)?", "general license"),
    ("gpl-2", "(?:gnu )?general public license (?:version |v ?)?2(?: 0)?", "general license"),
    ("gpl-3", "(?:gnu )?general public license (?:version |v ?)?3(?: 0)?", "general license"),
    ("gpl", "gnu general public license", "gnu"),
    ("isc", "isc license", "isc"),
    ("lppl", "latex project public license", "latex"),
    ("mit", "mit license", "mit license"),
    ("mit", "expat license", "expat"),
    ("mit", "x11 license", "x11"),
    ("mpl", "mozilla public license(?: (?:version |v ?)?[12] [01])?", "mozilla"),
    ("ms-pl", "microsoft public license", "microsoft"),
    ("ms-rl", "microsoft reciprocal license", "microsoft"),
    ("ncsa", "(?:university of illinois )?ncsa (?:open source )?license", "ncsa"),
    ("odbl", "open (?:data commons open )?database license", "database license"),
    ("odc-by", "open data commons attribution license", "commons attribution license"),
    ("ofl", "(?:sil )?open font license(?: (?:version |v ?)?1 1)?", "font license"),
    ("openssl", "openssl license", "openssl"),
    ("osl", "open software license(?: 3 0)?", "open software license"),
    ("php", "php license(?: 3 01)?", "php"),
    ("psf", "python software foundation license", "python foundation"),
    ("psf", "psf license", "psf"),
    ("public-domain", "public domain", "domain public"),
    ("qpl", "q public license", "q license"),
    ("rail", "(?:open ?|responsible ai )rail(?: m)? license", "rail"),
    ("sspl", "server side public license", "server license"),
    ("unlicense", "unlicense", "unlicense"),
    ("upl", "universal permissive license", "permissive license"),
    ("w3c", "w3c (?:software )?(?:notice and )?license", "w3c"),
    ("wtfpl", "do what the fuck you want to public license", "fuck public"),
    ("zlib", "zlib(?: libpng)? license", "zlib"),
    ("zpl", "zope public license", "zope"),
]

# The conditions of a Creative Commons license, short and in full.
CONDITIONS = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s"}
for kind in ("by", "by-sa", "by-nc", "by-nd", "by-nc-sa", "by-nc-nd"):
    parts = kind.split("-")
    NAMES += [(f"cc-{kind}", f"cc {' '.join(parts)}(?: [1-4] 0)?", f"cc {parts[-1]}"),
              (f"cc-{kind}", f"creative commons {' '.join(map(CONDITIONS.get, parts))}(?: [1-4] 0)?", "creative commons")]
NAMES += [("cc0", "cc0(?: 1 0)?", "cc0"), ("cc0", "creative commons zero(?: 1 0)?", "creative commons zero")]

# Forms in which a name is used: before and after it, a keyword of the form, priority and weight.
FORMS = [
    ("(?:is |are |been |re)?licensed(?: to you)? under (?:the )?(?:terms of )?(?:the )?(?:an? )?", "", "licensed", 1, 1.0),
    ("(?:released|distributed|published|available|provided|offered) under (?:the )?(?:terms of )?(?:the )?(?:an? )?", "", "", 1, 1.0),
    ("(?:see|read|accept|subject to|according to|terms of) (?:the )?(?:terms of )?(?:the )?", "", "", 2, 0.6),
    ("", " for (?:more|further) details", "details", 2, 0.6),
    ("", "", "", 3, 0.4),
]

# Notices that name no license: label, pattern, keywords, priority, weight.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy", ("permission", "hereby", "granted"), 1, 1.0),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", ("permission", "distribute", "purpose"), 1, 1.0),
    ("bsd", "redistribution and use in source and binary forms with or without modification", ("redistribution", "binary"), 1, 1.0),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms", ("free", "redistribute"), 1, 1.0),
    ("zlib", "this software is provided as is without any express or implied warranty", ("implied", "warranty"), 2, 0.6),
    ("unlicense", "this is free and unencumbered software released into the public domain", ("unencumbered",), 1, 1.0),
    ("public-domain", "(?:dedicated to|released into|placed in) the public domain", ("domain", "public"), 1, 1.0),
    ("spdx", "spdx license identifier [^ ]+(?: [0-9]+)*", ("spdx", "identifier"), 1, 1.0),
    ("copyright", "copyright (?:c )?(?:19|20)[0-9][0-9](?: (?:19|20)[0-9][0-9])*", ("copyright",), 3, 0.4),
    ("copyright", "copyright (?:c )?by [^ ]+", ("copyright",), 3, 0.4),
    ("proprietary", "(?:confidential and proprietary|proprietary and confidential)", ("proprietary", "confidential"), 1, 1.0),
    ("proprietary", "without (?:the )?(?:prior |express )*written (?:permission|consent)", ("written", "without"), 2, 0.6),
]


def default_rules() -> list[Rule]:
    """Every form with every name, and the notices: some 300 rules."""
    rules = [Rule(*notice) for notice in NOTICES]
    for label, name, words in NAMES:
        for before, after, word, priority, weight in FORMS:
            rules.append(Rule(label, before + name + after, (*words.split(" "), *word.split()), priority, weight))
    return rules


def _once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _empty(kind: str) -> Column:
    return F.array().cast(f"array<struct<{kind}>>")


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _matches(text: Column, pattern: Column) -> Column:
    """``start, end`` of all places where a pattern matches whole words of a text, which has a space at either end."""
    # Every piece reaches from the end of the match before it (\G, so that no search starts anywhere else) to its own end.
    piece = F.concat(F.lit(r"(?s)\G(.*?) (?:"), pattern, F.lit(")(?= )"))
    sizes = F.zip_with(F.regexp_extract_all(text, piece, F.lit(1)), F.regexp_extract_all(text, piece, F.lit(0)),
                       lambda before, whole: F.struct(_spaces(before).alias("before"), _spaces(whole).alias("whole")))
    start = F.struct(F.lit(0).cast("long").alias("at"), _empty("start:long,end:long").alias("places"))
    return F.aggregate(sizes, start, lambda done, size: F.struct(
        (done["at"] + size["whole"]).alias("at"),
        F.array_append(done["places"], F.struct((done["at"] + size["before"]).alias("start"),
                                                (done["at"] + size["whole"]).alias("end"))).alias("places")),
        lambda done: done["places"])


def _phrase_places(text: Column, phrases: dict[str, str]) -> Column:
    def places(phrase: str, label: str) -> Column:
        found = F.transform(_matches(text, F.lit(phrase)), lambda m: F.struct(m["start"], m["end"], F.lit(label).alias("label")))
        return F.when(F.contains(text, F.lit(f" {phrase} ")), found).otherwise(_empty(PLACE))
    return F.flatten(F.array(*[places(*p) for p in phrases.items()]))


def _outermost(found: Column) -> Column:
    """The matches that lie in no match of higher priority, by start."""
    # Sorted by start, the longest first, what contains a match comes before it: the furthest end of each priority decides.
    order = F.transform(found, lambda m: F.struct(m["start"], (-m["end"]).alias("back"), m["priority"], m["label"], m["weight"]))
    start = F.struct(*[F.lit(0).cast("long").alias(f"end{p}") for p in (1, 2)], _empty(NOTICE).alias("kept"))

    def step(done: Column, m: Column) -> Column:
        end, priority = -m["back"], m["priority"]
        inside = ((priority > 1) & (end <= done["end1"])) | ((priority > 2) & (end <= done["end2"]))
        match = F.struct(m["start"], end.alias("end"), m["label"], priority, m["weight"])
        return F.struct(*[F.when(priority == p, F.greatest(done[f"end{p}"], end)).otherwise(done[f"end{p}"]).alias(f"end{p}")
                          for p in (1, 2)],
                        F.when(inside, done["kept"]).otherwise(F.array_append(done["kept"], match)).alias("kept"))

    return F.aggregate(F.array_sort(order), start, step, lambda done: done["kept"])


def _notices(text: Column, seen: Column, rules: list[Rule]) -> Column:
    """What the rules find whose keywords are all among ``seen``."""
    by_keyword: dict[str, list[dict]] = {}
    for r in rules:
        by_keyword.setdefault(r.keywords[0], []).append(asdict(r))
    # One literal, which Spark reads once.
    table = F.from_json(F.lit(json.dumps(by_keyword)), "map<string, array<struct<label: string, pattern: string,"
                        " keywords: array<string>, priority: int, weight: double>>>")
    gated = F.flatten(F.transform(F.array_intersect(seen, F.map_keys(table)), lambda k: table[k]))
    gated = F.filter(gated, lambda r: F.size(F.array_except(r["keywords"], seen)) == 0)
    # A plain search is cheaper than one that notes places, and most rules find nothing.
    gated = F.filter(gated, lambda r: F.regexp_like(text, F.concat(F.lit(" (?:"), r["pattern"], F.lit(") "))))
    return _outermost(F.flatten(F.transform(gated, lambda r: F.transform(
        _matches(text, r["pattern"]), lambda m: F.struct(m["start"], m["end"], r["label"], r["priority"], r["weight"])))))


def scan_licenses(documents: DataFrame, rules: list[Rule] | None = None, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """License notices in every text of ``doc_id, text``.

    Returns ``doc_id, n_words, phrases, notices``: ``phrases`` has ``start, end, label`` of every
    place of a plain phrase, and ``notices`` also ``priority`` and ``weight`` of the rules'
    matches that no match of higher priority contains. Places count words from 0, ends are
    exclusive. Only A-Z is lower-cased. Null and empty texts have no words and no notices. Equal
    matches of several rules with one priority are all reported. Repeated rows are scanned
    again, other columns are ignored, and an empty table gives an empty result. Rules have
    priorities 1 to 3.
    """
    rules = default_rules() if rules is None else rules
    keywords = F.lit(sorted({k for r in rules for k in r.keywords} | {p.split(" ")[0] for p in phrases}))
    lowered = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)

    def scan(words: Column, seen: Column) -> Column:
        return _once(F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")), lambda text: F.struct(
            _phrase_places(text, phrases).alias("phrases"), _notices(text, seen, rules).alias("notices")))

    def read(words: Column) -> Column:
        nothing = F.struct(_empty(PLACE).alias("phrases"), _empty(NOTICE).alias("notices"))
        found = _once(F.array_intersect(words, keywords), lambda seen: F.when(F.size(seen) > 0, scan(words, seen)).otherwise(nothing))
        return F.struct(F.size(words).cast("long").alias("n_words"), found.alias("found"))

    scanned = _once(F.array_remove(F.split(lowered, _GAPS, -1), ""), read)
    # Exploding one element keeps the scan from being repeated for every column made of it.
    return documents.select("doc_id", F.explode(F.array(scanned)).alias("read")).select("doc_id", "read.n_words", "read.found.*")


def labels(*findings: Column) -> Column:
    """The different labels of columns of findings, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.concat(*[f["label"] for f in findings]))), ",")


def score(notices: Column) -> Column:
    """How surely a text carries a license (0 to 1): one minus the chance that all its notices mislead."""
    return 1 - F.aggregate(notices, F.lit(1.0), lambda left, m: left * (1 - m["weight"]))
