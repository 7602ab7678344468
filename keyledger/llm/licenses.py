"""Finds mentions of software and content licenses in texts, with built-in Spark expressions only.

A rule is a regular expression over the lower-case words of a text (single spaces between them). Every match of it holds
a word that begins with the rule's keyword, and the signal of the rule's shape, if that has one (``SIGNALS``). So rules are
tried only in texts with both, and no match is lost. Rules are ordered: of two detections that overlap, one that lies within the other goes, else the one whose
rule comes later.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words whose places are always reported, and the label of each phrase.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Sentences of license texts and file headers: label, keyword, expression. They are tried before all others.
SENTENCES = [
    ("mit", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without"
                      " fee is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", "neither the names? of .{1,200}? may be used to endorse or promote products"),
    ("apache-2.0", "compliance", "you may not use this file except in compliance with the license"),
    ("gpl", "redistribute", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "lesser", "you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("agpl", "affero", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("mpl-2.0", "mozilla", "this source code form is subject to the terms of the mozilla public license v(?:ersion)? 2 0"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "warranty", "this software is provided as is without any express or implied warranty in no event will the"
                         " authors be held liable"),
    ("bsl-1.0", "boost", "distributed under the boost software license version 1 0"),
    ("cc0-1.0", "waived", "has waived all copyright and related or neighboring rights"),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "confidential", "proprietary and confidential"),
    ("public-domain", "domain", "(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
]

# Licenses by name: label, keyword, expression for the name without the word license.
NAMES = [
    ("mit", "mit", "mit"), ("mit", "expat", "expat"), ("mit-0", "mit", "mit no attribution"), ("x11", "x11", "x11"),
    ("isc", "isc", "isc"), ("zlib", "zlib", "zlib(?: libpng)?"), ("libpng", "libpng", "libpng"), ("curl", "curl", "curl"),
    ("bsd", "bsd", "bsd"), ("bsd-2-clause", "bsd", "(?:simplified bsd|bsd 2 clause|2 clause bsd)"),
    ("bsd-2-clause", "freebsd", "freebsd"),
    ("bsd-3-clause", "bsd", "(?:(?:new|modified|revised) bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4-clause", "bsd", "(?:original bsd|bsd 4 clause|4 clause bsd)"), ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)"),
    ("apache", "apache", "apache(?: software)?"), ("apache-1.1", "apache", "apache(?: software)?(?: license)?(?: v(?:ersion)?)? ?1 1"),
    ("apache-2.0", "apache", "apache(?: software)?(?: license)?(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("gpl", "gpl", "(?:gnu )?gpl"), ("gpl", "gnu", "gnu general public"), ("gpl", "general", "general public"),
    ("gpl-2.0", "gpl", "(?:gnu )?gpl(?: ?v| version)? ?2(?: 0)?"), ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-2.0", "general", "(?:gnu )?general public license(?: v(?:ersion)?)? ?2(?: 0)?"),
    ("gpl-3.0", "gpl", "(?:gnu )?gpl(?: ?v| version)? ?3(?: 0)?"), ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    ("gpl-3.0", "general", "(?:gnu )?general public license(?: v(?:ersion)?)? ?3(?: 0)?"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"), ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl", "library", "gnu library general public"), ("lgpl-2.1", "lgpl", "lgpl(?: ?v| version)? ?2 1"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: v(?:ersion)?)? ?2 1"),
    ("lgpl-3.0", "lgpl", "lgpl(?: ?v| version)? ?3(?: 0)?"), ("lgpl-3.0", "lgplv3", "lgplv3"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license(?: v(?:ersion)?)? ?3(?: 0)?"),
    ("agpl", "agpl", "(?:gnu )?agpl"), ("agpl-3.0", "agplv3", "agplv3"), ("agpl-3.0", "agpl", "agpl(?: ?v| version)? ?3(?: 0)?"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: v(?:ersion)?)? ?3(?: 0)?"),
    ("gfdl", "documentation", "gnu free documentation"), ("gfdl", "gfdl", "gfdl"),
    ("mpl", "mozilla", "mozilla public"), ("mpl-1.1", "mozilla", "mozilla public license(?: v(?:ersion)?)? ?1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: v(?:ersion)?)? ?2 0"), ("mpl-2.0", "mpl", "mpl(?: v(?:ersion)?)? ?2 0"),
    ("epl-1.0", "eclipse", "eclipse public license(?: v(?:ersion)?)? ?1 0"), ("epl", "eclipse", "eclipse public"),
    ("epl-2.0", "eclipse", "eclipse public license(?: v(?:ersion)?)? ?2 0"),
    ("cddl", "cddl", "cddl"), ("cddl", "common", "common development and distribution"), ("cpl", "common", "common public"),
    ("eupl", "eupl", "eupl"), ("eupl", "european", "european union public"), ("artistic", "artistic", "artistic"),
    ("artistic-2.0", "artistic", "artistic license 2 0"), ("psf", "python", "python software foundation"),
    ("php", "php", "php"), ("ruby", "ruby", "ruby"), ("postgresql", "postgresql", "postgresql"), ("openssl", "openssl", "openssl"),
    ("bsl-1.0", "boost", "boost(?: software)?"), ("wtfpl", "wtfpl", "wtfpl"), ("unlicense", "unlicense", "the unlicense"),
    ("ofl-1.1", "font", "(?:sil )?open font"), ("ofl-1.1", "ofl", "sil ofl"), ("ms-pl", "microsoft", "microsoft public"),
    ("ms-rl", "microsoft", "microsoft reciprocal"), ("sspl", "server", "server side public"), ("busl", "business", "business source"),
    ("elastic", "elastic", "elastic"), ("odbl", "database", "open (?:data commons open )?database"), ("odbl", "odbl", "odbl"),
    ("cc", "creative", "creative commons"), ("cc0-1.0", "cc0", "cc0(?: 1 0)?"), ("cc0-1.0", "zero", "creative commons zero"),
    ("openrail", "openrail", "openrail(?: m)?"), ("llama", "llama", "llama(?: \\d+)? community"),
]
# Creative Commons licenses by their conditions: short form, and the conditions written out.
NAMES += [("cc-%s%s" % (short, "-" + version if version else ""), keyword,
           name + (" %s" % version.replace(".", " ") if version else ""))
          for short, long in [("by", "attribution"), ("by-sa", "attribution share ?alike"),
                              ("by-nd", "attribution no ?deriv(?:ative)?s"), ("by-nc", "attribution non ?commercial"),
                              ("by-nc-sa", "attribution non ?commercial share ?alike"),
                              ("by-nc-nd", "attribution non ?commercial no ?deriv(?:ative)?s")]
          for version in ("", "2.0", "3.0", "4.0")
          for keyword, name in [("cc", "cc " + short.replace("-", " ")),
                                ("attribution", "(?:creative commons )?%s(?: (?:international|unported))?" % long)]]

# Expressions that a text must match for a name in one of the ``SHAPES`` to be in it.
_OFFERED = "(?:licen[sc]ed|released|distributed|published|available|provided|covered|governed) (?:under|by) "
SIGNALS = {"offered": " " + _OFFERED, "license": " licen[sc]e"}
# What surrounds a name, strongest first, how sure it makes that the text states a license, and its signal.
SHAPES = [
    (_OFFERED + "(?:the )?(?:terms of (?:the )?)?(?:a )?%s(?: (?:public )?licen[sc]e)?", 0.9, "offered"),
    ("%s (?:public )?licen[sc]e", 0.7, "license"),
    ("licen[sc]e (?:is )?(?:the )?%s", 0.6, "license"),
]
# A name with its version needs nothing around it.
VERSIONED = 0.6


def rules() -> list[dict]:
    """All rules in their order."""
    every = [(label, keyword, words, 0.95, None) for label, keyword, words in SENTENCES]
    every += [(label, keyword, shape % name, sure, signal) for shape, sure, signal in SHAPES for label, keyword, name in NAMES]
    every += [(label, keyword, name, VERSIONED, None) for label, keyword, name in NAMES if re.search("\\d\\.\\d$", label)]
    return [{"no": no, "label": label, "keyword": keyword, "pattern": _over_numbered_words(words), "doubt": 1 - sure,
             "signal": signal} for no, (label, keyword, words, sure, signal) in enumerate(every)]


def _over_numbered_words(words: str) -> str:
    """An expression over words as one over numbered words (`` 0:every 1:word 2:so ``)."""
    return " \\d+:(?:%s)(?= )" % re.sub(" (\\??)", lambda space: "(?: \\d+:)?" if space[1] else " \\d+:", words)


def _first_word(match: Column) -> Column:
    return F.substring_index(F.ltrim(match), ":", 1).cast("int")


def _count(text: Column, character: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(character), F.lit("")))


def _fitting(found: Column, signals: Column) -> Column:
    """The rules whose keyword is in ``found`` and whose signal, if any, is in ``signals``."""
    known = F.from_json(F.lit(json.dumps(rules())), "array<struct<no int, label string, keyword string, pattern string, "
                                                    "doubt double, signal string>>")
    return F.filter(known, lambda r: F.array_contains(found, r["keyword"]) & (
        r["signal"].isNull() | F.array_contains(signals, r["signal"])))


def _detections(fitting: Column, numbered: Column) -> Column:
    """Places of the ``fitting`` rules, ordered by start, then the longest, then by rule."""
    def places(rule: Column) -> Column:
        return F.transform(F.regexp_extract_all(numbered, rule["pattern"], F.lit(0)), lambda match: F.struct(
            _first_word(match).alias("start"), (-_first_word(match) - _count(match, ":")).alias("minus_end"),
            rule["no"].alias("no"), rule["label"].alias("label"), rule["doubt"].alias("doubt")))

    return F.array_sort(F.flatten(F.transform(fitting, places)))


def _resolved(detections: Column) -> Column:
    """Labels and remaining doubt after overlaps are settled from left to right. One detection is held back at a time,
    so a text with very many costs no more for each."""
    def settled(state: Column) -> tuple[Column, Column]:
        held = state["held"]
        return (F.when(held.isNull(), state["labels"]).otherwise(F.array_union(state["labels"], F.array(held["label"]))),
                F.when(held.isNull(), state["doubt"]).otherwise(state["doubt"] * held["doubt"]))

    def step(state: Column, new: Column) -> Column:
        held = state["held"]
        apart = held.isNull() | (new["start"] >= -held["minus_end"])
        within = new["minus_end"] >= held["minus_end"]
        labels, doubt = settled(state)
        return F.struct(
            F.when(apart | (~within & (new["no"] < held["no"])), new).otherwise(held).alias("held"),
            F.when(apart, labels).otherwise(state["labels"]).alias("labels"),
            F.when(apart, doubt).otherwise(state["doubt"]).alias("doubt"))

    one = "struct<start int, minus_end int, no int, label string, doubt double>"
    start = F.struct(F.lit(None).cast(one).alias("held"), F.array().cast("array<string>").alias("labels"),
                     F.lit(1.0).alias("doubt"))
    return F.aggregate(detections, start, step, lambda state: F.struct(
        settled(state)[0].alias("labels"), settled(state)[1].alias("doubt")))


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with what their whole texts say about licenses.

    New columns: ``n_words``; ``n_base``, ``first_word`` and ``last_word``, the places of ``PHRASES`` (how many, the
    smallest and the largest, counted in words from 0); ``base_labels`` and ``labels``, sorted arrays of the phrases'
    labels and of those plus the rules' own; ``score``, from 0 (nothing found) towards 1 (surely licensed).

    Words are runs of ASCII letters, digits and all other characters beyond ASCII; upper-case ASCII letters count as
    lower-case ones. Null and empty texts have no words, empty arrays and null places. Every row is judged by itself,
    so repeated rows give repeated results. A column of ``docs`` that has the name of a new one is replaced.
    """
    def c(name: str) -> Column:
        return F.col("__license_" + name)

    capitals = "".join(map(chr, range(65, 91)))
    words = F.trim(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", " "))
    keywords = F.lit(sorted({r["keyword"] for r in rules()} | {"license"}))
    signals = F.array_compact(F.array(*[F.when(F.rlike(c("lower"), F.lit(words)), name) for name, words in SIGNALS.items()]))
    numbered = F.concat(F.array_join(F.transform(
        c("words"), lambda word, i: F.concat(F.lit(" "), i.cast("string"), F.lit(":"), word)), ""), F.lit(" "))
    base = _over_numbered_words("(?:%s)" % "|".join(PHRASES))
    names = F.create_map(*[F.lit(x) for pair in PHRASES.items() for x in pair])
    none = F.array().cast("array<string>")
    steps = [
        {"text": words},
        # lower-cases more than ASCII letters, which only lets a few rules more be tried
        {"lower": F.concat(F.lit(" "), F.lower(c("text")), F.lit(" "))},
        {"found": F.filter(keywords, lambda keyword: F.contains(c("lower"), F.concat(F.lit(" "), keyword)))},
        {"fitting": F.when(F.size(c("found")) > 0, _fitting(c("found"), signals))},
        {"words": F.when((F.size(c("fitting")) > 0) | F.array_contains(c("found"), "license"),
                         F.split(F.translate(c("text"), capitals, capitals.lower()), " "))},
        {"numbered": F.when(c("words").isNotNull(), numbered)},
        {"base": F.when(F.array_contains(c("found"), "license"), F.regexp_extract_all(c("numbered"), F.lit(base), F.lit(0))),
         "rules": _resolved(_detections(c("fitting"), c("numbered")))},
        {"starts": F.transform(c("base"), _first_word),
         "phrases": F.coalesce(F.array_sort(F.array_distinct(F.transform(
             c("base"), lambda m: names[F.regexp_replace(F.ltrim(m), "\\d+:", "")]))), none)},
    ]
    out = docs
    for step in steps:
        out = out.withColumns({"__license_" + name: value for name, value in step.items()})
    results = {
        "n_words": F.when(c("text") == "", 0).otherwise(_count(c("text"), " ") + 1).cast("long"),
        "n_base": F.coalesce(F.size(c("base")), F.lit(0)).cast("long"),
        "first_word": F.array_min(c("starts")).cast("long"), "last_word": F.array_max(c("starts")).cast("long"),
        "base_labels": c("phrases"),
        "labels": F.array_sort(F.array_union(c("phrases"), F.coalesce(c("rules")["labels"], none))),
        "score": F.coalesce(1 - c("rules")["doubt"], F.lit(0.0)),
    }
    return out.select(*[c for c in docs.columns if c not in results], *[v.alias(n) for n, v in results.items()])
