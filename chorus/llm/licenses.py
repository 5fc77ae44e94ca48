"""Finding licence statements in texts.

A keyword test picks the texts that can hold a statement at all. Their words are then matched by
ordered rules: each has a keyword that must occur, a regular expression over the words, a priority
and a label. Where detections cross, they are taken by priority, then from left to right, and each gives
way to those that stay before it. Of what is left, one that lies inside another gives way to it.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.llm.common import stored, whole

_NOT_WORD = r"\x00-\x2F\x3A-\x60\x7B-\x7F"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that always give their label, wherever their words stand together.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Licences as ``(label, keyword, expression)`` of their names in lower-case words. Every match holds the keyword.
LICENSES = (
    ("mit", "mit", "mit(?: expat)?"),
    ("mit", "expat", "expat"),
    ("mit-0", "mit", "mit 0|mit no attribution"),
    ("x11", "x11", "x11"),
    ("apache-2", "apache", "apache(?: software)?(?: license)?(?: version)? v?2(?: 0)?"),
    ("apache", "apache", "apache(?: software)?"),
    ("gpl-2", "general", "gnu general public(?: license)?(?: version| v)? v?2(?: 0)?"),
    ("gpl-3", "general", "gnu general public(?: license)?(?: version| v)? v?3(?: 0)?"),
    ("gpl", "general", "(?:gnu )?general public"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public"),
    ("lgpl", "library", "(?:gnu )?library general public"),
    ("agpl", "affero", "(?:gnu )?affero general public"),
    ("bsd-0", "0bsd", "0bsd"),
    ("bsd-2", "bsd", "bsd 2 clause|2 clause bsd|simplified bsd"),
    ("bsd-2", "freebsd", "freebsd"),
    ("bsd-3", "bsd", "bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd"),
    ("bsd-4", "bsd", "bsd 4 clause|4 clause bsd|original bsd"),
    ("bsd", "bsd", "bsd"),
    ("mpl-2", "mozilla", "mozilla public(?: license)?(?: version| v)? v?2(?: 0)?"),
    ("mpl", "mozilla", "mozilla public"),
    ("mpl-2", "mpl", "mpl(?: version| v)? v?2(?: 0)?"),
    ("mpl", "mpl", "mpl(?: 1 [01])?"),
    ("epl", "eclipse", "eclipse public"),
    ("epl", "epl", "epl(?: [12] 0)?"),
    ("cddl", "distribution", "common development and distribution"),
    ("cddl", "cddl", "cddl(?: 1 [01])?"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("boost", "boost", "boost(?: software)?"),
    ("boost", "bsl", "bsl 1 0"),
    ("busl", "busl", "busl(?: 1 1)?"),
    ("busl", "business", "business source"),
    ("sspl", "sspl", "sspl(?: 1 0)?"),
    ("sspl", "server", "server side public"),
    ("artistic", "artistic", "artistic(?: [12] 0)?"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("unlicense", "unlicense", "unlicense"),
    ("ofl", "font", "sil open font"),
    ("ofl", "ofl", "ofl(?: 1 [01])?"),
    ("odbl", "database", "open (?:data commons open )?database"),
    ("odbl", "odbl", "odbl(?: 1 0)?"),
    ("gfdl", "documentation", "(?:gnu )?free documentation"),
    ("gfdl", "gfdl", "gfdl(?: 1 [1-3])?"),
    ("eupl", "union", "european union public"),
    ("eupl", "eupl", "eupl(?: 1 [0-2])?"),
    ("ms-pl", "microsoft", "microsoft public"),
    ("ms-pl", "ms", "ms pl"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa(?: open source)?"),
    ("python", "python", "python(?: software foundation)?(?: 2 0)?"),
    ("python", "psf", "psf(?: 2 0)?"),
    ("php", "php", "php(?: 3 01?)?"),
    ("postgresql", "postgresql", "postgresql"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "by", "(?:cc|creative commons) by(?: [1-4] 0)?"),
    ("cc-by", "attribution", "(?:cc|creative commons) attribution(?: [1-4] 0)?"),
    ("cc-by-sa", "sa", "cc by sa(?: [1-4] 0)?"),
    ("cc-by-sa", "attribution", "creative commons attribution share ?alike(?: [1-4] 0)?"),
    ("cc-by-nd", "nd", "cc by nd(?: [1-4] 0)?"),
    ("cc-by-nd", "attribution", "creative commons attribution no ?deriv(?:ative)?s(?: [1-4] 0)?"),
    ("cc-by-nc", "nc", "cc by nc(?: [1-4] 0)?"),
    ("cc-by-nc", "attribution", "creative commons attribution non ?commercial(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "nc", "cc by nc sa(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "attribution", "creative commons attribution non ?commercial share ?alike(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "nc", "cc by nc nd(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "attribution", "creative commons attribution non ?commercial no ?deriv(?:ative)?s(?: [1-4] 0)?"),
)

#: Names that state a licence even on their own, in the same form.
ACRONYMS = (
    ("gpl-2", "gpl", "(?:gnu )?gpl(?: version| v)? v?2(?: 0)?(?: only| or later)?"),
    ("gpl-2", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3", "gpl", "(?:gnu )?gpl(?: version| v)? v?3(?: 0)?(?: only| or later)?"),
    ("gpl-3", "gplv3", "(?:gnu )?gplv3"),
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl(?:(?: version| v)? v?[23](?: [01])?)?(?: only| or later)?"),
    ("lgpl", "lgplv2", "(?:gnu )?lgplv2(?: 1)?"),
    ("lgpl", "lgplv3", "(?:gnu )?lgplv3"),
    ("agpl", "agpl", "(?:gnu )?agpl(?:(?: version| v)? v?3(?: 0)?)?(?: only| or later)?"),
    ("agpl", "agplv3", "(?:gnu )?agplv3"),
)

#: Ways to state a licence, from the most to the least explicit; ``{0}`` is its name.
#: The last two share a priority: in a list of licences, only the order of the words tells them apart.
STATEMENTS = (
    "spdx license identifier {0}",
    "(?:is|are) (?:hereby )?(?:licensed|released|distributed|published) under (?:the )?(?:terms of (?:the )?)?{0}(?: licen[sc]e)?",
    "(?:licensed|relicensed|dual licensed) under (?:the )?(?:terms of (?:the )?)?{0}(?: licen[sc]e)?",
    "(?:released|distributed|published|available|provided) under (?:the )?(?:terms of (?:the )?)?{0}(?: licen[sc]e)?",
    "(?:under|by) the terms (?:and conditions )?of the {0}(?: licen[sc]e)?",
    "subject to the (?:terms of the )?{0}(?: licen[sc]e)?",
    "governed by the {0}(?: licen[sc]e)?",
    "licen[sc]e {0}",
    "{0} licen[sc]e",
)

#: Statements without such a name, among them sentences of licence texts: ``(label, keyword, expression)``.
NOTICES = (
    ("all-rights-reserved", "rights", "all rights(?: are)? reserved"),
    ("public-domain", "domain", "(?:released |placed |dedicated )?(?:in|into|to) the public domain"),
    ("no-commercial-use", "commercial", "(?:not for|no|non) commercial use(?: only)?"),
    ("no-redistribution", "redistribution", "(?:no redistribution|redistribution (?:is )?(?:prohibited|forbidden|not permitted))"),
    ("proprietary", "proprietary", "proprietary and confidential|confidential and proprietary"),
    ("mit", "hereby", "permission is hereby granted free of charge(?: to any person obtaining a copy)?"),
    ("boost", "hereby", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ofl", "hereby", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("isc", "hereby", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby", "without fee and without a written agreement is hereby granted"),
    ("x11", "consortium", "the name of the x consortium shall not be used"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3", "endorse", "names of its contributors may be used to endorse or promote products"),
    ("bsd-4", "advertising", "all advertising materials mentioning features or use of this software must display"),
    ("apache-2", "compliance", "you may not use this file except in compliance with the license"),
    ("apache-2", "writing", "unless required by applicable law or agreed to in writing software distributed under the license"),
    ("gpl-2", "general", "general public license as published by the free software foundation(?: either)? version 2"),
    ("gpl-3", "general", "general public license as published by the free software foundation(?: either)? version 3"),
    ("lgpl", "lesser", "lesser general public license as published by the free software foundation(?: either)? version [23]"),
    ("agpl", "affero", "affero general public license as published by the free software foundation(?: either)? version 3"),
    ("zlib", "altered", "altered source versions must be plainly marked as such"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("cc0", "waived", "waived all copyright and related or neighboring rights"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("openssl", "openssl", "this product includes software developed by the openssl project"),
    ("beerware", "beer", "you can buy me a beer in return"),
)

#: Matches every text in which any rule or phrase can match, written in any case and with any separators.
_CAN_MATCH = (r"(?i)licen[sc]|spdx|under|terms|subject|governed|cc[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+by|gpl|"
              + "|".join(sorted({keyword for _, keyword, _ in NOTICES})))


def rules(spark: SparkSession) -> DataFrame:
    """``keyword, expression, priority, label, base``: the phrases, then all statements in order."""
    rows = [(phrase.split()[-1], phrase, 0, label, True) for phrase, label in PHRASES.items()]
    for rank, statement in enumerate(STATEMENTS, 1):
        rank = min(rank, len(STATEMENTS) - 1)
        rows += [(key, statement.format(f"(?:{name})"), rank, label, False) for label, key, name in LICENSES + ACRONYMS]
    rows += [(key, text, len(STATEMENTS) + 1, label, False) for label, key, text in ACRONYMS + NOTICES]
    names = ("keyword", "expression", "priority", "label", "base")
    table = F.from_json(F.lit(json.dumps([dict(zip(names, row)) for row in rows])),
                        "array<struct<keyword: string, expression: string, priority: int, label: string, base: boolean>>")
    return spark.range(1).select(F.inline(table))


def _words(text: Column) -> Column:
    """The words of a text in lower case (A-Z only), each after one space, and a space at the end."""
    lower = F.translate(text, _UPPER, _LOWER)
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(lower, f"[{_NOT_WORD}]+", " ")), F.lit(" "))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def detections(texts: DataFrame) -> DataFrame:
    """Every match of every rule in ``texts`` (``id`` and ``words``): ``id, start, end, priority, label, base``.

    Places count words from 0; ``end`` is the place after the last word.
    """
    table = rules(texts.sparkSession)
    keywords = sorted({r[0] for r in table.select("keyword").distinct().collect()})  # of the rules, not of the texts
    found_keys = F.array_distinct(F.regexp_extract_all("words", F.lit(f" ({'|'.join(keywords)})(?= )"), F.lit(1)))
    # A phrase as a whole word run: a space before it and, not taken in, one after it.
    table = F.broadcast(table.withColumn("expression", F.concat(F.lit(" (?:"), "expression", F.lit(")(?= )"))))
    rows = texts.withColumn("keyword", F.explode(found_keys)).join(table, "keyword").where(F.expr("words rlike expression"))
    matches = F.regexp_extract_all("words", F.col("expression"), F.lit(0))
    gaps = F.expr("split(words, expression)")
    rows = rows.select("id", "priority", "label", "base", "expression", F.posexplode(F.arrays_zip(
        F.transform(gaps, _spaces).alias("gap"), F.transform(matches, _spaces).alias("size"))).alias("at", "match"))
    before = Window.partitionBy("id", "expression", "label").orderBy("at")
    end = F.sum(F.col("match.gap") + F.coalesce("match.size", F.lit(0))).over(before)
    return rows.withColumn("end", end).where("match.size is not null").select(
        "id", (F.col("end") - F.col("match.size")).alias("start"), "end", "priority", "label", "base")


def resolved(found: DataFrame) -> DataFrame:
    """The detections that remain when overlaps are resolved: ``id, start, end, priority, label``."""
    ordered = Window.partitionBy("id").orderBy("start", "end")
    reached = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    first = F.when(reached > F.col("start"), 0).otherwise(1)  # of those that overlap, directly or through others
    runs = found.withColumn("_first", first).withColumn("_run", F.sum("_first").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    runs = runs.groupBy("id", "_run").agg(F.sort_array(F.collect_set(F.struct("priority", "start", "end", "label"))).alias("all"))

    def cross(a: Column, b: Column) -> Column:
        return (((a["start"] < b["start"]) & (b["start"] < a["end"]) & (a["end"] < b["end"]))
                | ((b["start"] < a["start"]) & (a["start"] < b["end"]) & (b["end"] < a["end"])))

    def holds(a: Column, b: Column) -> Column:
        same = (a["start"] == b["start"]) & (a["end"] == b["end"])
        return (a["start"] <= b["start"]) & (a["end"] >= b["end"]) & (~same | (a < b))

    left = F.aggregate("all", F.filter("all", lambda _: F.lit(False)), lambda stay, x: F.when(
        F.exists(stay, lambda a: cross(a, x)), stay).otherwise(F.concat(stay, F.array(x))))
    runs = runs.select("id", left.alias("left"))
    outer = F.filter("left", lambda x: ~F.exists("left", lambda a: holds(a, x)))
    return runs.select("id", F.inline(outer))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licence statements of every row of ``docs``.

    Returns ``doc_id, n_words, n_base`` (places of the fixed phrases), ``first_word, last_word`` (their
    smallest and largest start, null without any), ``base_labels, labels`` (distinct, sorted, joined by
    commas; the latter with those of all remaining detections) and ``score``, the share of the words
    that remaining detections cover. Null texts are empty; repeated rows get equal results.
    """
    text = whole()
    can_match = text.rlike(_CAN_MATCH)
    n_words = F.regexp_count(text, F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")).cast("long")
    ids = F.struct(F.coalesce("doc_id", F.lit(0)), F.xxhash64(text))
    rows = stored(docs.select("doc_id", ids.alias("id"), n_words.alias("n_words"),
                              F.when(can_match, _words(text)).alias("words")), "license-words")
    found = stored(detections(rows.where("words is not null").select("id", "words").dropDuplicates(["id"])),
                   "license-detections")
    base = found.where("base").groupBy("id").agg(
        F.count("*").alias("n_base"), F.min("start").alias("first_word"), F.max("start").alias("last_word"),
        F.collect_set("label").alias("_base"))
    left = resolved(found).groupBy("id").agg(
        F.collect_set("label").alias("_labels"), F.sum(F.col("end") - F.col("start")).alias("_covered"))
    joined = lambda labels: F.array_join(F.sort_array(labels), ",")
    none = F.array().cast("array<string>")
    rows = rows.select("doc_id", "id", "n_words").join(base, "id", "left").join(left, "id", "left")
    base_labels, labels = F.coalesce("_base", none), F.coalesce("_labels", none)
    covered = F.coalesce("_covered", F.lit(0)) / F.greatest("n_words", F.lit(1))
    return rows.select("doc_id", "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
                       joined(base_labels).alias("base_labels"), joined(F.array_union(base_labels, labels)).alias("labels"),
                       F.least(covered, F.lit(1.0)).alias("score"))
