"""Find the licence of every file from notices, licence files and folders above.

Notices and whole licence files are compared with known wordings by the cosine
of their TF-IDF weights. A file without a notice of its own takes the licence
of the nearest folder above it that holds a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm.storage import stored

MIN_COSINE = 0.5
_WINDOWS = (1, 2, 4, 20)  # a notice may run on: lines read together from one that speaks of a licence

_PERMISSION = "to any person obtaining a copy of this software and associated documentation files"
_BSD = "redistribution and use in source and binary forms"
_BETWEEN = (r"(?: (?:gnu|public|license|as|published|by|the|free|software|foundation|either|only|version|v))"
            r"{0,12}+ ")


def _versioned(names: str, version: str) -> str:
    """Pattern of a licence's name with its version after or before it."""
    number = version.removesuffix(".0").replace(".", r"\.") + (r"(?:\.0)?" if version.endswith(".0") else "")
    return (rf"\b(?:{names}){_BETWEEN}{number}(?= |$)"
            rf"|\bversion {number}(?: or (?:any )?later)? of the (?:gnu )?(?:{names})(?= |$)")


def _named(name: str) -> str:
    """Pattern of a licence with a short name that can also be a common word."""
    return rf"\b{name} license|\blicensed?(?: identifier)?(?: under)?(?: the)? {name}(?= |$)"


_GPL = r"(?:general public license|gplv?)"
# Per licence: its title, and a pattern of the words that tell it from its neighbours (name,
# version, variant), which holds for a text's terms in lower case with single spaces.
LICENCES = {
    "Apache-2.0": ("Apache License, Version 2.0", _versioned("apache", "2.0")),
    "MIT": ("MIT License", f"{_named('mit')}|{_PERMISSION}"),
    "ISC": ("ISC License", f"{_named('isc')}|with or without fee is hereby granted provided"),
    "BSD-2-Clause": ("BSD 2-Clause License", r"\bbsd 2 clause|\b(?:2|two) clause bsd|\bsimplified bsd"
                     rf"|^(?!.*(?:endorse or promote|acknowledg)).*{_BSD}.* this software is provided"),
    "BSD-3-Clause": ("BSD 3-Clause License", r"\bbsd 3 clause|\b(?:3|three) clause bsd"
                     rf"|\b(?:new|modified|revised) bsd|^(?!.*acknowledg).*{_BSD}.* endorse or promote"),
    "Unlicense": ("The Unlicense", r"\bunlicense\b|free and unencumbered software"),
    "CC0-1.0": ("Creative Commons CC0 1.0 Universal", r"\bcc 0(?= |$)|\bcommons zero\b"),
} | {
    f"GPL-{v}": (f"GNU General Public License, version {v.removesuffix('.0')}",
                 _versioned(rf"(?<!lesser |library |affero ){_GPL}", v)) for v in ("2.0", "3.0")
} | {
    f"LGPL-{v}": (f"GNU {kind} General Public License, version {v.removesuffix('.0')}",
                  _versioned(rf"(?:lesser|library) {_GPL}|lgplv?", v))
    for v, kind in (("2.0", "Library"), ("2.1", "Lesser"), ("3.0", "Lesser"))
} | {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", _versioned(rf"affero {_GPL}|agplv?", "3.0")),
} | {
    f"GFDL-{v}": (f"GNU Free Documentation License, Version {v}",
                  _versioned("free documentation license|gfdlv?", v)) for v in ("1.1", "1.2", "1.3")
} | {
    f"MPL-{v}": (f"Mozilla Public License, Version {v}", _versioned("mozilla|mplv?", v)) for v in ("1.1", "2.0")
} | {
    f"CC-{short}-{v}": (f"Creative Commons {title} {v}", _versioned(
        rf"(?:(?:cc|commons|licenses?) by|attribution){variant}", v))
    for short, title, variant in (
        ("BY", "Attribution", ""), ("BY-SA", "Attribution-ShareAlike", " (?:sa|share ?alike)"),
        ("BY-ND", "Attribution-NoDerivatives", " (?:nd|no ?deriv[a-z]*)"),
        ("BY-NC", "Attribution-NonCommercial", " (?:nc|non ?commercial)"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", " (?:nc|non ?commercial) (?:sa|share ?alike)"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives",
         " (?:nc|non ?commercial) (?:nd|no ?deriv[a-z]*)"))
    for v in ("2.0", "2.5", "3.0", "4.0")
}
# Wordings by which texts name their licence: short notices, then what longer ones and licence files say.
TEMPLATES = [
    *((name, wording) for name, (title, _) in LICENCES.items()
      for wording in (title, f"Licensed under the {title}", f"Licensed under {name.replace('-', ' ')}")),
    ("Apache-2.0", "Apache License Version 2.0 Terms and Conditions for use, reproduction, and distribution"),
    ("MIT", "Released under the MIT License"),
    ("MIT", f"Permission is hereby granted, free of charge, {_PERMISSION}, "
            "to deal in the software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without "
            "fee is hereby granted, provided that the above copyright notice and this permission notice appear"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    *((f"{short}-{v}", "This program is free software: you can redistribute it and/or modify it under the terms "
                       f"of the GNU {kind}General Public License as published by the Free Software Foundation, "
                       f"either version {v.removesuffix('.0')} of the License, or any later version")
      for short, v, kind in (("GPL", "2.0", ""), ("GPL", "3.0", ""), ("LGPL", "2.0", "Library "),
                             ("LGPL", "2.1", "Lesser "), ("LGPL", "3.0", "Lesser "), ("AGPL", "3.0", "Affero "))),
    *((f"MPL-{v}", f"This Source Code Form is subject to the terms of the Mozilla Public License, v. {v}")
      for v in ("1.1", "2.0")),
    *((name, "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met: Redistributions of source code must retain the "
             "above copyright notice, this list of conditions and the following disclaimer. Redistributions in "
             "binary form must reproduce the above copyright notice, this list of conditions and the following "
             f"disclaimer in the documentation and/or other materials provided with the distribution. {more}"
             "This software is provided by the copyright holders and contributors as is")
      for name, more in (("BSD-2-Clause", ""), ("BSD-3-Clause", (
          "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
          "promote products derived from this software without specific prior written permission. ")))),
]
_NOTICE = (r"(?i)licen[cs]e|permission is hereby|permission to use|redistribution and use|creative commons"
           r"|free software|unencumbered software|\bcc[ -]?(?:by|0)\b|\b[al]?gpl")
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"


def template_table(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Templates written out in code as a table: licence, wording."""
    rows = [F.struct(F.lit(n).alias("licence"), F.lit(t).alias("wording")) for n, t in templates]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), F.lit(r"[a-z]+|\d+(?:\.\d+)*"), F.lit(0))


def _weights(texts: DataFrame, key: str, text: str, rarity: DataFrame) -> DataFrame:
    """Unit-length TF-IDF weights: key, term, weight."""
    counts = texts.select(key, F.explode(_terms(F.col(text))).alias("term")) \
        .groupBy(key, "term").agg(F.count("*").alias("n"))
    weighted = counts.join(rarity, "term", "left") \
        .select(key, "term", (F.col("n") * F.coalesce("idf", F.lit(1.0))).alias("w"))
    norms = weighted.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    return weighted.join(norms, key).select(key, "term", (F.col("w") / F.col("norm")).alias("weight"))


def _told(passages: DataFrame) -> DataFrame:
    """The licences of LICENCES whose telling words a passage has: digest, licence."""
    words = passages.select(F.md5("passage").alias("digest"),
                            F.array_join(_terms(F.col("passage")), " ").alias("words"))
    names = F.array(*(F.when(F.col("words").rlike(telling), F.lit(name))
                      for name, (_, telling) in LICENCES.items()))
    return words.select("digest", F.explode(F.array_compact(names)).alias("licence")).distinct()


def match_templates(passages: DataFrame, templates: DataFrame,
                    min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence whose wording is nearest to each distinct ``passage``: digest, licence, cosine.

    ``digest`` is the passage's MD5, so that long passages are not carried along.
    Terms are weighed by how few wordings have them. A licence of LICENCES counts only for passages
    that hold the words telling it from its neighbours. Passages nearer than ``min_cosine`` to none
    are left out; ties go to the first name.
    """
    wordings = templates.where("licence is not null and wording is not null") \
        .select("licence", "wording").distinct()
    total = F.lit(float(wordings.count()))
    rarity = wordings.select(F.explode(F.array_distinct(_terms(F.col("wording")))).alias("term")) \
        .groupBy("term").agg((F.log((total + 1) / (F.count("*") + 1)) + 1).alias("idf"))
    known = _weights(wordings.select("wording").distinct(), "wording", "wording", rarity) \
        .withColumnRenamed("weight", "known")
    texts = passages.select(F.md5("passage").alias("digest"), "passage").dropDuplicates(["digest"])
    near = _weights(texts, "digest", "passage", rarity) \
        .join(known, "term").groupBy("digest", "wording") \
        .agg(F.sum(F.col("weight") * F.col("known")).alias("cosine")).where(F.col("cosine") >= min_cosine)
    told = _told(passages).withColumn("told", F.lit(True))
    fitting = near.join(wordings, "wording").join(told, ["digest", "licence"], "left") \
        .where(F.col("told") | ~F.col("licence").isin(list(LICENCES)))
    return fitting.groupBy("digest").agg(
        F.min(F.struct((-F.round("cosine", 9)).alias("by"), "licence")).alias("best")) \
        .select("digest", F.col("best.licence").alias("licence"), (-F.col("best.by")).alias("cosine"))


def scan_licences(files: DataFrame, templates: DataFrame,
                  min_cosine: float = MIN_COSINE) -> DataFrame:
    """Give every file (path, text) its licence.

    Returns one row per distinct path: path, licence, origin (``notice``,
    ``licence file`` or ``folder``), cosine of the wording that decided, and
    licence_path, the file that states it. Without any, all but path are null.
    A licence file is known by its name and is compared as a whole and from each
    line that speaks of a licence on, any other file only from such lines on; the
    nearest wording wins. Null paths are left out; a null text states nothing.
    """
    name = F.element_at(F.split("path", "/"), -1)
    named = files.where("path is not null").select(
        "path", F.coalesce("text", F.lit("")).alias("text"), name.rlike(_LICENCE_FILE).alias("whole"))
    named = named.withColumn("lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"\w")))
    starts = F.filter(F.transform("lines", lambda x, i: F.when(x.rlike(_NOTICE), i + 1)), F.isnotnull)
    notices = F.flatten(F.transform(starts, lambda at: F.array(
        *(F.array_join(F.slice("lines", at, F.lit(n)), "\n") for n in _WINDOWS))))
    said = stored(named.select("path", "whole", F.array_distinct(F.when(
        F.col("whole"), F.array_append(notices, F.col("text"))).otherwise(notices)).alias("said")),
        "licence-notices")
    passages = said.select("path", "whole", F.explode("said").alias("passage"))
    matched = match_templates(passages, templates, min_cosine)
    own = stored(passages.select("path", "whole", F.md5("passage").alias("digest")).join(matched, "digest").groupBy("path", "whole").agg(
        F.min(F.struct((-F.col("cosine")).alias("by"), "licence")).alias("best"))
        .select("path", "whole", "best.licence", (-F.col("best.by")).alias("cosine")), "licence-own")

    folder = F.regexp_extract("path", r"(?s)^(.*)/", 1)
    stated = own.where("whole").groupBy(folder.alias("above")).agg(
        F.min(F.struct("path", "licence", "cosine")).alias("stated"))
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)),
                        lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    nearest = said.select(folder.alias("folder")).distinct() \
        .select("folder", F.explode(F.array_distinct(above)).alias("above")).join(stated, "above") \
        .groupBy("folder").agg(F.max_by("stated", F.length("above")).alias("stated"))
    paths = said.select("path").distinct().withColumn("folder", folder)
    return paths.join(own, "path", "left").join(nearest, "folder", "left").select(
        "path", F.coalesce("licence", "stated.licence").alias("licence"),
        F.when(F.col("whole"), "licence file").when(~F.col("whole"), "notice")
        .when(F.col("stated").isNotNull(), "folder").alias("origin"),
        F.coalesce("cosine", "stated.cosine").alias("cosine"),
        F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("stated.path"))
        .alias("licence_path"))
