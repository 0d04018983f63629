"""Scan texts for licence notices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelrisk.llm.batches import looked_up
from panelrisk.llm.containment import contained, once, shingle_index, split_words, word_shingles

_BSD_OPENING = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"
_BSD_2 = (_BSD_OPENING + ": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
          "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation "
          "and/or other materials provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software "
              "without specific prior written permission.")
_BSD_ADVERTS = "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by"
_MIT_OPENING = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
_MIT_GRANT = (_MIT_OPENING + " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, "
              "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so")
_ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"

# Opening sentences and clauses that tell licences apart, by SPDX identifier.  A sentence that several licences share is listed for each.
_SENTENCES = (
    ("0BSD", _ISC_GRANT),
    ("Apache-1.1", "The Apache Software License, Version 1.1"),
    ("BSD-2-Clause", _BSD_OPENING),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_OPENING),
    ("BSD-3-Clause", f"{_BSD_2} 3. {_BSD_NAMES}"),
    ("BSD-4-Clause", _BSD_OPENING),
    ("BSD-4-Clause", f"{_BSD_2} {_BSD_ADVERTS}"),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
    ("CC0-1.0", "Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    ("CC0-1.0", "Creative Commons Zero v1.0 Universal"),
    ("CC0-1.0", "creativecommons.org/publicdomain/zero/1.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("ISC", _ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies"),
    ("MIT", _MIT_OPENING),
    ("MIT", _MIT_GRANT + ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies"),
    ("MIT-0", _MIT_GRANT + ". THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("WTFPL", "Do What The Fuck You Want To Public License"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
)
# Names without a version, as in "released under the MIT License".
_NAMES = {"0BSD": ["BSD Zero Clause", "Zero-Clause BSD", "0BSD"], "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD", "FreeBSD"],
          "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD", "Revised BSD"], "BSD-4-Clause": ["BSD 4-Clause", "4-Clause BSD", "Original BSD"],
          "BSL-1.0": ["Boost Software"], "CC0-1.0": ["CC0"], "ISC": ["ISC"], "MIT": ["MIT", "Expat"], "MIT-0": ["MIT-0", "MIT No Attribution"], "Unlicense": ["Unlicense"],
          "Zlib": ["zlib"]}
_VERBS = ("licensed", "released", "distributed", "available", "published", "provided", "shared")
_VERSIONED = {"AFL": ("Academic Free License", "2.1 3.0"), "AGPL": ("GNU Affero General Public License", "3.0"), "Apache": ("Apache License", "2.0"),
              "Artistic": ("Artistic License", "1.0 2.0"), "BSL": ("Boost Software License", "1.0"), "CDDL": ("Common Development and Distribution License", "1.0 1.1"),
              "EPL": ("Eclipse Public License", "1.0 2.0"), "EUPL": ("European Union Public Licence", "1.1 1.2"), "GPL": ("GNU General Public License", "1.0 2.0 3.0"),
              "LGPL": ("GNU Lesser General Public License", "2.1 3.0"), "LPPL": ("LaTeX Project Public License", "1.3c"), "MPL": ("Mozilla Public License", "1.0 1.1 2.0"),
              "OFL": ("SIL Open Font License", "1.1"), "OSL": ("Open Software License", "3.0")}
_CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                     "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


_TAG = "SPDX-License-Identifier:"
_NAME = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*[A-Za-z0-9+]\)*"
_TAG_FORM = rf"{_TAG}[ \t]*{_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_NAME})*"


def common_notices() -> list[tuple[str, str]]:
    """Notices of common licences as ``(SPDX identifier, text)``: sentences, and short forms with their versions.

    Short forms have three runs of five words at most, or differ in more than a quarter of them, so that another version or licence does not match.
    """
    found = list(_SENTENCES)
    for key, names in _NAMES.items():
        for name in names:
            found += [(key, f"{verb} under the {name} License") for verb in _VERBS] + [(key, f"under the terms of the {name} License")]
    found += [("Unlicense", f"{verb} under the terms of the Unlicense") for verb in _VERBS] + [("CC0-1.0", f"{verb} under CC0 1.0") for verb in _VERBS]
    for key, (name, versions) in _VERSIONED.items():
        for version in versions.split():
            spdx = f"{key}-{version}"
            for number in {version, version.removesuffix(".0")} if key.endswith("GPL") else {version}:
                short = [f"{name} {mark}{number}" for mark in ("", "version ", "v. ", "v")]
                found += [(spdx, x if len(x.replace(".", " ").split()) > 4 else f"the {x}") for x in short]
                found.append((spdx, f"under the terms of version {number} of the {name}"))
                if key.endswith("GPL"):
                    found += [(spdx, f"under the {gnu}{key}{mark}{number}{end}") for gnu in ("GNU ", "") for mark, end in ((" version ", ""), (" v", " license"), ("-", " license"))]
                    found += [(spdx, f"{start}{verb} under the {key}v{number}{end}") for verb in _VERBS for start, end in (("is ", ""), ("", " license"))]
                    opening = f"is free software: you can redistribute it and/or modify it under the terms of the {name}"
                    of_fsf = "as published by the Free Software Foundation"
                    found += [(spdx, opening), (spdx, f"{opening} {of_fsf}, either version {number} of the License, or (at your option) any later version"),
                              (spdx, f"{opening} {of_fsf}, version {number} of the License"), (spdx, f"{opening} version {number} {of_fsf}")]
    found += [("Apache-2.0", "under the Apache 2.0 License"), ("Apache-2.0", "under the Apache-2.0 License")]
    for key, name in _CREATIVE_COMMONS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            spellings = {name, name.replace("ShareAlike", "Share Alike"), name.replace("NoDerivatives", "NoDerivs"), name.replace("NonCommercial", "Noncommercial")}
            found += [(f"CC-{key}-{version}", x) for x in (*(f"Creative Commons {y} {version}" for y in spellings), f"under CC {key} {version}", f"under a CC {key} {version}",
                                                            f"license: CC {key} {version}", f"creativecommons.org/licenses/{key}/{version}")]
    return sorted(set(found))


def scan_licenses(docs: DataFrame, notices: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text",
                  threshold: float = 0.75) -> DataFrame:
    """Licence notices found in each text: ``doc_id, license, notice, containment, first_word``.

    ``notices`` has ``license`` and ``notice`` (a text of five words at least); by default the common ones above.
    Whole texts are cut into windows that overlap by the longest notice, so each notice lies inside one
    window.  The smallest shingle hashes of a window retrieve notices; a notice is reported if the window
    holds at least ``threshold`` of its runs of five words.  The number of hash bins is set so that a present
    notice of a single run is found with a probability of 99.99 %, longer ones practically always.
    ``first_word`` is where the first such window starts, counted in words.

    Licences share sentences, so a notice is left out if others found in the text explain it: they hold all its runs
    found there and more (or are matched more completely), and occur as often.  What several licences match equally
    well is reported for each of them.

    Tags such as ``SPDX-License-Identifier: MIT`` are shorter than five words and found by their form, each with the
    licence it names; a tag that joins several licences gives one row for each.

    Null, empty and wordless texts and rows without an id match nothing.  Repeated rows give one result.
    """
    if notices is None:
        notices = docs.sparkSession.createDataFrame(common_notices(), "license string, notice string")
    items = shingle_index(notices.select(F.struct("license", "notice").alias("key"), "notice"), "key", "notice")
    longest = items.agg(F.max(F.size("item_shingles"))).first()[0] or 1
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    found = contained(texts, items, threshold, miss=1e-4, window=max(256, 4 * longest), overlap=longest)
    found = found.groupBy("id", "item").agg(F.max(F.col("shared") / F.col("item_size")).alias("containment"), F.min("start").cast("long").alias("first_word"))
    return _best_matches(texts, items, looked_up(found, "license-notices", 256)).unionByName(_tags(texts))


def _tags(texts: DataFrame) -> DataFrame:
    """Licences named by SPDX tags, with the place of each one's first tag."""
    tagged = texts.where(F.col("id").isNotNull() & F.col("text").contains(_TAG))
    tags = F.array_distinct(F.regexp_extract_all("text", F.lit(_TAG_FORM), F.lit(0)))
    found = tagged.select("id", "text", F.explode(tags).alias("notice"))
    before = F.expr("left(text, locate(notice, text) - 1)")
    names = F.regexp_extract_all(F.substring_index("notice", ":", -1), F.lit(r"(?:WITH\s+\S+)|([A-Za-z0-9][A-Za-z0-9.+-]*)"), F.lit(1))
    placed = found.select("id", "notice", F.size(split_words(before)).cast("long").alias("first_word"),
                          F.explode(F.array_distinct(F.filter(names, lambda x: ~x.isin("", "AND", "OR")))).alias("license"))
    first = placed.groupBy("id", "license").agg(F.min(F.struct("first_word", "notice")).alias("x"))
    return first.select(F.col("id").alias("doc_id"), "license", "x.notice", F.lit(1.0).alias("containment"), "x.first_word")


def _best_matches(texts: DataFrame, items: DataFrame, found: DataFrame) -> DataFrame:
    """The notices in ``found`` that no other notice of the same text explains."""
    words = texts.join(found.select("id").distinct(), "id", "left_semi").select("id", once(split_words(F.col("text"))).alias("w"))
    runs = words.select("id", F.explode(word_shingles(F.col("w"))).alias("run"))
    index = items.select("item", F.explode("item_shingles").alias("run"))
    counts = runs.join(F.broadcast(index.select("run").distinct()), "run", "left_semi").groupBy("id", "run").agg(F.count("*").alias("n"))
    held = (found.join(index, "item").join(counts, ["id", "run"]).groupBy("id", "item", "containment", "first_word")
            .agg(F.collect_set("run").alias("runs"), F.min("n").alias("times")))
    one = F.struct("item", "containment", "first_word", "runs", "times")

    def explained(a):
        more = lambda b: (F.size(b["runs"]) > F.size(a["runs"])) | (b["containment"] > a["containment"])
        by = F.filter("all", lambda b: more(b) & (F.size(F.array_except(a["runs"], b["runs"])) == 0))
        return F.aggregate(by, F.lit(0).cast("long"), lambda total, b: total + b["times"]) >= a["times"]

    best = held.groupBy("id").agg(F.collect_list(one).alias("all")).select("id", F.explode(F.filter("all", lambda a: ~explained(a))).alias("x"))
    return best.select(F.col("id").alias("doc_id"), F.col("x.item.license").alias("license"), F.col("x.item.notice").alias("notice"), "x.containment", "x.first_word")
