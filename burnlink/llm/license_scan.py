"""License scan by sentence rules.

A text is cut into sentences. Each one is normalised and looked up among known license sentences, which gives it an
identifier. The sequence of a text's identifiers is then matched with license rules in order: a longer, more
specific sequence comes first and uses up its sentences, so they can't count again for a general rule.

Only built-in functions over single rows are used, so no text is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Ways to put a text under a license that is named in full.
GRANTS = (
    "licensed under the {}",
    "licensed under {}",
    "released under the {}",
    "released under {}",
    "distributed under the {}",
    "available under the {}",
    "published under the {}",
    "this work is licensed under the {}",
    "this work is licensed under a {}",
    "this work is licensed under {}",
    "this file is licensed under the {}",
    "this project is licensed under the {}",
    "this software is licensed under the {}",
    "this software is released under the {}",
    "this program is licensed under the {}",
    "this document is licensed under the {}",
    "spdx license identifier {}",
)

# Licenses by identifier, with the normalised names that grants use.
NAMES = {
    "Apache-2.0": ("apache license version 2.0", "apache license 2.0", "apache 2.0 license", "apache 2.0"),
    "MIT": ("mit license", "mit"),
    "BSD-2-Clause": ("bsd 2 clause license", "bsd 2 clause", "simplified bsd license"),
    "BSD-3-Clause": ("bsd 3 clause license", "bsd 3 clause", "new bsd license"),
    "ISC": ("isc license", "isc"),
    "MPL-2.0": ("mozilla public license version 2.0", "mozilla public license 2.0", "mpl 2.0"),
    "EPL-2.0": ("eclipse public license version 2.0", "eclipse public license 2.0", "epl 2.0"),
    "BSL-1.0": ("boost software license version 1.0", "boost software license 1.0", "bsl 1.0"),
    "Zlib": ("zlib license", "zlib"),
    "Unlicense": ("unlicense",),
    "CC0-1.0": ("cc0 1.0", "cc0 1.0 universal"),
}
GNU = {"GPL": "general public license", "LGPL": "lesser general public license", "AGPL": "affero general public license"}
for short, long_name in GNU.items():
    for version in ("2", "2.1", "3"):
        number = version if "." in version else f"{version}.0"
        names = [f"gnu {long_name} version {version}", f"gnu {long_name} v{version}", f"gnu {short.lower()} v{version}"]
        names += [f"gnu {long_name} version {number}", f"gnu {long_name} v{number}", f"{short.lower()} {number}", f"{short.lower()}v{version}"]
        NAMES[f"{short}-{number}-only"] = (*dict.fromkeys(names), f"{short.lower()} {number} only")
        later = ("or later", "or any later version", "or at your option any later version")
        NAMES[f"{short}-{number}-or-later"] = tuple(f"{name} {end}" for name in dict.fromkeys(names) for end in later)
CREATIVE = {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-NC": "attribution noncommercial", "BY-ND": "attribution noderivatives"}
CREATIVE |= {f"BY-NC-{x}": f"attribution noncommercial {CREATIVE[f'BY-{x}'].split()[-1]}" for x in ("SA", "ND")}
for short, long_name in CREATIVE.items():
    for version in ("3.0", "4.0"):
        full = f"creative commons {long_name} {version}"
        NAMES[f"CC-{short}-{version}"] = (f"cc {short.lower().replace('-', ' ')} {version}", f"{full} international license", f"{full} license", full)

HOLDER = "neither the name of the copyright holder nor the names of its contributors"

# Sentences of license texts and notices, normalised, with their identifiers.
SENTENCES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit_grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit_notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc_grant",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd_grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd_source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd_binary",
    f"{HOLDER} may be used to endorse or promote products derived from this software without specific prior written permission": "bsd_names",
    "you may not use this file except in compliance with the license": "apache_comply",
    "you may obtain a copy of the license at": "license_copy_at",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "mpl_notice",
    "this is free and unencumbered software released into the public domain": "unlicense_grant",
}

# The notices of the GNU licenses differ in name and version only.
NOTICES = {}
for short, long_name in GNU.items():
    for version in ("2", "2.1", "3"):
        number = version if "." in version else f"{version}.0"
        notice = f"this program is free software you can redistribute it and or modify it under the terms of the gnu {long_name} as published by the free software foundation"
        known = f"{short.lower()}{version}"
        SENTENCES[f"{notice} either version {version} of the license or at your option any later version"] = f"{known}_later"
        SENTENCES[f"{notice} version {version} of the license"] = SENTENCES[f"{notice} version {version}"] = f"{known}_only"
        NOTICES |= {f"{known}_later": f"{short}-{number}-or-later", f"{known}_only": f"{short}-{number}-only"}

# License rules in the order in which they apply: a sequence of identifiers, and the license it means.
RULES = [
    (("bsd_grant", "bsd_source", "bsd_binary", "bsd_names"), "BSD-3-Clause"),
    (("bsd_grant", "bsd_source", "bsd_binary"), "BSD-2-Clause"),
    (("mit_grant", "mit_notice"), "MIT"),
    (("isc_grant",), "ISC"),
    (("named:Apache-2.0", "apache_comply", "license_copy_at"), "Apache-2.0"),
    (("named:Apache-2.0", "apache_comply"), "Apache-2.0"),
    *(((notice,), license) for notice, license in NOTICES.items()),
    (("mpl_notice",), "MPL-2.0"),
    (("unlicense_grant",), "Unlicense"),
    *(((f"named:{license}",), license) for license in NAMES),
]

# A text without any of these words has no license sentence.
SIGNAL = "(?i)licen[sc]e|unlicense|permission|redistribut|public domain|without fee"
# A sentence ends at a full stop before white space, at a blank line, before a line that opens one, or before "; you may not".
# The full stop in "Neither the name of Example Inc. nor the names of" ends none. A gap with comment marks may have up to
# 200 characters, so that none of them is looked at more often.
SENTENCE_END = (
    r"[.!?]+(?=\s)(?![\s*#/]{1,200}(?i:nor the name))|\n\s*\n|;[\s*#/]{1,200}(?=(?i:you\s+may\s+not))"
    r"|\n(?=[\s*#/]{0,200}(?i:(?:licensed|released|distributed|available|published)\s+under|spdx"
    r"|this (?:(?:work|file|project|software|program|library|document)\s+is|source code)|permission\s+(?:is|to)|redistribution|neither|the above|you may))"
)
# What a grant may name before "is licensed under", and what may follow the license.
SUBJECT = r"(?:(?!no |none |nothing |neither )(?:\S+ ){1,8}(?:is|are) )?"
AFTER_NAME = r"^the | the license$| see (?:the )?(?:license|copying)\b.*$"


def normalised(sentence: Column) -> Column:
    """Lower case, American spelling, and words separated by single spaces; dots stay within numbers.

    The names of an organisation or a program in a notice give way to fixed words, and a plus after a version to "or later".
    """
    text = F.regexp_replace(F.regexp_replace(F.lower(sentence), "licence", "license"), r"(?<=\d)\+", " or later")
    text = F.regexp_replace(text, r"\.(?!\d)|[^\p{L}\p{N}.]+", " ")
    text = F.trim(F.regexp_replace(text, r"(^| )(?:[abc1-4]|i{1,3})(?= redistributions| neither)| +", " "))
    text = F.regexp_replace(text, r"^neither the names? of .{1,200}? nor the names? of (?:its |their |any )?contributors ", f"{HOLDER} ")
    return F.regexp_replace(text, r"^(?:\S+ ){1,8}is free software you can ", "this program is free software you can ")


def _identifier(sentence: Column) -> Column:
    """A sentence's identifier, or null: a fixed sentence, or a grant that names a license."""
    fixed = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    names = F.create_map(*[F.lit(x) for license, known in NAMES.items() for name in known for x in (name, f"named:{license}")])
    openings = sorted({g.removesuffix("{}").strip() for g in GRANTS}, key=len, reverse=True)
    grant = f"^{SUBJECT}(?:{'|'.join(openings)}) "
    name = F.regexp_replace(F.when(sentence.rlike(grant), F.regexp_replace(sentence, grant, "")), AFTER_NAME, "")
    return F.coalesce(F.try_element_at(fixed, sentence), F.try_element_at(names, name))


def _apply_rule(state: Column, rule: tuple[tuple[str, ...], str]) -> Column:
    sequence, license = rule
    return F.replace(state, F.lit("".join(f"<{i}>" for i in sequence)), F.lit(f"[{license}]"))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, licenses (sorted, distinct), sentence_ids in order, and unmatched.

    `docs` needs doc_id and text; other columns are ignored. A null or empty text has no license. `unmatched` counts
    sentences that are known but belong to no complete rule.
    """
    text = F.when(F.col("text").rlike(SIGNAL), F.col("text"))
    sentences = F.filter(F.split(text, SENTENCE_END), lambda s: s.rlike(SIGNAL + "|(?i)copyright|copy of|this file|contributors"))
    first_line = lambda s: F.substring_index(F.ltrim(s), "\n", 1)
    known = F.transform(sentences, lambda s: F.coalesce(_identifier(normalised(s)), _identifier(normalised(first_line(s)))))
    rows = docs.select("doc_id", F.coalesce(F.filter(known, lambda i: i.isNotNull()), F.array().cast("array<string>")).alias("sentence_ids"))
    chained = F.array_join(F.transform("sentence_ids", lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "")
    rows = rows.withColumn("_state", reduce(_apply_rule, RULES, chained))
    return rows.select(
        "doc_id",
        F.array_sort(F.array_distinct(F.regexp_extract_all("_state", F.lit(r"\[([^\]]+)\]"), 1))).alias("licenses"),
        "sentence_ids",
        F.size(F.regexp_extract_all("_state", F.lit("<([^>]+)>"), 1)).cast("long").alias("unmatched"),
    )
