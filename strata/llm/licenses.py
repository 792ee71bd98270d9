"""Licence scans by recognised sentences.

A licence notice is a row of well-known sentences.  Every sentence of a text is
normalised and looked up, which leaves a short row of sentence numbers, and
licence rules are matched against that row in order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Well-known sentences of licence notices, in lower case, with single blanks for
# everything but letters and digits.
SENTENCES = {
    "apache_notice": "licensed under the apache license version 2 0",
    "apache_notice_the": "licensed under the apache license version 2 0 the license",
    "apache_comply": "you may not use this file except in compliance with the license",
    "apache_copy": "you may obtain a copy of the license at",
    "mit_notice": "released under the mit license",
    "mit_licensed": "licensed under the mit license",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this"
                 " software and associated documentation files the software to deal in the software"
                 " without restriction including without limitation the rights to use copy modify"
                 " merge publish distribute sublicense and or sell copies of the software and to"
                 " permit persons to whom the software is furnished to do so subject to the"
                 " following conditions",
    "gpl3_notice": "this work is licensed under the gnu general public license version 3",
    "gpl_free": "this program is free software you can redistribute it and or modify it under the"
                " terms of the gnu general public license as published by the free software"
                " foundation either version 3 of the license or at your option any later version",
    "gpl_free_rest": "you can redistribute it and or modify it under the terms of the gnu general public"
                     " license as published by the free software foundation either version 3 of the"
                     " license or at your option any later version",
    "gpl_copy": "you should have received a copy of the gnu general public license along with this"
                " program",
    "cc_by_nc_notice": "licensed under cc by nc 4 0",
    "cc_by_notice": "licensed under cc by 4 0",
    "cc_by_sa_notice": "licensed under cc by sa 4 0",
    "cc_by_long": "this work is licensed under a creative commons attribution 4 0 international license",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are"
                 " permitted provided that the following conditions are met",
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of"
                  " conditions and the following disclaimer",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice this list"
                  " of conditions and the following disclaimer in the documentation and or other"
                  " materials provided with the distribution",
    "bsd_names": "neither the name of the copyright holder nor the names of its contributors may be"
                 " used to endorse or promote products derived from this software without specific"
                 " prior written permission",
    "gpl2_only": "you can redistribute it and or modify it under the terms of the gnu general public license"
                 " version 2 as published by the free software foundation",
    "mpl_notice": "this source code form is subject to the terms of the mozilla public license v",
    "isc_grant": "permission to use copy modify and or distribute this software for any purpose with or without"
                 " fee is hereby granted provided that the above copyright notice and this permission notice"
                 " appear in all copies",
    "cc0_waiver": "to the extent possible under law the person who associated cc0 with this work has waived all"
                  " copyright and related or neighboring rights to this work",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial"
                  " applications and to alter it and redistribute it freely subject to the following restrictions",
    "boost_notice": "distributed under the boost software license version 1 0",
    "reserved": "all rights reserved",
}

# Licences whose notice says "either version ... or any later version": their name in it, and the version.
# Some notices part it by semicolons and others do not.
LATER_VERSIONS = {
    "GPL-2.0-or-later": ("general public", "2"),
    "GPL-3.0-or-later": ("general public", "3"),
    "LGPL-2.1-or-later": ("lesser general public", "2 1"),
    "LGPL-3.0-or-later": ("lesser general public", "3"),
    "AGPL-3.0-or-later": ("affero general public", "3"),
}

# Identifiers of the SPDX list that file headers name most.
SPDX_IDS = (
    "0BSD", "AFL-3.0", "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-1.1", "Apache-2.0", "Artistic-2.0",
    "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "BSL-1.0", "CC-BY-3.0", "CC-BY-4.0", "CC-BY-NC-4.0",
    "CC-BY-SA-3.0", "CC-BY-SA-4.0", "CC0-1.0", "CDDL-1.0", "ECL-2.0", "EPL-1.0", "EPL-2.0", "EUPL-1.2",
    "GFDL-1.3-or-later", "GPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0", "GPL-3.0-only", "GPL-3.0-or-later",
    "ISC", "LGPL-2.1", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MIT-0",
    "MPL-1.1", "MPL-2.0", "MS-PL", "NCSA", "OFL-1.1", "PostgreSQL", "Python-2.0", "Unlicense", "UPL-1.0", "WTFPL",
    "Zlib",
)
SPDX = "spdx license identifier "

# Licences by the sentences that must follow each other; other known sentences may
# stand between. Rules are tried in this order, and a sentence serves one rule only.
RULES = (
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_binary", "bsd_names")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source", "bsd_binary")),
    ("GPL-3.0-or-later", ("gpl_free", "gpl_copy")),
    ("GPL-3.0-or-later", ("gpl_free",)),
    ("GPL-3.0-or-later", ("gpl_free_rest", "gpl_copy")),
    ("GPL-3.0-or-later", ("gpl_free_rest",)),
    ("GPL-2.0-only", ("gpl2_only",)),
    ("Apache-2.0", ("apache_notice_the", "apache_comply", "apache_copy")),
    ("Apache-2.0", ("apache_notice_the",)),
    ("Apache-2.0", ("apache_notice",)),
    ("MIT", ("mit_grant",)),
    ("MIT", ("mit_notice",)),
    ("MIT", ("mit_licensed",)),
    ("MPL-2.0", ("mpl_notice",)),
    ("ISC", ("isc_grant",)),
    ("CC0-1.0", ("cc0_waiver",)),
    ("Unlicense", ("unlicense",)),
    ("Zlib", ("zlib_grant",)),
    ("BSL-1.0", ("boost_notice",)),
    ("GPL-3.0-only", ("gpl3_notice",)),
    ("CC-BY-NC-4.0", ("cc_by_nc_notice",)),
    ("CC-BY-SA-4.0", ("cc_by_sa_notice",)),
    ("CC-BY-4.0", ("cc_by_notice",)),
    ("CC-BY-4.0", ("cc_by_long",)),
    ("all-rights-reserved", ("reserved",)),
)

# A sentence ends at a stop before white space, at a blank line, and at a colon that
# ends its line. Marks that open a line, as in comments and lists, belong to no sentence.
ENDS = r"(?<=[.;!?])\s+|(?<=:)[ \t\r]*\n|\n(?:[^\p{L}\p{N}\n]*\n)+"


def _plain(text: str) -> str:
    return re.sub("[^a-z0-9]+", " ", text.lower()).strip()


@dataclass(frozen=True)
class LicenseTable:
    """Known sentences by name, normalised, and the rules (licence, names of its sentences) in order."""
    sentences: dict[str, str]
    rules: tuple[tuple[str, tuple[str, ...]], ...]


def _known() -> LicenseTable:
    sentences, rules = dict(SENTENCES), list(RULES)
    for licence, (title, version) in LATER_VERSIONS.items():
        terms = ("you can redistribute it and or modify it under the terms of the gnu "
                 f"{title} license as published by the free software foundation")
        later = f"either version {version} of the license or at your option any later version"
        parts = {f"terms_{title.replace(' ', '_')}": terms, f"later_{version.replace(' ', '_')}": later}
        name = _plain(licence).replace(" ", "_")
        whole = {f"{name}_program": f"this program is free software {terms} {later}",
                 f"{name}_library": f"this library is free software {terms} {later}", f"{name}_whole": f"{terms} {later}"}
        known = set(sentences.values())
        whole = {key: sentence for key, sentence in whole.items() if sentence not in known}
        sentences |= parts | whole
        rules += [(licence, tuple(parts)), *((licence, (key,)) for key in whole)]
    for licence in SPDX_IDS:
        name = "spdx_" + _plain(licence).replace(" ", "_")
        sentences[name] = SPDX + _plain(licence)
        rules.append((licence, (name,)))
    return LicenseTable(sentences, tuple(rules))


def _normalised(sentence: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))


def _identifiers(sentence: Column) -> Column:
    """An SPDX header as one sentence for each identifier of its expression; any other sentence as it is."""
    parts = F.split(F.substr(sentence, F.lit(len(SPDX) + 1)), " (?:and|or|with) (?!later)")
    return F.when(sentence.startswith(SPDX), F.transform(parts, lambda part: F.concat(F.lit(SPDX), part))).otherwise(
        F.array(sentence))


def recognised(text: Column, table: LicenseTable) -> Column:
    """The names of the known sentences of a text, in order.

    A sentence can be wrapped over lines. Where the joined lines are not a known
    sentence, each line is looked up by itself, since notices often lack a stop.
    """
    known = F.create_map(*[F.lit(x) for x in chain(*((s, n) for n, s in table.sentences.items()))])

    def names(sentences: Column) -> Column:
        found = F.filter(F.transform(sentences, _normalised),
                         lambda s: s.isin(*table.sentences.values()) | s.startswith(SPDX))
        found = F.filter(F.flatten(F.transform(found, _identifiers)), lambda s: s.isin(*table.sentences.values()))
        return F.transform(found, lambda s: F.element_at(known, s))

    return F.flatten(F.transform(F.split(text, ENDS), lambda part: F.when(
        _normalised(part).isin(*table.sentences.values()), names(F.array(part))).otherwise(names(F.split(part, "\n")))))


KNOWN = _known()


def scan_licenses(docs: DataFrame, text_column: str = "text", table: LicenseTable = KNOWN) -> DataFrame:
    """The licences that each whole text declares.

    Returns ``doc_id``, ``licenses`` (distinct, in the order of the table's rules),
    ``sentences`` (names of all known sentences, in order) and ``unmatched``
    (how many of them serve no rule).  Texts that are null, empty or without a
    known sentence have empty arrays.  An SPDX expression gives all licences that it names.
    """
    rows = docs.select("doc_id", F.coalesce(recognised(F.col(text_column), table), F.array().cast("array<string>"))
                       .alias("sentences"))
    # The names as text, each between commas. A rule takes its own out and leaves the rest.
    names = F.concat(F.lit(","), F.array_join("sentences", ",,"), F.lit(","))
    rules = F.array(*[F.struct(
        F.lit(name).alias("name"), F.lit("(.*?)".join(f",{part}," for part in parts)).alias("pattern"),
        F.lit("".join(f"${i}" for i in range(1, len(parts)))).alias("between"))
        for name, parts in table.rules])
    start = F.struct(names.alias("left"), F.array().cast("array<string>").alias("licenses"))
    matched = F.aggregate(rules, start, lambda found, rule: F.when(
        F.regexp_like(found["left"], rule["pattern"]),
        F.struct(F.regexp_replace(found["left"], rule["pattern"], rule["between"]).alias("left"),
                 F.array_union(found["licenses"], F.array(rule["name"])).alias("licenses")))
        .otherwise(found))
    rows = rows.withColumn("matched", F.when(F.size("sentences") > 0, matched))
    return rows.select(
        "doc_id", F.coalesce("matched.licenses", F.array().cast("array<string>")).alias("licenses"),
        "sentences", F.coalesce(F.size(F.array_remove(F.split("matched.left", ","), "")), F.lit(0))
        .alias("unmatched"))
