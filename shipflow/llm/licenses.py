"""Licence notices in documents, recognised by their sentences.

A text is stripped of case and punctuation, but for marks where a line or a
sentence ends. Known licence sentences are looked for between any two marks, so
a sentence may be wrapped over lines. What remains of the text is a sequence of
sentence names. A licence is present if all sentences of one of its rules occur
in that order; other sentences may stand between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipflow.llm.tables import text_or_empty

#: Licence sentences as their notices have them.
SENTENCES = {
    "mit_release": "Released under the MIT License.",
    "mit_licensed": "Licensed under the MIT License.",
    "mit_grant": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"
    ),
    "mit_notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache_licensed": "Licensed under the Apache License, Version 2.0.",
    "apache_header": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache_comply": "you may not use this file except in compliance with the License.",
    "gpl3_licensed": "This work is licensed under the GNU General Public License, version 3.",
    "gpl_free": "This program is free software:",
    "gpl3_terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License, or (at your option) any later version."
    ),
    "cc_by_nc_licensed": "Licensed under CC BY-NC 4.0.",
    "cc_by_licensed": "Licensed under CC BY 4.0.",
    "cc_by_sa_licensed": "Licensed under CC BY-SA 4.0.",
    "bsd_redistribution": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd_endorse": (
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission."
    ),
    "reserved": "All rights reserved.",
    "gpl2_terms": (
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License, or (at your option) any later version."
    ),
    "gpl2_only_terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.",
    "lgpl2_terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation; either version 2.1 of the License, or (at your option) any later version."
    ),
    "lgpl3_terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "agpl3_terms": (
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation, either version 3 of the License, or (at your option) any later version."
    ),
    "mpl_terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "isc_grant": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies."
    ),
    "isc_old_grant": (
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies."
    ),
    "cc0_dedicated": (
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the "
        "public domain worldwide."
    ),
    "cc0_waiver": (
        "To the extent possible under law, the person who associated CC0 with this work has waived all copyright and related or neighboring rights "
        "to this work."
    ),
    "unlicense_release": "This is free and unencumbered software released into the public domain.",
}

#: Names that one-line notices give licences.
NAMES = {
    "GPL-2.0": ("the GNU General Public License, version 2", "the GNU General Public License v2.0", "GPL-2.0"),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1", "the GNU Lesser General Public License v2.1", "LGPL-2.1"),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License v3.0", "LGPL-3.0"),
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the GNU Affero General Public License v3.0", "AGPL-3.0"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "MPL-2.0"),
    "ISC": ("the ISC License",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
    "Unlicense": ("the Unlicense",),
}
OPENINGS = {"licensed": "Licensed under", "released": "Released under", "work": "This work is licensed under"}
_SHORT = {
    licence: {f"{licence.lower().replace('-', '_').replace('.', '_')}_{kind}_{i}": f"{opening} {name}." for kind, opening in OPENINGS.items() for i, name in enumerate(names)}
    for licence, names in NAMES.items()
}
for _notices in _SHORT.values():
    SENTENCES |= _notices

#: Licences and the ordered sentences that each of their rules needs.
RULES = {
    "MIT": (("mit_release",), ("mit_licensed",), ("mit_grant", "mit_notice")),
    "Apache-2.0": (("apache_licensed",), ("apache_header", "apache_comply")),
    "GPL-3.0": (("gpl3_licensed",), ("gpl3_terms",)),
    "CC-BY-NC-4.0": (("cc_by_nc_licensed",),),
    "CC-BY-4.0": (("cc_by_licensed",),),
    "CC-BY-SA-4.0": (("cc_by_sa_licensed",),),
    "BSD-3-Clause": (("bsd_redistribution", "bsd_endorse"),),
    "BSD": (("bsd_redistribution",),),
    "All rights reserved": (("reserved",),),
    "GPL-2.0": (("gpl2_terms",), ("gpl2_only_terms",)),
    "LGPL-2.1": (("lgpl2_terms",),),
    "LGPL-3.0": (("lgpl3_terms",),),
    "AGPL-3.0": (("agpl3_terms",),),
    "MPL-2.0": (("mpl_terms",),),
    "ISC": (("isc_grant",), ("isc_old_grant",)),
    "CC0-1.0": (("cc0_dedicated",), ("cc0_waiver",)),
    "Unlicense": (("unlicense_release",),),
}
RULES |= {licence: RULES[licence] + tuple((name,) for name in notices) for licence, notices in _SHORT.items()}

#: Every licence sentence has one of these, however its lines are wrapped or marked as comments; only texts with one are cut into sentences.
HINT = "(?i)" + "|".join(
    phrase.replace(" ", r"[^\p{L}\p{N}]+")
    for phrase in ("licen[sc]", "permi[ts]", "copyright", "free software", "redistribut", "rights reserved", "public domain", "under (?:[al]?gpl|mpl|cc)")
)

#: A sentence ends at a closing mark before white space, or with its line.
SENTENCE_END = r"(?<=[.!?;:])\s+|\n"


def marked_words(text: Column) -> Column:
    """Words in lower case with a space between them, or a line break where a line or a sentence ends; one more at either end."""
    lines = F.regexp_replace(F.lower(text), SENTENCE_END, "\n")
    plain = F.regexp_replace(F.regexp_replace(lines, r"[^\p{L}\p{N}\n]+", " "), r" ?\n[ \n]*", "\n")
    return F.concat(F.lit("\n"), F.trim(plain), F.lit("\n"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """Documents with a licence notice: doc_id, licenses (in the order of the rules) and sentences (names, in text order).

    Documents without one, empty and null texts give no row; repeated rows
    give a row each. A known sentence begins and ends with a line or a sentence
    of the text, and may run over several lines.
    """
    plain = {_plain(text): name for name, text in SENTENCES.items()}
    names = F.create_map(*[F.lit(x) for pair in plain.items() for x in pair])
    # Of sentences that begin alike, the longest is tried first.
    known = "|".join(text.replace(" ", "[ \n]") for text in sorted(plain, key=len, reverse=True))
    found = F.regexp_extract_all(marked_words(text_or_empty()), F.lit(rf"(?<=\n)(?:{known})(?=\n)"), F.lit(0))
    hint = text_or_empty().rlike(HINT)
    seen = docs.where(hint).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.transform(found, lambda s: names[F.translate(s, "\n", " ")]).alias("sentences"))
    seen = seen.where(F.size("sentences") > 0)
    line = F.concat(F.lit(" "), F.array_join("sentences", " "), F.lit(" "))
    rules = [F.when(line.rlike("|".join(" " + " (.* )?".join(rule) + " " for rule in options)), F.lit(name)) for name, options in RULES.items()]
    return seen.withColumn("licenses", F.array_compact(F.array(*rules))).where(F.size("licenses") > 0).select("doc_id", "licenses", "sentences")


def _plain(text: str) -> str:
    return " ".join("".join(c if c.isalnum() else " " for c in text.lower()).split())
