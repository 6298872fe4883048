"""Find license notices by compressing text blocks against known wordings."""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

# Names of licenses as notices write them. Words in brackets tell a license from its likes.
NAMES = {
    "AGPL-3.0": ["the [GNU Affero General Public License, version 3]", "the [GNU AGPLv3]", "the [AGPL-3.0]"],
    "Apache-2.0": ["the [Apache License, Version 2.0]", "the [Apache License 2.0]", "the [Apache-2.0] license"],
    "BSD-2-Clause": ["the [BSD 2-Clause] License", "the [BSD-2-Clause] license"],
    "BSD-3-Clause": ["the [BSD 3-Clause] License", "the [BSD-3-Clause] license"],
    "CC0-1.0": ["[CC0 1.0]", "the [Creative Commons Zero v1.0] Universal license"],
    "GPL-2.0": ["the [GNU General Public License, version 2]", "the [GNU General Public License v2.0]", "the [GPLv2]", "the [GPL-2.0]"],
    "GPL-3.0": ["the [GNU General Public License, version 3]", "the [GNU General Public License v3.0]", "the [GPLv3]", "the [GPL-3.0]"],
    "ISC": ["the [ISC License]"],
    "LGPL-2.1": ["the [GNU Lesser General Public License, version 2.1]", "the [LGPL-2.1]"],
    "LGPL-3.0": ["the [GNU Lesser General Public License, version 3]", "the [LGPL-3.0]"],
    "MIT": ["the [MIT License]"],
    "MPL-2.0": ["the [Mozilla Public License, v. 2.0]", "the [Mozilla Public License 2.0]", "the [MPL-2.0]"],
}
CC_TERMS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
            "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
            "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
CC_VERSIONS = {"3.0": "Unported", "4.0": "International"}
OPENINGS = ["Licensed under", "Released under", "Distributed under", "This work is licensed under"]
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "[distribution]. ")
_GPL = ("This {0} is free software{1} you can redistribute it and/or modify it under the terms of the [GNU {2}General Public License "
        "as published by the Free Software Foundation]; either [version {3} of the License], or (at your option) any later version.")
# Notices that say more than a name, and the openings of license texts.
HEADERS = {
    "AGPL-3.0": [_GPL.format("program", ":", "Affero ", "3")],
    "Apache-2.0": ['Licensed under the [Apache License, Version 2.0] (the "License"); you may not use this file except in '
                   "compliance with the License."],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [_BSD + "3. [Neither the name of] the copyright holder nor the names of its contributors may be used to endorse "
                     "or promote products derived from this software without specific prior written permission."],
    "BSD-4-Clause": [_BSD + "3. [All advertising materials mentioning features] or use of this software must display the following "
                     "acknowledgement:"],
    "GPL-2.0": [_GPL.format("program", ";", "", "2")],
    "GPL-3.0": [_GPL.format("program", ":", "", "3")],
    "ISC": ["[Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee] is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.1": [_GPL.format("library", ";", "Lesser ", "2.1")],
    "LGPL-3.0": [_GPL.format("library", ":", "Lesser ", "3")],
    "MIT": ["[Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files] (the "Software"), to deal in the Software without restriction'],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0]."],
}
UNKNOWN = "unknown"
WORDING = 0.8


def license_templates() -> dict[str, list[str]]:
    """Wordings of license notices by license identifier: every opening with every name, and longer headers."""
    names = {license: list(known) for license, known in NAMES.items()}
    for term, long in CC_TERMS.items():
        for version, scope in CC_VERSIONS.items():
            names[f"CC-{term}-{version}"] = [f"[CC {term} {version}]", f"a [Creative Commons {long} {version}] {scope} License"]
    wordings = {license: [f"{opening} {name}." for name in known for opening in OPENINGS] for license, known in names.items()}
    for license, texts in HEADERS.items():
        wordings[license] = wordings.get(license, []) + texts
    return wordings


NOTICES = ("array<struct<position: int, license: string, saving: double, wording: double, "
           "missing: array<string>, added: array<string>>>")
_WORD = re.compile(r"\w+(?:[.\-]\w+)*")


def _words(text: str) -> list[str]:
    return [w.lower().replace("licence", "license") for w in _WORD.findall(text)]


def notice_cues(templates: dict[str, list[str]]) -> str:
    """Pattern of the first two words of every wording; a notice starts with one of these pairs."""
    pairs = {tuple(re.escape(w) for w in _WORD.findall(text)[:2]) for texts in templates.values() for text in texts}
    return r"(?i)\b(?:" + "|".join(r"\W+".join(pair) for pair in sorted(pairs)) + r")\b"


class _Template:
    def __init__(self, license: str, wording: str):
        self.license = license
        self.words = _words(wording)
        # Places of the words in brackets, run by run.
        self.fixed = [(len(_words(wording[:m.start()])), len(_words(wording[:m.end()])))
                      for m in re.finditer(r"\[[^\]]*\]", wording)]
        # Words may be added to a notice, such as "the terms of".
        self.reach = len(self.words) + len(self.words) // 4 + 3
        raw = zstandard.ZstdCompressionDict(re.sub(r"[\[\]]", "", wording).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        raw.precompute_compress(level=3)
        self.compressor = zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_checksum=False)

    def compare(self, own: list[str]) -> tuple[bool, list[str], list[str], int]:
        """Whether all fixed runs are there, the words missing and added, and how many of ``own`` the notice has."""
        match = SequenceMatcher(None, self.words, own, autojunk=False)
        same = [m for m in match.get_matching_blocks() if m.size]
        last = same[-1].b + same[-1].size if same else 0
        missing, added = [], []
        for kind, a, b, c, d in match.get_opcodes():
            if kind != "equal":
                missing += self.words[a:b]
                added += own[c:min(d, last)]
        fixed = all(any(m.a <= a and b <= m.a + m.size for m in same) for a, b in self.fixed)
        return fixed, missing, added, last


def _notice(text: str, start: int, room: int, templates: list[_Template], plain, wording: float) -> tuple[dict, int] | None:
    """The license whose wording stands at ``start``, and where its last word ends."""
    block = text[start:start + room]
    ends = [m.end() for m in _WORD.finditer(block)]
    words = _words(block)
    sizes, savings = {}, []
    for template in templates:
        end = ends[min(len(template.words), len(ends)) - 1]
        part = block[:end].encode()
        if end not in sizes:
            sizes[end] = len(plain.compress(part))
        savings.append(1 - len(template.compressor.compress(part)) / sizes[end])
    best, rank, most = None, None, max(savings)
    for saving, template in zip(savings, templates):
        if saving < most / 2:
            continue
        fixed, missing, added, last = template.compare(words[:template.reach])
        agrees = 1 - len(missing) / len(template.words)
        if agrees < wording:
            continue
        # A known license goes before an unknown one, then the notice with most words in common.
        own_rank = (fixed, len(template.words) - len(missing), -len(added), saving)
        if best is None or own_rank > rank:
            rank = own_rank
            best = ({"position": start, "license": template.license if fixed else UNKNOWN, "saving": saving, "wording": agrees,
                     "missing": missing, "added": added}, start + ends[last - 1])
    return best


def _scan(templates: dict[str, list[str]], wording: float):
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = [_Template(name, text) for name, texts in templates.items() for text in texts]
        plain = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)
        room = 2 * max(len(text) for texts in templates.values() for text in texts)
        cue = re.compile(notice_cues(templates), re.ASCII)
        for texts in columns:
            out = []
            for text in texts.to_pylist():
                notices, done = [], 0
                while found := cue.search(text or "", done):
                    notice, done = _notice(text, found.start(), room, known, plain, wording) or (None, found.end())
                    if notice:
                        notices.append(notice)
                out.append(notices)
            yield pa.array(out, pa.list_(pa.struct(
                [("position", pa.int32()), ("license", pa.string()), ("saving", pa.float64()), ("wording", pa.float64()),
                 ("missing", pa.list_(pa.string())), ("added", pa.list_(pa.string()))])))
    return run


def with_license_notices(docs: DataFrame, text_col: str = "text", templates: dict[str, list[str]] | None = None,
                         wording: float = WORDING) -> DataFrame:
    """Add ``notices``: each license notice in the whole text, in order.

    A notice starts with the first two words of a known wording. The block from
    there is compressed on its own and with each wording as a raw dictionary.
    Every wording that saves at least half as much as the best is compared word
    by word. It must share ``wording`` of its words, and those in brackets must
    all be there unchanged: they name the license, its clauses and version. Where
    only they differ, the license is reported as ``unknown``. ``missing`` and
    ``added`` list the differences, ``position`` counts characters.

    NULL and empty texts have no notices. The search goes on after a notice's
    last word.
    """
    scan = F.arrow_udf(_scan(templates or license_templates(), wording), NOTICES)
    return docs.withColumn("notices", scan(F.col(text_col)))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """(doc_id, position, license, saving, wording, missing, added) of every notice in the documents."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text").filter(
        F.col("text").rlike(notice_cues(license_templates())))
    return with_license_notices(docs).select("doc_id", F.explode("notices").alias("notice")).select("doc_id", "notice.*")
