"""Licences of files, from their own notices or the nearest licence file above them.

Every line and paragraph of a text is compared with licence notices and standard
file headers, and the whole text and its opening comment with full licence texts,
by the cosine of TF-IDF vectors.  Word frequencies come from all files.  SPDX
lines are read as they stand.  A file without a notice of its own takes the
licence of the nearest ancestor folder that holds a licence file; folders are
matched by joins on their paths.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from importlib import resources

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from couponlab.llm.storage import stored

WORD = re.compile(r"[a-z]+|[0-9]+")
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)\b.*"
SPDX = re.compile(r"spdx-license-identifier:[ \t]*([a-z0-9.+()-]+(?:[ \t]+(?:and|or|with)[ \t]+[a-z0-9.+()-]+)*)", re.I)
#: Lines that name the holder of the rights, which differ from file to file.
HOLDER = re.compile(r"^[^\w\n]*(?:copyright\b.*(?:[0-9]{4}|\(c\)|©)|copyright (?:the|by)\b|\(c\)|©|all rights reserved[^\w\n]*$).*$", re.M)
#: Lines without words, such as empty ones and bare comment marks, end a paragraph.
BREAK = re.compile(r"\n(?:[^\w\n]*\n)+")
#: Comment at the start of a file, after a line for the interpreter.
OPENING = re.compile(r'''\s*(?:#!.*\n\s*)?(/\*[\s\S]*?\*/|<!--[\s\S]*?-->|"""[\s\S]*?"""|(?:[ \t]*(?:#|//|--|;|%).*(?:\n|\Z))+)''')
GNU = {"GPL-2.0": ("General", "2", "June 1991"), "GPL-3.0": ("General", "3", "29 June 2007"),
       "LGPL-2.1": ("Lesser General", "2.1", "February 1999"), "LGPL-3.0": ("Lesser General", "3", "29 June 2007"),
       "AGPL-3.0": ("Affero General", "3", "19 November 2007")}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: Notices, titles and paragraphs of standard file headers, by SPDX licence name.
NOTICES = {
    "MIT": ["Released under the MIT License.", "MIT License", "The MIT License (MIT)", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, "
            "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
            "Software is furnished to do so, subject to the following conditions:"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Apache License Version 2.0, January 2004",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with "
                   "the License. You may obtain a copy of the License at"],
    "BSD-3-Clause": ["Released under the 3-Clause BSD License.", "BSD 3-Clause License"],
    "BSD-2-Clause": ["Released under the 2-Clause BSD License.", "BSD 2-Clause License"],
    "ISC": ["Released under the ISC License.", "ISC License"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0.", "Mozilla Public License Version 2.0",
                "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
                "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "CC0-1.0": ["Dedicated to the public domain under CC0 1.0.", "CC0 1.0 Universal"],
} | {
    name: [f"This work is licensed under the GNU {kind} Public License, version {version}.",
           f"GNU {kind} Public License Version {version}, {day}",
           f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License as "
           f"published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."]
    for name, (kind, version, day) in GNU.items()
} | {
    f"CC-{code}-4.0": [f"Licensed under CC {code} 4.0.", f"Creative Commons {name} 4.0 International Public License",
                       f"This work is licensed under a Creative Commons {name} 4.0 International License."]
    for code, name in CREATIVE_COMMONS.items()
}


def full_texts() -> dict[str, list[str]]:
    """Full licence texts by SPDX licence name."""
    folder = resources.files("couponlab.llm") / "licence_texts"
    return {f.name.removesuffix(".txt"): [f.read_text(encoding="utf-8")] for f in folder.iterdir() if f.name.endswith(".txt")}


def without_holders(text: str) -> str:
    """A lower-case text without the lines that name the holder of the rights."""
    return HOLDER.sub("", text) if "copyright" in text or "(c)" in text or "©" in text or "all rights" in text else text


def passages(text: str) -> Iterator[str]:
    """Lines of a lower-case text, and its paragraphs of several lines."""
    for paragraph in BREAK.split(text):
        lines = paragraph.split("\n")
        yield from lines
        if len(lines) > 1:
            yield without_holders(paragraph)


def wholes(text: str) -> Iterator[str]:
    """A lower-case text and the comment that opens it."""
    text = without_holders(text)
    yield text
    if opening := OPENING.match(text):
        yield opening[1]


def declared(text: str) -> str | None:
    """Licence that an SPDX line names.  "Only" and "or later" are dropped, as in the names of the notices."""
    found = SPDX.search(text)
    return re.sub(r"(?i)-only\b|-or-later\b|\+", "", found[1]) if found else None


def word_files(files: DataFrame, words: set[str]) -> tuple[dict[str, int], int]:
    """Number of files that hold each of ``words``, and of all files."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(words.intersection(WORD.findall((text or "").lower())))
                counts[""] += 1
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    rows = files.select("text").mapInPandas(run, "word string, n bigint").groupBy("word").agg(F.sum("n")).collect()
    counts = dict(map(tuple, rows))
    return counts, counts.pop("", 0)


class Templates:
    """Unit TF-IDF vectors of licence notices or texts."""

    def __init__(self, templates: dict[str, list[str]], seen: dict[str, int], total: int) -> None:
        split = [(name, Counter(WORD.findall(without_holders(t.lower())))) for name, texts in sorted(templates.items()) for t in texts]
        self.names = [name for name, _ in split]
        self.places = {w: i for i, w in enumerate(sorted(set().union(*(c for _, c in split))))}
        self.idf = {w: 1 + float(np.log((1 + total) / (1 + seen.get(w, 0)))) for w in self.places}
        self.rare = 1 + float(np.log(1 + total))
        self.rows = np.zeros((len(split), len(self.places)))
        for row, (_, counts) in zip(self.rows, split):
            for word, n in counts.items():
                row[self.places[word]] = (1 + np.log(n)) * self.idf[word]
        self.rows /= np.linalg.norm(self.rows, axis=1, keepdims=True)

    def best(self, parts: Iterable[str], least: float) -> tuple[float, str | None]:
        """Highest cosine of any part, and its licence; ``least`` and null if none reaches it."""
        top, name = least, None
        for part in parts:
            counts = Counter(WORD.findall(part))
            known = {w: (1 + np.log(n)) * self.idf[w] for w, n in counts.items() if w in self.places}
            if not known:
                continue
            inside = sum(v * v for v in known.values())
            whole = inside + (len(counts) - len(known)) * self.rare ** 2
            if inside < top * top * whole:
                continue
            whole = inside + sum(((1 + np.log(n)) * self.rare) ** 2 for w, n in counts.items() if w not in known)
            scores = self.rows[:, [self.places[w] for w in known]] @ np.fromiter(known.values(), float) / np.sqrt(whole)
            if scores.max() > top or name is None and scores.max() >= top:
                top, name = float(scores.max()), self.names[int(scores.argmax())]
        return top, name


def own_licences(files: DataFrame, notices: dict[str, list[str]], texts: dict[str, list[str]], least: float) -> DataFrame:
    """Best notice of each file: path, licence and score, null if none reaches ``least``."""
    words = {w for group in (notices, texts) for some in group.values() for t in some for w in WORD.findall(t.lower())}
    counted = word_files(files, words)
    short, full = Templates(notices, *counted), Templates(texts, *counted)

    def best(text: str | None) -> tuple[str | None, float | None]:
        lower = (text or "").lower()
        if "spdx-license" in lower and (name := declared(text)):
            return name, 1.0
        top, name = full.best(wholes(lower), least)
        score, notice = short.best(passages(lower), top)
        name = notice if notice and (score > top + 1e-9 or not name) else name
        return name, max(score, top) if name else None

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [best(t) for t in batch["text"]]
            yield pd.DataFrame({"path": batch["path"], "licence": pd.Series([f[0] for f in found], dtype=object),
                                "score": pd.Series([f[1] for f in found], dtype="float64")})

    return files.select("path", "text").mapInPandas(run, "path string, licence string, score double")


def licences(files: DataFrame, notices: dict[str, list[str]] = NOTICES, texts: dict[str, list[str]] | None = None,
             least: float = 0.8) -> DataFrame:
    """Licence of every file: path, licence, score, source ("own", "inherited" or null), folder.

    ``files`` has columns path (parts joined by "/") and text.  A notice or full
    text counts from a cosine of ``least``; ``texts`` are the library's own by
    default.  ``folder`` is where an inherited licence comes
    from.  If a folder has several licence files, the best match counts, then
    the first licence name.

    Null and empty texts have no notice and can inherit.  A null path is kept
    and inherits nothing.  Repeated rows are kept.  Extra columns are ignored,
    and an empty table gives an empty result.
    """
    parts = F.split("path", "/")
    own = stored(own_licences(files, notices, full_texts() if texts is None else texts, least)
                 .withColumn("folder", F.array_join(F.slice(parts, F.lit(1), F.greatest(F.size(parts) - 1, F.lit(0))), "/")), "notices")
    named = own.where(F.element_at(parts, -1).rlike(LICENCE_FILE) & F.col("licence").isNotNull())
    above = named.groupBy(F.col("folder").alias("above")).agg(
        F.min(F.struct((-F.col("score")).alias("worst"), "licence"))["licence"].alias("inherited"))
    steps = F.split("folder", "/")
    chain = (own.select("folder").distinct().where("folder is not null")
             .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(steps))))
             .withColumn("above", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/")))
    nearest = (chain.join(above, "above").groupBy("folder")
               .agg(F.max(F.struct("depth", "above", "inherited")).alias("from")))
    return own.join(nearest, "folder", "left").select(
        "path", F.coalesce("licence", "from.inherited").alias("licence"), "score",
        F.when(F.col("licence").isNotNull(), "own").when(F.col("from").isNotNull(), "inherited").alias("source"),
        F.when(F.col("licence").isNull(), F.col("from.above")).alias("folder"))
