"""Find licence notices with a trained paragraph classifier.

A paragraph is described by its single words and pairs of words. Logistic
regression over these tells licence families from each other and from ordinary
text; probabilities are calibrated on paragraphs that it wasn't fitted on, and a
paragraph without a likely family is unknown. A prediction is confirmed if
the paragraph holds most of the word pairs of one of the family's notices, and
the words that set the family apart from its relatives.

The model is small and fitted on the driver; texts are judged by Spark functions alone.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.samples import sample_texts

#: What follows "CC BY" and "Attribution" in the names of the Creative Commons families.
COMMONS = {"CC-BY": ("", ""), "CC-BY-SA": ("-SA", "-ShareAlike"), "CC-BY-NC": ("-NC", "-NonCommercial"), "CC-BY-ND": ("-ND", "-NoDerivatives"),
           "CC-BY-NC-SA": ("-NC-SA", "-NonCommercial-ShareAlike"), "CC-BY-NC-ND": ("-NC-ND", "-NonCommercial-NoDerivatives")}
#: Identifiers of each family in SPDX lines.
IDENTIFIERS = {
    "Apache-2.0": ("Apache-2.0",), "MIT": ("MIT",), "ISC": ("ISC",), "BSD": ("BSD-2-Clause", "BSD-3-Clause"), "MPL": ("MPL-2.0",), "EPL": ("EPL-1.0", "EPL-2.0"), "CC0": ("CC0-1.0",),
    "GPL": ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"), "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "LGPL": ("LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"), **{f: (f"{f}-4.0",) for f in COMMONS},
}
#: Notices of each licence family, as projects write them.
NOTICES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "This project is released under the Apache 2.0 license."),
    "MIT": ("Released under the MIT License.", "This project is licensed under the terms of the MIT license.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    "ISC": ("Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
            "Distributed under the GPL, version 2 or later."),
    "AGPL": ("This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
             "Distributed under the AGPL, version 3 or later."),
    "LGPL": ("This library is licensed under the GNU Lesser General Public License, version 2.1.", "Distributed under the terms of the LGPL.",
             "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    "BSD": ("Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License 2.0."),
    "EPL": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0.", "Licensed under the Eclipse Public License 2.0."),
    "CC0": ("Released under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work and dedicated it to the public domain."),
    **{family: (f"Licensed under CC BY{short} 4.0.", f"This work is licensed under a Creative Commons Attribution{long} 4.0 International License.") for family, (short, long) in COMMONS.items()},
}
NOTICES = {family: (*notices, *(f"SPDX-License-Identifier: {i}" for i in IDENTIFIERS[family])) for family, notices in NOTICES.items()}
#: The words that set a family apart from its relatives, in lower case and with single spaces between words.
NAMES = {
    "Apache-2.0": r"apache (software )?(licen[sc]e )?(version )?2|apache-2", "MIT": r"\bmit\b|hereby granted free of charge to any person obtaining a copy",
    "ISC": r"\bisc\b|permission to use copy modify and or distribute this software", "GPL": r"gnu general public|\bgpl", "AGPL": r"affero|\bagpl",
    "LGPL": r"(lesser|library) general public|\blgpl", "BSD": r"\bbsd|redistribution and use in source and binary forms", "MPL": r"mozilla public|\bmpl",
    "EPL": r"eclipse public|\bepl", "CC0": r"\bcc0|waived all copyright",
    **{family: rf"(creative commons attribution{long}|cc[ -]by{short})(?!-[a-z])".lower() for family, (short, long) in COMMONS.items()},
}
#: Sentences with the same words that grant no licence.
OTHERS = (
    "A driving license is required for this job.", "The terms of the agreement are subject to change without notice.", "Copyright 2019 by the author. All rights reserved.",
    "Permission to enter the building is granted by the office, free of charge.", "The software is distributed on two disks.", "Public transport in general is free for any person over 70.",
    "He lost his license under the new law.", "The Apache people live in the southwest.", "She studied at MIT and works on software.", "This work is under way in version 2.", "The warranty covers use and modification of the source.",
)
UNKNOWN = "unknown"
#: A paragraph is looked at only if it holds one of these, in any case; all notices do.
CUES = ("licens", "licenc", "redistribut", "permission", "public domain", "gpl", "cc0", "creative commons")
#: Least calibrated probability of a family, and least share of a notice's word pairs that confirms it.
LEAST_PROBABILITY, CONFIRMED = 0.5, 0.8
#: Documents that ordinary paragraphs are taken from, at most.
SAMPLE = 300

_TOKEN = r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"
_PYTHON_TOKEN = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")


@dataclass(frozen=True)
class LicenceModel:
    """Weight of each word or pair for every family, the families' offsets, and the calibration factor."""

    families: tuple[str, ...]
    weights: dict[str, tuple[float, ...]]
    offsets: tuple[float, ...]
    scale: float


def _grams(text: str) -> set[str]:
    words = _PYTHON_TOKEN.findall(text.lower())
    return {*words, *map(" ".join, zip(words, words[1:]))}


def _samples(ordinary: list[str], seed: int) -> list[tuple[set[str], str]]:
    """Notices with words lost and ordinary text around them, and paragraphs that hold no notice of a known family.

    Among these are notices of licences with other names: known ones whose name gave way to ordinary words.
    """
    draw = random.Random(seed)
    filler = [w for p in ordinary for w in p.split()][:50_000] or ["text"]

    def some(sizes: tuple[int, ...]) -> str:
        return " ".join(draw.choices(filler, k=draw.choice(sizes)))

    out = []
    for family, notices in NOTICES.items():
        name = re.compile(NAMES[family] + r"\S*")
        for notice in notices:
            for n in range(28):
                words = " ".join(w for w in _PYTHON_TOKEN.findall(notice.lower()) if draw.random() > 0.05)
                if n >= 20:
                    words = name.sub(lambda _: some((1, 2, 3)), words)
                out.append((_grams(f"{some((0, 0, 5, 40))} {words} {some((0, 0, 5, 40))}"), family if name.search(words) else UNKNOWN))
    for text in [*OTHERS * 12, *ordinary[:1500]]:
        out.append((_grams(f"{text} {some((0, 5, 40))}"), UNKNOWN))
    return out


def fit(ordinary: list[str], rounds: int = 300) -> LicenceModel:
    """Fit on the notices and on ordinary paragraphs; calibrate on samples drawn anew."""
    families = (*NOTICES, UNKNOWN)
    known = sorted(set().union(*(_grams(n) for notices in NOTICES.values() for n in notices), *map(_grams, OTHERS)))
    place = {g: i for i, g in enumerate(known)}

    def table(seed: int) -> tuple[np.ndarray, np.ndarray]:
        samples = _samples(ordinary, seed)
        x = np.zeros((len(samples), len(known) + 1))
        x[:, -1] = 1
        for i, (grams, _) in enumerate(samples):
            x[i, [place[g] for g in grams if g in place]] = 1
        return x, np.eye(len(families))[[families.index(f) for _, f in samples]]

    def softmax(z: np.ndarray) -> np.ndarray:
        z = np.exp(z - z.max(1, keepdims=True))
        return z / z.sum(1, keepdims=True)

    x, y = table(1)
    w = np.zeros((x.shape[1], len(families)))
    speed = np.zeros_like(w)
    for _ in range(rounds):
        speed = 0.9 * speed + x.T @ (y - softmax(x @ w)) / len(x) - 1e-4 * w
        w += 0.5 * speed
    x, y = table(2)
    z = x @ w
    scale = min(np.geomspace(0.2, 5, 40), key=lambda s: -np.log(softmax(s * z)[y > 0] + 1e-12).sum())
    return LicenceModel(families, {g: tuple(np.round(w[i], 4).tolist()) for g, i in place.items()}, tuple(np.round(w[-1], 4).tolist()), float(scale))


def _pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def _passages(lines: Column) -> Column:
    """Each line, and each block of several lines between lines without a word, with its text, first line and number of lines."""
    single = F.transform(lines, lambda line, i: F.struct(line.alias("text"), i.alias("first"), F.lit(1).alias("lines")))
    blank = F.filter(F.transform(lines, lambda line, i: F.when(~line.rlike(r"[\p{L}\p{N}]"), i)), lambda i: i.isNotNull())
    bounds = F.zip_with(F.concat(F.array(F.lit(-1)), blank), F.concat(blank, F.array(F.size(lines))), lambda a, b: F.struct((a + 1).alias("first"), (b - a - 1).alias("lines")))
    blocks = F.transform(F.filter(bounds, lambda b: b["lines"] > 1), lambda b: F.struct(
        F.array_join(F.slice(lines, b["first"] + 1, b["lines"]), " ").alias("text"), b["first"].alias("first"), b["lines"].alias("lines")))
    return F.concat(single, blocks)


def _notices(found: Column) -> Column:
    """The passages that are notices. Of a line and a block around it with one family, the shortest confirmed one counts, or else the block."""

    def rank(n: Column) -> Column:
        return F.when(n["confirmed"], F.when(n["lines"] == 1, 3).otherwise(2)).otherwise(F.when(n["lines"] > 1, 1).otherwise(0))

    known = F.filter(found, lambda n: n["family"] != UNKNOWN)
    return F.flatten(F.transform(F.array(known), lambda all_: F.filter(all_, lambda n: ~F.exists(all_, lambda m: (
        (m["family"] == n["family"]) & (rank(m) > rank(n)) & (m["paragraph"] < n["paragraph"] + n["lines"]) & (n["paragraph"] < m["paragraph"] + m["lines"]))))))


def find_licence(text: Column, model: LicenceModel) -> Column:
    """All licence notices in a text, ``notices``, and the likeliest of them, confirmed ones first.

    Each has ``family``, ``probability``, ``confirmed``, ``paragraph`` (its first line, from 0) and ``lines``. Notices
    are looked for in single lines and, since many are wrapped, in blocks between blank lines. Null for texts
    that don't speak of licences; family ``unknown`` and no notices if nothing is likely to be one.
    """
    cue = "(?i)" + "|".join(CUES)
    weights = F.create_map(*[x for g, w in model.weights.items() for x in (F.lit(g), F.array(*[F.lit(v) for v in w]))])
    notices = F.array(*[F.struct(F.lit(family).alias("family"), F.array(*[F.lit(" ".join(p)) for p in zip(t, t[1:])]).alias("pairs"))
                        for family, texts in NOTICES.items() for t in (_PYTHON_TOKEN.findall(n.lower()) for n in texts)])
    zero = F.array(*[F.lit(v) for v in model.offsets])

    def judged(p: Column) -> Column:
        words = F.regexp_extract_all(F.lower(p["text"]), F.lit(_TOKEN), F.lit(0))
        grams = F.array_distinct(F.concat(words, _pairs(words)))
        score = F.aggregate(F.array_intersect(grams, F.map_keys(weights)), zero, lambda a, g: F.zip_with(a, F.element_at(weights, g), lambda x, y: x + y))
        return F.struct(p["first"].alias("paragraph"), p["lines"].alias("lines"), _pairs(words).alias("pairs"), F.array_join(words, " ").alias("words"),
                        F.transform(score, lambda v: v * model.scale).alias("score"))

    def likely(p: Column) -> Column:
        top = F.array_max(p["score"])
        total = F.aggregate(p["score"], F.lit(0.0), lambda a, v: a + F.exp(v - top))
        known = F.slice(p["score"], 1, len(model.families) - 1)
        best = F.array_position(known, F.array_max(known)).cast("int")
        return F.struct((F.exp(F.array_max(known) - top) / total).alias("probability"), F.element_at(F.array(*[F.lit(f) for f in model.families]), best).alias("family"),
                        p["paragraph"].alias("paragraph"), p["lines"].alias("lines"), p["pairs"].alias("pairs"), p["words"].alias("words"))

    def named(b: Column) -> Column:
        return reduce(lambda rest, name: F.when(b["family"] == name[0], b["words"].rlike(name[1])).otherwise(rest), NAMES.items(), F.lit(False))

    def verdict(b: Column) -> Column:
        is_known = b["probability"] >= LEAST_PROBABILITY
        same = F.exists(notices, lambda n: (n["family"] == b["family"]) & (F.size(F.array_intersect(n["pairs"], b["pairs"])) >= CONFIRMED * F.size(F.array_distinct(n["pairs"]))))
        return F.struct(F.when(is_known, b["family"]).otherwise(UNKNOWN).alias("family"), b["probability"].alias("probability"),
                        (is_known & same & named(b)).alias("confirmed"), b["paragraph"].alias("paragraph"), b["lines"].alias("lines"))

    def likeliest(of: Column) -> Column:
        return F.array_max(F.transform(of, lambda n: F.struct(n["confirmed"].alias("sure"), n["probability"].alias("p"), (-n["paragraph"]).alias("back"), n.alias("notice"))))["notice"]

    # Lists of one let each step be worked out once.
    passages = F.flatten(F.transform(F.array(F.split(text, "\n")), _passages))
    found = F.transform(F.transform(F.transform(F.filter(passages, lambda p: p["text"].rlike(cue)), judged), likely), verdict)
    both = F.transform(F.array(found), lambda f: F.struct(f.alias("found"), _notices(f).alias("notices")))
    best = F.transform(both, lambda x: F.struct(F.when(F.size(x["notices"]) > 0, likeliest(x["notices"])).otherwise(likeliest(x["found"])).alias("best"), x["notices"].alias("notices")))
    fields = ("family", "probability", "confirmed", "paragraph", "lines")
    return F.when(text.rlike(cue), F.get(F.transform(best, lambda x: F.struct(*[x["best"][f].alias(f) for f in fields], x["notices"].alias("notices"))), F.lit(0)))


def scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of every document and the likeliest one; nulls where nothing speaks of licences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = sample_texts(docs, SAMPLE)
    cue = re.compile("|".join(CUES), re.IGNORECASE)
    model = fit([line for text in texts for line in text.split("\n") if line.strip() and not cue.search(line)])
    return docs.select("doc_id", find_licence(F.col("text"), model).alias("found")).select("doc_id", "found.*")
