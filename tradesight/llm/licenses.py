"""Licence notices in documents, by templates and a trained classifier.

Templates are customary short notices and the paragraphs of full licence texts.
A document is read as one run of words, so it doesn't matter where lines break or
what else stands on them. A passage is a candidate when it holds enough of a
template's one- and two-word n-grams; words around or between them do no harm.

The passage becomes its hashed n-grams, and a logistic regression with one output
per licence family scores them. It is trained on the templates, damaged at random,
against paragraphs of the documents at hand. A passage is reported when the family
predicted is the template's and the families together reach a threshold that
paragraphs of those documents, held out of the training, almost never reach.
Related licences share most of their words; the passage must also name the same
ones as the template ("lesser", "SA"). Denials ("not licensed under ...") and
licences of other families are shown to the model as unknown.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left, bisect_right
from difflib import SequenceMatcher
from itertools import accumulate
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradesight.llm.common import quoted, table, whole_text
from tradesight.session import ship_package

# Customary short notices of common licences, and the openings of texts that TEXTS has not.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under Apache 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    ),
    "AGPL": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
        "Licensed under the AGPL.",
    ),
    "BSD": (
        "Released under the BSD License.",
        "Released under BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License (\"Public License\").",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License (\"Public License\").",
    ),
    "CC-BY-NC-ND": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-NC-SA": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "ISC": (
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "LGPL": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
        "Licensed under the LGPL.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Released under MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction.",
    ),
    "MPL-2.0": (
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
}
# Standard identifiers, as in "SPDX-License-Identifier: MIT".
SPDX = {
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"), "Apache-2.0": ("Apache-2.0",), "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-4.0",), "CC-BY-NC": ("CC-BY-NC-4.0",), "CC-BY-NC-ND": ("CC-BY-NC-ND-4.0",), "CC-BY-NC-SA": ("CC-BY-NC-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",), "CC-BY-SA": ("CC-BY-SA-4.0",), "GPL": ("GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later"),
    "ISC": ("ISC",), "LGPL": ("LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later"), "MIT": ("MIT",), "MPL-2.0": ("MPL-2.0",),
}
# Words that tell related licences apart.
TELLING = frozenset(("affero", "agpl", "apache", "bsd", "gpl", "isc", "lesser", "lgpl", "mit", "mozilla", "mpl", "nc", "nd",
                     "noderivatives", "noncommercial", "sa", "sharealike"))
# Licences of other families, and ways to deny one: both belong to the unknown class.
OTHER_LICENCES = ("Artistic-2.0", "BSL-1.0", "CC0-1.0", "EPL-2.0", "EUPL-1.2", "OFL-1.1", "Unlicense", "WTFPL", "Zlib")
DENIALS = ("not", "is not", "never", "no longer", "was not")
# Full licence texts, one file each in licence_texts.
TEXTS = {"Apache-2.0": ("Apache-2.0",), "BSD": ("BSD",), "GPL": ("GPL-2", "GPL-3"), "LGPL": ("LGPL-2.1", "LGPL-3"), "MIT": ("MIT",), "MPL-2.0": ("MPL-2.0",)}
FAMILIES = tuple(NOTICES)
BUCKETS = 1 << 16
SAMPLE_PARAGRAPHS = 6000
FALSE_ALARMS = 0.001
MIN_SHARED = 0.6
# Shorter paragraphs of a full text are headings, which other texts have too.
LEAST_WORDS = 12
# Words beside a passage that are judged with it: "CC BY" may go on with "NC".
BESIDE = 2
_WORD = re.compile(r"[a-z0-9]+")
FOUND = "array<struct<paragraph:int,family:string,probability:double,shared:double>>"


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def ngrams(words: list[str]) -> list[int]:
    """Buckets of the distinct one- and two-word n-grams."""
    return sorted({zlib.crc32(g.encode()) % BUCKETS for g in [*words, *map(" ".join, zip(words, words[1:], strict=False))]})


def short_notices() -> list[tuple[int, list[str]]]:
    """Family number and words of every customary notice and standard identifier."""
    lines = {family: [*NOTICES[family], *[f"SPDX-License-Identifier: {name}" for name in SPDX[family]]] for family in FAMILIES}
    return [(label, words_of(line)) for label, family in enumerate(FAMILIES) for line in lines[family]]


def near_misses() -> list[list[str]]:
    """Denied notices, and notices of licences that are no family here."""
    found = [[*denial.split(), *words] for denial in DENIALS for _, words in short_notices()]
    return found + [words_of(f"{start} {name}") for name in OTHER_LICENCES
                    for start in ("SPDX-License-Identifier:", "Licensed under", "Released under the", "This work is licensed under the")]


def template_words() -> list[tuple[int, list[str]]]:
    """Family number and words of every short notice and every paragraph of the full texts."""
    found = short_notices()
    for label, family in enumerate(FAMILIES):
        for name in TEXTS.get(family, ()):
            text = (Path(__file__).parent / "licence_texts" / f"{name}.txt").read_text(encoding="utf-8")
            found += [(label, words) for words in map(words_of, re.split(r"\n\s*\n", text)) if len(words) >= LEAST_WORDS]
    return found


class Template:
    """The one- and two-word n-grams of a notice, and how to find most of them close together."""

    def __init__(self, label: int, words: list[str]):
        self.label, self.words, self.reach = label, words, 2 * len(words)
        self.telling = TELLING.intersection(words)
        self.grams = {*words, *zip(words, words[1:], strict=False)}
        self.least = ceil(MIN_SHARED * len(self.grams) - 1e-9)
        # Single words alone can't make up the share; at least so many pairs are needed.
        self.least_pairs = max(1, self.least - len(set(words)))

    def held(self, words: list[str]) -> int:
        """How many of the n-grams these words hold."""
        return len(self.grams.intersection(words)) + len(self.grams.intersection(zip(words, words[1:], strict=False)))

    def passages(self, words: list[str], pairs: list[int]) -> list[tuple[int, int, int]]:
        """``(n-grams held, start, end)`` of separate passages; ``pairs`` are the places of this template's pairs."""
        found, i = [], 0
        while i + self.least_pairs <= len(pairs):
            first = pairs[i]
            if pairs[i + self.least_pairs - 1] - first >= self.reach or self.held(words[first:first + self.reach]) < self.least:
                i += 1
                continue
            start, end = self._aligned(words, first, first + 2 * self.reach)
            # A worse copy may come before the one that fits best.
            if earlier := pairs[i:bisect_left(pairs, start - 1)]:
                found += self.passages(words[:start], earlier)
            found.append((self.held(words[start:end]), start, end))
            i = max(i + 1, bisect_left(pairs, end - 1))
        return found

    def _aligned(self, words: list[str], start: int, end: int) -> tuple[int, int]:
        """Where in this range the notice begins and ends, without stray words of it before and after."""
        blocks = SequenceMatcher(None, self.words, words[start:end], autojunk=False).get_matching_blocks()[:-1]
        return start + blocks[0].b, start + blocks[-1].b + blocks[-1].size


class LicenceModel:
    """Logistic regression over n-gram buckets; the last output is the unknown class."""

    def __init__(self, others: list[str], seed: int = 7, epochs: int = 8, rate: float = 0.5, copies: int = 240):
        """``others`` are paragraphs taken to be no notices; those that hold one, or are a piece of one, are left out.

        Each family is shown about ``copies`` damaged notices, and each of its notices 20 times at least.
        """
        rng = np.random.default_rng(seed)
        notices = template_words()
        self.templates = [Template(*n) for n in notices]
        self.by_pair: dict[tuple[str, str], list[int]] = {}
        for number, (_, words) in enumerate(notices):
            for pair in set(zip(words, words[1:], strict=False)):
                self.by_pair.setdefault(pair, []).append(number)
        sizes = np.bincount([label for label, _ in notices])
        rows, labels = [], []
        for label, words in notices:
            for copy in range(max(20, copies // int(sizes[label]))):
                rows.append(ngrams([w for w in words if copy == 0 or w in TELLING or rng.random() > 0.1]))
                labels.append(label)
        for words in near_misses() * 10:
            rows.append(ngrams([w for i, w in enumerate(words) if i < 2 or rng.random() > 0.1]))
            labels.append(len(FAMILIES))
        plain = [w for w in map(words_of, others) if w and not self._from_notice(w)]
        rng.shuffle(plain)
        aside, plain = plain[:len(plain) // 3], plain[len(plain) // 3:]
        rows += [ngrams(w) for w in plain]
        labels += [len(FAMILIES)] * len(plain)
        self.weights = np.zeros((BUCKETS, len(FAMILIES) + 1))
        self.bias = np.r_[np.zeros(len(FAMILIES)), 2.0]
        for epoch in range(epochs):
            for i in rng.permutation(len(rows)):
                if not rows[i]:
                    continue
                slope = self._probabilities(rows[i])
                slope[labels[i]] -= 1
                step = rate / (1 + epoch) / np.sqrt(len(rows[i]))
                self.weights[rows[i]] -= step * slope
                self.bias -= 0.1 * step * slope
        reached = np.array([1 - self._probabilities(ngrams(w))[-1] for w in aside] or [0.0])
        self.threshold = max(0.5, float(np.quantile(reached, 1 - FALSE_ALARMS)))

    def _probabilities(self, grams: list[int]) -> np.ndarray:
        logits = self.weights[grams].sum(axis=0) / max(1.0, np.sqrt(len(grams))) + self.bias
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def _from_notice(self, words: list[str]) -> bool:
        known = sum(map(self.by_pair.__contains__, zip(words, words[1:], strict=False)))
        return 0 < len(words) - 1 <= 2 * known or bool(self.candidates(words))

    def candidates(self, words: list[str]) -> list[tuple[int, int, int, Template]]:
        """``(n-grams held, start, end, template)`` wherever the words hold enough of a template."""
        places: dict[int, list[int]] = {}
        for at, pair in enumerate(zip(words, words[1:], strict=False)):
            if pair in self.by_pair:
                for number in self.by_pair[pair]:
                    places.setdefault(number, []).append(at)
        return [(*passage, self.templates[number]) for number, pairs in places.items()
                if len(pairs) >= self.templates[number].least_pairs for passage in self.templates[number].passages(words, pairs)]

    def notices_in(self, text: str) -> list[dict]:
        """The notices of a text; of overlapping ones of a family, the one that holds most. ``paragraph`` is the line it starts on."""
        words = words_of(text)
        taken: list[tuple[int, int, int, float, float]] = []
        for held, start, end, template in sorted(self.candidates(words), key=lambda c: (-c[0], c[1])):
            if template.telling != TELLING.intersection(words[start:end]) or any(
                    template.label == label and start < to and at < end for at, to, label, _, _ in taken):
                continue
            odds = self._probabilities(ngrams(words[max(0, start - BESIDE):end + BESIDE]))
            if odds[:-1].argmax() == template.label and 1 - odds[-1] >= self.threshold:
                taken.append((start, end, template.label, float(odds[template.label]), held / len(template.grams)))
        if not taken:
            return []
        ends = list(accumulate(len(words_of(line)) for line in text.split("\n")))
        return [{"paragraph": bisect_right(ends, start), "family": FAMILIES[label], "probability": odds, "shared": shared}
                for start, _, label, odds, shared in sorted(taken)]


def pick_sample(paragraphs: DataFrame, size: int) -> DataFrame:
    """At most ``size`` distinct paragraphs, picked and cut by hash, so that no part of the alphabet is left out."""
    # One in so many by hash, so that only about the sample itself leaves the tasks.
    one_in = max(1, paragraphs.count() // size)
    hashed = F.xxhash64("paragraph")
    return paragraphs.where(F.pmod(hashed, F.lit(one_in)) == 0).distinct().orderBy(hashed, "paragraph").limit(size)


def find_licences(docs: DataFrame, sample_paragraphs: int = SAMPLE_PARAGRAPHS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, notices)`` for every row; ``notices`` lists line number, family, probability and the share of the notice held.

    At most ``sample_paragraphs`` distinct paragraphs, picked by hash, teach the
    unknown class; every document is searched whole.
    Null and empty texts have no notices. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    text = whole_text(quoted(docs, text_col))
    paragraphs = docs.select(F.explode(F.split(text, "\n")).alias("paragraph")).where(F.length("paragraph").between(1, 2000))
    model = LicenceModel([r[0] for r in pick_sample(paragraphs, sample_paragraphs).collect()])

    @F.arrow_udf(FOUND)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array([model.notices_in(t.as_py()) for t in texts], pa.list_(pa.struct([
            ("paragraph", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("shared", pa.float64())])))

    return docs.select(quoted(docs, id_col).alias("doc_id"), search(text).alias("notices"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in ``documents``: document, paragraph, family, and how sure the match is."""
    return find_licences(table(spark, data_dir, "documents")).select("doc_id", F.explode("notices").alias("notice")).select("doc_id", "notice.*")
