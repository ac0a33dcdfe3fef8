"""Licence notices in texts, by a trained paragraph classifier.

A logistic regression over words and word pairs scores every stretch of
``WINDOW`` words in a paragraph: the licence families, a licence of no known
family, or none. It learns from customary notices, from made-up licences in many
wordings, and from ordinary text that shares their words. A temperature fitted on
examples that it hasn't seen makes its probabilities honest. A family that it
names counts only if the paragraph also holds most of one of its notices' word
pairs. What remains is scored again without the words of these notices, and is
reported as unknown if it gives a licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealflow.llm.sampling import hashed_sample

# Customary short notices of licence families.
NOTICES = {
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3.",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
             "You should have received a copy of the GNU Affero General Public License along with this program."],
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache 2.0 License.",
                   "You may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org",
                   "software distributed under the License is distributed on an AS IS BASIS"],
    "artistic": ["Licensed under the Artistic License 2.0.", "under the terms of the Artistic License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Licensed under the BSD License.", "Licensed under the BSD 3-Clause License."],
    "bsl": ["Distributed under the Boost Software License, Version 1.0."],
    "cc-by": ["Licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0.",
                    "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.",
                    "Licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0.",
                 "Licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc0": ["Released under CC0 1.0.", "has waived all copyright and related or neighboring rights to this work",
            "Released under the Creative Commons Zero 1.0 Universal Public Domain Dedication."],
    "epl": ["made available under the terms of the Eclipse Public License 2.0", "Licensed under the Eclipse Public License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "You should have received a copy of the GNU General Public License along with this program."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Released under the ISC License."],
    "lgpl": ["This work is licensed under the GNU Lesser General Public License, version 3.",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
             "You should have received a copy of the GNU Lesser General Public License along with this library."],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
            "Licensed under the Mozilla Public License 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain.", "Released under the Unlicense."],
    "wtfpl": ["under the terms of the Do What The Fuck You Want To Public License"],
    "zlib": ["This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable",
             "Released under the zlib License."],
}
# A line of this kind names its licences by identifiers; families by how those start, longest first.
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]+\)*(?:[ \t]+(?:and|or|with)[ \t]+\(*[\w.+:-]+\)*)*)", re.IGNORECASE)
SPDX_FAMILIES = sorted([*NOTICES, "0bsd"], key=len, reverse=True)
# Wordings that give a licence; the gaps take any name or thing.
GRANTS = ["licensed under the {} license", "released under the {} license", "released under {} terms", "published under the {} license", "shared under the {} licence",
          "distributed under the terms of the {} license", "available under the {} license", "available under a {} licence",
          "under the {} public license", "its data under the {} license", "this {} is licensed under {}", "licensed under {}",
          "subject to the terms of the {} license", "use of this {} is governed by the {} license",
          "permission is hereby granted to copy and distribute this {}", "permission is granted to use {} for any purpose",
          "you may copy modify and redistribute this {}", "redistribution and use of {} are permitted", "redistribution of this {} is permitted",
          "this {} is dedicated to the public domain", "this {} is released into the public domain", "placed in the public domain by {}",
          "publié sous licence {}", "sous la licence {}", "lizenziert unter {}", "unter der {} lizenz veröffentlicht", "bajo la licencia {}"]
# Sentences that share words with notices and grant nothing; gaps as above.
OTHER = ["The company licensed the {} for an upfront payment.", "All rights reserved.", "The {} was licensed to a rival for {}.",
         "He lost his driving license in version two of the {}.", "A license is required to {} here.", "under the new law drivers need a {} license",
         "The work is free of charge for {}.", "Terms and conditions apply.", "This software is sold without a copy of the {}.",
         "Released last year by the {}.", "The Apache helicopter landed.", "She studied at MIT under the {}.", "under the {} and into the {}",
         "the public domain is a matter of {} debate", "a debate on the public domain of {}", "he moved it into the public {}",
         "they put the {} into the public {}", "permission was granted to enter the {}", "you may use the {} at any time", "under the terms of the {}",
         "the license of the {} was revoked", "need a {} license", "the license of {} expired", "{} license fees are under review by {}", "the license fee for {} went to the public purse", "released under",
         "under review by the public", "the redistribution of {} is a public matter", "under {} the {} of {}"]
# Words of which a licence of no known family holds one at least.
TELLING = re.compile(r"licen[cs]\w*|lizenz\w*|redistribut\w*|permission|permitted|domain|terms")
UNKNOWN = "unknown"
WINDOW = 16
NONE = "none"
WORDS = re.compile(r"\w+")


def _pairs(words: list[str]) -> set[tuple[str, str]]:
    return set(zip(words, words[1:]))


@dataclass(frozen=True)
class LicenseModel:
    families: list[str]  # none, unknown, then the known ones
    words: dict[str, int]
    pairs: dict[tuple[str, str], int]
    weights: np.ndarray  # one row for each word and pair, a row of zeros, then the bias
    temperature: float = 1.0

    def places(self, words: list[str]) -> np.ndarray | None:
        """What each word and the pair that it begins add to the scores. None if
        the text has no known pair, without which nothing is a notice."""
        zero = len(self.weights) - 2
        pairs = np.fromiter(map(self.pairs.get, zip(words, words[1:]), repeat(zero)), np.int64, max(0, len(words) - 1))
        if not (pairs < zero).any():
            return None
        added = self.weights[np.fromiter(map(self.words.get, words, repeat(zero)), np.int64, len(words))]
        added[:-1] += self.weights[pairs]
        return added

    def chances(self, added: np.ndarray) -> np.ndarray:
        """The probability of each family for every stretch of ``WINDOW`` words,
        or for all words if they are fewer."""
        sums = np.concatenate([np.zeros((1, added.shape[1])), np.cumsum(added, axis=0)])
        width = min(WINDOW, len(added))
        z = (sums[width:] - sums[:-width] + self.weights[-1]) / self.temperature
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)


def learn_licenses(paragraphs: list[str], seed: int = 5) -> LicenseModel:
    """``paragraphs``: ordinary ones, a bounded sample; those that hold a notice
    are left out. Every other example is kept for the temperature."""
    draw = np.random.default_rng(seed)
    split = lambda text: WORDS.findall(text.lower())
    notices = [(family, split(n)) for family, texts in NOTICES.items() for n in texts]
    plain = [w for p in paragraphs if (w := split(p)) and all(2 * len(_pairs(n) & _pairs(w)) < len(_pairs(n)) for _, n in notices)]
    stock = sorted({w for p in plain for w in p}) or ["it"]
    some = lambda most: [stock[i] for i in draw.integers(len(stock), size=draw.integers(most + 1))]
    around = lambda: (plain[draw.integers(len(plain))] if plain else [])[:draw.integers(8)]

    def filled(text: str) -> list[str]:
        gaps = text.split("{}")
        return [w for i, part in enumerate(gaps) for w in [*split(part), *(some(3) if i < len(gaps) - 1 else [])]]

    examples = [(NONE, p[at:at + WINDOW]) for p in plain for at in range(0, len(p), WINDOW // 2)]
    wordings = [(NONE, lambda t=t: filled(t), 60) for t in OTHER] + [(UNKNOWN, lambda t=t: filled(t), 60) for t in GRANTS]
    wordings += [(family, lambda n=n: [w for w in n if draw.random() > 0.05], 40) for family, n in notices]
    for family, wording, times in wordings:
        for _ in range(times):
            before, words = around(), wording()
            # A stretch that begins a little before the wording or within it.
            at = max(0, len(before) + draw.integers(-7, 1 + max(0, len(words) - 12)))
            examples.append((family, [*before, *words, *around(), *around()][at:at + WINDOW]))
    families = [NONE, UNKNOWN, *NOTICES]
    seeds = [*(n for _, n in notices), *(split(t.replace("{}", " ")) for t in [*GRANTS, *OTHER])]
    words = {w: i for i, w in enumerate(sorted({w for n in seeds for w in n}))}
    pairs = {p: i + len(words) for i, p in enumerate(sorted({p for n in seeds for p in _pairs(n)}))}
    x = np.zeros((len(examples), len(words) + len(pairs) + 2))
    x[:, -1] = 1
    for row, (_, text) in zip(x, examples):
        for gram in [*(words.get(w) for w in text), *map(pairs.get, zip(text, text[1:]))]:
            if gram is not None:
                row[gram] += 1
    y = np.eye(len(families))[[families.index(f) for f, _ in examples]]
    train, rest = np.arange(len(x)) % 2 == 0, np.arange(len(x)) % 2 == 1
    w = np.zeros((x.shape[1], len(families)))

    def softmax(z: np.ndarray) -> np.ndarray:
        e = np.exp(z - z.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    known, answers = x[train], y[train]
    for _ in range(300):
        w -= 1.0 * (known.T @ (softmax(known @ w) - answers) / len(known) + 1e-5 * w)
    scores = x[rest] @ w
    loss = {t: -np.log((softmax(scores / t) * y[rest]).sum(axis=1) + 1e-12).mean() for t in np.geomspace(0.1, 5, 30)}
    return LicenseModel(families, words, pairs, w, float(min(loss, key=loss.get)))


def _passages(hits: dict[int, tuple[str, str]], lines: list[int], least: int, reach: int) -> Iterator[tuple[int, int, int]]:
    """Where a notice stands in a paragraph: first word, last word and how many
    of its word pairs are there, at least ``least``. ``hits``: the notice's pairs
    by the place of their first word; ``lines``: each word's line. A line that
    holds enough stands alone, other passages are at most ``reach`` words long."""
    by_line: dict[int, list[int]] = {}
    for at in hits:
        by_line.setdefault(lines[at], []).append(at)
    held: dict[tuple[str, str], int] = {}
    for here in [*by_line.values(), []]:
        # Of a pair that a line repeats, the one amid the others counts.
        own = {hits[at]: at for at in sorted(here, key=lambda at: -abs(at - here[len(here) // 2]))}
        start, last = min(own.values(), default=0), max(held.values(), default=0)
        goes_on = bool(own) and start == last + 1 and not own.keys() <= held.keys()
        if len(held) >= least and not goes_on:
            places = sorted(held.values())
            # Common pairs on lines around the notice aren't part of it.
            for end, beside in ((0, 1), (-1, -2)):
                while len(places) > least and abs(places[end] - places[beside]) > 1 and lines[places[end]] != lines[places[beside]]:
                    places.pop(end)
            yield places[0], places[-1] + 1, len(places)
            held = {}
        if len(own) >= least and not goes_on:
            held = {}
        held = {pair: at for pair, at in held.items() if start - at < reach} | own


def _identifiers(expression: str) -> set[str]:
    """Families of the licences that an SPDX expression names."""
    names = re.sub(r"\bwith\s+\S+|[()]", " ", expression.lower()).split()
    return {next((f for f in SPDX_FAMILIES if re.match(re.escape(f) + r"(?![a-z0-9])", name)), UNKNOWN).replace("0bsd", "bsd")
            for name in names if name not in ("and", "or") and WORDS.search(name)}


def _paragraphs(text: str) -> Iterator[tuple[list[str], list[int]]]:
    """Lower-case words and their line numbers, for each group of lines without
    a blank one between them. Comment marks alone leave a line blank."""
    words: list[str] = []
    lines: list[int] = []
    for number, line in enumerate(text.split("\n")):
        if found := WORDS.findall(line.lower()):
            words += found
            lines += [number] * len(found)
        elif words:
            yield words, lines
            words, lines = [], []
    if words:
        yield words, lines


def find_licenses(docs: DataFrame, model: LicenseModel, least: float = 0.5, possible: float = 0.001, overlap: float = 0.7,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each passage that gives a licence: ``doc_id``, ``paragraph``
    (the number of its first line, from 0), ``family``, ``probability``,
    ``overlap`` (the share of the closest notice's word pairs that it holds) and
    ``notice``, the text of its lines. SPDX lines give one row for each family
    they name. ``probability`` is that of any licence, at least ``least``; notices
    are looked for of families that have a chance of ``possible``. A passage that
    gives a licence but holds no family's notice is of the family ``unknown``.

    Texts are read whole, in time that grows with their length. Null and empty
    texts have no passages; repeated rows give repeated findings; other columns
    are ignored."""
    notices = {family: [(_pairs(words), len(words)) for words in (WORDS.findall(n.lower()) for n in texts)] for family, texts in NOTICES.items()}

    def confirmed(family: str, words: list[str], lines: list[int]) -> list[list]:
        """Where a family's notices stand: first and last word and overlap.
        Notices that share a line are one finding."""
        found = []
        for pairs, length in notices[family]:
            places = {at: pair for at, pair in enumerate(zip(words, words[1:])) if pair in pairs}
            enough = ceil(overlap * len(pairs) - 1e-9)
            if len(places) >= enough:
                found += [[first, last, shared / len(pairs)] for first, last, shared in _passages(places, lines, enough, 2 * length)]
        merged: list[list] = []
        for first, last, share in sorted(found):
            if merged and lines[first] <= lines[merged[-1][1]]:
                merged[-1][1:] = [max(merged[-1][1], last), max(merged[-1][2], share)]
            else:
                merged.append([first, last, share])
        return merged

    def scan(words: list[str], lines: list[int]) -> Iterator[tuple[int, int, str, float, float]]:
        """First and last line, family, probability and overlap of each finding."""
        added = model.places(words)
        if added is None:
            return
        chances = model.chances(added)
        gives = 1 - chances[:, 0]
        likely = np.flatnonzero((chances[gives >= least] >= possible).any(axis=0))
        found = []
        for family in (model.families[k] for k in likely if model.families[k] not in (NONE, UNKNOWN)):
            for first, last, share in confirmed(family, words, lines):
                chance = gives[max(0, first - WINDOW + 1):last + 1].max(initial=0)
                if chance >= least:
                    found.append((-share, first - last, first, last, family, float(chance)))
        # Families share wordings; of findings that overlap the closest one counts.
        taken = np.zeros(len(words), bool)
        for share, _, first, last, family, chance in sorted(found):
            if not taken[first:last + 1].any():
                taken[first:last + 1] = True
                yield lines[first], lines[last], family, chance, -share
                # Words that lead to the notice aren't another one.
                added[max(0, first - WINDOW // 2):last + 3] = 0
        gives = 1 - model.chances(added)[:, 0]
        starts = np.flatnonzero(gives >= max(least, 0.5))
        for near in np.split(starts, np.flatnonzero(np.diff(starts) > WINDOW) + 1):
            best = int(near[gives[near].argmax()]) if len(near) else 0
            telling = best + np.flatnonzero(added[best:best + WINDOW].any(axis=1))
            if not len(near) or not any(TELLING.fullmatch(words[at]) for at in telling):
                continue
            here = _pairs(words[telling[0]:telling[-1] + 1])
            share = max(len(pairs & here) / len(pairs) for texts in notices.values() for pairs, _ in texts)
            yield lines[telling[0]], lines[telling[-1]], UNKNOWN, float(gives[best]), share

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                found, line, at = [], 0, 0
                for match in SPDX.finditer(text):
                    line, at = line + text.count("\n", at, match.start()), match.start()
                    found += [(line, line, family, 1.0, 1.0) for family in sorted(_identifiers(match[1]))]
                named = {line for line, *_ in found}
                for words, lines in _paragraphs(text):
                    found += [f for f in scan(words, lines) if f[2] != UNKNOWN or named.isdisjoint(range(f[0], f[1] + 1))]
                if found:
                    text_lines = text.split("\n")
                    rows += [(doc_id, first, *values, "\n".join(text_lines[first:last + 1])) for first, last, *values in sorted(found)]
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             names=["doc_id", "paragraph", "family", "probability", "overlap", "notice"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(find, "doc_id bigint, paragraph bigint, family string, probability double, overlap double, notice string")


def document_licenses(spark: SparkSession, root: str, sample: int = 500) -> DataFrame:
    """Every licence notice in the documents. Ordinary paragraphs to learn from
    are the first lines of about ``sample`` documents, chosen by a hash of their id."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    lines = docs.where("text IS NOT NULL").select(
        F.xxhash64("doc_id").alias("order"), F.substring_index("text", "\n", 1).substr(1, 500).alias("line"), F.lit(0).alias("all"))
    chosen = hashed_sample(lines, sample, F.col("order"), "all").collect()
    return find_licenses(docs, learn_licenses([r["line"] for r in sorted(chosen)[:sample]]))
