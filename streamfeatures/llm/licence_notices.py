"""Licence notices found by a trained paragraph classifier.

A sparse logistic regression over word pairs tells ordinary text, notices of the
known licence families, and notices of other licences ("unknown") apart. It
learns from notices of each family, from damaged copies of them, from copies that
name a licence nobody knows, and from sentences of the corpus. The probability
that a family must reach is calibrated on held-out examples, and a prediction
counts only if a notice of that family, its licence's name included, confirms it.
Notices may be wrapped or share a line, and negated ones don't count.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.sources.tables import read_table

TEXT = "text"
UNKNOWN = "unknown"
TRAINING_SENTENCES = 1500
SENTENCE_CHARS = 2000
DAMAGED_COPIES = 30
MIN_SIMILARITY = 0.8
MAX_FALSE_NOTICES = 0.005
NAME_WORDS = 8
SEED = 7

#: Notices that projects put into their files and pages, by licence family; the
#: licence's name stands in braces.
NOTICES = {
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0}.",
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance with the License.",
    ],
    "BSD": [
        "Released under the {BSD License}.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    ],
    "CC-BY": [
        "Licensed under {CC BY 4.0}.",
        "This work is licensed under a {Creative Commons Attribution 4.0 International License}.",
    ],
    "CC-BY-NC": [
        "Licensed under {CC BY-NC 4.0}.",
        "This work is licensed under a {Creative Commons Attribution-NonCommercial 4.0 International License}.",
    ],
    "CC-BY-SA": [
        "Licensed under {CC BY-SA 4.0}.",
        "This work is licensed under a {Creative Commons Attribution-ShareAlike 4.0 International License}.",
    ],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."],
    "GPL": [
        "This program is licensed under the {GNU General Public License}, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the {GNU General Public License}.",
    ],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the {GNU Lesser General Public License}."],
    "MIT": [
        "Released under the {MIT License}.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."],
}

WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
SENTENCE_END = re.compile(r"(?<=[.!?;:])\s+(?=[\"(]?[A-Z])")
NEGATIONS = {"not", "never", "no", "neither", "nor", "cannot", "isn", "wasn", "aren", "weren"}
LICENCE_WORDS = {"license", "licence"}

Pair = tuple[str, str]
Notice = tuple[str, float, float]


def words_of(paragraph: str) -> list[str]:
    return WORD.findall(paragraph.lower())


def position_of(phrase: list[str], words: list[str]) -> int:
    """Where the words contain a phrase, or -1; an empty phrase is at 0."""
    return next((i for i in range(len(words) - len(phrase) + 1) if words[i : i + len(phrase)] == phrase), -1)


@dataclass(frozen=True)
class Template:
    """The words of a notice before, in and after the licence's name."""

    family: str
    before: list[str]
    name: list[str]
    after: list[str]

    @property
    def words(self) -> list[str]:
        return self.before + self.name + self.after

    def similarity(self, words: list[str], context: int = 0) -> float:
        """The part of the notice's words that a paragraph has in the same order.

        It is 0 if the paragraph lacks the licence's name or negates the notice.
        The first ``context`` words may only negate it.
        """
        told = words[context:]
        if position_of(self.name, told) < 0:
            return 0.0
        blocks = [b for b in SequenceMatcher(None, self.words, told, autojunk=False).get_matching_blocks() if b.size]
        if not blocks:
            return 0.0
        first, end = blocks[0].b + context, blocks[-1].b + blocks[-1].size + context
        matched = {i + context for b in blocks for i in range(b.b, b.b + b.size)}
        if any(words[i] in NEGATIONS and i not in matched for i in range(max(0, first - 3), end)):
            return 0.0
        return sum(b.size for b in blocks) / len(self.words)


def _template(family: str, notice: str) -> Template:
    before, _, rest = notice.partition("{")
    name, _, after = rest.partition("}")
    return Template(family, words_of(before), words_of(name), words_of(after))


TEMPLATES = [_template(family, notice) for family, notices in NOTICES.items() for notice in notices]
NAMES = [t.name for t in TEMPLATES if t.name]
#: The words that lead to a licence's name, such as "released under the".
OPENINGS = sorted({tuple(t.before[-3:]) for t in TEMPLATES if t.name})
LONGEST_INSIDE = int(max(len(t.words) for t in TEMPLATES) / MIN_SIMILARITY)


@dataclass(frozen=True)
class Piece:
    """A sentence, or the part of it on one line."""

    line: int
    words: list[str]
    ends_sentence: bool


def paragraphs(text: str) -> Iterator[list[Piece]]:
    """Runs of lines with words, each line cut into its sentences."""
    pieces: list[Piece] = []
    for number, line in enumerate(text.split("\n")):
        parts = [(words_of(p), p.rstrip()[-1:] in ".!?;:") for p in SENTENCE_END.split(line)]
        parts = [(words, ends) for words, ends in parts if words]
        if not parts and pieces:
            yield pieces
            pieces = []
        pieces.extend(Piece(number, words, ends) for words, ends in parts)
    if pieces:
        yield pieces


@dataclass(frozen=True)
class LicenceModel:
    """Weights by word pair for each class, and the probability to reach."""

    classes: list[str]
    weights: dict[Pair, np.ndarray]
    bias: np.ndarray
    threshold: float

    def known_pairs(self, words: list[str]) -> set[Pair]:
        return self.weights.keys() & set(zip(words, words[1:]))

    def odds(self, pairs: set[Pair]) -> np.ndarray:
        return class_odds(self.bias + sum((self.weights[p] for p in sorted(pairs)), np.zeros(len(self.classes))))

    def families(self, pairs: set[Pair]) -> dict[str, float]:
        """The families that word pairs speak for, with their probabilities."""
        if not pairs:
            return {}
        chances = family_chances(self.odds(pairs))
        return {f: float(c) for f, c in zip(self.classes[2:], chances) if c >= self.threshold}

    def confirmed(self, families: dict[str, float], words: list[str], context: int) -> list[Notice]:
        """The families of which a notice is similar enough."""
        out = []
        for family, chance in families.items():
            similarity = max(t.similarity(words, context) for t in TEMPLATES if t.family == family)
            if similarity >= MIN_SIMILARITY:
                out.append((family, chance, similarity))
        return out

    def notices(self, text: str) -> list[tuple[int, Notice]]:
        """First line, family, probability and similarity to its nearest notice, for each notice."""
        return sorted(n for pieces in paragraphs(text) for n in self._in_paragraph(pieces))

    def _in_paragraph(self, pieces: list[Piece]) -> Iterator[tuple[int, Notice]]:
        """Of the runs of pieces that end at a piece, the shortest with a notice
        counts, and runs share no pieces. Pieces between the first and the last of
        a run have at most LONGEST_INSIDE words, as a notice has no more to put
        there. What lies between such runs may name an unknown licence."""
        known = [self.known_pairs(p.words) for p in pieces]
        begin = 0
        for last, piece in enumerate(pieces):
            run, pairs, families = piece.words, known[last], self.families(known[last])
            for first in range(last, begin - 1, -1):
                if first < last:
                    if len(run) - len(piece.words) > LONGEST_INSIDE:
                        break
                    more = known[first] | self.known_pairs([pieces[first].words[-1], run[0]])
                    run = pieces[first].words + run
                    if not more <= pairs:
                        pairs = pairs | more
                        families = self.families(pairs)
                if families:
                    context = pieces[first - 1].words[-3:] if first and not pieces[first - 1].ends_sentence else []
                    found = self.confirmed(families, context + run, len(context))
                    if found:
                        yield from self._unknown(pieces[begin:first])
                        yield from ((pieces[first].line, notice) for notice in found)
                        begin = last + 1
                        break
        yield from self._unknown(pieces[begin:])

    def _unknown(self, pieces: list[Piece]) -> Iterator[tuple[int, Notice]]:
        """Notices worded like those of the known families that name another licence."""
        if not any(LICENCE_WORDS.intersection(p.words) for p in pieces):
            return
        words = [(w, p.line) for p in pieces for w in p.words]
        plain = [w for w, _ in words]
        begin = 0
        for end, word in enumerate(plain):
            if word not in LICENCE_WORDS:
                continue
            for start in range(end - 1, max(begin, end - NAME_WORDS - 3) - 1, -1):
                opening = next((o for o in OPENINGS if tuple(plain[start : start + len(o)]) == o and start + len(o) <= end), None)
                if opening is None:
                    continue
                notice = plain[start : end + 4]
                # Without a known name no family is possible: all that is not text is unknown.
                chance = float(1 - self.odds(self.known_pairs(notice))[0])
                named = any(position_of(name, notice) >= 0 for name in NAMES)
                if not named and chance >= self.threshold and not NEGATIONS.intersection(plain[max(0, start - 3) : end]):
                    yield words[start][1], (UNKNOWN, chance, 1.0)
                    begin = end + 1
                break


def class_odds(scores: np.ndarray) -> np.ndarray:
    """Probabilities of the classes from their scores, along the last axis."""
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def family_chances(odds: np.ndarray) -> np.ndarray:
    """Each family's probability against text and unknown licences only, so that
    several notices in one sentence don't lower each other's."""
    return odds[..., 2:] / (odds[..., 2:] + odds[..., :2].sum(axis=-1, keepdims=True))


def training_examples(sentences: list[str]) -> list[tuple[list[str], str]]:
    """Notices, damaged copies with words around, copies that name an unknown
    licence, and sentences of other text.

    Sentences that hold a known notice are left out; those that merely speak of
    licences stay, as do notices with their words shuffled.
    """
    chance = random.Random(SEED)
    texts = [w for w in map(words_of, sentences) if w and all(t.similarity(w) < MIN_SIMILARITY for t in TEMPLATES)]
    texts = texts or [["no", "text"]]
    examples = [(words, TEXT) for words in texts]
    for template in TEMPLATES:
        examples.append((template.words, template.family))
        for _ in range(DAMAGED_COPIES):
            before, after = ([w for w in part if chance.random() > 0.08] for part in (template.before, template.after))
            around = chance.choice(texts)
            cut = chance.randrange(len(around) + 1)
            left, right = around[:cut][-8:], around[cut:][:8]
            examples.append((left + before + template.name + after + right, template.family))
            examples.append((chance.sample(template.words, len(template.words)), TEXT))
            if template.name:
                other = [*chance.choice(texts)[:3], *chance.choice([[], ["public"], ["general", "public"]]), "license"]
                examples.append((left + before + other + chance.choice([[], ["version", "2.0"]]) + after + right, UNKNOWN))
    chance.shuffle(examples)
    return examples


def fit(sentences: list[str], rounds: int = 300, rate: float = 2.0, decay: float = 1e-4) -> LicenceModel:
    """Fit the classifier to the notices and a bounded list of other sentences."""
    examples = training_examples(sentences)
    classes = [TEXT, UNKNOWN, *NOTICES]
    pairs = {p for t in TEMPLATES for p in zip(t.words, t.words[1:])} | {("public", "license"), ("license", "version")}
    known = sorted(pairs)
    column = {p: i for i, p in enumerate(known)}
    features = np.zeros((len(examples), len(known)))
    for row, (words, _) in enumerate(examples):
        features[row, [column[p] for p in set(zip(words, words[1:])) & column.keys()]] = 1
    target = np.eye(len(classes))[[classes.index(c) for _, c in examples]]
    held = np.arange(len(examples)) % 5 == 0
    x, y = features[~held], target[~held]
    weights, bias = np.zeros((len(known), len(classes))), np.zeros(len(classes))
    for _ in range(rounds):
        error = (class_odds(x @ weights + bias) - y) / len(x)
        weights -= rate * (x.T @ error + decay * weights)
        bias -= rate * error.sum(axis=0)
    others = features[held & (target[:, :2].sum(axis=1) == 1)]
    false_chances = family_chances(class_odds(others @ weights + bias)).max(axis=1)
    threshold = float(np.quantile(false_chances, 1 - MAX_FALSE_NOTICES))
    return LicenceModel(classes, dict(zip(known, weights)), bias, max(0.5, threshold))


def sample_sentences(docs: DataFrame, text_column: str = "text") -> list[str]:
    """Up to TRAINING_SENTENCES sentences, chosen by hash, as examples of other text.

    Each document offers one sentence of at most SENTENCE_CHARS characters, and
    each range of hashes keeps one of those, so that neither a task nor the
    driver gets more rows for a larger corpus. This bounds what the classifier
    learns from, not what it is applied to.
    """
    sentences = F.filter(F.split(text_column, r"\n|(?<=[.!?])\s+"), lambda s: F.length(F.trim(s)).between(1, SENTENCE_CHARS))
    offered = F.array_min(F.transform(sentences, lambda s: F.struct(F.xxhash64(s).alias("hash"), s.alias("sentence"))))
    rows = docs.select(offered.alias("offered")).where("offered is not null")
    chosen = rows.groupBy(F.pmod("offered.hash", F.lit(TRAINING_SENTENCES)).alias("part")).agg(F.min("offered").alias("offered"))
    return [r["sentence"] for r in sorted(chosen.select("offered.*").collect())]


def licence_notices(text: Column, model: LicenceModel) -> Column:
    """All licence notices of a text: line number from 0, family, probability, similarity.

    A notice over several lines has the number of its first. One that names no
    known licence has the family "unknown". Null and empty texts have none.
    """
    kind = pa.struct([("line", pa.int32()), ("family", pa.string()), ("probability", pa.float64()), ("similarity", pa.float64())])

    @F.arrow_udf("array<struct<line: int, family: string, probability: double, similarity: double>>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.to_pylist():
            out.append([dict(zip(kind.names, (line, *notice))) for line, notice in model.notices(text)])
        return pa.array(out, pa.list_(kind))

    return find.asNondeterministic()(F.coalesce(text, F.lit("")))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its licence families and the notices that name them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit(sample_sentences(docs))
    found = docs.select("doc_id", licence_notices(F.col("text"), model).alias("notices"))
    families = F.array_sort(F.array_distinct(F.transform("notices", lambda n: n["family"])))
    return found.select("doc_id", families.alias("families"), "notices")
