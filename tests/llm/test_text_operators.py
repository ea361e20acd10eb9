"""Per-text operators against plain statements of their rules, with odd rows.

All texts, addresses, numbers and tokens in here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from streamfeatures.llm import language_mixture, licence_notices, personal_data, quality_thresholds, sentencepiece_text
from streamfeatures.sources.tables import read_table
from tests.conftest import data_dir

ODD_TEXTS = [None, "", " ", "\n\n", "word", "word", "é 漢字 😀 ▁", "a" * 3000, "the cat sat. " * 2000]
DOCS = "doc_id long, text string, lang string, row string, found string"


def odd_docs(spark, texts=ODD_TEXTS):
    return spark.createDataFrame([(i, t, "en", "r", "f") for i, t in enumerate(texts)] + [(None, "no id", None, None, None)], DOCS)


def test_encoding_equals_the_library(spark):
    model = sentencepiece_text.read_model()
    bpe = sentencepiece_text.load_model(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    chance = random.Random(5)
    parts = [" ", "  ", "\n", "▁", "<s>", "<0x0A>", "é", "漢", "😀", "12", "\t", "\x00", *list(bpe.scores)[:2000]]
    texts = ["".join(chance.choices(parts, k=chance.randrange(30))) for _ in range(2000)] + [" " * 90, "x" * 5000]
    for text in texts:
        ids = np.frombuffer(bpe.encode(text), np.int32).tolist()
        assert ids == library.encode(text), text
        assert bpe.decode(ids) == library.decode(ids), text


def test_encoding_odd_rows(spark):
    model = sentencepiece_text.read_model()
    ids = odd_docs(spark).select("text", sentencepiece_text.encode(F.col("text"), model).alias("ids"))
    rows = ids.select("text", "ids", sentencepiece_text.decode(F.col("ids"), model).alias("back")).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for text, encoded, back in rows:
        assert back == (text or "").replace("▁", " ")
        assert (encoded == []) == (not text)
    both = odd_docs(spark).select(sentencepiece_text.round_trip(F.col("text"), model).alias("r")).select("r.ids", "r.decoded").collect()
    assert [tuple(r) for r in both] == [(r["ids"], r["back"]) for r in rows]


def test_repeated_words_against_brute_force():
    chance = random.Random(2)
    for _ in range(300):
        words = [bytes([97 + chance.randrange(3)]) for _ in range(chance.randrange(40))]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        twice = Counter(windows)
        inside = {i + j for i, w in enumerate(windows) if twice[w] > 1 for j in range(5)}
        assert quality_thresholds.repeated_words(words) == len(inside)


def test_text_counts():
    assert quality_thresholds.text_counts("") == (0,) * 7
    text = "Aé #b\na b\n \na b\n"
    assert quality_thresholds.text_counts(text) == (6, 8, 1, 1, 0, 1, 3)


def test_cutoffs_keep_their_guarantee():
    good, bad = np.zeros(101, np.int64), np.zeros(101, np.int64)
    good[[0, 3, 60]] = 4000, 500, 2
    bad[80] = 300
    cutoff = quality_thresholds.certified_cutoff(good, bad, 0.005, 0.01)
    assert 3 <= cutoff < 80
    assert quality_thresholds.certified_cutoff(good // 100, bad, 0.005, 0.01) == 100  # too few to show anything
    assert quality_thresholds.binomial_cdf(0, 10, 0.5) == pytest.approx(0.5**10)


def test_small_strata_reject_junk_too(spark):
    chance = random.Random(8)
    prose = lambda: " ".join(f"w{chance.randrange(10**6)}" for _ in range(30))
    junk = lambda: prose() + " #|" * 20
    rows = [(lang, good, prose() if good else junk()) for lang in ["de", "fr", "es", None] for good in [True] * 60 + [False] * 5]
    rows += [("en", good, prose() if good else junk()) for good in [True] * 300 + [False] * 20] + [("unlabelled", None, junk())]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, good boolean, text string")
    kept = quality_thresholds.good_documents(docs, docs.select(F.col("doc_id").alias("id"), "good"))
    assert {r["doc_id"] for r in kept.collect()} == {i for i, r in enumerate(rows) if r[1]}


def test_strata_are_merged_until_a_test_can_show_something():
    split = lambda n_good: quality_thresholds.split_strata(n_good, 0.02, 0.05)
    assert split({"en": 5000, "de": 400, "fr": 120, None: 130}) == (["en", "de"], [None, "fr"], 0.05 / 3)
    assert split({"en": 5000, "de": 400, "fr": 3}) == (["en", "de"], ["de", "fr"], 0.05 / 3)
    assert split({"en": 100, "de": 90}) == ([], ["en", "de"], 0.05)
    assert split({}) == ([], [], 0.05)


def test_good_documents_keep_their_columns(spark):
    labels = spark.createDataFrame([], "id long, good boolean")
    kept = quality_thresholds.good_documents(odd_docs(spark, ["one two three four five six seven eight nine ten", None, ""]), labels)
    assert [f.name for f in kept.schema] == ["doc_id", "text", "lang", "row", "found"]
    assert [r["doc_id"] for r in kept.collect()] == [0]


def test_low_quality_is_rejected_and_good_kept(spark):
    found = quality_thresholds.document_quality(spark, data_dir("sf0.1"))
    labels = quality_thresholds.read_quality_labels(spark, data_dir("sf0.1"))
    rows = found.join(labels, found["doc_id"] == labels["id"]).where("not base_failed").groupBy("good").agg(F.avg(F.col("kept").cast("int"))).collect()
    share = dict((r[0], r[1]) for r in rows)
    assert share[True] > 0.98 and share[False] < 0.7


def test_languages_of_held_out_documents(spark):
    found = language_mixture.document_languages(spark, data_dir())
    docs = read_table(spark, data_dir(), "documents").select("doc_id", "lang")
    right = found.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_mixture_and_odd_rows(spark):
    docs = spark.createDataFrame([("the cat and the dog " * 20, "en"), ("der hund und die katze " * 20, "de"), (None, "en"), ("x", None)], "text string, lang string")
    model = language_mixture.train(docs)
    mixed = "the cat and the dog " * 30 + "der hund und die katze " * 15
    found = odd_docs(spark, [mixed, None, "", "12 !", "the dog"]).select("doc_id", language_mixture.language_mixture(F.col("text"), model).alias("m")).where("doc_id is not null").orderBy("doc_id").collect()
    first = found[0]["m"]
    assert first["language"] == "en" and first["mixture"]["en"] == pytest.approx(2 / 3, abs=0.05) and set(first["mixture"]) == {"en", "de"}
    assert [r["m"]["language"] for r in found[1:]] == ["und", "und", "und", "en"]
    nothing = language_mixture.train(docs.where("false"))
    assert docs.select(language_mixture.language_mixture(F.col("text"), nothing)["language"]).distinct().collect()[0][0] == "und"


def test_licence_notices(spark):
    model = licence_notices.fit(["the cat sat on the mat", "we went to the market under the bridge"] * 50)
    texts = ["intro\nReleased under the MIT License.", "Licensed*** under*** the*** Apache*** License, Version 2.0.", "She has a license to drive under the old version", None, "", "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0."]
    rows = odd_docs(spark, texts).select("doc_id", licence_notices.licence_notices(F.col("text"), model).alias("n")).where("doc_id is not null").orderBy("doc_id").collect()
    assert [[(n["line"], n["family"]) for n in r["n"]] for r in rows] == [[(1, "MIT")], [(0, "Apache-2.0")], [], [], [], [(0, "CC-BY-NC"), (1, "CC-BY")]]


def test_wrapped_licence_notices():
    model = licence_notices.fit(["the cat sat on the mat", "we went to the market under the bridge"] * 50)
    mit = """MIT License

Copyright (c) 2020 Nobody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights"""
    bsd = """/*
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 */"""
    gpl = """# A tool that sorts socks.
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation, either version 3 of the License, or
# (at your option) any later version."""
    narrow = "\n".join("This work is licensed under a Creative Commons Attribution 4.0 International License.".split())
    found = [[(line, notice[0]) for line, notice in model.notices(text)] for text in (mit, bsd, gpl, narrow, narrow.replace("\n", "\n\n"))]
    assert found[:3] == [[(4, "MIT")], [(1, "BSD")], [(1, "GPL")]]
    assert [family for _, family in found[3]] == ["CC-BY"] and found[4] == []


def test_shared_negated_and_unknown_licence_notices():
    model = licence_notices.fit(["the cat sat on the mat", "we went to the market under the bridge"] * 50)
    cases = {
        "Released under the MIT License. Licensed under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        "Released under the MIT License and licensed under the Apache License, Version 2.0.": ["Apache-2.0", "MIT"],
        "Licensed under the Eclipse Public License, Version 2.0.": ["unknown"],
        "Licensed under the Apache License, Version 1.1.": ["unknown"],
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.": ["unknown"],
        "Not released under the MIT License.": [],
        "This program is not\nlicensed under the GNU General Public License, version 3.": [],
        "It was never licensed under the Eclipse Public License.": [],
        "Not for sale. Released under the MIT License.": ["MIT"],
        "This work is licensed under a Creative Commons\nAttribution-ShareAlike 4.0 International License.": ["CC-BY-SA"],
        "He was released under the terms of the old treaty, and has a license to fish.": [],
    }
    assert {text: sorted(n[0] for _, n in model.notices(text)) for text in cases} == cases


def test_training_sentences_are_bounded(spark, monkeypatch):
    monkeypatch.setattr(licence_notices, "TRAINING_SENTENCES", 20)
    docs = odd_docs(spark, [f"Sentence {i} is here. Another one is {i}." for i in range(500)] + [None, "", "x" * 5000])
    sentences = licence_notices.sample_sentences(docs)
    assert len(sentences) == 20 and max(map(len, sentences)) < 30
    assert licence_notices.sample_sentences(docs.where("false")) == []


BASE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    if kind == "ip":
        return all(int(p) <= 255 for p in match.split("."))
    return kind == "email" or (8 <= len(digits) <= 15 if kind == "phone" else 16 <= len(digits) <= 19 and luhn(digits))


def test_personal_data_against_plain_patterns(spark):
    chance = random.Random(3)
    parts = ["@", "a", "b.c", "1", "23", ".", "+", "-", " ", "(", ")", "4111 1111 1111 1111", "_", "255", "é", "😀", "\n", "1.2.3.4", "x@y.zz"]
    texts = ["".join(chance.choices(parts, k=chance.randrange(50))) for _ in range(800)] + ["9" * 20_000, None, "", "a" * 20_000 + "@"]
    found = personal_data.personal_spans(odd_docs(spark, texts)).select("text", "personal").collect()
    assert len(found) == len(texts) + 1
    for text, spans in found:
        for kind, pattern in BASE.items():
            if len(text) < 20_000:
                want = [(m.start(), m.end()) for m in re.finditer(pattern, text) if holds(kind, m[0])]
                assert [(s["start"], s["end"]) for s in spans[kind]] == want, (kind, text)


def test_secrets_are_learned_and_redacted(spark):
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    texts = [f'x token = "{i:04x}{key}" y' for i in range(60)] + [f"see chapter-{i}-of-the-long-book now" for i in range(200)] + ["mail a@b.cd 😀", None]
    clean = personal_data.redact_documents(odd_docs(spark, texts))
    assert clean.columns == ["doc_id", "text", "lang", "row", "found"]
    by_id = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert by_id[3] == 'x token = "[SECRET]" y' and by_id[70] == texts[70]
    assert by_id[260] == "mail [EMAIL] 😀" and by_id[261] is None


def test_dotted_tokens_and_short_passwords_are_redacted(spark):
    # Tokens and passwords made up for the test.
    key = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"
    web = "eyJhbGciOiJIUzI1NiJ9.eyJzdWIiOiIxMjM0NTY3ODkwIiwibmFtZSI6IkpvIn0.dBjftJeZ4CVPmB92K27uhbUJU1p1r_wW1gFWFOEjXk"
    texts = [f"Authorization: Bearer {web}", f"token: Bearer {web}.", "password: hunter2, then", 'x = {"password": "top, dog!"}', "the secret garden and a password reset"]
    texts += [f'x token = "{i:04x}{key}" y' for i in range(60)] + [f"see chapter-{i}-of-the-long-book now" for i in range(200)]
    texts += [f"passwd=fish{i}" for i in range(10)] + ["a1." * 20_000, "token: " * 5_000]
    by_id = {r["doc_id"]: r["text"] for r in personal_data.redact_documents(odd_docs(spark, texts)).collect()}
    assert [by_id[i] for i in range(5)] == ["Authorization: Bearer [SECRET]", "token: Bearer [SECRET].", "password: [SECRET], then", 'x = {"password": "[SECRET]"}', texts[4]]
    assert by_id[5] == 'x token = "[SECRET]" y' and by_id[70] == texts[70] and by_id[265] == "passwd=[SECRET]"


def test_default_model_comes_from_the_environment():
    assert sentencepiece_text.default_model().startswith(os.environ["TOKENIZER_DIR"])
