"""Texts with very many matches, items without an id, and archives read by many tasks."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from streamfeatures.config import new_run_dir
from streamfeatures.llm import personal_data, phrase_index, web_archives


def test_many_matches_take_time_in_proportion(spark):
    """Made-up texts: a table of numbers, and a list of addresses."""
    source = random.Random(1)
    numbers = " ".join(str(source.randint(1000, 99999)) for _ in range(100_000)) + " é someone@example.org"
    addresses = " ".join(f"user{n}@example.org" for n in range(20_000))
    docs = spark.createDataFrame([(1, numbers), (2, addresses)], "doc_id long, text string")
    started = time.monotonic()
    found = personal_data.personal_spans(docs, weights=[0.0] * (len(personal_data.FEATURES) + 1))
    rows = {r.doc_id: r for r in found.select("row.doc_id", "personal.email", personal_data.redacted(F.col("text"), F.col("personal")).alias("clean")).collect()}
    assert time.monotonic() - started < 120
    for doc_id, text in enumerate([numbers, addresses], 1):
        assert [(s.start, s.end) for s in rows[doc_id].email] == [m.span() for m in re.finditer(r"\w+@example\.org", text)]
        assert rows[doc_id].clean == re.sub(r"\w+@example\.org", "[EMAIL]", text)


def test_items_without_an_id_count_as_one(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a b"), ("x", "c d"), (None, "e f"), ("y", None)], "item_id string, text string")
    found = phrase_index.phrase_matches(docs, items).first().found
    assert [(m.item_id, m.start, m.end) for m in found] == [("x", 2, 4), (None, 0, 2), (None, 4, 6)]


def test_ranges_are_read_by_many_tasks(spark, monkeypatch):
    pages = spark.range(400).select(F.col("id").alias("page_id"), F.lit("http://example.org/").alias("url"), F.concat(F.lit("<p>"), "id").alias("html"))
    archives = web_archives.write_archives(web_archives.page_records(pages), new_run_dir(spark, "many_ranges"))
    split = web_archives.record_ranges
    monkeypatch.setattr(web_archives, "record_ranges", lambda archives: split(archives, range_bytes=2000))

    rows = web_archives.read_archives(archives).select("page_id", F.spark_partition_id().alias("task")).collect()
    assert sorted(r.page_id for r in rows) == list(range(400))
    assert len({r.task for r in rows}) > 4
