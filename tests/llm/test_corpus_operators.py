"""Operators over whole tables against brute force, with odd rows.

All pages, texts and conversations in here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import io
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from streamfeatures.config import new_run_dir
from streamfeatures.llm import conversation_snapshots, phrase_index, simhash, url_filter, web_archives
from streamfeatures.llm.components import connected_components

DOCS = "doc_id long, text string, row string, fingerprint string"


def brute_components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_connected_components(spark):
    chance = random.Random(1)
    links = [(i, i + 1) for i in range(60)] + [(100, 200 + i) for i in range(50)] + [(chance.randrange(300, 400), chance.randrange(300, 400)) for _ in range(60)] + [(5, 5), (100, 201)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    want = brute_components(links, {n for link in links for n in link})
    assert found == {n: r for n, r in want.items() if n != r}
    assert connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect() == []


def near_copies():
    chance = random.Random(4)
    words = ["sun", "Moon", "star", "sky", "rain", "wind", "snow", "fog", "tide", "dew"]
    texts = [None, "", " \n", "one two", "ONE two"]
    for _ in range(25):
        base = [chance.choice(words) + str(chance.randrange(30)) for _ in range(400)]
        for _ in range(4):
            copy = list(base)
            copy[chance.randrange(400)] = "other"
            texts.append(" ".join(copy))
    return texts


def test_near_duplicates_against_all_pairs(spark):
    texts = near_copies()
    marks = [simhash.text_fingerprint((t or "").encode()) for t in texts]
    bits = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count()
    links = [(i, j) for i in range(len(texts)) for j in range(i) if bits(marks[i], marks[j]) <= 2]
    want = brute_components(links, range(len(texts)))
    docs = spark.createDataFrame([(i, t, "r", "f") for i, t in enumerate(texts)], DOCS)
    found = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == want and len(set(want.values())) < len(texts) - 30
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(want.values()))


def test_near_duplicates_of_repeated_and_nameless_rows(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "only nulls here now"), (None, "only nulls here now")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r["text"] for r in simhash.without_near_duplicates(docs).collect()) == ["a b c d", "only nulls here now"]
    assert simhash.without_near_duplicates(docs.where("false")).collect() == []
    with pytest.raises(ValueError):
        simhash.linked_fingerprints(docs.select("doc_id"), 3)


def test_phrases_against_brute_force(spark):
    chance = random.Random(6)
    words = [*"abcdefgh", "É", "9"]
    make = lambda n: " ".join(chance.choices(words, k=n))
    items = [(i, make(6)) for i in range(30)] + [(30, "a B"), (31, None), (32, ""), (1, make(5))]
    texts = [make(chance.randrange(200)) for _ in range(60)] + [None, "", "A. b!"]
    docs = spark.createDataFrame([(i, t, "r", "f") for i, t in enumerate(texts)], DOCS)
    found = phrase_index.phrase_matches(docs, spark.createDataFrame(items, "item_id long, text string"), window_words=4)
    result = {r["row"]["doc_id"]: r for r in found.withColumn("hit", phrase_index.covered_words(F.col("found"))).collect()}
    assert len(result) == len(texts)
    for i, text in enumerate(texts):
        own = phrase_index.words_of(text or "")
        want = {
            (str(item), at, at + len(run))
            for item, t in items
            for run in phrase_index.item_windows(t or "", 4)
            for at in range(len(own) - len(run) + 1)
            if tuple(own[at : at + len(run)]) == run
        }
        assert {(m["item_id"], m["start"], m["end"]) for m in result[i]["found"]} == want
        assert result[i]["n_words"] == len(own)
        assert result[i]["hit"] == len({p for _, a, b in want for p in range(a, b)})


def test_phrases_in_blocks_and_close_together(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "red green blue"), (2, "blue so red green"), (3, "red x y z green blue")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "red green blue"), (8, "so red")], "item_id long, text string")
    monkeypatch.setattr(phrase_index, "ITEMS_PER_BLOCK", 1)
    found = phrase_index.phrase_matches(docs, items, slop=1).collect()
    assert {r["row"]["doc_id"]: {(m["item_id"], m["exact"]) for m in r["found"]} for r in found} == {1: {("7", True)}, 2: {("7", False), ("8", True)}, 3: set()}


def test_changed_passages_are_listed_but_do_not_count(spark, tmp_path):
    words = [f"w{i}" for i in range(13)]
    swapped = [words[1], words[0], *words[2:6], "new", *words[6:]]
    texts = [" ".join(words), "x " + " ".join(swapped), " ".join(words[:12])]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("i", " ".join(words))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = phrase_index.benchmark_overlap(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(r["n_hit"], r["n_items"], r["contaminated"]) for r in rows] == [(13, 1, True), (0, 0, False), (0, 0, False)]
    assert [[tuple(m) for m in r["near"]] for r in rows] == [[], [("i", 1, 15)], []]


def test_url_rules_and_models(spark):
    urls = ["HTTP://A.Example.ORG/es/1?q", "x://example.org/en/12", "x://org/", "x://org", "x://notorg/", None, "no scheme", "a://b://c/d", "x://h.com/fr/#a"]
    urls += [f"x://good{i}.org/story/{i}" for i in range(40)] + [f"x://pills{i}.com/de/buy-{i}" for i in range(40)]
    urls += ["x://good77.net/story/77", "x://pills77.net/buy-77", "x://pills77.net/buy-77"]
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: r for r in url_filter.judge_urls(pages, url_filter.RULES).collect()}
    assert len(found) == len(urls)
    got = [(found[i]["host"], found[i]["path"], found[i]["rule"]) for i in range(9)]
    assert got == [
        ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "/en/12", "example.org/en/1"), ("org", "/", "org/"), ("org", "", None),
        ("notorg", "/", None), ("", "", None), ("", "", None), ("b:", "//c/d", None), ("h.com", "/fr/", "com/fr/"),
    ]
    assert [found[len(urls) - k]["verdict"] for k in (3, 2, 1)] == ["allow", "block", "block"]
    assert url_filter.judge_urls(pages.where("false"), url_filter.RULES).collect() == []


def test_archives_round_trip(spark):
    pages = [(1, "x://a/é b", "same"), (2, None, "same"), (3, "x://c", None), (4, "x://d", ""), (5, "x://e", "big\r\n\r\n" * 50_000), (None, "x://f", "same"), (1, "x://a/é b", "same")]
    records = web_archives.page_records(spark.createDataFrame(pages, "page_id long, url string, html string"))
    archives = web_archives.write_archives(records, new_run_dir(spark, "test_archives"), archive_bytes=100)
    rows = web_archives.read_archives(archives).collect()
    digest = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    first = {"same": 1, "": 3, pages[4][2]: 5}
    want = [(p, len((h or "").encode()), digest(h), None if first[h or ""] == p else first[h or ""]) for p, _, h in pages]
    key = lambda r: (r[0] is None, r)
    assert sorted([(r["page_id"], r["payload_bytes"], r["payload_digest"], r["refers_to"]) for r in rows], key=str) == sorted(want, key=str)
    assert all((r["record_type"] == "response") == (r["refers_to"] is None) == (r["payload"] is not None) for r in rows)
    assert web_archives.read_archives(archives.where("false")).collect() == []


def test_pages_of_one_payload_are_written_by_many_tasks(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    }
    pages = spark.range(4000).repartition(8).selectExpr("id as page_id", "sha2(string(id), 256) as url", "if(id % 100 = 0, string(id), 'same') as html")
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        archives = web_archives.write_archives(web_archives.page_records(pages), new_run_dir(spark, "test_archives"))
    finally:
        for name in settings:
            spark.conf.unset(name)
    same = F.col("payload_bytes") == 4
    by_archive = [web_archives.read_archives(archives.where(F.col("path") == r["path"])).where(same).count() for r in archives.collect()]
    assert sum(by_archive) >= 3960 and max(by_archive) < 2000


def test_zip64_directories(monkeypatch, tmp_path):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 50)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "wide.zip"
    with zipfile.ZipFile(path, "w") as archive:
        archive.writestr("first", b"1" * 300)
        archive.writestr("packed", b"2" * 300, compress_type=zipfile.ZIP_DEFLATED)
        archive.writestr("second", b"3" * 200)
    with pa.OSFile(str(path)) as file:
        members = web_archives.zip_members(file)
        assert {n: file.read_at(size, at) for n, (at, size) in members.items()} == {"first": b"1" * 300, "second": b"3" * 200}
    with pytest.raises(ValueError):
        web_archives.zip_members(pa.PythonFile(io.BytesIO(b"no archive"), "r"))


def test_only_final_conversations_stay(spark):
    say = lambda conv, *texts: [(conv, i, "user" if i % 2 == 0 else "assistant", t, "x") for i, t in enumerate(texts)]
    long = [f"turn {i}" for i in range(600)]
    turns = say(1, "hi", "yes") + say(2, "hi", "yes", "and?") + say(3, "hi", "no") + say(4, "hi", "no") + say(5, *long) + say(6, *long[:300]) + say(7, "hi", None) + say(8, "hi", "")
    turns += say(1, "hi", "yes") + [(None, 0, "user", "hi", "x"), (9, None, None, None, None)]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, part string")
    kept = conversation_snapshots.final_conversations(table)
    assert {r["conv_id"] for r in kept.select("conv_id").distinct().collect()} == {2, 3, 5, 7, 8, 9}
    parts = conversation_snapshots.render(kept).where("conv_id = 5").orderBy("part").collect()
    assert len(parts) == 3 and sum(p["turns"] for p in parts) == 600
    assert "".join(p["text"] for p in parts) == "".join(f"<|{'user' if i % 2 == 0 else 'assistant'}|>\n{t}\n" for i, t in enumerate(long))
    assert conversation_snapshots.final_conversations(table.where("false")).collect() == []
