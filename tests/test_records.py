"""Record-stream queries against plain-Python statements of the same rules."""

from __future__ import annotations

from collections import Counter

import pytest

from streamfeatures.plans import monitoring, records
from tests import bruteforce as bf
from tests.conftest import data_dir, odd_dir

FOLDERS = ["sf0.01", "odd"]


def folder_path(name):
    return odd_dir() if name == "odd" else data_dir(name)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_end_records(spark, folder):
    path = folder_path(folder)
    got = Counter((r.shard_id, r.sequence_number, r.reason) for r in records.quarantine_end_records(spark, path).collect())
    want = Counter()
    for r in bf.table(path, "end_records"):
        reason = bf.quarantine_reason(r["data"])
        if reason:
            want[(r["shard_id"], r["sequence_number"], reason)] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_start_record_violations(spark, folder):
    path = folder_path(folder)
    got = Counter((r.shard_id, r.sequence_number, r.reason) for r in records.start_record_violations(spark, path).collect())
    want = Counter()
    for r in bf.table(path, "start_records"):
        reason = bf.start_violation(r["data"])
        if reason:
            want[(r["shard_id"], r["sequence_number"], reason)] += 1
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_field_counts(spark, folder):
    path = folder_path(folder)
    got = sorted(tuple(r) for r in records.payload_field_counts(spark, path).collect())
    assert got == bf.field_counts(path)


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicate_payloads(spark, folder):
    path = folder_path(folder)
    got = sorted(tuple(r) for r in records.duplicate_payloads(spark, path).collect())
    assert got == bf.duplicate_payloads(path)


@pytest.mark.parametrize("folder", FOLDERS)
def test_late_ride_records(spark, folder):
    path = folder_path(folder)
    got = sorted(
        ((r.stream, r.shard_id, r.sequence_number, r.event_ts, r.max_seen, round(r.lag_secs, 6))
         for r in monitoring.late_ride_records(spark, path).collect()),
        key=lambda x: tuple(str(v) for v in x),
    )
    assert got == bf.late_records(path)


@pytest.mark.parametrize("folder", FOLDERS)
def test_payload_copy_mismatches(spark, folder):
    path = folder_path(folder)
    got = sorted((tuple(r) for r in records.payload_copy_mismatches(spark, path).collect()), key=lambda x: tuple(str(v) for v in x))
    assert got == bf.copy_mismatches(path)


@pytest.mark.parametrize("folder", FOLDERS)
def test_decode_and_dedup_records(spark, folder):
    path = folder_path(folder)
    decoded = records.decode_record_payloads(spark, path)
    rows = bf.table(path, "start_records") + bf.table(path, "end_records")
    assert decoded.count() == len(rows)
    want = Counter(r["data"].decode("utf-8") for r in rows)
    assert Counter(r.payload for r in decoded.collect()) == want
    dedup = records.dedup_start_records(spark, path)
    keys = {(r["shard_id"], r["sequence_number"]) for r in bf.table(path, "start_records")}
    got = [(r.shard_id, r.sequence_number) for r in dedup.collect()]
    assert len(got) == len(set(got)) == len(keys)
