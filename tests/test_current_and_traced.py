"""Current rides and record fates against plain restatements."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from streamfeatures.plans import records as rec
from streamfeatures.plans import rides, tracing
from streamfeatures.sources import tables
from streamfeatures.streaming import current_rides
from streamfeatures.streaming.sinks import Workspace
from tests import bruteforce as bf
from tests.conftest import data_dir, odd_dir

LEAST = datetime.min


def newest(folder):
    starts, ends = defaultdict(list), defaultdict(list)
    for r in bf.table(folder, "ride_start_arrivals"):
        estimate = r["estimate_mins"]
        order = bf.naive(r["arrival_ts"]), bf.naive(r["start_ts"]) or LEAST, estimate is not None, estimate or 0, r["city"] is not None, (r["city"] or "").encode()
        starts[r["ride_id"]].append((order, (bf.naive(r["start_ts"]), estimate, r["city"])))
    for r in bf.table(folder, "ride_end_arrivals"):
        ends[r["ride_id"]].append(((bf.naive(r["arrival_ts"]), bf.naive(r["end_ts"]) or LEAST), bf.naive(r["end_ts"])))
    rows = []
    for ride_id in (starts.keys() | ends.keys()) - {None}:
        start = max(starts[ride_id])[1] if starts[ride_id] else (None, None, None)
        end = max(ends[ride_id])[1] if ends[ride_id] and max(ends[ride_id])[0][1] != LEAST else None
        rows.append((ride_id, *start, end, max(order[0] for order, _ in starts[ride_id] + ends[ride_id])))
    return sorted(rows)


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), odd_dir()])
def test_current_rides(spark, folder):
    assert sorted(tuple(r) for r in current_rides.stream_current_rides(spark, folder).collect()) == newest(folder)


def test_current_rides_in_shuffled_parts_with_restarts(spark):
    folder, ws = data_dir("sf0.01"), Workspace(spark, "ride_parts")
    for part in range(3):
        for name in ("ride_start_arrivals", "ride_end_arrivals"):
            rows = spark.read.parquet(f"{folder}/{name}.parquet")
            rows.where(f"pmod(xxhash64(*), 3) = {part} or pmod(xxhash64(*), 50) = 0").write.mode("append").parquet(f"{ws.root}/in/{name}.parquet")
        updates = current_rides.update_rides(spark, f"{ws.root}/in", ws)
    assert sorted(tuple(r) for r in current_rides.current_rides(updates.read()).collect()) == newest(folder)
    assert spark.table(ws.table("current_rides")).count() == len(newest(folder))


def test_record_fates(spark):
    folder = data_dir("sf0.01")
    got = tracing.trace_ride_records(spark, folder).collect()
    fates = {(r.stream, r.shard_id, r.sequence_number): r for r in got}
    assert len(fates) == len(got) == rec.load_records(spark, folder).select("stream", "shard_id", "sequence_number").distinct().count()
    # Row by row: each record's parsed values, and the pairs they are in.
    key = ["shard_id", "sequence_number"]
    starts = rec.parse_starts(tables.start_records(spark, folder).dropDuplicates(key), carry=key).collect()
    ends = rec.parse_ends(tables.end_records(spark, folder).dropDuplicates(key), carry=key).collect()
    broken = {("end", r.shard_id, r.sequence_number) for r in rec.quarantine_end_records(spark, folder).collect() if r.reason in ("empty", "malformed", "not_utf8")}
    order = ["unpaired", "null_columns", "timestamps_in_order", "valid_ride_length", "reasonable_difference", "features"]
    by_ride, best = defaultdict(list), defaultdict(int)
    for e in ends:
        by_ride[e.ride_id].append(e)
    for s in starts:
        for e in by_ride[s.ride_id] if s.ride_id is not None and s.start_ts else []:
            if e.end_ts and e.end_ts <= s.start_ts + rides.JOIN_BOUND:
                length = int(e.end_ts.timestamp() // 1) - int(s.start_ts.timestamp() // 1)
                step = 1 if s.estimate_mins is None or s.city is None else 2 if length <= 0 else 5 if abs(s.estimate_mins - length) <= 60 else 4
                for place in (("start", s.shard_id, s.sequence_number), ("end", e.shard_id, e.sequence_number)):
                    best[place] = max(best[place], step)
    for stream, rows in (("start", starts), ("end", ends)):
        for row in rows:
            place = stream, row.shard_id, row.sequence_number
            expected = "unreadable" if place in broken else "no_ride_id" if row.ride_id is None else order[best[place]]
            assert (fates[place].fate, fates[place].ride_id) == (expected, None if place in broken else row.ride_id)
    assert set(Counter(r.fate for r in got)) >= {"unreadable", "no_ride_id", "unpaired", "features"}


def test_no_record_fails_a_trace(spark, tmp_path):
    """Made-up payloads: empty, cut off, of a wrong type, not UTF-8, and repeated."""
    payloads = [b"", b'{"RideID"', b'{"RideID": "7"}', b"\xff\xfe", b'{"RideID": 7}', b'{"RideID": 7}']
    rows = [(str(min(n, 4)), "s", "k", datetime(2024, 3, 14), p) for n, p in enumerate(payloads)]
    for name in ("start_records", "end_records"):
        spark.createDataFrame(rows, "sequence_number string, shard_id string, partition_key string, arrival_ts timestamp, data binary").write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    bad = "unreadable"
    expected = [("start", str(n), None, bad) for n in range(4)] + [("end", str(n), None, "no_ride_id" if n == 2 else bad) for n in range(4)]
    expected += [(stream, "4", 7, "unpaired") for stream in ("start", "end")]
    assert Counter(map(tuple, tracing.trace_ride_records(spark, str(tmp_path)).drop("shard_id").collect())) == Counter(expected)
