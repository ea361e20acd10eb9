"""Plain-Python statements of the record and landing queries, used as oracles.

They read the Parquet files with pyarrow and loop over rows; they are slow and
meant only for the small test tables.
"""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

TS_TEXT = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")


def table(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def naive(ts):
    if ts is None:
        return None
    return ts.astimezone(timezone.utc).replace(tzinfo=None) if ts.tzinfo else ts


def decode(data: bytes):
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def _pairs_no_dupes(pairs):
    return pairs


def load_object(text):
    """Parsed JSON object (first value wins per key), or None when not one object."""
    try:
        value = json.loads(text, object_pairs_hook=lambda kv: ("__pairs__", kv))
    except (ValueError, RecursionError):
        return None
    if not (isinstance(value, tuple) and value[0] == "__pairs__"):
        return None
    return value[1]


def first_values(pairs):
    out = {}
    for k, v in pairs:
        out.setdefault(k, v)
    return out


def is_int(v, bits):
    return isinstance(v, int) and not isinstance(v, bool) and -(2 ** (bits - 1)) <= v < 2 ** (bits - 1)


def parse_ts(v):
    if not isinstance(v, str) or not TS_TEXT.match(v):
        return None
    head, _, frac = v.partition(".")
    base = datetime.strptime(head, "%Y-%m-%d %H:%M:%S")
    return base + timedelta(microseconds=int((frac + "000000")[:6])) if frac else base


def quarantine_reason(data: bytes):
    text = decode(data)
    if text is None:
        return "not_utf8"
    if len(data) == 0:
        return "empty"
    pairs = load_object(text)
    if pairs is None:
        return "malformed"
    obj = first_values(pairs)
    ts = obj.get("Ride_end_time_stamp")
    rid = obj.get("RideID")
    if ts is not None and parse_ts(ts) is None:
        return "bad_type"
    if rid is not None and not is_int(rid, 64):
        return "bad_type"
    return None


def start_violation(data: bytes):
    text = decode(data)
    if text is None:
        return "not_utf8"
    if len(data) == 0:
        return None
    pairs = load_object(text)
    if pairs is None:
        return "malformed"
    obj = first_values(pairs)
    checks = [
        ("Ride_start_time_stamp", lambda v: parse_ts(v) is not None),
        ("RideID", lambda v: is_int(v, 64)),
        ("Ride_length_estimate_mins", lambda v: is_int(v, 32)),
        ("City", lambda v: isinstance(v, str)),
    ]
    for field, ok in checks:
        v = obj.get(field)
        if v is not None and not ok(v):
            return "bad_type"
    return None


def field_counts(folder):
    counts = Counter()
    nulls = Counter()
    for stream in ["start", "end"]:
        for r in table(folder, f"{stream}_records"):
            text = decode(r["data"])
            pairs = load_object(text) if text is not None else None
            if pairs is None:
                continue
            seen = {}
            for k, v in pairs:
                seen.setdefault(k, v)
            for k, v in seen.items():
                counts[(stream, k)] += 1
                nulls[(stream, k)] += v is None
    return sorted((s, k, counts[(s, k)], nulls[(s, k)]) for (s, k) in counts)


def duplicate_payloads(folder):
    out = []
    for stream in ["start", "end"]:
        groups = defaultdict(set)
        for r in table(folder, f"{stream}_records"):
            if len(r["data"]) > 0:
                groups[r["data"]].add((r["shard_id"], r["sequence_number"]))
        for keys in groups.values():
            if len(keys) > 1:
                out.append((stream, min(k[1] for k in keys), len(keys)))
    return sorted(out)


def start_event_ts(r):
    text = decode(r["data"])
    pairs = load_object(text) if text else None
    return parse_ts(first_values(pairs).get("Ride_start_time_stamp")) if pairs else None


def end_event_ts(r):
    text = decode(r["data"])
    pairs = load_object(text) if text else None
    return parse_ts(first_values(pairs).get("Ride_end_time_stamp")) if pairs else None


def late_records(folder, lateness=timedelta(seconds=10)):
    out = []
    for stream, event in [("start", start_event_ts), ("end", end_event_ts)]:
        rows = [(naive(r["arrival_ts"]), r["sequence_number"], r["shard_id"], event(r)) for r in table(folder, f"{stream}_records")]
        rows.sort(key=lambda x: (x[0], x[1]))
        best = None
        i = 0
        while i < len(rows):
            j = i
            while j < len(rows) and rows[j][:2] == rows[i][:2]:
                j += 1
            group = rows[i:j]
            for arrival, seq, shard, ts in group:
                if ts is not None and best is not None and best - ts > lateness:
                    out.append((stream, shard, seq, ts, best, round((best - ts).total_seconds(), 6)))
            for *_, ts in group:
                if ts is not None and (best is None or ts > best):
                    best = ts
            i = j
    return sorted(out, key=lambda x: tuple(str(v) for v in x))


def copy_mismatches(folder):
    out = []
    fields = ["Ride_start_time_stamp", "RideID", "Ride_length_estimate_mins", "City"]
    for r in table(folder, "start_records"):
        text = decode(r["data"])
        pairs = load_object(text) if text else None
        if pairs is None:
            continue
        obj = first_values(pairs)
        copy = obj.get("json")
        if not (isinstance(copy, tuple) and copy[0] == "__pairs__"):
            continue
        copy = first_values(copy[1])
        for f in fields:
            if f not in copy:
                continue
            top = obj.get(f)
            top_text = None if top is None else (top if isinstance(top, str) else json.dumps(top))
            c = copy[f]
            c_text = None if c is None else (c if isinstance(c, str) else json.dumps(c))
            if top_text != c_text:
                out.append((r["shard_id"], r["sequence_number"], f, top_text, c_text))
    return sorted(out, key=lambda x: tuple(str(v) for v in x))
