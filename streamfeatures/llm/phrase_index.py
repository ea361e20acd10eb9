"""Benchmark decontamination with a positional inverted index.

The corpus is indexed once: each document row stores, for every term that the
test items use, the positions where it stands. A test phrase is then looked up
from its rarest term: that term's positions, shifted to where the phrase would
start, are intersected with the shifted lists of the other terms, rarest
first, until nothing is left or the phrase is found. Documents search their
own postings, so no posting list is ever gathered in one task, however common
a term or a copied passage is.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.config import new_run_dir
from streamfeatures.sources.tables import read_table

WINDOW_WORDS = 13
CONTAMINATED_PERCENT = 5
NEAR_SLOP = 2
ITEMS_PER_BLOCK = 20_000

#: Letters a-z, digits and everything beyond ASCII make words; A-Z are lower-cased.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)

MATCH_TYPE = "array<struct<item_id: string, start: int, end: int, exact: boolean>>"


def words_of(text: str) -> list[bytes]:
    """The words of a whole text as lower-case UTF-8."""
    return text.encode(errors="replace").translate(WORD_BYTES).split()


def item_windows(text: str, size: int) -> set[tuple[bytes, ...]]:
    """All runs of ``size`` words; a shorter text with words is one run."""
    words = words_of(text)
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def postings(text: Column, terms: list[bytes]) -> Column:
    """Index a text by the numbers that its words have in ``terms``.

    Gives ``n_words``, the ``terms`` found in rising order, how many times each
    occurs (``counts``) and all their positions (``positions``), the last two as
    packed 32-bit integers. Other words get no postings, as nothing asks for
    them, but count for n_words and take up positions. Null counts as empty.
    """

    @F.arrow_udf("n_words bigint, terms array<int>, counts binary, positions binary")
    def index(texts: pa.Array) -> pa.Array:
        number = {w: i for i, w in enumerate(terms)}.get
        lengths, found, counts, positions = [], [], [], []
        for text in texts.to_pylist():
            words = words_of(text)
            ids = np.fromiter(map(number, words, repeat(-1)), np.int32, len(words))
            at = np.flatnonzero(ids >= 0).astype(np.int32)
            at = at[np.argsort(ids[at], kind="stable")]
            ids = ids[at]
            first = np.flatnonzero(np.concatenate([ids[:1] >= 0, ids[1:] != ids[:-1]]))
            lengths.append(len(words))
            found.append(ids[first])
            counts.append((np.append(first[1:], len(at))[: len(first)] - first).astype(np.int32).tobytes())
            positions.append(at.tobytes())
        ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        numbers = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(found), pa.int32()))
        return pa.StructArray.from_arrays(
            [pa.array(lengths, pa.int64()), numbers, pa.array(counts, pa.binary()), pa.array(positions, pa.binary())],
            ["n_words", "terms", "counts", "positions"],
        )

    return index.asNondeterministic()(F.coalesce(text, F.lit("")))


@dataclass(frozen=True)
class Phrase:
    """A test phrase: its other terms, rarest first, with offsets from its rarest term."""

    item_id: str
    before: int
    length: int
    others: list[tuple[int, int]]


def plan_lookups(
    windows: dict[str, set[tuple[bytes, ...]]], terms: list[bytes], documents: dict[int, int]
) -> dict[int, list[Phrase]]:
    """Phrases by their rarest term; those with a term no document has are left out."""
    number = {w: i for i, w in enumerate(terms)}
    plan = defaultdict(list)
    for item_id, runs in windows.items():
        for run in runs:
            own = [number[w] for w in run]
            if all(t in documents for t in own):
                order = sorted(range(len(own)), key=lambda i: (documents[own[i]], own[i], i))
                first = order[0]
                plan[own[first]].append(Phrase(item_id, first, len(own), [(own[i], i - first) for i in order[1:]]))
    return dict(plan)


class PostingLists:
    """The posting lists of one document, unpacked when first asked for."""

    def __init__(self, terms: list[int], counts: bytes, positions: bytes):
        self.slots = {t: i for i, t in enumerate(terms)}
        self.ends = np.cumsum(np.frombuffer(counts, np.int32)).tolist()
        self.positions = np.frombuffer(positions, np.int32)
        self.unpacked: dict[int, set[int]] = {}

    def __getitem__(self, term: int) -> set[int]:
        if term not in self.unpacked:
            slot = self.slots.get(term)
            own = [] if slot is None else self.positions[self.ends[slot - 1] if slot else 0 : self.ends[slot]].tolist()
            self.unpacked[term] = set(own)
        return self.unpacked[term]


def exact_starts(phrase: Phrase, rarest: int, lists: PostingLists) -> list[int]:
    """Where the phrase occurs word for word."""
    at = list(lists[rarest])
    for term, offset in phrase.others:
        places = lists[term]
        at = [p for p in at if p + offset in places]
        if not at:
            break
    return [p - phrase.before for p in at]


def near_spans(phrase: Phrase, rarest: int, lists: PostingLists, slop: int) -> list[tuple[int, int]]:
    """Spans of at most ``slop`` more words than the phrase that hold all its terms, in any order.

    Each occurrence of the rarest term gives the first such span around it.
    """
    reach, spans = phrase.length + slop, []
    places = list(lists[rarest])
    for term, _ in phrase.others:
        places = [p for p in places if not lists[term].isdisjoint(range(p - reach + 1, p + reach))]
        if not places:
            return []
    terms = {t for t, _ in phrase.others} - {rarest}
    for at in places:
        around = [(p, t) for t in terms for p in lists[t].intersection(range(at - reach + 1, at + reach))]
        last = {}
        for place, term in sorted([*around, (at, rarest)]):
            last[term] = place
            start = min(last.values())
            if len(last) > len(terms) and place - start < reach:
                spans.append((start, place + 1))
                break
    return spans


def search(index: Column, plan: dict[int, list[Phrase]], slop: int) -> Column:
    """Matches of the planned phrases in a row's postings."""
    anchors = np.array(sorted(plan), np.int32)

    def in_order(match: tuple) -> tuple:
        (item_id, start, end), _ = match
        return item_id is None, item_id or "", start, end

    @F.arrow_udf(MATCH_TYPE)
    def matches(terms: pa.Array, counts: pa.Array, positions: pa.Array) -> pa.Array:
        out: list[list[dict]] = [[] for _ in range(len(terms))]
        ends = np.cumsum(terms.value_lengths().to_numpy(zero_copy_only=False))
        asked = np.flatnonzero(np.isin(terms.flatten().to_numpy(), anchors))
        for i in np.unique(np.searchsorted(ends, asked, side="right")).tolist():
            own = PostingLists(terms[i].as_py(), counts[i].as_py(), positions[i].as_py())
            found = {}
            for term in plan.keys() & own.slots.keys():
                for phrase in plan[term]:
                    for start in exact_starts(phrase, term, own):
                        found[phrase.item_id, start, start + phrase.length] = True
                    if slop:
                        for start, end in near_spans(phrase, term, own, slop):
                            found.setdefault((phrase.item_id, start, end), False)
            out[i] = [{"item_id": k[0], "start": k[1], "end": k[2], "exact": v} for k, v in sorted(found.items(), key=in_order)]
        return pa.array(out, pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("exact", pa.bool_())])))

    return matches.asNondeterministic()(index["terms"], index["counts"], index["positions"])


def phrase_matches(
    docs: DataFrame,
    items: DataFrame,
    text_column: str = "text",
    stored: list[str] | None = None,
    window_words: int = WINDOW_WORDS,
    slop: int = 0,
) -> DataFrame:
    """Find the phrases of test items in every document.

    ``items`` has the columns item_id and text. Returns one row per document:
    ``row`` (a struct of the ``stored`` columns, all by default, so that no
    name can clash), ``n_words`` and ``found``: the item, the word positions
    (end exclusive) and whether the phrase stands there exactly or, with
    ``slop``, its terms stand close together. Null or empty documents and items
    have no words and match nothing. Items sharing an id count as one, as do
    those without an id.

    The index is a Parquet table under ``spark.checkpoint.dir``. Test items are
    looked up in blocks of about ITEMS_PER_BLOCK, each with an index of its own
    terms, so what travels to the tasks is bounded however large the benchmark.
    """
    spark = docs.sparkSession
    row = F.struct(*[docs[c] for c in stored or docs.columns]).alias("row")
    current = docs.select(row, docs[text_column].alias("text"), F.lit(None).cast("bigint").alias("n_words"), F.array().cast(MATCH_TYPE).alias("found"))
    items = items.where("text is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    n_blocks = 1 + items.count() // ITEMS_PER_BLOCK
    for block in range(n_blocks):
        windows = defaultdict(set)
        for item in items.where(F.pmod(F.hash("item_id"), F.lit(n_blocks)) == block).collect():
            windows[item["item_id"]] |= item_windows(item["text"], window_words)
        terms = sorted({w for runs in windows.values() for run in runs for w in run})
        path = f"{new_run_dir(spark, 'phrase_index')}/block-{block}"
        kept = ["row", "found"] + ["text"] * (block < n_blocks - 1)
        current.select(*kept, postings(F.col("text"), terms).alias("index")).write.option("compression", "zstd").parquet(path)
        stored_index = spark.read.parquet(path)
        by_term = stored_index.select(F.explode("index.terms").alias("term")).groupBy("term").count()
        plan = plan_lookups(windows, terms, {r["term"]: r["count"] for r in by_term.collect()})
        found = F.concat("found", search(F.col("index"), plan, slop)).alias("found")
        current = stored_index.select(*[c for c in kept if c != "found"], F.col("index.n_words").alias("n_words"), found)
    return current.select("row", "n_words", "found")


def covered_words(found: Column) -> Column:
    """How many word positions lie in any of the matches."""
    spans = F.array_sort(F.transform(found, lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"))))
    return F.aggregate(
        spans,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach")),
        lambda done, s: F.struct(
            (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["reach"]))).alias("n"),
            F.greatest(done["reach"], s["end"]).alias("reach"),
        ),
        lambda done: done["n"].cast("long"),
    )


def is_contaminated(n_words: Column, n_hit: Column) -> Column:
    """Whether matches cover at least CONTAMINATED_PERCENT of a document's words."""
    return (n_hit > 0) & (100 * n_hit >= CONTAMINATED_PERCENT * n_words)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with how much of it repeats 13-word passages of the benchmark.

    Only exact passages count. ``near`` lists where the words of a passage stand
    close together but changed: in another order or with up to NEAR_SLOP more.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matches = phrase_matches(docs, read_table(spark, data_dir, "benchmark"), stored=["doc_id"], slop=NEAR_SLOP)
    exact = F.filter("found", lambda m: m["exact"])
    items = F.array_sort(F.array_distinct(F.transform(exact, lambda m: m["item_id"])))
    counted = matches.select(
        F.col("row.doc_id").alias("doc_id"), "n_words", covered_words(exact).alias("n_hit"), items.alias("items"),
        F.transform(F.filter("found", lambda m: ~m["exact"]), lambda m: m.dropFields("exact")).alias("near"),
    )
    return counted.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_words"), F.col("n_hit")).alias("contaminated"),
        "near",
    )
