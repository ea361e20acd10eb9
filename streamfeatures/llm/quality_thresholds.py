"""Quality rules whose cutoffs come with a guarantee on false rejections.

Fixed base rules reject very short and very repetitive texts. On top of them,
one combined rule limits all measured shares (symbols, capitals, repeated lines,
repeated words) at once. Its limits stand in a proportion that only the bad
documents decide, and tighten together along one sequence of cutoffs. Each
stratum learns how far to go from labelled documents: from the most lenient
cutoff to stricter ones, a cutoff is accepted while an exact binomial test shows
that it wrongly rejects at most the allowed part of good documents. Strata with
too few labelled documents for such a test share a cutoff, learned from a merged
stratum. The error level is corrected for the number of cutoffs, so the
guarantee holds for all together.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
FALSE_REJECTIONS = 0.02
ERROR_LEVEL = 0.05
STEPS = 100
STEPS_PER_LIMIT = 20
MAX_STRATA = 10_000

WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]
#: The shares of the combined rule: what is counted, out of what, and the usual limit.
SHARES = {
    "symbols": ("n_symbols", "word_chars", 0.1),
    "capitals": ("n_capitals", "word_chars", 0.3),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeated_words": ("n_repeat_words", "n_words", 0.2),
}


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """How many words lie in a window of ``size`` words that occurs twice or more."""
    n = len(words) - size + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(size):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + n]
    order = np.sort(mixed)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    seen: dict[tuple[bytes, ...], list[int]] = {}
    for i in np.flatnonzero(np.isin(mixed, twice)).tolist():
        seen.setdefault(tuple(words[i : i + size]), []).append(i)
    inside = np.zeros(len(words) + 1, np.int64)
    for starts in seen.values():
        if len(starts) > 1:
            inside[starts] += 1
            inside[np.array(starts) + size] -= 1
    return int(np.count_nonzero(np.cumsum(inside)))


def text_counts(text: str) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one whole text."""
    data = text.encode(errors="replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    without = lambda kind: len(data) - len(data.translate(None, kind))
    return (
        len(words), len(text) - without(WHITE_SPACE), without(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), without(CAPITALS), len(lines),
    )


def measure(text: Column) -> Column:
    """Counts of a text column as a struct of longs; null counts as empty."""

    @F.arrow_udf(", ".join(f"{c} bigint" for c in COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        rows = np.array([text_counts(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(rows[:, i]) for i in range(len(COUNTS))], COUNTS)

    # Marked nondeterministic so that a plan using several counts measures once.
    return counts.asNondeterministic()(F.coalesce(text, F.lit("")))


def failed_base_rules(counts: Column) -> Column:
    """Whether a text is too short or repeats too many of its words."""
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words)


def _excesses(counts: Column, limits: dict[str, float]) -> dict[str, Column]:
    """Each share as a multiple of its limit; a share of nothing is 0."""
    part = lambda rule: counts[SHARES[rule][0]] / F.nullif(counts[SHARES[rule][1]], F.lit(0))
    return {rule: F.coalesce(part(rule) / limit, F.lit(0.0)) for rule, limit in limits.items()}


def _steps(counts: Column, limits: dict[str, float]) -> Column:
    """The share furthest over its limit, in whole steps up to STEPS, rounded up.

    A text exceeds cutoff c if steps > c; a share at its limit has STEPS_PER_LIMIT.
    """
    furthest = F.greatest(*_excesses(counts, limits).values())
    return F.least(F.lit(STEPS), F.ceil(STEPS_PER_LIMIT * furthest)).cast("int")


def learn_limits(labelled: DataFrame) -> dict[str, float]:
    """The usual limits, looser for shares that seldom mark the bad documents.

    This spends the allowed losses on the shares that find most. Good documents
    have no say, as the cutoffs are tested on them.
    """
    excesses = _excesses(F.col("counts"), {rule: limit for rule, (_, _, limit) in SHARES.items()})
    furthest = F.greatest(*excesses.values())
    marks = [F.count_if((e == furthest) & (e > 0)).alias(rule) for rule, e in excesses.items()]
    marked = labelled.where(~F.col("good")).agg(*marks).first().asDict()
    most = max(1, *marked.values())
    return {rule: limit * most / max(1, marked[rule]) for rule, (_, _, limit) in SHARES.items()}


def binomial_cdf(k: int, n: int, p: float) -> float:
    """P(X <= k) for X binomial with n trials of probability p."""
    logs = [
        math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log1p(-p)
        for i in range(min(k, n) + 1)
    ]
    top = max(logs)
    return min(1.0, math.exp(top) * sum(math.exp(x - top) for x in logs))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, allowed: float, level: float) -> int:
    """The best cutoff among those shown to reject at most ``allowed`` of good texts.

    ``good`` and ``bad`` count labelled texts by step (0 to STEPS). Testing goes
    from the most lenient cutoff on and stops at the first that fails, so all
    that pass hold at ``level`` together. Of these, the one that separates bad
    from good texts best is taken, the most lenient of equals. STEPS means
    that the rule rejects nothing.
    """
    n, best, gain, lost = int(good.sum()), STEPS, 0.0, 0
    caught = 0
    for cutoff in range(STEPS - 1, -1, -1):
        lost += int(good[cutoff + 1])
        caught += int(bad[cutoff + 1])
        if lost > n * allowed or not n or binomial_cdf(lost, n, allowed) > level:
            break
        separation = caught / max(1, int(bad.sum())) - lost / n
        if separation > gain:
            best, gain = cutoff, separation
    return best


@dataclass(frozen=True)
class Cutoffs:
    """Limits of the shares, cutoffs of the strata that have their own, and the one that all others share."""

    limits: dict[str, float]
    own: dict[str | None, int]
    shared: int


def split_strata(n_good: dict[str | None, int], allowed: float, level: float) -> tuple[list[str | None], list[str | None], float]:
    """Strata with a cutoff of their own, those merged for the shared one, and the level of each test.

    A stratum needs so many good documents that losing none of them shows
    something. The merged stratum holds all smaller ones and, while it has too
    few itself, the next larger ones too. Only the numbers of good documents
    decide, so the tests stay valid.
    """
    order = sorted(n_good, key=lambda s: (-n_good[s], s is None, s or ""))
    enough = lambda n, tests: binomial_cdf(0, n, allowed) <= level / tests
    n_own = max((k for k in range(1, len(order) + 1) if enough(n_good[order[k - 1]], k + 1)), default=0)
    first = n_own
    while first and not enough(sum(n_good[s] for s in order[first:]), n_own + 1):
        first -= 1
    return order[:n_own], order[first:], level / (n_own + 1)


def learn_cutoffs(
    measured: DataFrame,
    labels: DataFrame,
    false_rejections: float = FALSE_REJECTIONS,
    error_level: float = ERROR_LEVEL,
) -> Cutoffs:
    """Cutoffs of the combined rule from labelled documents.

    ``measured`` has the columns id, stratum and counts, ``labels`` id and good
    (boolean). Documents without a label, and those that the base rules reject
    anyway, are left out; a null stratum is one of its own. In a stratum with a
    cutoff of its own, at most ``false_rejections`` of the good documents are
    lost. The shared cutoff keeps that bound for the merged strata taken
    together, not for each of them, and strata without labels use it as well.
    Only a table of counts by stratum and step reaches the driver; more than
    MAX_STRATA strata are refused.
    """
    counts = F.col("counts")
    kept = measured.where(~failed_base_rules(counts))
    labelled = reliable_checkpoint(kept.join(labels.where("good is not null"), "id").select("stratum", "good", "counts"))
    limits = learn_limits(labelled)
    table = (
        labelled.groupBy("stratum", _steps(counts, limits).alias("step"))
        .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
        .limit(MAX_STRATA * (STEPS + 1) + 1)
        .collect()
    )
    found: dict[str | None, np.ndarray] = {}
    for row in table:
        found.setdefault(row["stratum"], np.zeros((2, STEPS + 1), np.int64))[:, row["step"]] = row["good"], row["bad"]
    if len(found) > MAX_STRATA or len(table) > MAX_STRATA * (STEPS + 1):
        raise ValueError(f"more than {MAX_STRATA} strata")
    own, merged, level = split_strata({s: int(n[0].sum()) for s, n in found.items()}, false_rejections, error_level)
    cutoff = lambda strata: certified_cutoff(*sum((found[s] for s in strata), np.zeros((2, STEPS + 1), np.int64)), false_rejections, level)
    return Cutoffs(limits, {s: cutoff([s]) for s in own}, cutoff(merged))


def within_cutoffs(counts: Column, stratum: Column, cutoffs: Cutoffs) -> Column:
    """Whether a text does not exceed its stratum's cutoff."""
    limit = F.lit(cutoffs.shared)
    for cutoff in sorted(set(cutoffs.own.values())):
        strata = [s for s, c in cutoffs.own.items() if c == cutoff]
        applies = F.coalesce(stratum.isin([s for s in strata if s is not None]), F.lit(None in strata))
        limit = F.when(applies, cutoff).otherwise(limit)
    return _steps(counts, cutoffs.limits) <= limit


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document ids with whether they were judged good; conflicting labels count as good."""
    labels = read_table(spark, data_dir, "labels").where("doc_id is not null and quality is not null")
    return labels.groupBy(F.col("doc_id").alias("id")).agg((F.max("quality") == 1).alias("good"))


def good_documents(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` that pass the base rules and the cutoffs learned for them.

    Null and empty texts fail the base rules. All columns are returned as they are.
    """
    measured = docs.select(docs[id_column].alias("id"), docs[stratum_column].alias("stratum"), measure(docs[text_column]).alias("counts"))
    cutoffs = learn_cutoffs(measured, labels)
    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    rows = docs.select(row, docs[stratum_column].alias("stratum"), measure(docs[text_column]).alias("counts"))
    counts = F.col("counts")
    return rows.where(~failed_base_rules(counts) & within_cutoffs(counts, F.col("stratum"), cutoffs)).select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and verdicts, cutoffs learned per language."""
    docs = read_table(spark, data_dir, "documents")
    measured = reliable_checkpoint(
        docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("stratum"), measure(F.col("text")).alias("counts"))
    )
    cutoffs = learn_cutoffs(measured, read_quality_labels(spark, data_dir))
    counts = F.col("counts")
    failed = failed_base_rules(counts)
    return measured.select(
        F.col("id").alias("doc_id"),
        *[counts[c].alias(c) for c in COUNTS[:5]],
        failed.alias("base_failed"),
        (~failed & within_cutoffs(counts, F.col("stratum"), cutoffs)).alias("kept"),
    )
