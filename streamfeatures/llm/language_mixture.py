"""Languages of a text as a mixture, inferred by expectation-maximisation.

Character trigram counts of labelled texts give each language a likelihood
for every word. A text is a mixture of languages: expectation-maximisation
estimates the proportions from its words, and a language stays in the mixture
only if it raises the likelihood by more than its penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamfeatures.sources.tables import read_table

BINS = 1 << 16
SMOOTHING = 0.1
ROUNDS = 12
PENALTY = 3.0
BLOCK_CHARS = 1 << 19
FLUSH_LANGUAGES = 64
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def blocks(texts: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts of about BLOCK_CHARS together, with the first one's index."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > BLOCK_CHARS:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, texts[start:]


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed trigrams around each letter, each word's first one, each word's text.

    Case is ignored and all other characters separate words.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join(["", *lowered, ""]).encode("utf-32-le", "replace"), np.uint32)
    is_letter = letters()[codes]
    codes = np.where(is_letter, codes, 0).astype(np.uint32)
    at = np.flatnonzero(is_letter)
    mixed = codes[at - 1] * np.uint32(0x9E3779B1) + codes[at] * np.uint32(0x85EBCA6B) + codes[at + 1] * np.uint32(0xC2B2AE35)
    grams = (mixed ^ (mixed >> np.uint32(15))) % np.uint32(BINS)
    firsts = np.flatnonzero(~is_letter[at - 1])
    ends = np.cumsum([len(t) + 1 for t in lowered])
    return grams, firsts, np.searchsorted(ends, at[firsts], side="left")


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of trigram bins (rows) by language (columns)."""

    languages: list[str]
    logs: np.ndarray

    @staticmethod
    def fit(languages: list[str], counts: np.ndarray) -> LanguageModel:
        smoothed = counts + SMOOTHING
        return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def proportions(words: np.ndarray, owners: np.ndarray, n: int, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for n texts at once.

    ``words`` holds each word's log-likelihood by language, ``owners`` its text
    (sorted), ``allowed`` (n x languages) which languages a text may use.
    Returns the proportions and each text's log-likelihood.
    """
    top = words.max(axis=1, keepdims=True)
    likelihood = np.exp(words - top)
    starts = np.flatnonzero(np.diff(owners, prepend=-1))
    present, lengths = owners[starts], np.diff(np.append(starts, len(owners)))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        joint = likelihood * shares[owners]
        joint /= np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        shares[present] = np.add.reduceat(joint, starts, axis=0) / lengths[:, None]
    fit = np.log(np.maximum((likelihood * shares[owners]).sum(axis=1), 1e-300)) + top[:, 0]
    return shares, np.bincount(owners, fit, n)


def infer(texts: list[str], model: LanguageModel) -> np.ndarray:
    """Language proportions of each text (rows of zeros: no letter)."""
    out = np.zeros((len(texts), len(model.languages)))
    for start, block in blocks(texts):
        grams, firsts, owners = trigrams(block)
        if not len(firsts):
            continue
        words = np.add.reduceat(model.logs[grams], firsts, axis=0).astype(np.float64)
        n, k = len(block), len(model.languages)
        lengths = np.bincount(owners, minlength=n)
        penalty = PENALTY * np.log(lengths + 1.0)
        alone = np.stack([np.bincount(owners, words[:, i], n) for i in range(k)], axis=1)
        shares = np.eye(k)[alone.argmax(axis=1)]
        best = alone.max(axis=1) - penalty
        mixed, fit = proportions(words, owners, n, np.ones((n, k)))
        # No smaller mixture fits better than the full one, so where even its fit
        # less the penalty of two languages is no gain, one language is the answer.
        for i in np.flatnonzero((fit - 2 * penalty > best) & (lengths > 0)).tolist():
            own = words[np.searchsorted(owners, i) : np.searchsorted(owners, i, side="right")]
            weights, allowed, reached = mixed[i], np.ones((1, k)), fit[i]
            while allowed.sum() > 1:
                value = reached - allowed.sum() * penalty[i]
                if value > best[i]:
                    best[i], shares[i] = value, weights
                allowed[0, np.where(allowed[0] > 0, weights, np.inf).argmin()] = 0
                again, refit = proportions(own, np.zeros(len(own), np.int64), 1, allowed)
                weights, reached = again[0], refit[0]
        out[start : start + n] = shares * (lengths > 0)[:, None]
    return out


def trigram_counts(docs: DataFrame, text_column: str, language_column: str) -> DataFrame:
    """Trigram counts (language, bin, n) over all rows with a language and a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}

        def flush() -> Iterator[pa.RecordBatch]:
            for language, counts in found.items():
                bins = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(bins), pa.string()), pa.array(bins, pa.int32()), pa.array(counts[bins], pa.int64())],
                    ["language", "bin", "n"],
                )
            found.clear()

        for batch in batches:
            texts: dict[str, list[str]] = {}
            for text, language in zip(*[c.to_pylist() for c in batch.columns]):
                texts.setdefault(language, []).append(text)
            for language, own in texts.items():
                if language not in found and len(found) >= FLUSH_LANGUAGES:
                    yield from flush()
                total = found.setdefault(language, np.zeros(BINS, np.int64))
                for _, block in blocks(own):
                    total += np.bincount(trigrams(block)[0], minlength=BINS)
        yield from flush()

    text, language = F.col(text_column), F.col(language_column)
    labelled = docs.where(text.isNotNull() & language.isNotNull()).select(text, language)
    partial = labelled.mapInArrow(count, "language string, bin int, n bigint")
    return partial.groupBy("language", "bin").agg(F.sum("n").alias("n"))


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Fit a model to all labelled rows.

    The model has at most BINS counts for each language, however many rows
    there are; only these reach the driver. Rows without a text or language
    are left out. Without labelled rows there is no language to predict.
    """
    counts = trigram_counts(docs, text_column, language_column).toPandas()
    languages = sorted(counts["language"].unique())
    table = np.zeros((BINS, len(languages)))
    table[counts["bin"], np.searchsorted(languages, counts["language"])] = counts["n"]
    return LanguageModel.fit(languages, table)


def language_mixture(text: Column, model: LanguageModel) -> Column:
    """Struct of ``language``, ``score`` (its proportion) and ``mixture``.

    ``mixture`` maps every language found to its proportion. A text that is
    null or has no letter, or a model without languages, gives ``und``, 0 and
    an empty map. Of equal proportions the first language by name is taken.
    """

    @F.arrow_udf("language string, score double, mixture map<string, double>")
    def mixtures(texts: pa.Array) -> pa.Array:
        shares = infer(texts.to_pylist(), model) if model.languages else np.zeros((len(texts), 1))
        names, score = [*model.languages, UNDETERMINED], shares.max(axis=1)
        best = np.where(score > 0, shares.argmax(axis=1), len(names) - 1)
        found = [[(names[i], row[i]) for i in np.flatnonzero(row > 0)] for row in shares]
        return pa.StructArray.from_arrays(
            [pa.array([names[i] for i in best], pa.string()), pa.array(score), pa.array(found, pa.map_(pa.string(), pa.float64()))],
            ["language", "score", "mixture"],
        )

    # Marked nondeterministic so that a plan using several fields infers once.
    return mixtures.asNondeterministic()(F.coalesce(text, F.lit("")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two thirds of them.

    Documents whose crc32 of the id leaves remainder 1 by 3 are held out: they
    teach the model nothing, so their predictions measure its accuracy. A null
    id is not held out.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_mixture(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), F.col("found.score").alias("score"))
