"""Near-duplicate texts by SimHash, found with meet-in-the-middle ball hashing.

Every distinct fingerprint emits all variants within half the bit distance.
Two fingerprints within the whole distance share at least one variant, so a
shuffle on the variants brings every linked pair together, and no variant can
gather more fingerprints than a ball holds, however many copies a text has.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamfeatures.config import reliable_checkpoint
from streamfeatures.llm.components import connected_components
from streamfeatures.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42
BLOCK = 1 << 16


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    Letters A-Z are lower-cased and words split at ASCII white space. A bit is
    set if over half of the shingles' hashes have it. A text of fewer words
    than a shingle is one shingle; a text without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    digests = b"".join([xxhash.xxh64_digest(b" ".join(run), HASH_SEED) for run in runs])
    hashes = np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[start : start + BLOCK], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as bigint; null counts as a text without words."""

    @F.arrow_udf("bigint")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in texts], pa.int64())

    return fingerprints(F.coalesce(text, F.lit("")).cast("binary"))


def ball_masks(radius: int) -> list[int]:
    """All 64-bit masks with at most ``radius`` bits set, as signed integers."""
    masks = [sum(1 << bit for bit in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def linked_fingerprints(fingerprints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits.

    ``fingerprints`` has one distinct value per row in its only column. The
    members of one ball are all within the distance of each other, so linking
    each to the next keeps them connected without emitting all pairs; each
    link's distance is verified. The distance must be even.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: balls have half of it as their radius")
    value = F.col(fingerprints.columns[0])
    masks = F.array(*[F.lit(m).cast("long") for m in ball_masks(max_distance // 2)])
    variants = fingerprints.select(value.alias("b"), F.explode(masks).alias("mask"))
    variants = variants.select("b", F.col("b").bitwiseXOR(F.col("mask")).alias("variant"))
    previous = F.lag("b").over(Window.partitionBy("variant").orderBy("b"))
    links = variants.select(previous.alias("a"), "b").where("a is not null").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or over others.

    Returns one row per input row: the id, ``fingerprint`` (bigint) and
    ``component_id``, the smallest id in the group. Texts without words (null
    and empty ones too) have fingerprint 0 and are grouped like any other.
    Rows with a null id take part but never name a group; a group of only such
    rows has a null component_id. Other columns are ignored.
    """
    hashed = reliable_checkpoint(
        docs.select(docs[id_column].alias("id"), fingerprint(docs[text_column], shingle_words).alias("fingerprint"))
    )
    groups = fingerprint_groups(hashed, max_distance)
    return hashed.join(groups, F.col("fingerprint") == F.col("member")).select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def fingerprint_groups(hashed: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """For each distinct fingerprint (``member``): its group's ``root`` fingerprint
    and smallest id. ``hashed`` has the columns id and fingerprint."""
    distinct = hashed.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    links = linked_fingerprints(distinct.select("fingerprint"), max_distance)
    roots = connected_components(links, "a", "b")
    rooted = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        F.col("fingerprint").alias("member"), "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rooted.join(groups, "root").select("member", "root", "component_id")


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, that with the smallest id.

    All columns are returned as they are. Of rows that repeat the smallest id,
    one stays, and a group without any id keeps one row too.
    """
    text = F.coalesce(docs[text_column], F.lit(""))
    keys = [docs[id_column].alias("id"), F.xxhash64(text).alias("digest")]
    hashed = reliable_checkpoint(docs.select(*keys, fingerprint(text).alias("fingerprint")))
    members = fingerprint_groups(hashed.select("id", "fingerprint"))
    rows = hashed.groupBy("fingerprint", "id", "digest").agg(F.count("*").alias("copies"))
    first = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "digest", "copies")).alias("first")
    kept = reliable_checkpoint(
        rows.groupBy("fingerprint").agg(first)
        .join(members, F.col("fingerprint") == F.col("member"))
        .groupBy("root")
        .agg(F.min("first").alias("first"))
        .select(F.col("first.id").alias("kept_id"), F.col("first.digest").alias("kept_digest"), F.col("first.copies").alias("copies"))
    )
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), *keys)
    same = (F.col("digest") == F.col("kept_digest")) & F.col("id").eqNullSafe(F.col("kept_id"))
    once = keyed.join(kept.where("copies = 1"), same, "left_semi")
    repeated = kept.where("copies > 1")
    if not repeated.isEmpty():
        once = once.union(keyed.join(repeated, same, "left_semi").dropDuplicates(["id", "digest"]))
    return once.select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint (16 hex digits) and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")
