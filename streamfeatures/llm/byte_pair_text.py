"""Exact byte-level BPE encoding with a segment tree, and decoding.

A word starts as its bytes. The leaves of a segment tree hold the merge rank of
every two adjacent symbols and each inner node the smaller of its children, so
the root names the leftmost merge of lowest rank. Carrying it out changes three
leaves, each updated in logarithmic time, until no pair can be merged. A word
of n bytes takes n log n steps, so a line of base64 or a text without spaces is
no problem.

Texts are cut into words as the tokenizer does, and the ids of recurring words
are kept in a bounded cache per Python worker.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from streamfeatures.llm.sentencepiece_text import id_lists
from streamfeatures.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_WORDS = 600_000
CACHED_LENGTH = 64
NEVER = 1 << 62
# All letters, digits and spaces of Unicode lie below this code point.
CLASSIFIED = 0x40000
WIDE = re.compile("[\U00010000-\U0010ffff]")


def byte_letters() -> dict[str, int]:
    """The printable letter by which a vocabulary file writes each byte.

    Printable Latin-1 signs stand for themselves, the other bytes, in order,
    for the code points from 256 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def character_ranges(kind: str, end: int) -> str:
    """The code points below ``end`` that the tokenizer counts as ``kind`` (a
    regex class), as the inside of a character class. Asking its own regex
    engine keeps to its version of Unicode."""
    every = "".join(chr(c) for c in range(end) if not 0xD800 <= c < 0xE000)
    runs = Split(Regex(f"{kind}+"), "removed", invert=True).pre_tokenize_str(every)
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run, _ in runs)


def word_patterns() -> tuple[str, str]:
    """Patterns that cut a text into words: for texts with and without signs
    above U+FFFF. The second is much shorter, and most texts need no more."""
    patterns = []
    for end in (CLASSIFIED, 0x10000):
        letter, digit, space = (character_ranges(kind, end) for kind in (r"\p{L}", r"\p{N}", r"\s"))
        patterns.append(
            f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letter}]+| ?[{digit}]+| ?[^{space}{letter}{digit}]+|[{space}]+(?![^{space}])|[{space}]+"
        )
    return patterns[0], patterns[1]


class BytePairModel:
    """The vocabulary and merges of one tokenizer file, with encoder and decoder.

    Supports byte-level BPE without a normalizer and with added tokens that
    match as plain strings; other files are refused, as their results would
    differ.
    """

    def __init__(self, tokenizer: str, wide_words: str, words: str):
        spec = json.loads(tokenizer)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or not split.get("use_regex", True):
            raise ValueError("the tokenizer must be byte-level BPE")
        unsupported = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges", "byte_fallback")
        if spec["normalizer"] or split["add_prefix_space"] or any(model.get(option) for option in unsupported):
            raise ValueError("normalizers, prefix spaces and BPE options are not supported")
        added = spec["added_tokens"]
        if any(token[option] for token in added for option in ("single_word", "lstrip", "rstrip", "normalized")):
            raise ValueError("added tokens must match as plain strings")
        letters = byte_letters()
        ids: dict[str, int] = model["vocab"]
        self.first_ids = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda item: item[1])]
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[left], ids[right]] = rank, ids[left + right]
        self.surfaces = {i: bytes(letters[letter] for letter in token) for token, i in ids.items()}
        self.added = {token["content"]: token["id"] for token in added}
        for content, i in self.added.items():
            known = all(letter in letters for letter in content)
            self.surfaces[i] = bytes(letters[letter] for letter in content) if known else content.encode()
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        self.wide_words, self.words = re.compile(wide_words), re.compile(words)
        self.cache: dict[str, bytes] = {}

    def merge(self, word: bytes) -> list[int]:
        """Ids of a word: merge the leftmost pair of lowest rank until none is left."""
        ids = [self.first_ids[b] for b in word]
        count = len(ids)
        if count < 2:
            return ids
        leaves = 1 << (count - 2).bit_length()
        # A leaf holds rank * count + position, so that ties go to the left.
        tree = [NEVER] * (2 * leaves)
        merges = self.merges
        for at in range(count - 1):
            pair = merges.get((ids[at], ids[at + 1]))
            if pair:
                tree[leaves + at] = pair[0] * count + at
        for node in range(leaves - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        ids.append(-1)
        while tree[1] != NEVER:
            at = tree[1] % count
            gone = after[at]
            following = after[at] = after[gone]
            ids[at] = merges[ids[at], ids[gone]][1]
            ids[gone] = -1
            pair = merges.get((ids[at], ids[following]))
            changed = [(leaves + at, pair[0] * count + at if pair else NEVER)]
            if following < count:
                before[following] = at
                changed.append((leaves + gone, NEVER))
            left = before[at]
            if left >= 0:
                pair = merges.get((ids[left], ids[at]))
                changed.append((leaves + left, pair[0] * count + left if pair else NEVER))
            for node, value in changed:
                while node and tree[node] != value:
                    tree[node] = value
                    other = tree[node ^ 1]
                    if other < value:
                        value = other
                    node >>= 1
        return [i for i in ids if i >= 0]

    def encode_word(self, word: str) -> bytes:
        """Ids of a word as packed 32-bit integers."""
        packed = array("i", self.merge(word.encode())).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self.cache) >= CACHED_WORDS:
                self.cache.clear()
            self.cache[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit integers."""
        known, words = self.cache.get, (self.wide_words if WIDE.search(text) else self.words).findall
        packed = []
        for part in self.added_pattern.split(text) if self.added_pattern else [text]:
            if part in self.added:
                packed.append(array("i", [self.added[part]]).tobytes())
            else:
                packed += [known(word) or self.encode_word(word) for word in words(part)]
        return b"".join(packed)

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not valid UTF-8 become U+FFFD."""
        return b"".join(map(self.surfaces.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def load_tokenizer(tokenizer: str, wide_words: str, words: str) -> BytePairModel:
    """One model per Python worker, whatever the number of tasks."""
    return BytePairModel(tokenizer, wide_words, words)


def read_tokenizer(path: str | None = None) -> tuple[str, str, str]:
    """Read a tokenizer file on the driver, with the patterns that cut words;
    they travel to the tasks by value."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read(), *word_patterns()


def encode(text: Column, tokenizer: tuple[str, str, str]) -> Column:
    """Token ids (array<int>) of a text column; null and empty texts give an
    empty array. An added token written out in a text is that token."""

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        model = load_tokenizer(*tokenizer)
        return id_lists([model.encode(t) for t in texts.to_pylist()])

    # Marked nondeterministic so that a plan using the ids twice encodes once.
    return token_ids.asNondeterministic()(F.coalesce(text, F.lit("")))


def decode(ids: Column, tokenizer: tuple[str, str, str]) -> Column:
    """The text of token ids; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        model = load_tokenizer(*tokenizer)
        return pa.array([model.decode(ids or []) for ids in arrays.to_pylist()], pa.string())

    return texts(ids)


def round_trip(text: Column, tokenizer: tuple[str, str, str]) -> Column:
    """Struct of a text's ``ids`` and of the text ``decoded`` from them, in one
    pass, so that the ids of long texts do not travel to the workers again."""

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        model = load_tokenizer(*tokenizer)
        packed = [model.encode(t) for t in texts.to_pylist()]
        decoded = pa.array([model.decode(np.frombuffer(p, dtype=np.int32).tolist()) for p in packed], pa.string())
        return pa.StructArray.from_arrays([id_lists(packed), decoded], ["ids", "decoded"])

    return both.asNondeterministic()(F.coalesce(text, F.lit("")))


def byte_pair_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and digest both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256. A null text counts as empty; columns other
    than doc_id and text are ignored and repeated rows are all returned.
    """
    docs = read_table(spark, data_dir, "documents")
    tokens = docs.select("doc_id", round_trip(F.col("text"), read_tokenizer(tokenizer_path)).alias("tokens"))
    ids = F.col("tokens.ids")
    return tokens.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded"), 256).alias("decoded_sha256"),
    )
