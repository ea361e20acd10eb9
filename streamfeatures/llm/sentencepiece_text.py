"""Exact SentencePiece BPE encoding by backtracking, and decoding.

A merge-type (BPE) segmentation is valid exactly when every two adjacent
pieces are what merging their joined text gives. So a text can be encoded left
to right: take the longest vocabulary match, keep it if it is compatible with
the piece before it, fall back to shorter matches, and step back when none
fits. Positions found to be dead ends are remembered, which bounds the work by
the number of matches.

Texts are first cut where no vocabulary piece can reach across (before a run
of spaces, around line breaks, between Latin letters and other signs), and the ids of recurring cuts are kept in a
bounded cache per Python worker.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from streamfeatures.sources.tables import read_table

SPACE = "▁"
LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"
MODEL_FILE = "piece_bpe_32k.model"
CACHED_CUTS = 600_000
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6


class BpeModel:
    """The vocabulary of one model file, with its encoder and decoder.

    Supports BPE models with byte fallback and the identity normalizer;
    others are refused, as their results would differ.
    """

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        rules = proto.normalizer_spec
        if proto.trainer_spec.model_type != proto.trainer_spec.BPE or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must be of type BPE with byte fallback")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.escape_whitespaces:
            raise ValueError("the model must use the identity normalizer and keep spaces")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.scores: dict[str, float] = {}
        self.ids: dict[str, int] = {}
        self.bytes: dict[int, int] = {}
        self.surfaces: list[bytes] = []
        for i, piece in enumerate(proto.pieces):
            surface = b""
            if piece.type == NORMAL:
                self.scores[piece.piece], self.ids[piece.piece] = piece.score, i
                surface = piece.piece.replace(SPACE, " ").encode()
            elif piece.type == BYTE:
                value = int(piece.piece[1:-1], 16)
                self.bytes[value], surface = i, bytes([value])
            elif piece.type == UNKNOWN:
                surface = proto.trainer_spec.unk_surface.encode()
            elif piece.type != CONTROL:
                raise ValueError(f"pieces of type {piece.type} are not supported")
            self.surfaces.append(surface)
        self.matches = ahocorasick.Automaton()
        self.shorter: dict[str, str] = {}
        for text in self.scores:
            self.matches.add_word(text, (text, len(text) - 1))
            prefix = next((text[:n] for n in range(len(text) - 1, 0, -1) if text[:n] in self.scores), None)
            if prefix:
                self.shorter[text] = prefix
        self.matches.make_automaton()
        self.cuts = self._cut_pattern()
        self.pairs: dict[tuple[str, str], bool] = {}
        self.cache: dict[str, bytes] = {}

    def _cut_pattern(self) -> re.Pattern:
        """Cuts at places that no piece of the vocabulary reaches across."""
        longer = [p.lstrip(SPACE) for p in self.scores if len(p) > 1]
        if any(SPACE in p or "\n" in p for p in longer):
            return re.compile(r"(?s).+")
        if any(re.search(f"[{LATIN}][^{LATIN}]|[^{LATIN}][{LATIN}]", p) for p in longer):
            return re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
        return re.compile(f"{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}\n]+)|{SPACE}+|\n+")

    def merge(self, text: str) -> list[str]:
        """Merge characters into pieces by score, the leftmost of equals first."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` can follow ``before`` (empty at the start of a cut)."""
        pair = before, piece
        known = self.pairs.get(pair)
        if known is None:
            known = self.merge(before + piece) == ([before, piece] if before else [piece])
            if len(self.pairs) >= CACHED_CUTS:
                self.pairs.clear()
            self.pairs[pair] = known
        return known

    def segment(self, cut: str) -> list[str]:
        """The pieces of a cut; characters outside the vocabulary stay alone."""
        longest = list(cut)
        for end, (piece, length) in self.matches.iter(cut):
            longest[end - length] = piece
        failed = bytearray(len(cut) + 1)
        pieces, at, before, piece = [], 0, "", longest[0]
        while True:
            while piece and (failed[at + len(piece)] or not self.fits(before, piece)):
                piece = self.shorter.get(piece)
            if piece:
                pieces.append(piece)
                at += len(piece)
                if at == len(cut):
                    return pieces
                before, piece = piece, longest[at]
            else:
                failed[at] = 1
                piece = pieces.pop()
                at -= len(piece)
                before, piece = pieces[-1] if pieces else "", self.shorter.get(piece)

    def encode_cut(self, cut: str) -> bytes:
        """Ids of a cut as packed 32-bit integers."""
        ids: list[int] = []
        for piece in self.segment(cut):
            known = self.ids.get(piece)
            ids += [known] if known is not None else [self.bytes[b] for b in piece.encode()]
        packed = array("i", ids).tobytes()
        if len(cut) <= 64:
            if len(self.cache) >= CACHED_CUTS:
                self.cache.clear()
            self.cache[cut] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as packed 32-bit integers."""
        if not text:
            return b""
        known = self.cache.get
        return b"".join([known(c) or self.encode_cut(c) for c in self.cuts.findall(self.prefix + text.replace(" ", SPACE))])

    def decode(self, ids: list[int]) -> str:
        """The text of ids; bytes that are not valid UTF-8 become U+FFFD."""
        text = b"".join(map(self.surfaces.__getitem__, ids)).decode(errors="replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=2)
def load_model(model: bytes) -> BpeModel:
    """One model per Python worker, whatever the number of tasks."""
    return BpeModel(model)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)


def read_model(path: str | None = None) -> bytes:
    """Read a model file on the driver; it travels to the tasks by value."""
    with open(path or default_model(), "rb") as file:
        return file.read()


def encode(text: Column, model: bytes) -> Column:
    """Token ids (array<int>) of a text column, without begin or end ids.

    Null and empty texts give an empty array.
    """

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        bpe = load_model(model)
        return id_lists([bpe.encode(t) for t in texts.to_pylist()])

    # Marked nondeterministic so that a plan using the ids twice encodes once.
    return token_ids.asNondeterministic()(F.coalesce(text, F.lit("")))


def id_lists(packed: list[bytes]) -> pa.Array:
    """Packed ids of several texts as one array of lists."""
    offsets = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.frombuffer(b"".join(packed), dtype=np.int32))


def round_trip(text: Column, model: bytes) -> Column:
    """Struct of a text's ``ids`` and of the text ``decoded`` from them.

    Does both in one pass, so that the ids of long texts do not travel to the
    Python workers again.
    """

    @F.arrow_udf("ids array<int>, decoded string")
    def both(texts: pa.Array) -> pa.Array:
        bpe = load_model(model)
        packed = [bpe.encode(t) for t in texts.to_pylist()]
        decoded = pa.array([bpe.decode(np.frombuffer(p, dtype=np.int32).tolist()) for p in packed], pa.string())
        return pa.StructArray.from_arrays([id_lists(packed), decoded], ["ids", "decoded"])

    return both.asNondeterministic()(F.coalesce(text, F.lit("")))


def decode(ids: Column, model: bytes) -> Column:
    """The text of token ids; null and empty arrays give an empty text."""

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        bpe = load_model(model)
        return pa.array([bpe.decode(x or []) for x in arrays.to_pylist()], pa.string())

    return texts(ids)


def tokenized_documents(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode every document, decode the ids again, and digest both.

    Columns: doc_id, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256. A null text counts as empty.
    """
    model = read_model(model_path)
    docs = read_table(spark, data_dir, "documents")
    tokens = docs.select("doc_id", round_trip(F.col("text"), model).alias("tokens"))
    ids = F.col("tokens.ids")
    return tokens.select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", ids.cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded"), 256).alias("decoded_sha256"),
    )
