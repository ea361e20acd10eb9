"""Byte-level BPE against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from streamfeatures.llm import byte_pair_text

# Made-up pieces that meet the cutting rules: quotes, kinds of spaces, digits
# that are no decimals, signs above U+FFFF and the text of a special token.
PIECES = ["a", "é", " ", "  ", "\n", "\t", "'s", "'ll", "1", "²", "Ⅷ", "中", "😀", "𐐀", "<|endoftext|>", "<|endo", "\x1c", "\x85", " ", "ᲊ", "-", "th", "ing"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], byte_pair_text.TOKENIZER_FILE))
    tokenizer.no_padding()
    tokenizer.no_truncation()
    return tokenizer


def random_texts(count: int) -> list[str]:
    random_source = random.Random(5)
    return ["".join(random_source.choice(PIECES) for _ in range(random_source.randint(0, 30))) for _ in range(count)]


def test_ids_and_texts_equal_the_library(spark, library):
    long_words = ["a" * 50_000, "".join(random.Random(6).choice("abcdefgh") for _ in range(50_000))]
    texts = random_texts(2000) + long_words + ["", None, "same", "same"]
    tokenizer = byte_pair_text.read_tokenizer()
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    got = rows.select("n", byte_pair_text.encode(F.col("text"), tokenizer).alias("ids"))
    got = got.select("n", "ids", byte_pair_text.decode(F.col("ids"), tokenizer).alias("back")).collect()
    assert len(got) == len(texts)
    for row in got:
        expected = library.encode(texts[row.n] or "", add_special_tokens=False).ids
        assert row.ids == expected
        assert row.back == library.decode(expected, skip_special_tokens=False)


def test_bytes_cut_off_inside_a_sign_decode_as_the_library_does(spark, library):
    ids = library.encode("中😀", add_special_tokens=False).ids
    pieces = [ids[:n] for n in range(len(ids) + 1)] + [None]
    rows = spark.createDataFrame([(n, p) for n, p in enumerate(pieces)], "n int, ids array<int>")
    for row in rows.select("n", byte_pair_text.decode(F.col("ids"), byte_pair_text.read_tokenizer()).alias("text")).collect():
        assert row.text == library.decode(pieces[row.n] or [], skip_special_tokens=False)


def test_documents_query(spark, library, tmp_path):
    texts = random_texts(50) + [None, ""]
    rows = spark.createDataFrame([(i, t, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, decoded string, n_tokens int")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: r for r in byte_pair_text.byte_pair_documents(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i].n_tokens == len(ids)
        assert got[i].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert got[i].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert byte_pair_text.byte_pair_documents(spark, str(tmp_path)).count() == 0
