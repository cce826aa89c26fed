"""Byte-pair encoding against the tokenizers library."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from threatlake.llm import bpe

PIECES = st.lists(st.one_of(st.text(max_size=8), st.sampled_from(
    ["the ", "Don't", "<|endoftext|>", "  ", "\n", "1234", "naïve", "日本", "🙂", "é", "...", "_"]))).map("".join)


def library():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@settings(max_examples=300, deadline=None)
@given(PIECES)
def test_ids_and_text_match_the_library(text):
    known, expected = bpe.codec(bpe.vocabulary()), LIBRARY.encode(text, add_special_tokens=False).ids
    ids = known.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == expected
    assert known.decode(ids) == LIBRARY.decode(expected, skip_special_tokens=False)


def test_columns_keep_every_row(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "some words", "x"), (3, "some words", "x"), (4, "long " * 30_000, "x")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    found = bpe.decode_column(bpe.encode_column(frame, bpe.vocabulary()), bpe.vocabulary()).collect()
    for row in found:
        expected = LIBRARY.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == expected
        assert row.decoded == LIBRARY.decode(expected, skip_special_tokens=False)
    assert len(found) == 5 and bpe.encode_column(frame.limit(0), bpe.vocabulary()).count() == 0


LIBRARY = library()
