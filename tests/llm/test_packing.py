"""Packing: every token in exactly one piece, sequences without gaps, a true Hilbert curve."""

import itertools
import os

import numpy as np
from tokenizers import Tokenizer

from threatlake.llm import bpe, packing


def test_curve_visits_every_cell_one_step_at_a_time():
    cells = np.array(list(itertools.product(range(8), repeat=3)))
    keys = packing.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_pieces_hold_every_token_once(spark):
    rows = [(1, None), (2, ""), (3, "one two"), (4, "word " * 700), (5, "word " * 700), (6, "Ünï <|endoftext|> 12")]
    frame = spark.createDataFrame([(i, t, 5, "x") for i, t in rows],
                                  "doc_id bigint, text string, start int, place string")
    found = packing.pack(frame, bpe.vocabulary(), size=256).collect()
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.WORD_FILE))
    for i, text in rows:
        expected = [*library.encode(text or "", add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        own = sorted((r for r in found if r.doc_id == i), key=lambda r: r.start)
        assert [r.start for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == expected
        assert {r.doc_tokens for r in own} == {len(expected)}
    for _, own in itertools.groupby(sorted(found, key=lambda r: (r.sequence_id, r.offset)), lambda r: r.sequence_id):
        own = list(own)
        total = sum(r.length for r in own)
        assert [r.offset for r in own] == [0, *np.cumsum([r.length for r in own])[:-1]]
        assert total <= 256 and total & (total - 1) == 0


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, text string"), bpe.vocabulary()).count() == 0
