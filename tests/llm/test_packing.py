"""Packing keeps every token, wastes little and copes with odd rows."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorflow.llm.jobs import tokenizer_definition
from sensorflow.llm.packing import best_fit, pack_documents

# Texts made up for the test: special token spelling, odd spaces, several scripts, a long one.
TEXTS = [
    "", None, " ", "  a", "it's 'sad ''s !'s\n's", "a   x  y ", "x <|endoftext|> y", "\n\n  foo \t bar  ",
    "日本語 テスト　全角 　 x", "é é  é", "word " * 700, "a   b c", "same", "same",
]


@pytest.fixture(scope="module")
def packed(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, piece string")
    return pack_documents(docs.repartition(3), tokenizer_definition(), capacity=256, nearly_full=4).toPandas()


def test_pieces_hold_the_library_ids(packed):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for doc_id, text in enumerate(TEXTS):
        ids = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        own = packed[packed.doc_id == doc_id].sort_values("piece")
        assert own.piece.tolist() == list(range(len(own))) and own.length.sum() == len(ids)
        assert (own.length[own.piece > 0] == 256).all() and (len(own) == 1 or len(ids) > 256)
        for row in own.itertuples():
            assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length].tobytes())


def test_sequences_have_no_gaps_and_few_are_needed(packed):
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 256
    assert packed.sequence_id.nunique() == -(-packed.length.sum() // 256)


def test_best_fit_takes_the_fullest_bin_that_fits():
    assert best_fit(np.array([6, 5, 4, 3]), 10).tolist() == [0, 1, 0, 1]


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert pack_documents(docs, tokenizer_definition()).count() == 0
