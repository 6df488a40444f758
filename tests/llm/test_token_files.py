"""Token files give back every document's ids, all of them or only those asked for."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorflow.llm import token_files
from sensorflow.llm.jobs import tokenizer_definition

NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))


# Made up for the test: odd characters, white space of all kinds, special tokens' spellings.
TEXTS = [
    "The quick brown fox, 2024!", None, "", " \t\n ", "It's  they'll don't 　 ÉCOLE école ΟΔΟΣ İstanbul", "a<|endoftext|>b <|startoftext|>",
    "第一章 漢字かな交じり文", "x\u0000y \u0085 z\u001cw", "word " * 30_000, "́ leading mark", "🙂🙂 naïve co-operate #42",
]


def test_files_give_back_all_ids(spark, tokenizer):
    rows = [(i, t, "clash") for i, t in zip([5, 3, 9, 1, 7, 2, 8, 6, 4, 0, 10], TEXTS)] + [(None, "no id", "clash"), (3, "again", "clash"), (3, "again", "clash")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string").repartition(4)
    folder = token_files.write_token_files(docs, tokenizer_definition(NAME))
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    expected = sorted((-1 if i is None else i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for i, t, _ in rows)
    got = [(-1 if r.doc_id is None else r.doc_id, np.frombuffer(r.ids, "<u4").tolist()) for r in found]
    assert sorted(got) == expected
    assert [g[0] for g in got] == [e[0] for e in expected]
    start = 0
    for row in found:
        assert (row.start, row.n_tokens) == (start, len(row.ids) // 4)
        start += row.n_tokens
    some = token_files.read_token_files(spark, folder, [8, 3, 77]).collect()
    assert sorted(r.doc_id for r in some) == [3, 3, 3, 8]
    assert {(r.doc_id, r.start, zlib.crc32(r.ids)) for r in some} <= {(r.doc_id, r.start, zlib.crc32(r.ids)) for r in found}


def test_many_files_and_blocks_keep_the_order(spark):
    docs = spark.range(3000).selectExpr("(id * 7919) % 3000 as doc_id", "concat_ws(' ', 'document', id, id * id, 'of many') as text")
    folder = token_files.write_token_files(docs, tokenizer_definition(NAME), block_bytes=2000, file_bytes=20_000)
    found = token_files.read_token_files(spark, folder).orderBy("start").collect()
    assert [r.doc_id for r in found] == list(range(3000))
    assert [r.start for r in found] == np.concatenate([[0], np.cumsum([r.n_tokens for r in found])[:-1]]).tolist()
    assert spark.read.parquet(f"{folder}/blocks").where("file > 0 and block > 0").count() > 0
    assert spark.read.parquet(f"{folder}/blocks").select("dictionary").distinct().count() == 1


def test_no_documents(spark):
    folder = token_files.write_token_files(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_definition(NAME))
    assert token_files.read_token_files(spark, folder).collect() == []
