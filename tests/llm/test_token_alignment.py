"""Token links and their corpus-wide counts against a plain count of all pairs."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sensorflow.llm.jobs import tokenizer_definition
from sensorflow.llm.token_alignment import align_tokens

# Made up for the test: runs of white space, special tokens' spellings, scripts, junk and a text that its pieces don't spell.
TEXTS = [
    "The quick brown fox jumps over the lazy dog.", None, "", " ", "  two  spaces ", "<|endoftext|> <s></s> the the the the", "a▁b", "tab\tand\r\nline\n\n end",
    "Größe naïve 漢字 🙂 ΟΔΟΣ  x", "the fox " * 500, "x\u0000y", "The quick brown fox jumps over the lazy dog.", "   ", "zzqx9f8a7b6c 0x1F",
]


def _byte_of():
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def expected_links(texts):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    byte_of = _byte_of()
    found = []
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = two.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in one.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, two.id_to_piece(i)) for i in b)]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            found.append(([], [], [], ""))
            continue
        ends = lambda parts: {sum(map(len, parts[: i + 1])): i for i in range(len(parts))}
        ends_a, ends_b = ends(bytes_a), ends(bytes_b)
        groups, links, last = [], [], (0, 0)
        for end in sorted(set(ends_a) & set(ends_b)):
            i, j = ends_a[end] + 1, ends_b[end] + 1
            groups.append(",".join(map(str, a[last[0] : i])) + "|" + ",".join(map(str, b[last[1] : j])))
            links.append((a[i - 1], b[j - 1]))
            last = i, j
        found.append((a, b, links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    return found


@pytest.mark.parametrize("limits", [{}, {"most_documents": 3}, {"most_links": 20}])
def test_links_and_counts(spark, limits):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, slot int").repartition(3)
    documents, pairs = align_tokens(docs, tokenizer_definition(), pieces, **limits)
    found = expected_links(TEXTS)
    counts = Counter(link for _, _, links, _ in found for link in links)
    holders = Counter(link for _, _, links, _ in found for link in set(links))
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    expected = [(i, len(a), len(b), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links), digest) for i, (a, b, links, digest) in enumerate(found)]
    assert sorted(map(tuple, documents.collect())) == expected
    assert {(r.a, r.b): (r.documents, r.links, r.best) for r in pairs.collect()} == {x: (holders[x], n, n == most[x[1]]) for x, n in counts.items()}


def test_no_documents(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        documents, pairs = align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_definition(), file.read())
    assert documents.collect() == [] and pairs.collect() == []
