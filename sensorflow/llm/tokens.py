"""Byte-level BPE over blocks of text: each distinct word of a block is encoded once.

A byte-level BPE never merges across a space that is followed by a visible character, so the text
can be cut there and equal cuts share their ids. The ids equal those of the ``tokenizers`` library.
"""

from __future__ import annotations

import os

import numpy as np
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from sensorflow.llm.bytetext import RollingHash, byte_class, gather_ranges, word_spans

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes that may follow a space at which text is cut: not white space, nor the first byte of
#: a white space character outside ASCII.
_AFTER_CUT = byte_class((0x21, 0xC1), (0xC3, 0xE0), (0xE4, 0xFF))
_MAX_WORDS = 2_000_000


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Encodes blocks of texts with the byte-level BPE of a ``tokenizers`` JSON definition.

    The vocabulary's ids must follow the order of its merges, as byte-level vocabularies do. Texts
    that hold a special token's own spelling are encoded whole by ``tokenizers``.
    """

    def __init__(self, definition: str):
        self._whole = Tokenizer.from_str(definition)
        self._whole.no_padding()
        self._whole.no_truncation()
        special = {t.content for t in self._whole.get_added_tokens_decoder().values()}
        self._special = [s.encode() for s in special]
        to_byte = _byte_characters()
        ranks = {bytes(to_byte[c] for c in token): i for token, i in self._whole.get_vocab().items() if token not in special}
        self._bpe = tiktoken.Encoding("words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes_of = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self._bytes_of[i] = len(token)
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._first = np.empty(0, np.int64)
        self._count = np.empty(0, np.int64)
        self._pool = np.empty(0, np.uint32)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, offsets)``: the ids of every text of a block, one text after another."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            cut[:-2] = (data[:-1] == 0x20) & _AFTER_CUT[data[1:]]
        cut[offsets[:-1]] = True
        cut[len(data)] = False
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes = RollingHash(data).ranges(starts, ends)
        distinct, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = self._lookup(data, distinct, starts[example], ends[example])
        counts = self._count[at][word]
        ids = self._pool[gather_ranges(self._first[at][word], counts)]
        ends_of_words = np.concatenate([[0], np.cumsum(counts)])
        id_offsets = ends_of_words[np.searchsorted(starts, offsets)]
        return self._with_special(data, offsets, ids, id_offsets)

    def _lookup(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Entries of the given distinct words, which are encoded first if they are new."""
        if len(self._hashes) > _MAX_WORDS:
            self._forget()
        at = np.searchsorted(self._hashes, hashes)
        known = np.zeros(len(hashes), bool)
        inside = at < len(self._hashes)
        known[inside] = self._hashes[at[inside]] == hashes[inside]
        new = np.flatnonzero(~known)
        if len(new):
            first, count, pool = self._encode_words(data, starts[new], ends[new])
            first += len(self._pool)
            self._pool = np.concatenate([self._pool, pool])
            self._first = np.insert(self._first, at[new], first)
            self._count = np.insert(self._count, at[new], count)
            self._hashes = np.insert(self._hashes, at[new], hashes[new])
            at = np.searchsorted(self._hashes, hashes)
        return at

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words that begin at a cut are encoded in one call and told apart by their lengths."""
        joined = data[starts] == 0x20
        joined[joined] = _AFTER_CUT[data[np.minimum(starts[joined] + 1, len(data) - 1)]] & (ends[joined] > starts[joined] + 1)
        order = np.concatenate([np.flatnonzero(joined), np.flatnonzero(~joined)])
        n_joined = int(joined.sum())
        lengths = (ends - starts)[order]
        count = np.zeros(len(starts), np.int64)
        pools = []
        if n_joined:
            text = data[gather_ranges(starts[order[:n_joined]], lengths[:n_joined])].tobytes().decode("utf-8", "replace")
            ids = np.array(self._bpe.encode_ordinary(text), np.uint32)
            word_of_id = np.searchsorted(np.cumsum(lengths[:n_joined]), np.cumsum(self._bytes_of[ids]) - 1, side="right")
            count[order[:n_joined]] = np.bincount(word_of_id, minlength=n_joined)
            pools.append(ids)
        for i in order[n_joined:]:
            ids = np.array(self._bpe.encode_ordinary(data[starts[i] : ends[i]].tobytes().decode("utf-8", "replace")), np.uint32)
            count[i] = len(ids)
            pools.append(ids)
        first = np.zeros(len(starts), np.int64)
        first[order] = np.cumsum(count[order]) - count[order]
        return first, count, np.concatenate(pools)

    def _with_special(self, data, offsets, ids, id_offsets):
        raw = data.tobytes()
        if not any(s in raw for s in self._special):
            return ids, id_offsets
        parts = []
        for row in range(len(offsets) - 1):
            text = raw[offsets[row] : offsets[row + 1]]
            if any(s in text for s in self._special):
                whole = self._whole.encode(text.decode("utf-8", "replace"), add_special_tokens=False)
                parts.append(np.array(whole.ids, np.uint32))
            else:
                parts.append(ids[id_offsets[row] : id_offsets[row + 1]])
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])


_NOT_WHITE = byte_class((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))


class SpacedTokenizer(WordTokenizer):
    """Encodes blocks of texts with a ``tokenizers`` JSON definition that drops white space.

    No token of such a vocabulary reaches across white space, so the words between it are encoded
    once each. Special tokens are found where their own spelling stands in a text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self._whole = Tokenizer.from_str(definition)
        self._whole.no_padding()
        self._whole.no_truncation()
        self._forget()

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts, ends, first_word = word_spans(data, offsets, _NOT_WHITE)
        hashes = RollingHash(data).ranges(starts, ends)
        distinct, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = self._lookup(data, distinct, starts[example], ends[example])
        counts = self._count[at][word]
        return self._pool[gather_ranges(self._first[at][word], counts)], np.concatenate([[0], np.cumsum(counts)])[first_word]

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = [data[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(starts, ends)]
        return _pooled([found.ids for found in self._whole.encode_batch_fast(words, add_special_tokens=False)])


class PieceTokenizer(WordTokenizer):
    """Encodes blocks of texts, each with a space before it, with a ``sentencepiece`` BPE model.

    Spaces stand only at the beginning of such a model's pieces, so a text is cut before every run
    of spaces and equal cuts are encoded once. The model has to add that first space itself and to
    leave texts as they are otherwise.
    """

    def __init__(self, model: bytes):
        self._pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._space = self._pieces.piece_to_id("▁")
        self._forget()

    def token_bytes(self) -> list[bytes]:
        """The text of every id: a space for U+2581, and the byte itself for a byte piece."""
        pieces = [self._pieces.id_to_piece(i) for i in range(self._pieces.get_piece_size())]
        return [bytes([int(p[3:5], 16)]) if self._pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        space = data == 0x20
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        filled = offsets[:-1][np.diff(offsets) > 0]
        cut[filled] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(data)) if len(starts) else starts
        hashes = RollingHash(data).ranges(starts, ends)
        distinct, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        at = self._lookup(data, distinct, starts[example], ends[example])
        counts = self._count[at][word]
        ids = self._pool[gather_ranges(self._first[at][word], counts)]
        return ids, np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(starts, offsets)]

    def _encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = [data[a + 1 : b].tobytes().decode("utf-8", "replace") for a, b in zip(starts, ends)]
        found = self._pieces.encode(words, num_threads=1)
        return _pooled([ids if word else [self._space] for word, ids in zip(words, found)])


def _pooled(found: list[list[int]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, count, pool)`` of lists of ids that lie one after another."""
    count = np.array([len(ids) for ids in found], np.int64)
    return np.cumsum(count) - count, count, np.fromiter((i for ids in found for i in ids), np.uint32, int(count.sum()))
