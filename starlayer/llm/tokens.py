"""Token ids of whole texts from a tokenizer file of the ``tokenizers`` library.

The vocabulary is read from a path that every machine can open; by default the file
``word_bpe_49k.json`` in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

DEFAULT_FILE = "word_bpe_49k.json"
# Runs of letters or signs whose ids each Python worker keeps, in about 50 MB.
CACHED_PIECES = 200_000
# Text that is encoded in one go; its ids take about 15 times as much memory for a moment.
SLICE_BYTES = 4 << 20
# ASCII and composed Latin letters have one way only to be split into letters, digits and signs,
# apart from words with an apostrophe and the marks of special tokens.
PLAIN_WORD = re.compile("[!-&(-~À-ÖØ-öø-ÿ]+")
PLAIN_PIECE = re.compile("[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def tokenizer_path(path: str | None = None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


class TextEncoder:
    """Ids of many texts at once.

    Where a tokenizer drops white space and never merges across it, each distinct word of a slice
    of text is encoded once and its ids are copied to all places where it stands. A plain word
    goes straight to the model, which is several times faster than the whole pipeline for the
    same ids; every other word takes the pipeline.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        steps = [s["type"] for s in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
        self.by_word = steps == ["NFC", "Replace", "Lowercase"] and bool(splits[0].get("invert"))
        # The character that stands for each byte in the vocabulary.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        letters = {b: b for b in shown} | {b: 256 + i for i, b in enumerate(hidden)}
        tokenize = self.tokenizer.model.tokenize

        @lru_cache(CACHED_PIECES)
        def piece_ids(piece: str) -> bytes:
            byte_letters = piece if piece.isascii() else piece.encode().decode("latin-1").translate(letters)
            return array("I", [t.id for t in tokenize(byte_letters)]).tobytes()

        self.piece_ids = piece_ids

    def word_ids(self, word: str) -> bytes:
        if word.isalpha() and word.isascii():
            return self.piece_ids(word.lower())
        if PLAIN_WORD.fullmatch(word) and "<|" not in word:
            return b"".join(map(self.piece_ids, PLAIN_PIECE.findall(word.lower())))
        return self.text_ids(word)

    def text_ids(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's ids end."""
        if self.by_word:
            words = pc.ascii_split_whitespace(texts)
            coded = words.flatten().dictionary_encode()
            where, ids_of = coded.indices.to_numpy(), list(map(self.word_ids, coded.dictionary.to_pylist()))
            last_word = np.cumsum(pc.list_value_length(words).to_numpy())
        else:
            where, ids_of = np.arange(len(texts)), list(map(self.text_ids, texts.to_pylist()))
            last_word = where + 1
        table = np.frombuffer(b"".join(ids_of), "<u4")
        sizes = np.fromiter(map(len, ids_of), np.int64, len(ids_of)) // 4
        shift = np.cumsum(sizes) - sizes
        ends = np.concatenate([[0], np.cumsum(sizes[where])])
        ids = table[np.repeat(shift[where] - ends[:-1], sizes[where]) + np.arange(ends[-1])]
        return ids, ends[last_word]


@lru_cache(1)
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each worker process."""
    return TextEncoder(path)


def encode_all(texts: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each text, with the end id after them; the end id alone for a missing text."""
    encoder, texts = text_encoder(path), texts.fill_null("")
    slices = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // SLICE_BYTES
    cuts = [*(np.flatnonzero(np.diff(slices)) + 1).tolist(), len(texts)]
    for first, last in zip([0, *cuts], cuts):
        ids, ends = encoder.encode(texts[first:last])
        ids = np.insert(ids, ends, np.uint32(end_id))
        ends = ends + np.arange(1, len(ends) + 1)
        for start, end in zip([0, *ends[:-1].tolist()], ends.tolist()):
            yield ids[start:end]
