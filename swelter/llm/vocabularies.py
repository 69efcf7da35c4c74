"""Tokenizer file loading, and fast encoding for tokenizers that ignore whitespace."""

import os
import re
from array import array
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from swelter.llm.arrays import concat_ranges, split_words

MAX_CACHED_WORDS = 1_000_000

_PLAIN_LETTER = "[A-Za-zÀ-ÖØ-öø-ÿ]"
_PLAIN_WORD = f"^{_PLAIN_LETTER}+[.,]?$"


def read_vocabulary(file: str) -> str:
    """Read a tokenizer file to ship with the job. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    path = (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )
    return path.read_text(encoding="utf-8")


class Encoder:
    """Encodes texts as token ids using a ``tokenizers`` definition, without adding special tokens.

    If the tokenizer drops whitespace, a text's ids are the concatenated ids of its words. Each distinct
    word is then encoded once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " Of the 12\n\nwords,\tit's  é . "
        self._by_word = self._ids(probe) == [
            token_id for word in probe.split() for token_id in self._ids(word)
        ]
        if self._by_word:
            self._plain_ids = _build_fast_word_encoder(self._tokenizer) or self._ids
            self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each. Nulls are treated as empty."""
        if not self._by_word:
            encoded = [self._ids(text or "") for text in texts.to_pylist()]
            return np.fromiter(chain.from_iterable(encoded), "<u4"), np.fromiter(
                map(len, encoded), np.int64
            )
        words = split_words(texts)
        cache_indices = self._remember(words.vocabulary)[words.entries]
        counts = self._counts[cache_indices]
        ids = self._word_ids[
            concat_ranges(
                (np.cumsum(self._counts) - self._counts)[cache_indices], counts
            )
        ]
        return ids, np.bincount(words.owners, counts, len(texts)).astype(np.int64)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _forget_words(self) -> None:
        self._words, self._counts, self._word_ids = (
            pa.array([], pa.string()),
            np.empty(0, np.int64),
            np.empty(0, "<u4"),
        )

    def _remember(self, vocabulary: pa.Array) -> np.ndarray:
        """Encode and cache any uncached words, and return the cache index of each word."""
        if (
            len(self._words) > MAX_CACHED_WORDS
            or len(self._word_ids) > 8 * MAX_CACHED_WORDS
        ):
            self._forget_words()
        vocabulary = vocabulary.cast(pa.string())
        # Look up the cached words in the vocabulary, so the hash table is built on the smaller side.
        vocab_indices = pc.index_in(self._words, vocabulary)
        cache_indices = np.full(len(vocabulary), -1, np.int32)
        cache_indices[vocab_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            vocab_indices.is_valid()
        ).to_numpy()
        new_words = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        plain_mask = (
            pc.match_substring_regex(new_words, _PLAIN_WORD)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, counts = array("I"), array("q")
        for word, is_plain in zip(new_words.to_numpy(zero_copy_only=False), plain_mask):
            token_ids = self._plain_ids(word) if is_plain else self._ids(word)
            ids.extend(token_ids)
            counts.append(len(token_ids))
        self._words = pa.concat_arrays([self._words, new_words])
        self._counts, self._word_ids = np.concatenate(
            [self._counts, counts]
        ), np.concatenate([self._word_ids, ids])
        return cache_indices


def _build_fast_word_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]] | None:
    """Return a fast path for Latin-letter words with an optional trailing period or comma, or None if unsupported.

    Normalization and pre-tokenization cost more than the model itself, and reduce to a character map for such words.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return None

    def normalize_letter(letter: str) -> str:
        pieces = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(piece for piece, _ in pieces)

    letters = "".join(re.findall(_PLAIN_LETTER, "".join(map(chr, range(256)))))
    tokenize = tokenizer.model.tokenize
    char_map = str.maketrans(
        {letter: normalize_letter(letter) for letter in letters}
        | {".": " .", ",": " ,"}
    )

    def encode(word: str) -> list[int]:
        return [
            token.id
            for piece in word.translate(char_map).split(" ")
            for token in tokenize(piece)
        ]

    probes = [letters, letters[::-1], "A", "It,", "é."]
    matches_tokenizer = all(
        encode(word) == tokenizer.encode(word, add_special_tokens=False).ids
        for word in probes
    )
    return encode if matches_tokenizer else None
