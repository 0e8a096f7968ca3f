"""Tokenize text with the ``tokenizers`` library, caching ids per word when that gives the same result."""

import json
import re
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

_WORDS_PER_GENERATION = 250_000
_PUNCTUATION = b".,;:!?#$%&*)"
# These letters never combine with each other, so each can be normalised independently.
_LATIN_LETTERS = frozenset(filter(str.isalpha, map(chr, range(256))))
# Synthetic text used to check whether case, whitespace or surrounding context affects a word's tokens.
_PROBE_TEXT = " It's  TWO\twords,\r\nof the\vSame\fkind: I'm. 1 2 . ́ Été, déjà-vu; ok!? 3rd. ".encode()


def get_vocab_size_and_dtype(definition: str) -> tuple[int, np.dtype]:
    """Return the vocabulary size and token id dtype for a tokenizer's JSON, without building the tokenizer."""
    config = json.loads(definition)
    vocabulary = config["model"]["vocab"]
    # Unigram models store their vocabulary as a list ordered by id.
    ids = (
        vocabulary.values() if isinstance(vocabulary, dict) else range(len(vocabulary))
    )
    vocab_size = (
        max([*ids, *(token["id"] for token in config.get("added_tokens", ()))]) + 1
    )
    return vocab_size, np.dtype("<u2" if vocab_size <= 1 << 16 else "<u4")


class TextEncoder:
    """Encodes UTF-8 text as token ids packed as ``dtype``, without adding special tokens or truncating.

    Normalisation and pre-tokenization dominate a tokenizer's runtime. If the tokenizer ignores case and whitespace and
    splits letters from punctuation, ids are cached per word and Latin-1 words are passed directly to its model.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        vocab_size, self.dtype = get_vocab_size_and_dtype(definition)
        self._packed = [
            token_id.to_bytes(self.dtype.itemsize, "little")
            for token_id in range(vocab_size)
        ]
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in _LATIN_LETTERS
        }
        self._words = _WordTokenCache(self._encode_word)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        all_bracketed = all(
            re.fullmatch(r"[<\[]\S*[>\]]", content) for content in added_tokens
        )
        self.is_word_by_word = all_bracketed and self._encode_whole(
            _PROBE_TEXT
        ) == self._encode_by_word(_PROBE_TEXT)

    def __call__(self, text: bytes) -> bytes:
        return (
            self._encode_by_word(text)
            if self.is_word_by_word
            else self._encode_whole(text)
        )

    def _encode_by_word(self, text: bytes) -> bytes:
        return b"".join(map(self._words.__getitem__, text.split()))

    def _encode_word(self, word: bytes) -> bytes:
        stripped = word.rstrip(_PUNCTUATION)
        letters = stripped.decode(errors="replace")
        if not letters or not _LATIN_LETTERS.issuperset(letters):
            return self._encode_whole(word)
        if stripped != word:
            return self._words[stripped] + self._words[word[len(stripped) :]]
        if word != word.lower():
            return self._words[word.lower()]
        return b"".join(
            [
                self._packed[token.id]
                for token in self._model.tokenize(letters.translate(self._spelling))
            ]
        )

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer is not None
            else letter
        )

    def _encode_whole(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return b"".join(map(self._packed.__getitem__, encoding.ids))


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON. Each Python worker reuses it and its word cache across tasks."""
    return TextEncoder(definition)


class _WordTokenCache(dict):
    """Two-generation cache of token ids by word. Entries unused for a full generation are evicted."""

    def __init__(self, tokenize: Callable[[bytes], bytes]):
        self._tokenize = tokenize
        self._older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _WORDS_PER_GENERATION:
            self._older = self.copy()
            self.clear()
        ids = self[word] = self._older.pop(word, None) or self._tokenize(word)
        return ids
