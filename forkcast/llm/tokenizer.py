"""Encode text as token ids using a pretrained ``tokenizers`` file that is shipped with the job."""

import os
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from forkcast.llm.words import Texts, binary_column, counts_to_offsets

BYTE_BPE_FILE = "byte_bpe_50k.json"

_REMEMBERED_BYTES = 2**25
_WORDS_PER_CALL = 256
# The UTF-8 lead bytes of all Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"


def resolve_vocabulary_file(path: str | None, default_name: str) -> Path:
    """Return ``path`` if provided, otherwise ``default_name`` under ``$TOKENIZER_DIR``."""
    if path:
        return Path(path)
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give a tokenizer file, or set TOKENIZER_DIR to {default_name}'s folder."
        )
    return Path(os.environ["TOKENIZER_DIR"], default_name)


class Encoder:
    """Encodes texts without adding special tokens. Special token strings are treated as plain text.

    Plain byte-level BPE never merges across the space before a word, so each distinct word is
    encoded once and cached within the task. Other tokenizers encode each text in full.
    """

    def __init__(self, path: str | None = None):
        self._definition = resolve_vocabulary_file(path, BYTE_BPE_FILE).read_text(
            encoding="utf-8"
        )
        self._forget()

    def vocabulary_size(self) -> int:
        """Return the vocabulary size, including special tokens."""
        return Tokenizer.from_str(self._definition).get_vocab_size()

    def encode(self, texts: Texts) -> pa.ListArray:
        """Encode each text as a list of 32-bit token ids."""
        if not self._splits_at_words:
            encoded = [self._ids(text) for text in binary_column(*texts).to_pylist()]
            return pa.array(encoded, pa.list_(pa.int32()))
        words, word_offsets = texts.cut(_is_word_prefix_space(texts)[1:])
        words = words.dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(word_offsets), ids.values)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_words(self) -> bool:
        tokenizer = self._tokenizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        return (
            isinstance(tokenizer.model, models.BPE)
            and not tokenizer.model.end_of_word_suffix
            and not tokenizer.model.continuing_subword_prefix
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Token byte lengths, indexed by id. Byte-level vocabularies use one character per byte."""
        vocabulary = self._tokenizer.get_vocab()
        sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        return sizes

    def _ids(self, text: bytes) -> list[int]:
        inputs = [text.decode(errors="replace")]
        return self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)[
            0
        ].ids

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up token ids for distinct words in the task's cache, encoding only cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        uncached = words.take(misses)
        self._words = pa.concat_arrays([self._words, uncached])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(Texts.of(uncached))]
        )
        return self._word_ids.take(cache_indices)

    def _encode_words(self, words: Texts) -> pa.ListArray:
        """Encode words in batches, then recover word boundaries from the token byte lengths."""
        joins_previous = np.append(
            _is_word_prefix_space(words)[words.offsets[:-1]], False
        )
        joins_previous[::_WORDS_PER_CALL] = False
        batches = binary_column(words.data, words.offsets[~joins_previous]).to_pylist()
        ids = np.fromiter(chain.from_iterable(map(self._ids, batches)), np.int32)
        token_offsets = np.searchsorted(
            counts_to_offsets(self._token_bytes[ids]), words.offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)


def _is_word_prefix_space(texts: Texts) -> np.ndarray:
    """Return a byte mask of the spaces that are followed by non-whitespace in the same text."""
    is_space_or_end = np.append(texts.is_in(_WHITESPACE_LEAD_BYTES), True)
    is_space_or_end[texts.offsets] = True
    return (texts.data == ord(" ")) & ~is_space_or_end[1:]
