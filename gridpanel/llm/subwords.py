"""Batch subword tokenization, with a cache so that each distinct word is encoded only once."""

import base64
import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, compress
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from gridpanel.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    pack,
    unpack,
)
from gridpanel.llm.words import Lexicon, dictionary_encode

# Pre-tokenization regex that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Latin, Greek and Cyrillic words that SPLIT_PATTERN does not split further.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-žα-ωА-я]+")

WORD_CACHE_BYTES = 40 << 20
_WORDS_PER_CALL = 4096

# Rank-based BPE merging is slow on very long words, so they are encoded in chunks of this length.
_LONGEST_RANKED_WORD = 1024


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file, which must be readable from every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordCache:
    """Cache of token ids by word.

    When full, it evicts the newer half, since common words tend to be cached first.
    """

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], max_bytes: int = WORD_CACHE_BYTES
    ):
        self._encode = encode
        self._max_bytes = max_bytes
        self._known = Lexicon(pa.array([], pa.string()))
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def ids_of(
        self, words: pa.Array, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets for a dictionary-encoded sequence of words.

        ``words`` holds the distinct words, and ``word_indices`` maps each occurrence to one.
        """
        if self._known.words.nbytes + self._ids.nbytes > self._max_bytes:
            half = len(self._ids) // 2
            self._known, self._ids = Lexicon(self._known.words[:half]), self._ids[:half]
        cache_indices = self._known.find(words)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._ids) + np.arange(len(misses))
        new_words = words.take(misses)
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(self._encode(b.to_pylist()) for b in batches)]
        )
        self._known.extend(new_words)
        return from_list_array(self._ids.take(cache_indices).take(word_indices))


def append_end_id(
    ids: np.ndarray, offsets: np.ndarray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every row."""
    return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _safe_split_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that `SPLIT_PATTERN` always splits before, regardless of context.

    These are a space or newline after a visible character, and a period or comma after a lowercase
    ASCII letter.
    """
    padded = np.concatenate([np.zeros(3, np.uint8), content])
    prev3 = padded[:-3]
    prev2 = padded[1:-2]
    prev1 = padded[2:-1]
    # In UTF-8, every non-ASCII whitespace character starts with byte C2, E1, E2 or E3.
    after_visible = (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    after_letter = (prev1 >= ord("a")) & (prev1 <= ord("z"))
    is_space = (content == ord(" ")) | (content == ord("\n"))
    is_punctuation = (content == ord(".")) | (content == ord(","))
    return (after_visible & is_space) | (after_letter & is_punctuation)


def _splits_by_pattern(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(
            re.fullmatch(r"<[^\s.,]+>", token.content)
            and not (token.lstrip or token.rstrip or token.single_word)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


class TextEncoder:
    """Encoder whose output exactly matches a ``tokenizers`` tokenizer with no special tokens added.

    Plain byte-level tokenizers are applied word by word. All others encode each text whole.
    """

    def __init__(self, path: str):
        # Disable tokenizer parallelism, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _splits_by_pattern(self._tokenizer)
        self._memo = WordCache(self._encode)
        self.size = self._tokenizer.get_vocab_size()

    def _encode(self, words: list[str]) -> pa.Array:
        """Return each word's token ids. Words that need no splitting skip pre-tokenization."""
        is_plain = [
            self._by_word and bool(_PLAIN_WORD.fullmatch(word)) for word in words
        ]
        normalize = normalizers.ByteLevel().normalize_str
        normalized = iter(
            normalize("\n".join(compress(words, is_plain))).split(normalize("\n"))
        )
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        for word, plain in zip(words, is_plain):
            if plain:
                ids += [token.id for token in tokenize(next(normalized))]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        return to_list_array(np.array(ids, np.uint32), offsets)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids and per-text offsets, with ``end_id`` appended to each text."""
        content, text_offsets = unpack(texts)
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._by_word:
            is_boundary[:-1] = _safe_split_mask(content)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, offsets = self._memo.ids_of(
            *dictionary_encode(pack(content, boundaries, pa.string()))
        )
        return append_end_id(
            ids, offsets[np.searchsorted(boundaries, text_offsets)], end_id
        )


def count_ranks(path: str) -> int:
    """Return the vocabulary size (highest rank plus one) of a ``tiktoken`` rank file."""
    return max(map(int, Path(path).read_bytes().split()[1::2])) + 1


class WordEncoder:
    """Encoder that tokenizes words with a ``tiktoken`` rank file, prefixing each with a space."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encoding = tiktoken.Encoding(
            "words", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self.end_id = count_ranks(path)
        self._widths = np.zeros(self.end_id, np.int64)
        self._widths[list(ranks.values())] = list(map(len, ranks))
        self._memo = WordCache(self._encode, WORD_CACHE_BYTES // 2)

    def _encode(self, words: list[str]) -> pa.Array:
        prefixed = [f" {word}" for word in words]
        max_len = _LONGEST_RANKED_WORD
        chunks = ["".join(prefixed)]
        # Trailing non-ASCII whitespace would merge with the next word's leading space.
        if any(len(word) > max_len or word[-1].isspace() for word in prefixed):
            chunks = [
                word[i : i + max_len]
                for word in prefixed
                for i in range(0, len(word), max_len)
            ]
        encoded = map(self._encoding.encode_ordinary, chunks)
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        word_offsets = unpack(pa.array(prefixed))[1]
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._widths[ids]), word_offsets)
        )

    def encode(
        self, words: pa.Array, word_indices: np.ndarray, text_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets for dictionary-encoded texts, appending `end_id` to each."""
        ids, offsets = self._memo.ids_of(words, word_indices)
        return append_end_id(ids, offsets[text_offsets], self.end_id)


@lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """Return the worker's shared `TextEncoder`, so its word cache is reused across tasks."""
    return TextEncoder(path)


@lru_cache(maxsize=1)
def word_encoder(path: str) -> WordEncoder:
    """Return the worker's shared `WordEncoder`, so its word cache is reused across tasks."""
    return WordEncoder(path)
