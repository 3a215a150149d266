"""Vectorized word tokenization and hashing that operate directly on UTF-8 bytes."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gridpanel.llm.arrays import (
    GOLDEN_GAMMA,
    find_sorted,
    mix,
    lengths_to_offsets,
    pack,
    concat_ranges,
    row_sums,
    unpack,
)

_IS_WORD_BYTE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_IS_TERM_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def hash_spans(
    content: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, processing it in 8-byte chunks."""
    padded = np.concatenate([content, np.zeros(8, np.uint8)])
    chunks = np.ndarray(len(content) + 1, "<u8", padded, strides=(1,))
    hashes = mix(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    offsets = 8 * concat_ranges(1, tail_counts)
    sizes = np.minimum(np.repeat(lengths[long_spans], tail_counts) - offsets, 8)
    tails = (
        chunks[np.repeat(starts[long_spans], tail_counts) + offsets]
        & _LOW_BYTE_MASKS[sizes]
    )
    hashes[long_spans] += row_sums(
        mix(mix(tails) + offsets.view(np.uint64)), lengths_to_offsets(tail_counts)
    )
    return hashes + lengths.view(np.uint64) * GOLDEN_GAMMA


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each whole string with `hash_spans`."""
    content, offsets = unpack(strings)
    return hash_spans(content, offsets[:-1], np.diff(offsets))


def dictionary_encode(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct strings and each input string's index into them."""
    indices, hashes = pd.factorize(hash_strings(strings))
    representatives = np.empty(len(hashes), np.int64)
    representatives[indices] = np.arange(len(indices))
    dictionary = strings.take(representatives)
    if dictionary.take(indices).equals(strings):
        return dictionary, indices
    # Hash collision: fall back to Arrow's exact encoding, which costs twice as much.
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


class Lexicon:
    """An append-only list of distinct words with vectorized lookup."""

    def __init__(self, words: pa.Array):
        self.words = words[:0]
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)
        self.extend(words)

    def extend(self, words: pa.Array) -> None:
        """Append words."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        insertion_points = np.searchsorted(self._hashes, hashes[order])
        self._hashes = np.insert(self._hashes, insertion_points, hashes[order])
        self._places = np.insert(
            self._places, insertion_points, len(self.words) + order
        )
        self.words = pa.concat_arrays([self.words, words])

    def find(self, words: pa.Array) -> np.ndarray:
        """Return each word's index, or -1. If stored words share a hash, only one can be found."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        hits, entries = find_sorted(self._hashes, hashes[order])
        hits = order[hits]
        word_ids = self._places[entries]
        is_match = pc.equal(self.words.take(word_ids), words.take(hits)).to_numpy(
            zero_copy_only=False
        )
        indices = np.full(len(words), -1)
        indices[hits[is_match]] = word_ids[is_match]
        return indices


@dataclass(frozen=True)
class WordSpans:
    """Word spans in ``content``. The spans of text ``n`` are ``offsets[n]:offsets[n + 1]``."""

    content: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        return pack(
            self.content[self.inside], lengths_to_offsets(self.lengths), pa.string()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.content, self.starts, self.lengths)


def _classify_bytes(content: np.ndarray, lookup_table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(content).translate(lookup_table), bool)


def _find_spans(
    content: np.ndarray, text_offsets: np.ndarray, in_word: np.ndarray
) -> WordSpans:
    continues_word = np.zeros(len(content) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    lengths = np.flatnonzero(in_word > continues_word[1:]) + 1 - starts
    return WordSpans(
        content, in_word, starts, lengths, np.searchsorted(starts, text_offsets)
    )


def split_words(texts: pa.Array) -> WordSpans:
    """Split texts into words on ASCII whitespace."""
    content, offsets = unpack(texts)
    return _find_spans(content, offsets, _classify_bytes(content, _IS_WORD_BYTE))


def split_terms(texts: pa.Array) -> WordSpans:
    """Lowercase texts and split them into terms on whitespace and punctuation.

    The delimiters are non-alphanumeric ASCII, U+0080-00BF, U+2000-203F and U+3000-303F.
    """
    content, offsets = unpack(pc.utf8_lower(texts))
    in_word = _classify_bytes(content, _IS_TERM_BYTE)
    two_byte_starts = np.flatnonzero(content == 0xC2)
    three_byte_starts = np.flatnonzero((content == 0xE2) | (content == 0xE3))
    in_word[two_byte_starts[:, None] + np.arange(2)] = False
    in_word[
        three_byte_starts[content[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = False
    return _find_spans(content, offsets, in_word)
