import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridpanel.executors import locate
from gridpanel.llm import words
from gridpanel.llm.queries import SCORING_RANKS, TRAINING_TOKENIZER
from gridpanel.llm.subwords import (
    TextEncoder,
    WordCache,
    text_encoder,
    get_tokenizer_path,
    word_encoder,
)
from gridpanel.llm.tasks import slice_batches
from tests.llm.support import EDGE_CASE_ROWS, reference_token_ids

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\u0085  　.,'!1éßя漢😀×",
    "the",
    "s",
    "ll",
    "<|endoftext|>",
]
TEXT = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=12)).map("".join)
TEXTS = st.lists(TEXT, min_size=1)


def rows(values, offsets) -> list[list]:
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    result = words.split_words(pa.array(["skipped", *texts])[1:])
    strings = result.strings().to_pylist()
    assert rows(strings, result.offsets) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]
    hashes = result.hashes().tolist()
    assert len(set(zip(strings, hashes))) == len(set(strings)) == len(set(hashes))


def test_split_terms_lowercases_and_removes_punctuation():
    terms = words.split_terms(pa.array(["“Été”—d’Or, x_1 «ÑU» 漢字。€5"]))
    assert terms.strings().to_pylist() == [
        "été",
        "d",
        "or",
        "x",
        "1",
        "ñu",
        "漢字",
        "€5",
    ]


def test_hash_collisions_do_not_merge_distinct_words(monkeypatch):
    monkeypatch.setattr(
        words, "hash_strings", lambda strings: np.zeros(len(strings), np.uint64)
    )
    dictionary, indices = words.dictionary_encode(pa.array(["a", "b", "a"]))
    assert dictionary.take(indices).to_pylist() == ["a", "b", "a"]
    assert words.Lexicon(pa.array(["a"])).find(dictionary).tolist() == [0, -1]


@given(TEXTS)
@settings(deadline=None, max_examples=300)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoded = text_encoder(get_tokenizer_path(TRAINING_TOKENIZER)).encode(
        pa.array(texts), 2
    )
    assert rows(*encoded) == [[*reference_token_ids(text), 2] for text in texts]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer_name = "word_bpe_49k.json"
    texts = [(text or "")[:500] for _, text in EDGE_CASE_ROWS]
    encoded = TextEncoder(get_tokenizer_path(tokenizer_name)).encode(pa.array(texts), 7)
    assert rows(*encoded) == [
        [*reference_token_ids(text, tokenizer_name), 7] for text in texts
    ]


def test_word_ranks_are_independent_of_other_words_in_batch():
    encoder = word_encoder(get_tokenizer_path(SCORING_RANKS))
    word_batch = [" ", " x", "end\u0085", "it's", "漢字", "　", "plain"]
    expected = [encoder._encode([word])[0].as_py() for word in word_batch]
    assert encoder._encode(word_batch).to_pylist() == expected
    assert encoder._encode([*word_batch, "y" * 5000]).to_pylist()[:-1] == expected


def test_cache_eviction_does_not_change_results():
    def encode(word_batch):
        return pa.array(
            [list(word.encode()) for word in word_batch], pa.list_(pa.uint32())
        )

    cache = WordCache(encode, max_bytes=200)
    for start in range(0, 100, 10):
        word_batch = [str(number) for number in range(start, start + 30)]
        assert (
            rows(*cache.ids_of(pa.array(word_batch), np.arange(30)))
            == encode(word_batch).to_pylist()
        )


def test_slice_batches_limits_bytes_without_splitting_texts():
    batch = pa.record_batch({"text": ["aa", "bb", "c" * 9, "", "d"]})
    slices = [
        batch_slice["text"].to_pylist()
        for batch_slice in slice_batches([batch], max_bytes=4)
    ]
    assert slices == [["aa", "bb"], ["c" * 9], ["", "d"]]


@pytest.mark.parametrize("path", ["/a b/c%20d", "file:/a b/c%20d", "file:///a b/c%20d"])
def test_paths_are_not_url_decoded(path):
    assert locate(path)[1] == "/a b/c%20d"
