import random
import struct
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from gridpanel.llm.corpus import read_corpus
from gridpanel.llm.lattice import PieceModel, piece_model
from gridpanel.llm.queries import PIECE_MODEL, piece_segmentations
from gridpanel.llm.segmentation import best_segmentations, decode_pieces, segment_batch
from gridpanel.llm.subwords import get_tokenizer_path
from gridpanel.session import create_local_dataframe
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows
from tests.support import collect_sorted_rows

FRAGMENTS = st.sampled_from([*"aaet  \n\ré漢𝄞.", "the", "ing", " tion"])
TEXTS = st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=4)


def model() -> PieceModel:
    return piece_model(get_tokenizer_path(PIECE_MODEL))


@cache
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@cache
def piece_scores() -> dict[str, float]:
    return {
        piece: model().scores[piece_id] for piece_id, piece in model().pieces.items()
    }


def expected_n_best_scores(text: str, n_best: int) -> list[float]:
    """Return the n-best segmentation scores using Viterbi search over all substrings."""
    text, best_scores = model().normalize(text), [[0.0]]
    for end in range(1, len(text) + 1):
        edges = {start: piece_scores().get(text[start:end]) for start in range(end)}
        edges[end - 1] = edges[end - 1] or model().scores[model().unknown]
        path_scores = [
            score + edge
            for start, edge in edges.items()
            if edge
            for score in best_scores[start]
        ]
        best_scores.append(sorted(path_scores, reverse=True)[:n_best])
    return best_scores[-1]


@given(TEXTS, st.sampled_from([1, 2, 3, 12]))
@settings(deadline=None, max_examples=200)
def test_n_best_segmentations_are_distinct_optimal_and_round_trip(texts, n_best):
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    rows = pa.Table.from_batches(segment_batch(batch, model(), n_best)).to_pylist()
    for doc_id, text in enumerate(texts):
        segmentations = [row for row in rows if row["doc_id"] == doc_id]
        assert [row["score"] for row in segmentations] == expected_n_best_scores(
            text, n_best
        )
        assert len({tuple(row["ids"]) for row in segmentations}) == len(segmentations)
        assert all(
            row["round_trip"] and library().decode(row["ids"]) == text
            for row in segmentations
        )
        in_vocab_rows = [
            row for row in segmentations if all(n in model().pieces for n in row["ids"])
        ]
        assert all(
            row["score"] == model().scores[row["ids"]].sum() for row in in_vocab_rows
        )


def serialize_unigram_model(scores: dict[str, float]) -> bytes:
    """Serialize a unigram model to protobuf, with ``<unk>`` followed by the given pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(piece: str, score: float, kind: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )

    return encode_piece("<unk>", 0, kind=2) + b"".join(
        encode_piece(*item, kind=1) for item in scores.items()
    )


def test_unigram_n_best_matches_sentencepiece(tmp_path):
    # Build a synthetic vocabulary with random scores.
    rng = random.Random(0)
    model_path = tmp_path / "unigram.model"
    pieces = [
        "".join(letters) for n in range(3) for letters in product("▁abé", *["abé"] * n)
    ]
    model_path.write_bytes(
        serialize_unigram_model({piece: -rng.uniform(2, 9) for piece in pieces})
    )
    reference = SentencePieceProcessor(model_file=str(model_path))
    unigram_model = PieceModel(str(model_path))
    words = ["".join(rng.choices("abé", k=rng.randint(1, 7))) for _ in range(200)]
    texts = [" ".join(rng.sample(words, rng.randint(1, 6))) for _ in range(100)]

    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    rows = pa.Table.from_batches(segment_batch(batch, unigram_model, 5)).to_pylist()
    for doc_id, text in enumerate(texts):
        segmentations = [row for row in rows if row["doc_id"] == doc_id]
        expected = [
            sum(map(reference.get_score, ids))
            for ids in reference.nbest_encode_as_ids(text, 5)
        ]
        assert [row["score"] for row in segmentations] == pytest.approx(expected)
        assert [
            sum(map(reference.get_score, row["ids"])) for row in segmentations
        ] == pytest.approx(expected)
        assert all(
            row["round_trip"] and reference.decode(row["ids"]) == text
            for row in segmentations
        )


@given(st.text())
@settings(deadline=None)
def test_decode_matches_sentencepiece(text):
    ids = library().encode(text, add_bos=True, add_eos=True)
    [decoded] = model().decode(np.array(ids), np.array([0, len(ids)])).to_pylist()
    assert decoded == library().decode(ids)


def test_edge_case_rows_round_trip(spark):
    model_path = get_tokenizer_path(PIECE_MODEL)
    encoded_df = best_segmentations(
        documents(spark, [*EDGE_CASE_ROWS, (20, "a▁b")]), model_path, 2
    )
    rows = collect_sorted_rows(
        decode_pieces(encoded_df, model_path), "doc_id", "text", "rank", "round_trip"
    )
    expected = [(doc_id, text or "", 1, True) for doc_id, text in EDGE_CASE_ROWS]
    assert [row for row in rows if row[2] == 1] == sort_rows(
        [*expected, (20, "a b", 1, False)]
    )
    assert [row[2] for row in rows if row[0] in (1, 2, 8)] == [1, 1, 1, 2]
    assert best_segmentations(documents(spark, []), model_path).count() == 0
    with pytest.raises(ValueError):
        best_segmentations(documents(spark, []), model_path, 0)


def test_decode_handles_nulls_out_of_range_ids_and_invalid_utf8(spark):
    encoded_df = create_local_dataframe(
        spark, [(1, None), (2, [99_999]), (3, [200])], "n int, ids array<int>"
    )
    decoded_df = decode_pieces(encoded_df, get_tokenizer_path(PIECE_MODEL))
    assert collect_sorted_rows(decoded_df, "n", "text") == [(1, ""), (2, "⁇"), (3, "�")]


def test_report_covers_every_document(spark, tiny_source):
    rows = collect_sorted_rows(
        piece_segmentations(spark, tiny_source), "doc_id", "round_trip"
    )
    doc_rows = collect_sorted_rows(
        read_corpus(spark, tiny_source, "documents"), "doc_id"
    )
    assert set(rows) == {(doc_id, True) for (doc_id,) in doc_rows}
