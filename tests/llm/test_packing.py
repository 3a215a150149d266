import zlib
from collections import defaultdict

import numpy as np
import pytest

from gridpanel.llm.corpus import read_corpus
from gridpanel.llm.packing import (
    FIT_RULES,
    PackingConfig,
    assemble_sequences,
    best_fit,
    chunk_documents,
    pack_pieces,
)
from gridpanel.llm.queries import TRAINING_TOKENIZER, packed_pieces
from gridpanel.llm.subwords import get_tokenizer_path
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, reference_token_ids
from tests.support import collect_sorted_rows


def expected_chunks(doc_id: int, text: str, max_length: int) -> list[tuple]:
    ids = np.array([*reference_token_ids(text), 0], "<u4")
    ends = list(range(len(ids), 0, -max_length))[::-1]
    return [
        (doc_id, chunk_idx, start, end - start, ids[start:end].tobytes())
        for chunk_idx, (start, end) in enumerate(zip([0, *ends], ends))
    ]


def expected_bin_assignments(lengths: list[int], config: PackingConfig) -> list[int]:
    weights, residuals, assignments = np.array(config.weights) / config.capacity, [], {}
    for chunk_idx in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        demand = np.array([lengths[chunk_idx], 1, lengths[chunk_idx] ** 2])
        costs = {
            bin_idx: (
                np.linalg.norm(weights * (residual - demand))
                if config.rule == "residual_norm"
                else -(weights * demand) @ (weights * (config.capacity - residual))
            )
            for bin_idx, residual in enumerate(residuals)
            if (residual >= demand).all()
        }
        assignments[chunk_idx] = min(costs, key=costs.get, default=len(residuals))
        residuals += [] if costs else [config.capacity]
        residuals[assignments[chunk_idx]] -= demand
    return [assignments[chunk_idx] for chunk_idx in range(len(lengths))]


def assert_contiguous_packing(placements: list[tuple], max_tokens: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in placements:
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= max_tokens
    return len(sequence_lengths)


@pytest.mark.parametrize("rule", FIT_RULES)
def test_best_fit_respects_capacities_and_matches_reference(rule):
    config = PackingConfig(
        100, documents=4, attention=4000, weights=(1, 0.53, 0.71), rule=rule
    )
    lengths = (np.random.default_rng(1).random(300) ** 2 * 62 + 1).astype(np.int64)
    sequence_ids, _ = best_fit(lengths, config)
    assert sequence_ids.tolist() == expected_bin_assignments(lengths.tolist(), config)
    for power, capacity in ((1, 100), (0, 4), (2, 4000)):
        assert (
            0.9 * capacity < np.bincount(sequence_ids, lengths**power).max() <= capacity
        )


def test_best_fit_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="fits no sequence"):
        best_fit(np.array([11]), PackingConfig(100, attention=100))


def test_edge_case_rows_are_chunked_packed_and_assembled(spark):
    chunks_df = chunk_documents(
        documents(spark, EDGE_CASE_ROWS), get_tokenizer_path(TRAINING_TOKENIZER), 64, 0
    )
    packed_df = pack_pieces(
        chunks_df.withColumn("offset", chunks_df.piece),
        PackingConfig(64),
        pool_pieces=50,
    )
    packed_df = spark.createDataFrame(packed_df.toArrow())
    expected = [chunk for row in EDGE_CASE_ROWS for chunk in expected_chunks(*row, 64)]
    assert collect_sorted_rows(packed_df, *chunks_df.columns) == sort_rows(expected)
    assert_contiguous_packing(
        collect_sorted_rows(packed_df, "sequence_id", "offset", "length"), 64
    )
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for sequence_id, offset, ids in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "ids"
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)
    assert pack_pieces(chunks_df.limit(0)).count() == 0


def test_report_packing_is_near_optimal(spark, tiny_source):
    report_df = spark.createDataFrame(packed_pieces(spark, tiny_source).toArrow())
    doc_rows = collect_sorted_rows(
        read_corpus(spark, tiny_source, "documents"), "doc_id", "text"
    )
    chunks = [chunk for row in doc_rows for chunk in expected_chunks(*row, 2048)]
    expected = [(*chunk[:-1], zlib.crc32(chunk[-1])) for chunk in chunks]
    assert (
        collect_sorted_rows(
            report_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    n_sequences = assert_contiguous_packing(
        collect_sorted_rows(report_df, "sequence_id", "offset", "length"), 2048
    )
    assert n_sequences <= sum(chunk[3] for chunk in chunks) / 2048 + 2
