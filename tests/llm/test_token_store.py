import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from gridpanel.llm.corpus import read_corpus
from gridpanel.llm.elias_fano import EliasFano
from gridpanel.llm.queries import TRAINING_TOKENIZER, stored_tokens
from gridpanel.llm.subwords import get_tokenizer_path
from gridpanel.llm.token_store import (
    TokenShard,
    list_shards,
    read_token_store,
    write_token_store,
)
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, reference_token_ids
from tests.support import collect_sorted_rows


def expected_token_store_rows(rows: list[tuple], end_id: int) -> list[tuple]:
    rows = sort_rows((doc_id, text or "") for doc_id, text in rows)
    encoded = [
        np.array([*reference_token_ids(text), end_id], "<u4") for _, text in rows
    ]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, encoded)
    ]


@given(st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1)).map(sorted))
@settings(deadline=None)
def test_elias_fano_select_returns_all_encoded_values(values):
    encoded = EliasFano.from_bytes(
        EliasFano.encode(np.array(values, np.uint64)).to_bytes()
    )
    assert encoded.select(np.arange(len(values))).tolist() == values
    with pytest.raises(IndexError):
        encoded.select([len(values)])


def test_elias_fano_encoded_size_is_near_optimal():
    lengths = np.random.default_rng(0).integers(1, 2000, 50_000)
    lengths[20_000] = 5_000_000
    end_offsets = lengths.cumsum()
    encoded = EliasFano.encode(end_offsets)
    assert (
        8 * len(encoded.to_bytes()) / len(end_offsets) < np.log2(lengths.mean()) + 2.3
    )
    assert (
        encoded.select(np.arange(len(end_offsets))[::-1]) == end_offsets[::-1]
    ).all()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, end_id):
    store_dir = tmp_path / "a store"
    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER)
    write_token_store(
        documents(spark, EDGE_CASE_ROWS),
        str(store_dir),
        tokenizer_path,
        end_id,
        shard_tokens=200,
    )
    # Simulate a truncated shard file left by a failed task.
    (store_dir / "shards" / "000000000000-lost.tokens").write_bytes(b"cut off")
    expected = expected_token_store_rows(EDGE_CASE_ROWS, end_id)
    assert collect_sorted_rows(read_token_store(spark, str(store_dir))) == expected

    shards = collect_sorted_rows(list_shards(spark, str(store_dir)), "shard", "file")
    assert len(shards) > 2
    with pa.OSFile(str(store_dir / shards[-1][1])) as file:
        shard = TokenShard(file)
        assert shard[len(shard) - 1].tobytes() == expected[-1][-1]
    with pytest.raises(ValueError, match="not a whole"):
        TokenShard(pa.BufferReader(b"cut off"))


def test_empty_store_is_readable_and_rejects_overwrite(spark, tmp_path):
    write_args = (
        documents(spark, []),
        str(tmp_path),
        get_tokenizer_path(TRAINING_TOKENIZER),
        2,
    )
    write_token_store(*write_args)
    assert read_token_store(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(*write_args)


def test_report_matches_reference_tokenizer(spark, tiny_source):
    doc_rows = collect_sorted_rows(
        read_corpus(spark, tiny_source, "documents"), "doc_id", "text"
    )
    expected = [
        (*row[:-1], zlib.crc32(row[-1]))
        for row in expected_token_store_rows(doc_rows, 2)
    ]
    assert collect_sorted_rows(stored_tokens(spark, tiny_source)) == expected
