"""SentencePiece n-best encoding of whole documents, and decoding.

Pieces never span words, so a text's lattice is the concatenation of its word lattices. Deviating
from the best path in a word costs at least that word's margin (`Lattice.regrets`). The n best paths
thus differ only in the n - 1 lowest-margin words, and A* searches only those for any text length.
"""

from functools import cache
from itertools import chain, islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gridpanel.executors import Batches, map_batches, ship_package
from gridpanel.llm.arrays import (
    to_list_array,
    from_list_array,
    lengths_to_offsets,
    pack,
    row_sums,
    unpack,
)
from gridpanel.llm.corpus import select_texts
from gridpanel.llm.lattice import Lattice, PieceModel, piece_model
from gridpanel.llm.tasks import slice_batches, iter_spans
from gridpanel.llm.words import dictionary_encode

SEGMENTATION_SCHEMA = "doc_id bigint, rank int, score double, n_pieces bigint, round_trip boolean, ids array<int>"

_IDS_PER_BATCH = 1 << 20


def _split_space_prefixed_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words (with leading spaces), dictionary indices and per-text offsets."""
    content, offsets = unpack(texts)
    is_space = content == ord(" ")
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return *dictionary_encode(pack(content, boundaries, pa.string())), np.searchsorted(
        boundaries, offsets
    )


def segment_batch(docs: pa.RecordBatch, model: PieceModel, n_best: int) -> Batches:
    """Yield the output of `best_segmentations` for one batch of documents."""
    normalized = pa.array(map(model.normalize, docs["text"].to_pylist()), pa.string())
    words, word_ids, doc_offsets = _split_space_prefixed_words(normalized)
    lattice = Lattice(model, words)
    best_ids, word_offsets = from_list_array(
        to_list_array(*lattice.best_ids()).take(word_ids)
    )
    best_scores = row_sums(lattice.scores[word_ids], doc_offsets)
    margins = lattice.regrets[word_ids]

    @cache
    def get_best_paths(
        candidate_words: tuple[int, ...],
    ) -> list[tuple[float, list[list[int]]]]:
        return list(islice(lattice.paths(candidate_words), n_best))

    def segment_document(doc_index: int) -> list[tuple]:
        start, end = doc_offsets[doc_index : doc_index + 2]
        positions = start + np.sort(
            np.argsort(margins[start:end], kind="stable")[: n_best - 1]
        )
        fixed_spans = [
            best_ids[word_offsets[a + 1] : word_offsets[b]]
            for a, b in pairwise([start - 1, *positions, end])
        ]
        rows = []
        for rank, (loss, ids_by_word) in enumerate(
            get_best_paths(tuple(word_ids[positions].tolist())), 1
        ):
            parts = [part for pair in zip(fixed_spans, ids_by_word) for part in pair]
            ids = np.concatenate([*parts, fixed_spans[-1]], dtype=np.int32)
            rows.append((doc_index, rank, best_scores[doc_index] - loss, ids))
        return rows

    for start, end in iter_spans(word_offsets[doc_offsets], _IDS_PER_BATCH // n_best):
        rows = chain.from_iterable(map(segment_document, range(start, end)))
        doc_indices, ranks, scores, encodings = zip(*rows)
        ids, id_offsets = np.concatenate(encodings), lengths_to_offsets(
            list(map(len, encodings))
        )
        source_docs = docs.take(list(doc_indices))
        yield pa.record_batch(
            {
                "doc_id": source_docs["doc_id"],
                "rank": pa.array(ranks, pa.int32()),
                "score": scores,
                "n_pieces": np.diff(id_offsets),
                "round_trip": pc.equal(
                    model.decode(ids, id_offsets), source_docs["text"]
                ),
                "ids": to_list_array(ids, id_offsets),
            }
        )


def best_segmentations(docs: DataFrame, model_file: str, n_best: int = 3) -> DataFrame:
    """Return up to ``n_best`` ranked segmentations per row, including duplicates and null ids.

    ``score`` is the sum of the pieces' log probabilities. Ties are broken deterministically. Texts
    with fewer segmentations yield fewer rows, and null or empty text yields one with empty ``ids``.
    ``round_trip`` is true if the ids decode to exactly the input text. It is false when the model's
    normalization changes the text, as it does for the space marker U+2581.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")

    def segment_partition(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield from segment_batch(batch, piece_model(model_file), n_best)

    return map_batches(select_texts(docs), segment_partition, SEGMENTATION_SCHEMA)


def decode_pieces(df: DataFrame, model_file: str, ids_col: str = "ids") -> DataFrame:
    """Decode ``ids_col`` into a ``text`` column. Null ids decode to an empty string."""
    ship_package(df.sparkSession)

    @arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return piece_model(model_file).decode(*from_list_array(column))

    return df.withColumn("text", decode(ids_col))
