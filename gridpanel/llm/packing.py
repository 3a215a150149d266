"""Pack documents into training sequences with best-fit vector bin packing.

Each sequence has limits on tokens, documents and attention cost (the sum of its pieces' squared
lengths). Pieces are shuffled evenly into pools of bounded size. Within a pool, pieces are assigned
longest first to the best-fitting sequence with enough capacity in all three dimensions
(Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from gridpanel.executors import Batches, map_batches
from gridpanel.llm.arrays import (
    lengths_to_offsets,
    lengths_to_row_indices,
    pack,
    concat_ranges,
)
from gridpanel.llm.corpus import select_texts
from gridpanel.llm.subwords import text_encoder
from gridpanel.llm.tasks import SLICE_BYTES, map_slices

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
FIT_RULES = ("residual_norm", "dot_product")

# Each pool produces thousands of sequences and leaves only about one partially filled.
POOL_PIECES = 16_384


@dataclass(frozen=True)
class PackingConfig:
    """Sequence capacity limits and the heuristic for choosing among sequences that fit a piece.

    ``attention`` defaults to the cost of one full-length piece. ``weights`` scale the three
    resources, each normalized by its capacity. ``residual_norm`` picks the sequence with the least
    residual capacity, and ``dot_product`` the one whose load best aligns with the piece's demand.
    """

    tokens: int = 2048
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.002, 0.002)
    rule: str = "residual_norm"

    def __post_init__(self):
        if self.rule not in FIT_RULES or self.capacity.min() < 1:
            raise ValueError(
                f"capacities must be positive, and the rule one of {FIT_RULES}"
            )

    @property
    def capacity(self) -> np.ndarray:
        """The capacity vector: tokens, documents and attention cost."""
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, self.documents, attention], np.float64)

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, int(self.capacity[2] ** 0.5))


def chunk_documents(
    docs: DataFrame, tokenizer: str, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split only documents longer than ``max_length``.

    The first piece holds the remainder and the others are full length. ``start`` is the piece's
    token offset in the document, and ``ids`` holds little-endian uint32 values. Null or empty text
    yields one piece containing only ``end_id``. Duplicate rows and null ids are processed as usual.
    """

    def chunk_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, doc_offsets = text_encoder(tokenizer).encode(batch["text"], end_id)
        n_splits, remainders = np.divmod(np.diff(doc_offsets) - 1, max_length)
        doc_indices = lengths_to_row_indices(n_splits + 1)
        piece_indices = concat_ranges(0, n_splits + 1)
        lengths = np.where(piece_indices == 0, remainders[doc_indices] + 1, max_length)
        piece_offsets = lengths_to_offsets(lengths)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_offsets[:-1] - doc_offsets[doc_indices],
                "length": lengths,
                "ids": pack(ids, piece_offsets),
            }
        )

    return map_slices(
        select_texts(docs), chunk_batch, PIECE_SCHEMA, max_bytes=SLICE_BYTES // 2
    )


def best_fit(
    lengths: np.ndarray, config: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence id and offset of each piece in a pool. Ties go to the lower id."""
    if len(lengths) and lengths.max() > config.longest_piece:
        raise ValueError(f"a piece of {lengths.max()} tokens fits no sequence")
    capacity = config.capacity
    scale = (np.array(config.weights) / capacity) ** 2
    demands = np.stack([lengths, np.ones(len(lengths)), lengths**2], axis=1)
    available = np.repeat(capacity[:, None], len(lengths), axis=1)
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    n_sequences = 0
    for piece in np.argsort(-lengths, kind="stable").tolist():
        demand = demands[piece]
        candidates = np.flatnonzero(available[0, :n_sequences] >= demand[0])
        residual = available.take(candidates, axis=1) - demand[:, None]
        fits = (residual >= 0).all(axis=0)
        if fits.any():
            # Avoid a matrix product, which may round equal columns differently and break ties.
            terms = (
                residual**2
                if config.rule == "residual_norm"
                else demand[:, None] * residual
            )
            costs = (scale[:, None] * terms).sum(axis=0)
            sequence_id = candidates[np.where(fits, costs, np.inf).argmin()]
        else:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
        sequence_ids[piece], offsets[piece] = (
            sequence_id,
            capacity[0] - available[0, sequence_id],
        )
        available[:, sequence_id] -= demand
    return sequence_ids, offsets


def _iter_pools(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Yield pools of ``size`` rows. The last may be up to 50% larger to avoid a tiny remainder."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) > size + size // 2:
            table = pa.Table.from_batches(buffer)
            yield table[:size]
            buffer = table[size:].to_batches()
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_pieces(
    pieces: DataFrame,
    config: PackingConfig = PackingConfig(),
    pool_pieces: int = POOL_PIECES,
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each (``doc_id``, ``piece``, ``length``) row.

    Those two columns are replaced if present, and all others are preserved. Offsets are contiguous
    from 0. Every row is packed, including duplicates, and a null length is treated as 0.
    """
    pieces = pieces.drop("sequence_id", "offset")
    template_df = pieces.withColumns(
        dict.fromkeys(("sequence_id", "offset"), lit(0).cast("long"))
    )

    def pack_partition(batches: Batches) -> Batches:
        base_id = TaskContext.get().partitionId() << 40
        for pool in _iter_pools(batches, pool_pieces):
            lengths = pool["length"].fill_null(0).to_numpy().astype(np.int64)
            sequence_ids, offsets = best_fit(lengths, config)
            assigned = pool.append_column("sequence_id", [base_id + sequence_ids])
            yield from assigned.append_column("offset", [offsets]).to_batches()
            base_id += sequence_ids.max(initial=-1) + 1

    # Sort by hash so that pools have the same length distribution and are deterministic on retry.
    key_cols = ("doc_id", "piece", "length")
    shuffled = pieces.repartition(*key_cols).sortWithinPartitions(xxhash64(*key_cols))
    return map_batches(shuffled, pack_partition, template_df.schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(members.alias("members"))
    return sequences.select(
        "sequence_id",
        aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("members.doc_id").alias("doc_ids"),
        col("members.offset").alias("offsets"),
    )
