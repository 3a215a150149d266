"""Store a corpus as a flat array of token ids, with Elias-Fano encoded document boundaries.

The array is split into shard files, which tasks write and read in parallel. Shard layout::

    token ids     little-endian, 16-bit if the vocabulary fits and 32-bit otherwise
    boundaries    Elias-Fano: 0, followed by the end offset of each document
    document ids  Elias-Fano: each id minus the shard's first id
    footer        see `_FOOTER`

Each task attempt writes uniquely named files, and the ``manifest`` table lists only those from
attempts that Spark committed, so failed or duplicate attempts cannot corrupt a store.
"""

import struct
from collections.abc import Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridpanel.executors import Batches, locate, map_batches
from gridpanel.llm.arrays import lengths_to_offsets, pack
from gridpanel.llm.corpus import select_texts
from gridpanel.llm.elias_fano import EliasFano
from gridpanel.llm.subwords import text_encoder
from gridpanel.llm.tasks import SLICE_BYTES, slice_batches, iter_spans
from gridpanel.session import get_shuffle_partitions
from gridpanel.storage import files

MANIFEST_SCHEMA = "shard bigint, file string, n_documents bigint, n_tokens bigint"
STORED_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

SHARD_TOKENS = 128 << 20
_SHARD_DOCUMENTS = 1 << 20
_READ_DOCUMENTS = 4096
_READ_TOKENS = 2 << 20

# Bytes per token id, byte sizes of the three sections, first document id, and magic bytes.
_FOOTER = struct.Struct("<BQQQq8s")
_MAGIC = b"EFTOKEN1"

EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


class TokenShard:
    """Random-access reader for the documents in an open shard file, by shard-local index."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER.size, max(file.size() - _FOOTER.size, 0))
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            raise ValueError("this is not a whole token shard")
        self._width, token_bytes, boundary_bytes, doc_id_bytes, self._first_id, _ = (
            _FOOTER.unpack(footer)
        )
        self._file = file
        self._names = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )
        self.boundaries = EliasFano.from_bytes(
            file.read_at(boundary_bytes, token_bytes)
        )

    def __len__(self) -> int:
        return self.boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.tokens(*self.boundaries.select([index, index + 1]))

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in ``[start, end)``, ignoring document boundaries."""
        content = self._file.read_at(
            int(end - start) * self._width, int(start) * self._width
        )
        return np.frombuffer(content, f"<u{self._width}").astype("<u4")

    def doc_ids(self, indices: np.ndarray) -> pa.Array:
        """Return the document ids at ``indices``. Documents with null ids come first in a shard."""
        positions = indices - (len(self) - self._names.count)
        ids = np.zeros(len(indices), np.int64)
        ids[positions >= 0] = (
            self._names.select(positions[positions >= 0]).view(np.int64)
            + self._first_id
        )
        return pa.array(ids, mask=positions < 0)


def _write_shard(
    path: str, batches: Iterator[EncodedBatch], width: int, token_limit: int
) -> tuple[int, int]:
    """Write batches until the shard is full, and return its document and token counts."""
    fs, fs_path = locate(path)
    doc_ids = []
    lengths = []
    n_documents = 0
    n_tokens = 0
    with fs.open_output_stream(fs_path) as file:
        for batch_doc_ids, token_ids, offsets in batches:
            file.write(token_ids.astype(f"<u{width}"))
            doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
            lengths.append(np.diff(offsets))
            n_documents, n_tokens = n_documents + len(batch_doc_ids), n_tokens + len(
                token_ids
            )
            if n_tokens >= token_limit or n_documents >= _SHARD_DOCUMENTS:
                break
        non_null_ids = np.concatenate(doc_ids)
        first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        sections = [
            EliasFano.encode(values).to_bytes()
            for values in (
                lengths_to_offsets(np.concatenate(lengths)),
                (non_null_ids - first_id).view(np.uint64),
            )
        ]
        footer = _FOOTER.pack(
            width, n_tokens * width, *map(len, sections), first_id, _MAGIC
        )
        file.write(b"".join([*sections, footer]))
    return n_documents, n_tokens


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> None:
    """Tokenize each row, append ``end_id``, and write the tokens in ascending ``doc_id`` order.

    Null or empty text is stored as just ``end_id``. Rows with a null ``doc_id`` come first, and
    rows with duplicate ids are all kept, ordered by text. Empty input produces a store with no
    shards. The write fails if ``folder`` already contains a store.
    """
    folder = files.qualify_path(docs.sparkSession, folder)

    def write_partition(batches: Batches) -> Batches:
        encoder = text_encoder(tokenizer_path)
        width = 2 if max(encoder.size - 1, end_id) < 1 << 16 else 4
        encoded = (
            (batch["doc_id"], *encoder.encode(batch["text"], end_id))
            for batch in slice_batches(
                batches, max_bytes=min(shard_tokens, SLICE_BYTES)
            )
        )
        fs, fs_path = locate(folder)
        fs.create_dir(f"{fs_path}/shards")
        for shard_id, first_batch in enumerate(
            encoded, TaskContext.get().partitionId() << 24
        ):
            file = f"shards/{shard_id:012x}-{uuid4().hex}.tokens"
            counts = _write_shard(
                f"{folder}/{file}", chain([first_batch], encoded), width, shard_tokens
            )
            columns = [[shard_id], [file], *([count] for count in counts)]
            yield pa.record_batch(columns, ["shard", "file", "n_documents", "n_tokens"])

    sorted_docs = (
        select_texts(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    map_batches(sorted_docs, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )


def list_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per shard, adding its global token offset as ``start``."""
    shards = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return shards.withColumn(
        "start", F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    )


def _read_shard(shard: TokenShard, shard_offset: int) -> Batches:
    for batch_start in range(0, len(shard), _READ_DOCUMENTS):
        indices = np.arange(
            batch_start, min(batch_start + _READ_DOCUMENTS, len(shard)) + 1
        )
        boundaries = shard.boundaries.select(indices).astype(np.int64)
        for start, end in iter_spans(boundaries, _READ_TOKENS):
            offsets = boundaries[start : end + 1]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids(indices[start:end]),
                    "start": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": pack(
                        shard.tokens(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
            )


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document with its global token offset (``start``), ``n_tokens`` and ``ids``.

    Token ids are returned as little-endian uint32, regardless of their width on disk.
    """
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            fs, fs_path = locate(f"{folder}/{entry['file']}")
            with fs.open_input_file(fs_path) as file:
                yield from _read_shard(TokenShard(file), entry["start"])

    shards = list_shards(spark, folder).repartition(get_shuffle_partitions(spark))
    return map_batches(shards, read_partition, STORED_SCHEMA)
