"""Score documents with language models trained on the corpus itself.

There are two scores. The base score comes from a word unigram model with add-one smoothing. The
other comes from an `AttentionModel` over subword ids, trained for one epoch in a few passes over
disjoint shards. In each pass, every task trains a model replica and Spark averages the replicas.

Texts are ASCII-lowercased, split into words on ASCII whitespace and terminated with an end token.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    when,
)

from gridpanel.executors import Batches, map_batches
from gridpanel.llm.arrays import to_list_array, pack, row_sums, unpack
from gridpanel.llm.attention import AttentionConfig, AttentionModel
from gridpanel.llm.corpus import select_texts
from gridpanel.llm.subwords import count_ranks, word_encoder
from gridpanel.llm.tasks import map_slices, slice_batches
from gridpanel.llm.words import Lexicon, dictionary_encode, split_words
from gridpanel.storage.workspace import materialize

# Limits on the number and length of words whose counts are broadcast. Other words use a join.
MAX_COMMON_WORDS = 500_000
_MAX_COMMON_WORD_BYTES = 32

# End-of-text sentinel, which cannot collide with a real word.
_END_TOKEN = ""

# Long vectors are summed in blocks of this many elements. Every replica updates the weights of
# frequent ids, so small blocks spread that load across many tasks.
_BLOCK_SIZE = 1 << 12

_ENCODED_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_common bigint, common_logs double, "
    "rare_words array<string>, ids binary"
)


@dataclass(frozen=True)
class WordCounts:
    """The training set's (word, count) ``table``, token count, vocabulary size and text count."""

    table: DataFrame
    tokens: int
    kinds: int
    texts: int


def _read_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return *dictionary_encode(words.strings()), words.offsets


def count_words(texts: DataFrame) -> WordCounts:
    """Count all words and end tokens, pre-aggregating within each task before the shuffle."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, word_indexes, _ = _read_words(batch["text"])
        counts = np.append(np.bincount(word_indexes), len(batch))
        return pa.record_batch(
            {"word": pa.concat_arrays([words, pa.array([_END_TOKEN])]), "n": counts}
        )

    partial_counts = map_slices(texts, count_batch, "word string, n bigint")
    counts_df = materialize(
        partial_counts.groupBy("word").agg(F.sum("n").alias("count"))
    )
    end_token_count = when(col("word") == _END_TOKEN, col("count"))
    totals = counts_df.agg(F.sum("count"), count("*"), F.sum(end_token_count)).first()
    return WordCounts(counts_df, *(total or 0 for total in totals))


def _most_common(counts_df: DataFrame, limit: int) -> DataFrame:
    """Return the most frequent short words, using the lowest cutoff that keeps at most ``limit``.

    The cutoff comes from a histogram, as a top-k would send ``limit`` rows from every task to one.
    """
    short_words = counts_df.where(octet_length("word") <= _MAX_COMMON_WORD_BYTES)
    histogram = short_words.groupBy("count").agg(count("*").alias("words"))
    within_limit = F.sum("words").over(Window.orderBy(desc("count"))) <= limit
    (cutoff,) = (
        histogram.withColumn("fits", within_limit)
        .where("fits")
        .agg(F.min("count"))
        .first()
    )
    return short_words.where(col("count") >= lit(cutoff))


def _encode(
    texts: DataFrame,
    counts: WordCounts,
    ranks_file: str,
    id_dtype: np.dtype,
    common_words: int,
) -> DataFrame:
    """Encode each text as subword ids, with its common-word statistics and remaining rare words."""
    top_words = _most_common(counts.table, common_words).toArrow()
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast(
        (
            Lexicon(top_words["word"].combine_chunks()),
            np.append(np.log10(top_words["count"].to_numpy() + 1), 0),
        )
    )

    def encode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        lexicon, log_counts = broadcast_lookup.value
        words, word_indexes, offsets = _read_words(batch["text"])
        lexicon_indexes = lexicon.find(words)
        rare_positions = np.flatnonzero((lexicon_indexes < 0)[word_indexes])
        rare_offsets = np.searchsorted(rare_positions, offsets)
        ids, id_offsets = word_encoder(ranks_file).encode(words, word_indexes, offsets)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": np.diff(offsets) + 1,
                "n_common": np.diff(offsets - rare_offsets),
                "common_logs": row_sums(
                    log_counts[lexicon_indexes][word_indexes], offsets
                ),
                "rare_words": to_list_array(
                    words.take(word_indexes[rare_positions]), rare_offsets
                ),
                "ids": pack(ids.astype(id_dtype), id_offsets),
            }
        )

    return map_slices(texts, encode_batch, _ENCODED_SCHEMA)


def _sum_vectors(
    ids_df: DataFrame,
    partition_fn: Callable[[Batches], np.ndarray],
    length: int,
    dtype: np.dtype,
) -> np.ndarray:
    """Apply ``partition_fn`` to each partition and sum the resulting vectors on the executors.

    All-zero blocks are skipped, and shuffle files are cleaned up once the sum has been collected.
    """

    def emit_blocks(batches: Batches) -> Batches:
        vector = partition_fn(slice_batches(batches, "ids")).astype(dtype, copy=False)
        for start in range(0, length, _BLOCK_SIZE):
            if (block := vector[start : start + _BLOCK_SIZE]).any():
                yield pa.record_batch({"first": [start], "block": [block.tobytes()]})

    def sum_blocks(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(block.as_buffer(), dtype) for block in partials["block"]
        )
        return pa.table({"first": partials["first"][:1], "block": [total.tobytes()]})

    schema = "first bigint, block binary"
    vector = np.zeros(length)
    sums = (
        map_batches(ids_df, emit_blocks, schema)
        .groupBy("first")
        .applyInArrow(sum_blocks, schema)
        .rdd
    )
    for start, block in sums.collect():
        vector[start : start + _BLOCK_SIZE] = np.frombuffer(block, dtype)
    sums.cleanShuffleDependencies(blocking=True)
    return vector


def _repartition_to_cores(df: DataFrame) -> DataFrame:
    """Cap partitions at one per core, so the model replica count does not grow with the corpus.

    Hash-partitions by row id. Coalescing would leave cores idle, as some input splits are empty.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= parallelism:
        return df
    return df.repartition(parallelism, "row").sortWithinPartitions("row")


def train_attention(
    encoded: DataFrame,
    vocab_size: int,
    config: AttentionConfig,
    passes: int,
    rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Train an `AttentionModel` on the ``ids`` column and return the id counts and parameters.

    Rows are sharded across passes by their ``row`` id. Replicas are weighted by token count.
    Each pass removes its shuffle files and broadcast weights from disk.
    """
    id_dtype = np.min_scalar_type(vocab_size)

    def count_ids(batches: Batches) -> np.ndarray:
        ids = (unpack(batch["ids"], id_dtype)[0] for batch in batches)
        return sum(
            (np.bincount(part, minlength=vocab_size) for part in ids),
            np.zeros(vocab_size),
        )

    id_counts = _sum_vectors(
        encoded.select("ids"), count_ids, vocab_size, np.dtype(float)
    )

    def train_pass(initial_params: np.ndarray, pass_index: int) -> np.ndarray:
        broadcast_state = encoded.sparkSession.sparkContext.broadcast(
            (id_counts, initial_params)
        )

        def compute_weighted_delta(batches: Batches) -> np.ndarray:
            counts, base_params = broadcast_state.value
            model = AttentionModel(counts, config, base_params)
            n_tokens = 0
            for batch in batches:
                ids, offsets = unpack(batch["ids"], id_dtype)
                model.learn(ids, offsets, rate / (pass_index + 1))
                n_tokens += len(ids)
            delta = np.ones(len(base_params) + 1, base_params.dtype)
            np.subtract(model.parameters, base_params, out=delta[:-1])
            delta *= float(n_tokens)
            return delta

        try:
            shard = _repartition_to_cores(
                encoded.where(pmod("row", passes) == pass_index)
            ).select("ids")
            sums = _sum_vectors(
                shard,
                compute_weighted_delta,
                len(initial_params) + 1,
                initial_params.dtype,
            )
        finally:
            broadcast_state.destroy(blocking=True)
        return (initial_params + sums[:-1] / max(sums[-1], 1)).astype(
            initial_params.dtype
        )

    params = AttentionModel(id_counts, config).parameters
    for pass_index in range(passes):
        params = train_pass(params, pass_index)
    return id_counts, params


def score_documents(
    docs: DataFrame,
    held_out: Column,
    ranks_file: str,
    config: AttentionConfig = AttentionConfig(),
    passes: int = 3,
    rate: float = 0.3,
    common_words: int = MAX_COMMON_WORDS,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false, then score every row.

    ``ranks_file`` is a tiktoken rank file. ``base_score`` sums log10((c + 1) / (N + V + 1)) over a
    text's ``n_tokens`` tokens, where N is ``train_tokens``, V is the training vocabulary size and c
    is the token's training count. ``n_known`` counts tokens with c > 0. ``score`` is the attention
    model's log10 probability of the text's ``n_subwords`` subwords, including the end token.

    A null or empty text has only the end token, and a null ``held_out`` is treated as true.
    Duplicate rows and rows with null ids are each counted and scored. With no training texts, the
    distribution over subword ids is roughly uniform.
    """
    texts = select_texts(docs, coalesce(held_out, lit(True)).alias("held_out"))
    counts = count_words(texts.where(~col("held_out")).select("text"))
    vocab_size = count_ranks(ranks_file) + 1
    id_dtype = np.min_scalar_type(vocab_size)
    encoded = _encode(texts, counts, ranks_file, id_dtype, common_words)
    encoded = materialize(encoded.withColumn("row", monotonically_increasing_id()))
    train_df = encoded.where(~col("held_out"))
    id_counts, params = train_attention(train_df, vocab_size, config, passes, rate)

    def score_batches(batches: Batches) -> Batches:
        model = AttentionModel(id_counts, config, params)
        for batch in slice_batches(batches, "ids"):
            ids, offsets = unpack(batch["ids"], id_dtype)
            columns = [batch["row"], model.score(ids, offsets), np.diff(offsets)]
            yield pa.record_batch(columns, ["row", "score", "n_subwords"])

    scores = map_batches(
        encoded.select("row", "ids"),
        score_batches,
        "row bigint, score double, n_subwords bigint",
    )
    rare_word_stats = (
        encoded.select("row", explode("rare_words").alias("word"))
        .join(counts.table, "word")
        .groupBy("row")
        .agg(
            count("*").alias("n_rare"),
            F.sum(F.log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    n_known = col("n_common") + coalesce("n_rare", lit(0)) + int(counts.texts > 0)
    log_count_sum = (
        col("common_logs") + coalesce("rare_logs", lit(0)) + log10(counts.texts + 1)
    )
    base_score = log_count_sum - col("n_tokens") * log10(
        counts.tokens + counts.kinds + 1
    )
    return (
        encoded.join(scores, "row")
        .join(rare_word_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            n_known.alias("n_known"),
            lit(counts.tokens).cast("long").alias("train_tokens"),
            base_score.alias("base_score"),
            "score",
            "n_subwords",
        )
    )
