"""Exact top-k BM25 search over an inverted index that is sharded by document.

Sharding by document avoids both a shuffle and skew from common terms. Only the statistics are
global: document count, mean document length and document frequencies. Scores are therefore
independent of sharding, and merging the per-shard top k gives the global top k.
"""

from math import ceil
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    inline,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
)

from gridpanel.executors import Batches, locate, map_batches
from gridpanel.llm.arrays import to_list_array, lengths_to_offsets
from gridpanel.llm.corpus import select_texts
from gridpanel.llm.tasks import map_slices
from gridpanel.llm.wand import SCORE_UNIT, SHARD_SCHEMA, Bm25, Searcher, Shard
from gridpanel.operators.ordering import deduplicate_by_max
from gridpanel.storage.workspace import materialize

SHARD_BYTES = 8 << 20

# A query's hits are merged from this many tasks at a time.
_MERGE_FAN_IN = 1000


def build_index(docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Build one `Shard` row per ``shard_bytes`` of text. Materialize the result before searching.

    Text is tokenized with `split_terms`. Null or empty text counts as a document that matches
    nothing, and duplicate rows count as separate documents. Rows with a null id are dropped because
    they cannot be identified in the results.
    """
    texts = select_texts(docs).where(col("doc_id").isNotNull())
    return map_slices(
        texts,
        lambda batch: Shard.build(batch).to_row(),
        SHARD_SCHEMA,
        max_bytes=shard_bytes,
    )


def _build_query_blocks(
    index: DataFrame, queries: DataFrame, block_bytes: int
) -> DataFrame:
    """Index the queries as shards and attach the ``corpus_frequencies`` of their terms."""
    texts = materialize(deduplicate_by_max(select_texts(queries), ["doc_id"], ["text"]))
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 1
    blocks = build_index(
        texts.repartition(ceil(total_bytes / block_bytes)), block_bytes
    )
    blocks = materialize(blocks.withColumn("block", monotonically_increasing_id()))

    doc_frequencies = (
        index.select(inline(arrays_zip("terms", "frequencies")))
        .groupBy(col("terms").alias("term"))
        .agg(F.sum("frequencies").alias("frequency"))
    )
    sorted_term_stats = sort_array(collect_list(struct("term", "frequency")))
    frequencies_by_block = (
        blocks.select("block", explode("terms").alias("term"))
        .join(doc_frequencies, "term", "left")
        .fillna(0, "frequency")
        .groupBy("block")
        .agg(sorted_term_stats["frequency"].alias("corpus_frequencies"))
    )
    return materialize(blocks.join(frequencies_by_block, "block"))


def _top_k_hits(k: int) -> Column:
    return F.slice(sort_array(flatten(collect_list("hits"))), 1, k).alias("hits")


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    block_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents per query as (``query_id``, ``rank``, ``doc_id``, ``score``).

    A query is the set of terms in a (``doc_id``, ``text``) row. Ties go to the lower document id.
    A hit must contain at least one query term, so null or empty queries return nothing. Queries are
    deduplicated by id, keeping the greatest text, and those with a null id are dropped.

    Each task holds a few shards in memory and streams the query blocks from shared storage.
    """
    doc_lengths = index.select(explode("lengths").alias("length"))
    n_docs, mean_length = doc_lengths.agg(count("*"), avg("length")).first()
    bm25 = Bm25(n_docs, mean_length or 1.0, k1, b)
    query_files = list(
        map(unquote, _build_query_blocks(index, queries, block_bytes).inputFiles())
    )

    def read_query_blocks() -> Batches:
        for fs, path in map(locate, query_files):
            with pq.ParquetFile(path, filesystem=fs) as file:
                yield from file.iter_batches(batch_size=1, use_threads=False)

    def search_shards(shards: pa.RecordBatch, block: pa.RecordBatch) -> pa.RecordBatch:
        query_shard = Shard.from_row(block, 0)
        searcher = Searcher(
            query_shard, block["corpus_frequencies"].flatten().to_numpy(), bm25, k
        )
        for i in range(len(shards)):
            searcher.search(Shard.from_row(shards, i))
        is_hit = searcher.units > 0
        fields = [-SCORE_UNIT * searcher.units[is_hit], searcher.doc_ids[is_hit]]
        hits = pa.StructArray.from_arrays(fields, ["cost", "doc_id"])
        return pa.record_batch(
            {
                "query_id": query_shard.doc_ids,
                "hits": to_list_array(hits, lengths_to_offsets(is_hit.sum(axis=1))),
            }
        )

    partial_hits = map_batches(
        index,
        lambda batches: (
            search_shards(shards, block)
            for shards in batches
            for block in read_query_blocks()
        ),
        "query_id bigint, hits array<struct<cost: double, doc_id: bigint>>",
    )
    return (
        partial_hits.withColumn("band", floor(spark_partition_id() / _MERGE_FAN_IN))
        .groupBy("query_id", "band")
        .agg(_top_k_hits(k))
        .groupBy("query_id")
        .agg(_top_k_hits(k))
        .select("query_id", posexplode("hits").alias("place", "hit"))
        .selectExpr("query_id", "place + 1 AS rank", "hit.doc_id", "-hit.cost AS score")
    )
