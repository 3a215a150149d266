"""Per-shard inverted index and block-max WAND search (Ding and Suel, 2011).

A shard's documents are scanned in blocks, for a batch of queries at a time. Each query's threshold
is its current k-th best score, which rises as the search progresses. For each block:

1. A query skips the block if the sum of its terms' block-max scores is below its threshold.
2. The remaining queries read their short posting lists. A document is a pivot if its partial score
   plus the block-max scores of the unread long lists reaches the threshold.
3. Long posting lists are read only for queries that have a pivot.

Term scores are integer multiples of `SCORE_UNIT`, so their sums are exact in any order. This keeps
upper bounds safe and makes ties independent of how the documents are sharded.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from gridpanel.llm.arrays import (
    to_list_array,
    count_values_per_row,
    find_sorted,
    lengths_to_offsets,
    lengths_to_row_indices,
    concat_ranges,
    run_offsets,
    unpack,
)
from gridpanel.llm.words import split_terms

SHARD_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, terms array<bigint>, frequencies array<bigint>, "
    "postings binary, counts binary"
)

SCORE_UNIT = 2.0**-32
BLOCK_DOCUMENTS = 128

# A posting list is long if it affects at least this fraction of all (query, document) pairs. Long
# lists are stored densely, indexed by document, so any block can be read directly.
_LONG_POSTING_LIST_FRACTION = 1 / 200
_MAX_LONG_POSTING_LISTS = 1024


@dataclass(frozen=True)
class Shard:
    """An inverted index of up to 65,536 documents, with posting lists sorted by term hash.

    ``frequencies`` holds the length of each term's posting list. Each entry has a shard-local
    document index in ``postings`` and a term frequency in ``counts``.
    """

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray
    postings: np.ndarray
    counts: np.ndarray

    @classmethod
    def build(cls, docs: pa.RecordBatch) -> "Shard":
        """Index documents longest first, as those tend to score high and raise thresholds early."""
        docs = docs.take(np.argsort(-np.diff(unpack(docs["text"])[1]), kind="stable"))
        words = split_terms(docs["text"])
        doc_idx, terms, counts = count_values_per_row(
            words.hashes().view(np.int64), words.offsets
        )
        order = np.argsort(terms, kind="stable")
        list_offsets = run_offsets(terms[order])
        return cls(
            docs["doc_id"].to_numpy(),
            words.counts,
            terms[order[list_offsets[:-1]]],
            np.diff(list_offsets),
            doc_idx.astype("<u2")[order],
            counts.astype("<u4")[order],
        )

    def to_row(self) -> pa.RecordBatch:
        """Serialize the shard as one row of `SHARD_SCHEMA`."""
        list_fields = (self.doc_ids, self.lengths, self.terms, self.frequencies)
        columns = [to_list_array(values, [0, len(values)]) for values in list_fields]
        columns += [
            pa.array([values.tobytes()]) for values in (self.postings, self.counts)
        ]
        return pa.record_batch(columns, list(vars(self)))

    @classmethod
    def from_row(cls, batch: pa.RecordBatch, index: int) -> "Shard":
        """Return a zero-copy view of a shard serialized by `to_row`."""
        *list_fields, postings, counts = (
            batch[name][index] for name in cls.__dataclass_fields__
        )
        return cls(
            *(field.values.to_numpy() for field in list_fields),
            np.frombuffer(postings.as_buffer(), "<u2"),
            np.frombuffer(counts.as_buffer(), "<u4"),
        )

    def entries(self, term_idx: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``term_idx`` and ``postings`` for each posting of the given terms."""
        sizes = self.frequencies[term_idx]
        return lengths_to_row_indices(sizes), concat_ranges(
            lengths_to_offsets(self.frequencies)[term_idx], sizes
        )


@dataclass(frozen=True)
class Bm25:
    """BM25 scorer with corpus-wide statistics."""

    documents: int
    mean_length: float
    k1: float
    b: float

    def idf(self, doc_freqs: np.ndarray) -> np.ndarray:
        """Compute inverse document frequencies, which are always non-negative."""
        return np.log1p((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))

    def units(
        self, idf: np.ndarray, term_freqs: np.ndarray, doc_lengths: np.ndarray
    ) -> np.ndarray:
        """Compute each posting's BM25 score in units of `SCORE_UNIT`, rounded up."""
        length_norm = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        return np.ceil(
            idf * term_freqs * (self.k1 + 1) / (term_freqs + length_norm) / SCORE_UNIT
        )


class Searcher:
    """Track the top ``k`` documents for each query in a batch, across the shards searched so far.

    ``doc_freqs`` holds the corpus-wide document frequency of each query term.
    ``visits`` counts the (query, block) pairs that reach each of the three search steps.
    """

    def __init__(self, queries: Shard, doc_freqs: np.ndarray, bm25: Bm25, k: int):
        self._queries = queries
        self._idf = bm25.idf(doc_freqs)
        self._bm25 = bm25
        self._query_lists = lengths_to_offsets(queries.frequencies)
        self.units = np.zeros((len(queries.doc_ids), k))
        self.doc_ids = np.zeros(self.units.shape, np.int64)
        self.visits = np.zeros(3, np.int64)

    def search(self, shard: Shard, block_size: int = BLOCK_DOCUMENTS) -> None:
        """Search a shard and merge its matches into the top-k results."""
        query_terms, shard_terms = find_sorted(shard.terms, self._queries.terms)
        n_queries = len(self.units)
        n_blocks = -(-len(shard.doc_ids) // block_size)
        pair_counts = (
            self._queries.frequencies[query_terms] * shard.frequencies[shard_terms]
        )
        is_long = pair_counts >= _LONG_POSTING_LIST_FRACTION * n_queries * len(
            shard.doc_ids
        )
        is_long[np.argsort(-pair_counts)[_MAX_LONG_POSTING_LISTS:]] = False

        long_scores = np.zeros((n_blocks * block_size, is_long.sum()))
        term_idx, doc_idx, scores = self._scored(
            shard, query_terms[is_long], shard_terms[is_long]
        )
        long_scores[doc_idx, term_idx] = scores
        long_term_mask = np.zeros((n_queries, is_long.sum()))
        term_idx, posting_idx = self._queries.entries(query_terms[is_long])
        long_term_mask[self._queries.postings[posting_idx], term_idx] = 1

        term_idx, doc_idx, scores = self._scored(
            shard, query_terms[~is_long], shard_terms[~is_long]
        )
        term_idx = query_terms[~is_long][term_idx]
        order = np.argsort(doc_idx // block_size, kind="stable")
        block_offsets = lengths_to_offsets(
            np.bincount(doc_idx // block_size, minlength=n_blocks)
        )
        for block_idx in range(n_blocks):
            entries = order[block_offsets[block_idx] : block_offsets[block_idx + 1]]
            doc_slice = slice(block_idx * block_size, (block_idx + 1) * block_size)
            short_lists = (
                term_idx[entries],
                doc_idx[entries] % block_size,
                scores[entries],
            )
            self._visit(
                shard.doc_ids[doc_slice],
                *short_lists,
                long_term_mask,
                long_scores[doc_slice],
            )

    def _scored(
        self, shard: Shard, query_terms: np.ndarray, shard_terms: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        term_idx, posting_idx = shard.entries(shard_terms)
        doc_idx = shard.postings[posting_idx]
        idf = self._idf[query_terms][term_idx]
        return (
            term_idx,
            doc_idx,
            self._bm25.units(idf, shard.counts[posting_idx], shard.lengths[doc_idx]),
        )

    def _visit(
        self,
        doc_ids: np.ndarray,
        term_idx: np.ndarray,
        doc_idx: np.ndarray,
        scores: np.ndarray,
        long_term_mask: np.ndarray,
        long_scores: np.ndarray,
    ) -> None:
        n_queries = len(self.units)
        block_size = len(long_scores)
        threshold = np.maximum(self.units[:, -1], 1)

        # A cursor is one query's position in a short posting list that overlaps this block.
        list_offsets = run_offsets(term_idx)
        starts = list_offsets[:-1]
        sizes = np.diff(list_offsets)
        query_counts = self._queries.frequencies[term_idx[starts]]
        cursor_list = lengths_to_row_indices(query_counts)
        cursor_query = self._queries.postings[
            concat_ranges(self._query_lists[term_idx[starts]], query_counts)
        ]
        block_maxima = np.maximum.reduceat(scores, starts)
        long_bound = long_term_mask @ long_scores.max(axis=0)
        short_bound = np.bincount(cursor_query, block_maxima[cursor_list], n_queries)
        is_active = short_bound + long_bound >= threshold
        active_queries = np.flatnonzero(is_active)

        cursor_mask = is_active[cursor_query]
        cursor_list = cursor_list[cursor_mask]
        rows = (is_active.cumsum() - 1)[cursor_query[cursor_mask]]
        posting_idx = concat_ranges(starts[cursor_list], sizes[cursor_list])
        flat_idx = (
            np.repeat(rows * block_size, sizes[cursor_list]) + doc_idx[posting_idx]
        )
        partial_scores = np.bincount(
            flat_idx, scores[posting_idx], len(active_queries) * block_size
        ).reshape(-1, block_size)
        has_pivot = (
            partial_scores.max(axis=1) + long_bound[active_queries]
            >= threshold[active_queries]
        )

        pivot_queries = active_queries[has_pivot]
        total_scores = (
            partial_scores[has_pivot] + long_term_mask[pivot_queries] @ long_scores.T
        )
        rows, columns = np.nonzero(total_scores >= threshold[pivot_queries, None])
        self._admit(pivot_queries[rows], doc_ids[columns], total_scores[rows, columns])
        self.visits += n_queries, len(active_queries), len(pivot_queries)

    def _admit(
        self, query_idx: np.ndarray, doc_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        k = self.units.shape[1]
        updated_queries = np.unique(query_idx)
        query_idx = np.append(np.repeat(updated_queries, k), query_idx)
        doc_ids = np.append(self.doc_ids[updated_queries], doc_ids)
        scores = np.append(self.units[updated_queries], scores)
        order = np.lexsort((doc_ids, -scores, query_idx))
        top_k = order[run_offsets(query_idx[order])[:-1, None] + np.arange(k)]
        self.doc_ids[updated_queries], self.units[updated_queries] = (
            doc_ids[top_k],
            scores[top_k],
        )
