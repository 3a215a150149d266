"""Per-category toxicity scoring with a classifier chain trained on labelled documents.

Features are terms and their prefixes, so a word's inflections and compounds can share a weight in
any language. Executors count features in a bounded sample of the labelled documents and select
those associated with a category. The chain is fitted on the sample's small feature matrix, and
then scores all documents without a shuffle.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    count_if,
    desc,
    greatest,
    lit,
    log,
    lower,
    nullif,
    nvl,
    when,
    xxhash64,
)

from gridpanel.executors import ship_package
from gridpanel.llm.arrays import (
    to_list_array,
    count_values_per_row,
    find_sorted,
    from_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    run_offsets,
    unpack,
)
from gridpanel.llm.bag_minhash import Bags
from gridpanel.llm.classifier_chain import SparseRows, fit_chain, predict_chain
from gridpanel.llm.corpus import select_texts, sanitize_text
from gridpanel.llm.groups import broadcast_if_small
from gridpanel.llm.tasks import SLICE_BYTES, map_slices, iter_spans
from gridpanel.llm.words import WordSpans, hash_spans, split_terms
from gridpanel.operators.ordering import deduplicate_by_max
from gridpanel.storage.workspace import materialize

# Seed keywords used to assign categories to documents that are only labelled as toxic.
CATEGORY_SEEDS = {
    "insult": (
        "idiot",
        "moron",
        "stupid",
        "dumb",
        "fool",
        "imbecile",
        "loser",
        "clown",
        "jerk",
    ),
    "contempt": (
        "scum",
        "trash",
        "filth",
        "vermin",
        "worthless",
        "disgusting",
        "pathetic",
    ),
    "threat": ("kill", "murder", "stab", "shoot", "strangle", "hurt you", "beat you"),
}

# Maximum number of training documents per class (toxic and clean).
SAMPLE_PER_CLASS = 10_000
MAX_FEATURES = 4096

PREFIX_BYTES = (4, 5, 6, 7, 8)
_SHINGLE_WORDS = 5

# A feature must be over _MIN_LIFT times as frequent in a category as in clean texts, and its
# likelihood-ratio (G) statistic must be significant at p = 0.0001.
_MIN_LIFT = 4
_MIN_G_STATISTIC = 15.1

# Added to a text's term count when normalizing feature counts by text length.
_SMOOTHING_TERMS = 100


def _iter_feature_occurrences(
    terms: WordSpans,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, feature hashes) for whole terms, then for each prefix length."""
    rows = lengths_to_row_indices(terms.counts)
    yield rows, terms.hashes().view(np.int64)
    for length in PREFIX_BYTES:
        longer = np.flatnonzero(terms.lengths > length)
        hashes = hash_spans(
            terms.content, terms.starts[longer], np.full(len(longer), length)
        )
        yield rows[longer], hashes.view(np.int64)


def _build_feature_matrix(texts: pa.Array, features: np.ndarray) -> SparseRows:
    terms, cell_keys = split_terms(texts), []
    for rows, hashes in _iter_feature_occurrences(terms):
        matched, columns = find_sorted(features, hashes)
        cell_keys.append(rows[matched] << 32 | columns)
    cell_keys, counts = np.unique(np.concatenate(cell_keys), return_counts=True)
    rows, columns = np.divmod(cell_keys, 1 << 32)
    percent = 100 * counts / (terms.counts[rows] + _SMOOTHING_TERMS)
    return SparseRows((len(texts), len(features)), rows, columns, np.tanh(percent))


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain: ordered categories, feature hashes and per-classifier weights."""

    categories: Sequence[str]
    features: np.ndarray
    links: list[np.ndarray]

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of category probabilities for each text."""
        probabilities = [
            predict_chain(
                _build_feature_matrix(texts[start:end], self.features), self.links
            )
            for start, end in iter_spans(unpack(texts)[1], SLICE_BYTES)
        ]
        return pa.StructArray.from_arrays(
            list(np.concatenate(probabilities).T), self.categories
        )


def sample_labelled(
    docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS
) -> DataFrame:
    """Sample up to ``per_class`` documents per class, returning ``doc_id``, ``text`` and ``toxic``.

    Sampling is by a hash of the id. Null ids and labels are ignored. A document with multiple
    labels is toxic if any of them is. Duplicate ids are resolved by keeping the maximum text.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("toxic")
    )
    toxic, clean = (
        doc_labels.where(col("toxic") == is_toxic)
        .orderBy(xxhash64("doc_id"))
        .limit(per_class)
        for is_toxic in (True, False)
    )
    sampled_labels = broadcast_if_small(materialize(toxic.union(clean)))
    return deduplicate_by_max(
        select_texts(docs).join(sampled_labels, "doc_id"), ["doc_id"], ["text"]
    )


def label_categories(
    sample: DataFrame, seeds: Mapping[str, Sequence[str]] = CATEGORY_SEEDS
) -> DataFrame:
    """Assign categories to toxic documents by seed keyword, using ``other`` when none match.

    The result has ``text`` and one label column per category, with ``toxic`` last.
    """
    toxic = col("toxic")
    lower_text = lower("text")
    matches = {
        name: toxic & lower_text.rlike(rf"\b({'|'.join(seeds[name])})s?\b")
        for name in seeds
    }
    labels = {
        **matches,
        "other": toxic & ~reduce(or_, matches.values()),
        "toxic": toxic,
    }
    return sample.select("text", *(label.alias(name) for name, label in labels.items()))


def _g_statistic(
    category_freq: Column, category_size: int, clean_freq: Column, clean_size: int
) -> Column:
    """Compute the G statistic of a feature's document frequency in a category versus clean texts.

    Returns 0 unless the feature's lift exceeds `_MIN_LIFT`. Using the other categories as the
    baseline would select everyday words from any language overrepresented in this category.
    """

    def xlogx(count: Column | int) -> Column:
        return coalesce(count * log(nullif(lit(count), lit(0))), lit(0.0))

    doc_freq = category_freq + clean_freq
    total = category_size + clean_size
    cells = (
        category_freq,
        clean_freq,
        category_size - category_freq,
        clean_size - clean_freq,
        total,
    )
    marginals = (doc_freq, total - doc_freq, category_size, clean_size)
    statistic = 2 * (sum(map(xlogx, cells)) - sum(map(xlogx, marginals)))
    exceeds_min_lift = (
        category_freq * clean_size > _MIN_LIFT * clean_freq * category_size
    )
    return when(exceeds_min_lift, statistic).otherwise(0)


def _select_features(
    examples: DataFrame, n_categories: int, max_features: int
) -> np.ndarray:
    """Return the sorted hashes of the features with the highest G statistic in any category."""
    class_filters = {f"category{n}": col("labels")[n] == 1 for n in range(n_categories)}
    class_filters["clean"] = ~array_contains("labels", 1.0)

    def count_doc_freqs(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, hashes = map(
            np.concatenate, zip(*_iter_feature_occurrences(split_terms(batch["text"])))
        )
        offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        rows, hashes, _ = count_values_per_row(
            hashes[np.argsort(rows, kind="stable")], offsets
        )
        features, feature_idx = np.unique(hashes, return_inverse=True)
        doc_freqs = {
            name: np.bincount(
                feature_idx[batch[name].to_numpy(False)[rows]], minlength=len(features)
            )
            for name in batch.column_names[1:]
        }
        return pa.record_batch({"feature": features, **doc_freqs})

    class_flags = examples.select(
        "text", *(cond.alias(name) for name, cond in class_filters.items())
    )
    *category_sizes, clean_size = class_flags.agg(*map(count_if, class_filters)).first()
    g_statistics = [
        _g_statistic(F.sum(name), size, F.sum("clean"), clean_size)
        for name, size in zip(class_filters, category_sizes)
    ]
    schema = ", ".join(f"{name} bigint" for name in ("feature", *class_filters))
    top_features = (
        map_slices(class_flags, count_doc_freqs, schema, max_bytes=SLICE_BYTES // 2)
        .groupBy("feature")
        .agg(greatest(*g_statistics, lit(0)).alias("evidence"))
        .where(col("evidence") >= _MIN_G_STATISTIC)
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy())


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Deduplicate examples by their labels and minimum shingle hash, which is added as ``draw``.

    Otherwise, ordinary words in a heavily duplicated toxic text would be learned as toxic.
    """

    def add_minhash(batch: pa.RecordBatch) -> pa.RecordBatch:
        bags = Bags.of_texts(batch["text"], _SHINGLE_WORDS)
        return batch.append_column(
            "draw", bags.shingle[run_offsets(bags.bag)[:-1]].view(np.int64)
        )

    hashed = map_slices(
        examples, add_minhash, "text string, labels array<double>, draw bigint"
    )
    return materialize(deduplicate_by_max(hashed, ["draw", "labels"], ["text"]))


def train_toxicity(
    labelled: DataFrame,
    max_features: int = MAX_FEATURES,
    n_folds: int = 3,
    penalty: float = 0.1,
) -> ToxicityModel:
    """Fit a classifier chain on a bounded sample of labelled documents.

    The input has ``text`` and one label column per category, in chain order. Labels are boolean or
    0/1. A row with a null label is excluded when fitting that category's classifier. Duplicate
    texts count once. If the input is empty, every predicted probability is 0.5.
    """
    categories = [name for name in labelled.columns if name != "text"]
    labels = array(*(nvl(col(name).cast("double"), lit(np.nan)) for name in categories))
    examples = labelled.select(sanitize_text().alias("text"), labels.alias("labels"))
    examples = _deduplicate_examples(examples)
    features = _select_features(examples, len(categories), max_features)

    def vectorize(batch: pa.RecordBatch) -> pa.RecordBatch:
        batch_matrix = _build_feature_matrix(batch["text"], features)
        offsets = np.searchsorted(batch_matrix.rows, np.arange(len(batch) + 1))
        vectorized = batch.drop_columns("text")
        vectorized = vectorized.append_column(
            "columns", to_list_array(batch_matrix.columns, offsets)
        )
        return vectorized.append_column(
            "values", to_list_array(batch_matrix.values, offsets)
        )

    schema = (
        "labels array<double>, draw bigint, columns array<bigint>, values array<double>"
    )
    table = map_slices(examples, vectorize, schema).toArrow().sort_by("draw")
    (targets, _), (columns, offsets), (values, _) = (
        from_list_array(table[name].combine_chunks())
        for name in ("labels", "columns", "values")
    )
    matrix = SparseRows(
        (len(table), len(features)),
        lengths_to_row_indices(np.diff(offsets)),
        columns,
        values,
    )
    targets = targets.reshape(len(table), len(categories))
    weights = fit_chain(matrix, targets, table["draw"].to_numpy() % n_folds, penalty)
    return ToxicityModel(categories, features, weights)


def _predict_probabilities(docs: DataFrame, model: ToxicityModel) -> Column:
    ship_package(docs.sparkSession)

    @arrow_udf(", ".join(f"`{name}` double" for name in model.categories))
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict(sanitize_text())


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``flagged`` and the ``p_<category>`` probabilities for each input row.

    Rows with duplicate or null ids are kept. A document is flagged if the last category's
    probability exceeds ``threshold``. Null or empty text has no features, so it is scored by the
    intercepts alone.
    """
    scored = docs.select("doc_id", _predict_probabilities(docs, model).alias("p"))
    return scored.select(
        "doc_id",
        (col("p")[model.categories[-1]] > threshold).alias("flagged"),
        *(col("p")[name].alias(f"p_{name}") for name in model.categories),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that `score_toxicity` would flag, leaving the rest unchanged."""
    return docs.where(
        _predict_probabilities(docs, model)[model.categories[-1]] <= threshold
    )
