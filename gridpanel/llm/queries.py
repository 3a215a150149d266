"""Queries that run the operators with production settings on the full tables of a corpus."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from gridpanel.llm.corpus import read_corpus
from gridpanel.llm.dedup import near_duplicate_classes
from gridpanel.llm.language_model import score_documents
from gridpanel.llm.packing import PackingConfig, chunk_documents, pack_pieces
from gridpanel.llm.quality import assess_quality
from gridpanel.llm.search import build_index, search
from gridpanel.llm.segmentation import best_segmentations
from gridpanel.llm.subwords import get_tokenizer_path
from gridpanel.llm.token_store import read_token_store, write_token_store
from gridpanel.llm.toxicity import (
    ToxicityModel,
    label_categories,
    sample_labelled,
    score_toxicity,
    train_toxicity,
)
from gridpanel.llm.warc_source import write_warc
from gridpanel.llm.web_archive import list_archived_pages, build_page_records
from gridpanel.storage.workspace import materialize, output_folder

TRAINING_TOKENIZER = "byte_bpe_50k.json"
SCORING_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"
PACKED_END_ID = 0
STORED_END_ID = 2


def _with_checksum(df: DataFrame) -> DataFrame:
    return df.withColumn("ids_crc32", crc32("ids")).drop("ids")


def corpus_toxicity_model(spark: SparkSession, source: str) -> ToxicityModel:
    """Train a toxicity classifier chain on the corpus's ``labels`` table."""
    docs, labels = (
        read_corpus(spark, source, name) for name in ("documents", "labels")
    )
    return train_toxicity(label_categories(sample_labelled(docs, labels)))


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and chunk documents for 2,048-token sequences."""
    tokenizer = get_tokenizer_path(TRAINING_TOKENIZER)
    return chunk_documents(
        docs, tokenizer, PackingConfig().longest_piece, PACKED_END_ID
    )


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's word and line metrics, filter result and cleaned text."""
    return assess_quality(read_corpus(spark, source, "documents"))


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return the corpus's top 10 BM25 matches for each document whose id is a multiple of 100."""
    docs = read_corpus(spark, source, "documents")
    return search(materialize(build_index(docs)), docs.where(col("doc_id") % 100 == 0))


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return pack_pieces(
        _with_checksum(training_pieces(read_corpus(spark, source, "documents")))
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probabilities under models trained on 6/7 of the corpus."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    docs = read_corpus(spark, source, "documents")
    return score_documents(docs, held_out, get_tokenizer_path(SCORING_RANKS))


def piece_segmentations(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's three best SentencePiece encodings, with a round-trip check."""
    return best_segmentations(
        read_corpus(spark, source, "documents"), get_tokenizer_path(PIECE_MODEL)
    )


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability per toxicity category and whether it is flagged."""
    docs = read_corpus(spark, source, "documents")
    return score_toxicity(docs, corpus_toxicity_model(spark, source))


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC files and list the archived contents."""
    output_dir = output_folder(spark, "archives", output)
    write_warc(build_page_records(read_corpus(spark, source, "pages")), output_dir)
    return list_archived_pages(spark, output_dir)


def duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the representative."""
    return near_duplicate_classes(read_corpus(spark, source, "documents"))


def stored_tokens(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back their locations, lengths and checksums."""
    output_dir = output_folder(spark, "tokens", output)
    docs = read_corpus(spark, source, "documents")
    write_token_store(
        docs, output_dir, get_tokenizer_path(TRAINING_TOKENIZER), STORED_END_ID
    )
    return _with_checksum(read_token_store(spark, output_dir))
