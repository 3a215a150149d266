"""Convert raw documents into packed training sequences in four stages.

    python corpus_pipeline.py CORPUS OUT

Each stage takes the Spark session, the previous stage's output, and the corpus directory. All
stages except the last preserve the input schema. For the handling of null, empty and duplicate
rows, see the operator that each stage calls.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gridpanel.llm.corpus import read_corpus
from gridpanel.llm.dedup import drop_near_duplicates
from gridpanel.llm.packing import pack_pieces
from gridpanel.llm.quality import clean_documents
from gridpanel.llm.queries import corpus_toxicity_model, training_pieces
from gridpanel.llm.toxicity import drop_toxic
from gridpanel.session import build_session
from gridpanel.storage import files
from gridpanel.storage.tables import save_table
from gridpanel.storage.workspace import output_folder, scratch_scope


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality lines, and documents that are short, repetitive or lose too many lines."""
    return clean_documents(docs)


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier chain trained on the corpus labels."""
    with scratch_scope(spark):
        model = corpus_toxicity_model(spark, sf_dir)
    return drop_toxic(docs, model)


def keep_originals(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token IDs and position in a 2,048-token sequence."""
    return pack_pieces(training_pieces(docs))


STAGES = [
    ("quality", keep_prose),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_originals),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_path: str | None = None) -> DataFrame:
    """Run the pipeline on a corpus, saving each stage's output under the stage name.

    Rerunning with the same ``output_path`` resumes the pipeline, skipping completed stages.
    """
    output_dir = output_folder(spark, "corpus", output_path)
    docs = read_corpus(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        if files.exists(spark, f"{output_dir}/{stage_name}/_SUCCESS"):
            docs = spark.read.parquet(f"{output_dir}/{stage_name}")
        else:
            with scratch_scope(spark):
                docs = save_table(stage_fn(spark, docs, sf_dir), output_dir, stage_name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder to write")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.corpus, arguments.output)
