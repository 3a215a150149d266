"""Small test corpora and helpers. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from gridpanel.llm.corpus import CORPUS_SCHEMAS
from gridpanel.llm.queries import TRAINING_TOKENIZER
from gridpanel.llm.subwords import get_tokenizer_path
from gridpanel.session import create_local_dataframe

# Intermediate and output column names used by the operators, for testing name collisions.
CLASHING_NAMES = (
    "doc row key words lines faults kept ids score rank class_id size salt bucket node start "
    "length piece held_out count terms clean_text digest position depth"
).split()


def generate_text(seed: int, n_words: int, vocab_size: int = 3000) -> str:
    """Generate ten-word sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    syllables = "ba ko mi ta ren ul sho ve dri an".split()
    words = [
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    ]
    return " ".join(
        " ".join(words[start : start + 10]) + "." for start in range(0, n_words, 10)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c "),
    (4, "one"),
    (5, "It's  a   TEST,  isn't it?\r\n\n  Ünï 漢字。 😀 \x00 \x1c end \u0085 "),
    (6, "before <|endoftext|> after  <|endoftext|>"),
    (7, "x" * 5000),
    (8, generate_text(8, 30_000)),
    (9, generate_text(9, 80)),
    (9, generate_text(9, 80)),
    (9, generate_text(10, 60)),
    (None, generate_text(11, 70)),
    (-(2**63), "the lowest id."),
    (2**63 - 1, "the highest id."),
]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition (doc_id, text) DataFrame with extra columns to test name collisions."""
    docs = create_local_dataframe(spark, rows, "doc_id bigint, text string").coalesce(3)
    return docs.withColumns({name: lit("extra") for name in CLASHING_NAMES})


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows with nulls first, matching `tests.support.collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = TRAINING_TOKENIZER) -> list[int]:
    """Return the token IDs from encoding the full text directly with the tokenizers library."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def run_corpus_sql(source: str, query: str) -> pa.Table:
    """Run a DuckDB query against the corpus tables in ``source``."""
    connection = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{source}/{name}.parquet'"
        )
    return connection.sql(query).to_arrow_table()


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
