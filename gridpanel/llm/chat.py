r"""Format conversations as training text with a loss mask, and parse that text back into turns.

Each turn is serialised as ``### role: text</turn>`` on a new line. Control strings in roles and
texts are escaped so they cannot be mistaken for delimiters: backslash as ``\b``, ``###`` as ``\h``,
``</turn>`` as ``\e`` and, in roles only, colon as ``\c``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    instr,
    lit,
    replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from gridpanel.llm.corpus import sanitize_text

TURN_START, ROLE_END, TURN_END = "### ", ": ", "</turn>\n"

# Escape backslashes first, so that every backslash in the output starts an escape sequence.
TEXT_ESCAPES = (("\\", r"\b"), ("###", r"\h"), ("</turn>", r"\e"))
ROLE_ESCAPES = (*TEXT_ESCAPES, (":", r"\c"))

TURNS_PER_PART = 1024

Escapes = Sequence[tuple[str, str]]


def _replace(text: Column, replacements: Escapes) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _unescape(text: Column, escapes: Escapes = TEXT_ESCAPES) -> Column:
    return _replace(text, [(new, old) for old, new in reversed(escapes)])


def format_paths(
    paths: DataFrame,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Format each path from `select_best_paths` as conversation ``text`` with ``loss_spans``.

    Each span gives the zero-based ``start`` and the ``length``, in code points, of a message from
    one of ``loss_roles``. Null roles and texts are treated as empty. To bound row size, paths with
    more than ``part_turns`` turns are split across rows, numbered from 0 by ``part``.
    """
    role = _replace(sanitize_text("role"), ROLE_ESCAPES)
    group_keys = ["conv_id", "rank", "path_score", "part"]
    turns = paths.withColumn("part", floor(col("position") / part_turns)).select(
        *group_keys,
        "position",
        concat(lit(TURN_START), role, lit(ROLE_END)).alias("head"),
        _replace(sanitize_text(), TEXT_ESCAPES).alias("body"),
        col("role").isin(*loss_roles).alias("is_learnt"),
    )
    turn = concat("head", "body", lit(TURN_END))
    length = F.length("body").cast("long")
    end_offset = F.sum(F.length(turn)).over(
        Window.partitionBy(*group_keys).orderBy("position")
    )
    span = struct(
        (end_offset - len(TURN_END) - length).alias("start"), length.alias("length")
    )
    turns_with_spans = turns.select(
        *group_keys,
        "position",
        turn.alias("turn"),
        when(col("is_learnt"), span).alias("span"),
    )
    sorted_turns = sort_array(collect_list(struct("position", "turn")))
    return turns_with_spans.groupBy(*group_keys).agg(
        array_join(sorted_turns["turn"], "").alias("text"),
        sort_array(collect_list("span")).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted text into an array of unescaped (``role``, ``text``) structs."""

    def parse_turn(turn: Column) -> Column:
        separator_pos = instr(turn, ROLE_END)
        role = substr(
            turn, lit(len(TURN_START) + 1), separator_pos - len(TURN_START) - 1
        )
        body = substr(turn, separator_pos + len(ROLE_END))
        return struct(
            _unescape(role, ROLE_ESCAPES).alias("role"), _unescape(body).alias("text")
        )

    return transform(array_remove(split(text, TURN_END), ""), parse_turn)


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Return the text covered by ``loss_spans``, concatenated without separators and unescaped."""
    bodies = transform(
        loss_spans, lambda span: substr(text, span["start"] + 1, span["length"])
    )
    return _unescape(array_join(bodies, ""))


def digest_conversations(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and SHA-256 digests for each path, using only its text and loss mask.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. Hashing is
    sequential, so unlike formatting, this check must process a whole conversation in one task.
    """
    turns = col("turns")
    entries = transform(
        turns, lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    part = struct(
        "part",
        array_join(entries, "").alias("listing"),
        extract_loss_text(col("text"), col("loss_spans")).alias("learnt"),
    )
    paths = (
        formatted_df.withColumn("turns", parse_turns(col("text")))
        .groupBy("conv_id", "rank")
        .agg(
            F.sum(size(turns)).alias("n_turns"),
            F.sum(F.length("text")).alias("formatted_chars"),
            sort_array(collect_list(part)).alias("parts"),
        )
    )
    loss_text = array_join("parts.learnt", "")
    return paths.select(
        "conv_id",
        "n_turns",
        sha2(array_join("parts.listing", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "rank",
    )
