"""Quality filtering: remove non-prose lines, then drop documents that lose too much text.

All rules are row-level built-in expressions, so they need no shuffle or Python worker.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from gridpanel.llm.corpus import sanitize_text

WORD = r"[^\x20\x09-\x0D]+"
_WORD_CHAR = WORD.removesuffix("+")
SYMBOL = r"[#*$%&|<>]"

# Terminal punctuation, optionally followed by closing quotes or brackets.
SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*(\s|$)|[。！？]"""
# Punctuation that is rare in prose: symbols and doubled exclamation or question marks.
NOISE = r"[#*$%&|<>{}~^]|[!?][!?]"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR = r"\|| [>»›·•/] "
# Fast prefilter for the punctuation in SYMBOL, NOISE and MENU_SEPARATOR. Most lines have none.
_HAS_MARKER = r"(?s)^(?>[^#*$%&|<>{}~^!?»›·•/]*)."
# Lines that are a single link or button.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "login",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "back to top",
    "skip to content",
    "read more",
    "share",
    "print",
    "contact us",
    "about us",
)
# Phrases found in legal footers, consent banners and placeholders.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "use of cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our newsletter",
    "click here",
    "lorem ipsum",
)

LINE_REJECT_REASONS = ("navigation", "boilerplate", "punctuation")
REPEAT_NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level rules. Ratios are percentages."""

    min_words: int = 50
    max_repeated_percent: int = 50
    max_lost_percent: int = 40
    min_menu_separators: int = 2
    max_menu_entry_chars: int = 25
    max_notice_chars: int = 200
    min_noise_marks: int = 3
    max_noise_percent: int = 8


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)).cast("long")


def _array_size(values: Column) -> Column:
    return size(values).cast("long")


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def _total_chars(strings: Column) -> Column:
    return F.length(array_join(strings, "")).cast("long")


def line_reject_reason(
    line: Column, rules: QualityRules, has_marker: Column | bool = True
) -> Column:
    """Return the first matching reason in `LINE_REJECT_REASONS`, or null for prose or a blank line.

    ``navigation`` is a single menu label or short delimited entries. ``boilerplate`` is a short
    line with a boilerplate phrase. ``punctuation`` means no terminal punctuation or too much noise.
    Separator and noise counts are skipped when ``has_marker`` is false.
    """
    length = F.length(line).cast("long")
    lowered = lower(line)
    n_separators = _count_matches(line, MENU_SEPARATOR)
    n_noise = _count_matches(line, NOISE)
    is_label = (length <= rules.max_menu_entry_chars) & lowered.rlike(
        rf"^\W*({'|'.join(MENU_LABELS)})\W*$"
    )
    is_menu = (n_separators >= rules.min_menu_separators) & (
        length <= (n_separators + 1) * rules.max_menu_entry_chars
    )
    is_boilerplate = (length <= rules.max_notice_chars) & lowered.rlike(
        "|".join(BOILERPLATE_PHRASES)
    )
    is_noisy = (n_noise >= rules.min_noise_marks) & (
        100 * n_noise > rules.max_noise_percent * length
    )
    return (
        when(~line.rlike(_WORD_CHAR), None)
        .when(is_label | (has_marker & is_menu), "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(SENTENCE_END) | (has_marker & is_noisy), "punctuation")
    )


def _ngram_at(words: Column, position: Column) -> Column:
    return concat_ws(
        " ",
        words[position],
        *(words[position + i] for i in range(1, REPEAT_NGRAM_SIZE)),
    )


def _sorted_ngram_keys(words: Column) -> Column:
    """Return sorted ``(hash << 32) + position`` n-gram keys. Integers sort far faster than text."""

    def make_key(position: Column) -> Column:
        return shiftleft(crc32(_ngram_at(words, position)), 32) + position

    positions = sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE)
    return when(
        size(words) >= REPEAT_NGRAM_SIZE, sort_array(transform(positions, make_key))
    )


def _candidate_ngrams(words: Column, keys: Column) -> Column:
    """Return the text and position of n-grams sharing a hash, sorted so duplicates are adjacent."""

    def shares_hash(key: Column, i: Column) -> Column:
        prev_xor, next_xor = (
            key.bitwiseXOR(get(keys, i + offset)) for offset in (-1, 1)
        )
        return (shiftright(prev_xor, 32) == 0) | (shiftright(next_xor, 32) == 0)

    def decode_key(key: Column) -> Column:
        position = key.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            _ngram_at(words, position).alias("words"), position.alias("place")
        )

    return sort_array(transform(F.filter(keys, shares_hash), decode_key))


def _repeated_ngram_positions(ngrams: Column) -> Column:
    def is_duplicate(ngram: Column, i: Column) -> Column:
        prev_words, next_words = (
            get(ngrams, i + offset)["words"] for offset in (-1, 1)
        )
        return (ngram["words"] == prev_words) | (ngram["words"] == next_words)

    return sort_array(F.filter(ngrams, is_duplicate)["place"])


def _count_covered_words(positions: Column) -> Column:
    """Count the words covered by the n-grams at sorted ``positions``, counting overlaps once."""

    def count_newly_covered(position: Column, i: Column) -> Column:
        return least(position - get(positions, i - 1), lit(REPEAT_NGRAM_SIZE))

    return coalesce(_array_sum(transform(positions, count_newly_covered)), lit(0))


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each document as a ``doc`` struct, followed by its metrics and filter results."""
    text, words, lines, reasons = map(col, ("text", "words", "lines", "faults"))
    df = docs.select(struct("*").alias("doc"), sanitize_text().alias("text"))
    has_marker = col("marked")
    derived_cols = {
        "words": regexp_extract_all(text, lit(WORD), 0),
        "marks": _sorted_ngram_keys(words),
        "windows": _candidate_ngrams(words, col("marks")),
        "repeated": _repeated_ngram_positions(col("windows")),
        "lines": split(text, "\n"),
        "worded": F.filter(lines, lambda line: line.rlike(_WORD_CHAR)),
        "marked": transform(lines, lambda line: line.rlike(_HAS_MARKER)),
        "faults": transform(
            lines, lambda line, i: line_reject_reason(line, rules, has_marker[i])
        ),
    }
    for name, expr in derived_cols.items():
        df = df.withColumn(name, expr)

    def count_rejected_lines(reason: str) -> Column:
        return _array_size(F.filter(reasons, lambda x: x == reason)).alias(
            f"n_{reason}_lines"
        )

    n_words = _array_size(words)
    n_repeat_words = _count_covered_words(col("repeated"))
    lost_chars = _total_chars(F.filter(lines, lambda _, i: reasons[i].isNotNull()))
    marker_text = array_join(F.filter(lines, lambda _, i: has_marker[i]), "")
    base_failed = (n_words < rules.min_words) | (
        100 * n_repeat_words > rules.max_repeated_percent * n_words
    )
    within_loss_limit = 100 * lost_chars <= rules.max_lost_percent * _total_chars(lines)
    return df.select(
        "doc",
        n_words.alias("n_words"),
        _total_chars(words).alias("word_chars"),
        _count_matches(marker_text, SYMBOL).alias("n_symbols"),
        (_array_size(col("worded")) - _array_size(array_distinct("worded"))).alias(
            "n_dup_lines"
        ),
        n_repeat_words.alias("n_repeat_words"),
        base_failed.alias("base_failed"),
        (~base_failed & within_loss_limit).alias("kept"),
        *map(count_rejected_lines, LINE_REJECT_REASONS),
        lost_chars.alias("lost_chars"),
        array_join(F.filter(lines, lambda _, i: reasons[i].isNull()), "\n").alias(
            "clean_text"
        ),
    )


def _select_with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Select via a generator to block predicate pushdown, which would re-split text per word."""
    return df.select("doc", inline(array(struct(*columns))))


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return metrics, filter results and cleaned text per row, including duplicates and null ids.

    Metrics describe the text before cleaning. ``n_repeat_words`` counts words covered by trigrams
    that occur more than once, and ``n_dup_lines`` counts non-blank lines equal to an earlier one.
    ``base_failed`` flags text that is too short (including null or empty) or too repetitive. Other
    documents are ``kept`` unless lines with a `line_reject_reason` hold too many of the characters.
    A ratio exactly at its threshold passes.
    """
    assessed = _apply_quality_rules(docs, rules)
    return (
        _select_with_pushdown_barrier(assessed, *assessed.columns[1:])
        .select("doc.doc_id", "*")
        .drop("doc")
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass `assess_quality`, with rejected lines removed.

    All input columns are preserved. ``n_chars``, if present, is set to the cleaned text's length.
    """
    doc = col("doc").withField("text", col("clean_text"))
    if "n_chars" in docs.columns:
        doc = doc.withField("n_chars", F.length("clean_text").cast("long"))
    assessed = _select_with_pushdown_barrier(
        _apply_quality_rules(docs, rules), "kept", "clean_text"
    )
    return assessed.where("kept").select(doc.alias("doc")).select("doc.*")
