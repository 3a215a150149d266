import re
from collections import Counter

from pyspark.sql.functions import avg, col, lit

from gridpanel.llm.corpus import read_corpus
from gridpanel.llm.quality import (
    QualityRules,
    assess_quality,
    clean_documents,
    line_reject_reason,
)
from gridpanel.llm.queries import document_quality
from gridpanel.plain_sql import find_definitions
from gridpanel.session import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    get_physical_plan,
    generate_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows, collect_sorted_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_quality_metrics(text: str) -> tuple:
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_metrics_match_reference(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b\na b\n \n \nA b\na b\r",
        "<#> 5% " * 40_000,
    ]
    crc32_collision = "a b plumless a b buckeroo"
    rows = [*EDGE_CASE_ROWS, *enumerate([*texts, crc32_collision], 20)]
    expected = sort_rows(
        (doc_id, *expected_quality_metrics(text or "")) for doc_id, text in rows
    )
    assert (
        collect_sorted_rows(
            assess_quality(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_line_reject_reason_returns_first_failing_rule(spark):
    expected = {
        "Home | News | Sport | Privacy policy": "navigation",
        "Shop > Garden > Tools.": "navigation",
        "« Read more »": "navigation",
        "© 2016 Example. All Rights Reserved.": "boilerplate",
        "buy cheap pills at example.com": "punctuation",
        "WIN!! NOW!! FREE!!": "punctuation",
        "Best### offer$$$ today.": "punctuation",
        "She said: “It is late.”": None,
        "Either A | B is a choice that takes a little time to explain to someone | new.": None,
        "A sentence ended here. And one was cut": None,
        "これは文です。": None,
        f"{generate_text(1, 60)} The privacy policy changed.": None,
        "  ": None,
    }
    lines_df = create_local_dataframe(
        spark, [(line,) for line in expected], "line string"
    )
    reasons_df = lines_df.select(
        "line", line_reject_reason(col("line"), QualityRules())
    )
    assert dict(reasons_df.collect()) == expected


def test_removed_chars_limit_is_inclusive(spark):
    body = generate_text(2, 200)[:599] + "."
    docs_df = documents(
        spark, [(1, f"{body}\n{'x' * 400}"), (2, f"{body}\n{'x' * 401}")]
    )
    assert collect_sorted_rows(
        assess_quality(docs_df), "doc_id", "kept", "lost_chars", "clean_text"
    ) == [
        (1, True, 400, body),
        (2, False, 401, body),
    ]


def test_cleaning_filters_lines_and_documents_and_preserves_columns(spark):
    first = generate_text(3, 60)
    second = generate_text(4, 60)
    rows = [
        (1, f"Home\n{first}\n\n{second}\nAll rights reserved."),
        (2, None),
        (3, "Short."),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", lit(None).cast("long"))
    cleaned_df = clean_documents(docs_df)
    text = f"{first}\n\n{second}"
    assert cleaned_df.columns == docs_df.columns
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars", "kept") == [
        (1, text, len(text), "extra")
    ]
    assert clean_documents(docs_df.limit(0)).count() == 0


def test_cleaning_plan_has_no_python_udfs_or_shuffles(spark, sample_source):
    plan = get_physical_plan(
        clean_documents(read_corpus(spark, sample_source, "documents"))
    )
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)


def test_report_matches_reference_sql_and_labels(spark, sample_source):
    report_df = document_quality(spark, sample_source)
    assert_same_rows(
        report_df, run_corpus_sql(sample_source, find_definitions()["document_quality"])
    )
    labels_df = read_corpus(spark, sample_source, "labels")
    eval_df = report_df.where("n_words >= 50").join(labels_df, "doc_id")
    pass_rates = dict(
        eval_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05
