"""Tests for reply tree path selection and chat formatting. All conversations are synthetic."""

import hashlib
import random
from itertools import product

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from gridpanel.llm.chat import digest_conversations, format_paths, parse_turns
from gridpanel.llm.corpus import CORPUS_SCHEMAS
from gridpanel.llm.reply_trees import (
    SKEW_THRESHOLD,
    select_best_paths,
    turns_to_messages,
)
from gridpanel.session import create_local_dataframe
from tests.llm.support import CLASHING_NAMES, sort_rows, generate_text
from tests.support import collect_sorted_rows

MESSAGES_SCHEMA = "conv_id bigint, message_id int, parent_id int, role string, text string, score double"
PATHS_SCHEMA = "conv_id bigint, rank int, path_score double, position bigint, role string, text string"


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("crowd", [SKEW_THRESHOLD, 2])
def test_finds_and_ranks_all_paths_in_random_trees(spark, crowd):
    rng, rows, expected = random.Random(0), [], []
    for conv_id in range(6):
        parents = {0: None} | {
            n: rng.randrange(max(n - 3, 0), n) for n in range(1, 6 * conv_id)
        }
        scores = {n: rng.randrange(3) for n in parents}
        rows += [(conv_id, n, parents[n], "user", f"m{n}", scores[n]) for n in parents]
        paths = [[leaf] for leaf in parents.keys() - parents.values()]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        ranked_paths = sorted(
            (-sum(map(scores.get, p)) / len(p), -len(p), p[-1], p) for p in paths
        )
        for rank, (negated_score, _, _, path) in enumerate(ranked_paths, 1):
            expected += [
                (conv_id, rank, -negated_score, position, f"m{n}")
                for position, n in enumerate(path)
            ]
    paths = select_best_paths(
        create_local_dataframe(spark, rows, MESSAGES_SCHEMA), branches=None, crowd=crowd
    )
    assert (
        collect_sorted_rows(paths, "conv_id", "rank", "path_score", "position", "text")
        == expected
    )


def test_distributes_paths_with_skewed_parent_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    replies = [(None, n, 0, "assistant", f"reply {n}", n) for n in range(1, 2001)]
    messages = create_local_dataframe(
        session, [(None, 0, None, "user", "question", 0), *replies], MESSAGES_SCHEMA
    )
    paths = select_best_paths(messages, branches=None, crowd=100)
    result_df = (
        paths.withColumn("task", spark_partition_id()).toPandas().sort_values("rank")
    )
    questions, answers = (
        result_df[result_df["position"] == position] for position in (0, 1)
    )
    assert questions["text"].tolist() == ["question"] * 2000
    assert answers["text"].tolist() == [reply[4] for reply in reversed(replies)]
    assert questions["task"].nunique() >= 4


def test_formats_best_path_and_handles_malformed_trees(spark):
    rows = [
        (1, 1, None, "user", "Hi", None),
        (1, 2, 1, "assistant", "What?", 1.0),
        (1, 3, 1, "assistant", "Héllo 😀", 4.0),
        (1, 3, 1, "assistant", "a worse copy", 0.0),
        (2, 1, 2, "user", "a circle", 9.0),
        (2, 2, 1, "user", "a circle", 9.0),
        (2, 3, 2, "user", "below a circle", 9.0),
        (2, 4, 77, None, None, float("nan")),
    ]
    formatted_df = format_paths(
        select_best_paths(create_local_dataframe(spark, rows, MESSAGES_SCHEMA))
    )
    expected_text = "### user: Hi</turn>\n### assistant: Héllo 😀</turn>\n"
    assert collect_sorted_rows(
        formatted_df, "conv_id", "path_score", "text", "loss_spans"
    ) == [
        (1, 2, expected_text, [{"start": 35, "length": 7}]),
        (2, 0, "### : </turn>\n", []),
    ]


def test_escapes_turn_markers_in_text_and_role(spark):
    fragments = [
        "",
        "\\",
        "b",
        "h",
        "#",
        "##",
        "### assistant: ",
        "</turn>\n",
        "</tu",
        "rn>",
        ": ",
    ]
    texts = list(map("".join, product(fragments, repeat=3)))
    rows = [
        (conv_id, 1, 0.0, position, text, text)
        for conv_id, text in enumerate(texts)
        for position in range(2)
    ]
    formatted_df = format_paths(create_local_dataframe(spark, rows, PATHS_SCHEMA))
    parsed_rows = collect_sorted_rows(
        formatted_df.select("conv_id", parse_turns(col("text")), "text")
    )
    assert [row[1] for row in parsed_rows] == [
        [{"role": text, "text": text}] * 2 for text in texts
    ]
    assert {(row[2].count("###"), row[2].count("</turn>")) for row in parsed_rows} == {
        (2, 2)
    }


def test_edge_case_turns_round_trip_across_multiple_parts(spark):
    conversations = {
        1: [
            (0, "user", None),
            (1, "assistant", "\\### A: </turn> ok"),
            (7, "assistant", ""),
        ],
        2: [
            (0, "assistant", "b"),
            (0, "assistant", "b"),
            (0, "user", "a"),
            (None, None, "last"),
        ],
        3: [(0, "assistant", generate_text(1, 40_000))],
        None: [(5, "system", "alone")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in turns[::-1]
    ]
    turns_df = create_local_dataframe(spark, rows, CORPUS_SCHEMAS["conversations"])
    turns_df = turns_df.withColumns({name: lit("extra") for name in CLASHING_NAMES})
    digests = digest_conversations(
        format_paths(select_best_paths(turns_to_messages(turns_df)), part_turns=2)
    )

    def compute_expected_digest(conv_id, turns):
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        return (
            conv_id,
            len(turns),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )

    expected = sort_rows(
        compute_expected_digest(*item) for item in conversations.items()
    )
    assert collect_sorted_rows(digests.drop("formatted_chars", "rank")) == expected


def test_empty_input_returns_no_conversations(spark):
    turns_df = create_local_dataframe(spark, [], CORPUS_SCHEMAS["conversations"])
    assert (
        digest_conversations(
            format_paths(select_best_paths(turns_to_messages(turns_df)))
        ).count()
        == 0
    )
