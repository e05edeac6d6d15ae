"""Tests for chat formatting and round-trip parsing. All conversations defined here are synthetic."""

import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from sitesieve.llm import jobs
from sitesieve.llm.chat import (
    START_STATE,
    ChatTemplate,
    format_conversations,
    verify_round_trip,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    get_sample_path,
    with_conflicting_columns,
)
from tests.support.world import clone_session

TAGGED_TEMPLATE = ChatTemplate(
    "<|start|>", "<|say|>", "<|end|>", "", "$", reserved=("<|eot|>",)
)


def turns(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, jobs.SCHEMAS["conversations"])
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assert_segments_round_trip(segments_df, template, rows):
    """Assert that the segments parse back to ``rows``, which must list the turns in the expected order."""
    expected = []
    for conv_id, group in itertools.groupby(rows, lambda row: row[0]):
        messages = [(role or "", text or "") for _, _, role, text in group]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        full_text = "".join(f"{role}\n{text}\n" for role, text in messages)
        expected.append(
            (
                conv_id,
                len(messages),
                sha256(full_text),
                len(loss_text),
                sha256(loss_text),
            )
        )
    assert [
        tuple(row.values())[:5]
        for row in collect_sorted(verify_round_trip(segments_df, template), "conv_id")
    ] == expected


def test_formats_segments_with_loss_flags(spark):
    rows = [(1, 7, "assistant", "Use \\ or ### or </turn>."), (1, 3, "user", "Hi")]
    segments = collect_sorted(
        format_conversations(turns(spark, rows), ChatTemplate(loss_on_turn_end=True)),
        "segment",
    )
    assert [(row["segment"], row["text"], row["loss"]) for row in segments] == [
        (0, "### user:\n", False),
        (1, "Hi", False),
        (2, "</turn>", False),
        (3, "\n", False),
        (4, "### assistant:\n", False),
        (5, "Use \\\\ or #\\## or <\\/turn>.", True),
        (6, "</turn>", True),
        (7, "\n", False),
    ]


@pytest.mark.parametrize("template", [ChatTemplate(), TAGGED_TEMPLATE])
def test_escapes_control_strings_in_texts_and_roles(spark, template):
    rng = random.Random(1)
    controls = [*template.text_controls, template.role_end, template.escape]
    fragments = [
        *controls,
        *(control[:-1] for control in controls),
        *(control[1:] for control in controls),
        "\n",
        "é",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "#" * 300_000,
        *("".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(400)),
    ]
    rows = [
        (i // 9, i, rng.choice(["user", "assistant", None, texts[-i]]), text)
        for i, text in enumerate(texts)
    ]
    segments_df = format_conversations(turns(spark, rows), template)
    assert_segments_round_trip(segments_df, template, rows)
    bodies = [row.text for row in segments_df.where("segment % 4 = 1").collect()]
    assert not [
        text for text in bodies for control in template.text_controls if control in text
    ]


def test_state_machine_reports_first_invalid_transition(spark):
    cases = {
        "system user assistant tool tool assistant user assistant": None,
        "assistant user user": "starts with 'assistant'",
        "user user assistant": "'user' after 'user'",
        "user assistant system user assistant": "'system' after 'assistant'",
        "user narrator assistant": "unknown role 'narrator'",
        "user assistant user": "ends with 'user'",
    }
    # Widely spaced turn numbers fall into different buckets, so state must carry across bucket boundaries.
    rows = [
        (conv_id, 200 * i - 300, role, "")
        for conv_id, roles in enumerate(cases)
        for i, role in enumerate(roles.split())
    ]
    result_df = verify_round_trip(
        format_conversations(turns(spark, rows), ChatTemplate()), ChatTemplate()
    )
    assert [row["problem"] for row in collect_sorted(result_df, "conv_id")] == list(
        cases.values()
    )


def test_template_supports_custom_role_transitions(spark):
    debate_template = ChatTemplate(
        transitions={START_STATE: ["pro"], "pro": ["con"]},
        final_roles=["con"],
        loss_roles=["pro", "con"],
    )
    segments = format_conversations(
        turns(spark, [(1, 0, "pro", "Yes"), (1, 1, "con", "No")]), debate_template
    ).collect()
    assert {row.problem for row in segments} == {None}
    assert sorted(row.text for row in segments if row.loss) == ["No", "Yes"]


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    rows = [
        (1, 0, "user", "again"),
        (1, 0, "user", "again"),
        (1, 1, "assistant", "b"),
        (1, 1, "user", "a"),
        (1, None, None, None),
        (None, 5, "assistant", "no conversation"),
        (None, None, "user", ""),
    ]
    assert_segments_round_trip(
        format_conversations(turns(spark, rows[::-1]), ChatTemplate()),
        ChatTemplate(),
        rows,
    )
    assert_segments_round_trip(
        format_conversations(turns(spark, []), ChatTemplate()), ChatTemplate(), []
    )


def test_large_conversation_is_distributed_across_partitions(spark):
    session = clone_session(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "6"},
    )
    rows = [(1, i, ("user", "assistant")[i % 2], str(i)) for i in range(20_000)]
    segments_df = format_conversations(turns(session, rows), ChatTemplate())
    partition_counts = (
        segments_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("problem"))
        .collect()
    )
    assert max(row[1] for row in partition_counts) < 80_000 / 3 and not any(
        row[2] for row in partition_counts
    )
    assert_segments_round_trip(segments_df, ChatTemplate(), rows)


def test_round_trip_is_independent_of_row_order_and_partitioning(spark):
    turn_counts = {1: 2, 2: 256, 3: 257, 4: 1}
    rows = [
        (conv_id, i, ("user", "assistant")[i % 2], f"{conv_id} {i}")
        for conv_id in turn_counts
        for i in range(turn_counts[conv_id])
    ]
    segments_df = format_conversations(turns(spark, rows), ChatTemplate())
    last_segments = segments_df.where("is_last").select("conv_id", "segment").collect()
    assert sorted(last_segments) == [
        (conv_id, 4 * turn_count - 1) for conv_id, turn_count in turn_counts.items()
    ]
    for sort_columns in (
        ["conv_id", "segment"],
        ["conv_id", "is_last", "text"],
        ["segment"],
    ):
        assert_segments_round_trip(
            segments_df.coalesce(1).sortWithinPartitions(*sort_columns),
            ChatTemplate(),
            rows,
        )
    assert_segments_round_trip(segments_df.repartition(3), ChatTemplate(), rows)


def test_parse_accepts_arbitrary_chunks_and_rejects_truncated_turn():
    assert list(ChatTemplate().parse("### a:\nx\\\\</turn>\n### :\n</turn>\n")) == [
        ("a", "x\\"),
        ("", ""),
    ]
    with pytest.raises(ValueError, match="whole turn"):
        list(ChatTemplate().parse(["### user:\ncut off"]))


@pytest.mark.parametrize(
    "change", [{"turn_end": "\n\n"}, {"role_end": ":"}, {"escape": "#"}, {"escape": ""}]
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError, match="overlaps|control strings"):
        ChatTemplate(**change)


def test_job_formats_every_conversation(spark):
    rows = sorted(
        jobs.read_corpus_table(
            spark, get_sample_path("sf0.01"), "conversations"
        ).collect()
    )
    assert_segments_round_trip(
        jobs.chat_segments(spark, get_sample_path("sf0.01")), ChatTemplate(), rows
    )
