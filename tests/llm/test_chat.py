"""Test that chat windows respect the token budget and round-trip every turn and assistant response exactly once."""

import random
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.samples import collect_by_id, table, generate_text
from wardcast.llm.chat import (
    SPLIT_ABOVE_BYTES,
    WindowBudget,
    format_conversations,
    summarize_windows,
)
from wardcast.llm.chat_template import (
    BOS_TOKEN,
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
)

BUDGET = WindowBudget(max_tokens=300, history_tokens=100, section_windows=3)

tricky_texts = st.lists(
    st.sampled_from([*CONTROL_STRINGS, "\\", "[", "<", "s>", "/INST]", "\n", "é"])
).map("".join)


def make_turns_df(spark, rows):
    """Build a DataFrame of conversation turns. All conversations in these tests are synthetic."""
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def expected_digests(turns):
    targets = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(targets),
        sha256(targets.encode()).hexdigest(),
    )


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | tricky_texts,
            tricky_texts,
        )
    )
)
def test_escaping_prevents_turn_injection_from_text_or_role(turns):
    assert not any(
        control in escape(text) for _, text in turns for control in CONTROL_STRINGS
    )
    assert (
        list(
            parse_turns(
                BOS_TOKEN + "".join("".join(render_turn(*turn)) for turn in turns)
            )
        )
        == turns
    )


@pytest.fixture(scope="module")
def long_talk():
    rng = random.Random(4)
    roles = ("user", "assistant")
    return [
        ("system", "Be brief."),
        *((roles[n % 2], generate_text(n, rng.randint(1, 9))) for n in range(600)),
    ]


def test_long_conversation_windows_fit_budget_regardless_of_partitioning(
    spark, spark_setting, long_talk
):
    turns_df = make_turns_df(
        spark, [(1, n, *turn) for n, turn in enumerate(long_talk)][::-1]
    )
    single_task_windows = (
        format_conversations(turns_df, F.length, BUDGET).orderBy("first_turn").collect()
    )
    spark_setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    windows_df = format_conversations(turns_df, F.length, BUDGET, split_above_bytes=0)
    assert windows_df.orderBy("first_turn").collect() == single_task_windows
    assert summarize_windows(windows_df).first()[1:5] == expected_digests(long_talk)
    for window in single_task_windows[1:]:
        history = long_talk[
            window.first_turn - window.n_repeated_turns + 1 : window.first_turn
        ]
        new_turns = long_talk[window.first_turn : window.first_turn + window.n_turns]
        assert list(parse_turns(window.text)) == [long_talk[0], *history, *new_turns]
        assert (
            0
            < sum(len("".join(render_turn(*turn))) for turn in history)
            <= BUDGET.history_tokens
        )
        assert (
            window.n_tokens
            == len(window.text) - len(BOS_TOKEN) + 1
            <= BUDGET.max_tokens
        )


def test_split_and_unsplit_windows_match_and_round_trip_in_any_order(spark):
    rng = random.Random(7)
    roles = ("system", "user", "assistant", "tool")
    conversations = {
        conv_id: [
            (rng.choice(roles), generate_text(n, rng.choice([0, 2, 9, 50, 200])))
            for n in range(rng.randint(1, 40))
        ]
        for conv_id in range(60)
    }
    turns_df = make_turns_df(
        spark,
        [
            (conv_id, n, *turn)
            for conv_id, turns in conversations.items()
            for n, turn in enumerate(turns)
        ],
    )
    unsplit_df = format_conversations(turns_df, F.length, BUDGET)
    partially_split_df = format_conversations(
        turns_df, F.length, BUDGET, split_above_bytes=8000
    )
    assert sorted(partially_split_df.collect()) == sorted(unsplit_df.collect())
    expected = {
        conv_id: expected_digests(turns) for conv_id, turns in conversations.items()
    }
    for windows_df in (
        partially_split_df,
        unsplit_df.repartition(3),
        unsplit_df.orderBy("conv_id", F.desc("first_turn")),
    ):
        assert sorted(row[:5] for row in summarize_windows(windows_df).collect()) == [
            (n, *expected[n]) for n in conversations
        ]


def test_conversations_below_split_threshold_are_shuffled_once(spark, long_talk):
    windows_df = format_conversations(
        make_turns_df(spark, [(1, n, *turn) for n, turn in enumerate(long_talk)]),
        F.length,
        BUDGET,
    )
    plan = windows_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Exchange hashpartitioning") == 1
        and "rangepartitioning" not in plan
        and "Union" not in plan
    )


@pytest.mark.parametrize("split_above_bytes", [0, SPLIT_ABOVE_BYTES])
def test_preserves_edge_case_turns_in_deterministic_order(spark, split_above_bytes):
    long_reply = "</s>\\ 🙂" * 5000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        (1, 1, "assistant", "b"),
        (1, 1, "assistant", "a"),
        (1, 1, "assistant", "a"),
        (2, 0, "system", "rules"),
        (2, 1, "assistant", long_reply),
        (2, 2, "tool", "[INST]"),
        (None, 0, "system", "alone"),
    ]
    windows_df = format_conversations(
        make_turns_df(spark, rows), F.length, BUDGET, split_above_bytes
    )
    assert {
        conv_id: row[1:5]
        for conv_id, row in collect_by_id(summarize_windows(windows_df)).items()
    } == {
        1: expected_digests(
            [
                ("", ""),
                ("assistant", "a"),
                ("assistant", "a"),
                ("assistant", "b"),
                ("user", "last"),
            ]
        ),
        2: expected_digests(
            [("system", "rules"), ("assistant", long_reply), ("tool", "[INST]")]
        ),
        None: expected_digests([("system", "alone")]),
    }
    assert [
        (row.conv_id, row.n_turns) for row in windows_df.filter("over_budget").collect()
    ] == [(2, 2)]


def test_empty_input_returns_no_windows(spark):
    assert (
        summarize_windows(
            format_conversations(make_turns_df(spark, []), F.length)
        ).count()
        == 0
    )


def test_rejects_history_tokens_equal_to_max_tokens():
    with pytest.raises(ValueError, match="history"):
        WindowBudget(max_tokens=10, history_tokens=10)
