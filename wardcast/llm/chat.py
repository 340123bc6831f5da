"""Split conversations into formatted training windows under a token budget.

Window boundaries come from prefix sums of per-turn token counts. Every window starts with the conversation's system
turn and some recent history, and the loss mask covers each assistant message in exactly one window.

The prefix sums first split a conversation into sections, each several windows long, which are packed independently.
This lets a conversation of any length be distributed across tasks, at the cost of one underfilled window per section.
Only oversized conversations need the distributed prefix sum. The rest are shuffled once and summed in the packing task.
"""

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from wardcast.llm.batches import prepare_workers
from wardcast.llm.chat_template import BOS_TOKEN, parse_turns, render_turn, unescape
from wardcast.llm.corpus import broadcast_if_small, text_or_empty
from wardcast.llm.groups import with_prefix_sums
from wardcast.runtime import materialize

WINDOW_SCHEMA = (
    "conv_id long, first_turn long, n_turns long, n_repeated_turns long, is_last boolean, n_tokens long, "
    "over_budget boolean, text string, loss_spans array<struct<start:long, stop:long>>"
)
SPLIT_ABOVE_BYTES = 1 << 20

_SUMMARY_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 binary, loss_chars long, loss_sha256 binary, formatted_chars long, "
    "n_windows long"
)
_ROWS_PER_BATCH = 256
# Added to each turn's byte length, so that a conversation with very many empty turns also counts as oversized.
_TURN_OVERHEAD_BYTES = 256


@dataclass(frozen=True)
class WindowBudget:
    """Token limits for a window and its repeated history, and the section size in windows."""

    max_tokens: int = 2048
    history_tokens: int = 512
    section_windows: int = 64

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.max_tokens or self.section_windows < 1:
            raise ValueError(
                "the history must be shorter than a window, and a section hold at least one window"
            )

    @property
    def section_tokens(self) -> int:
        """Section size in tokens. A turn belongs to the section that contains its first token."""
        return self.max_tokens * self.section_windows


def format_conversations(
    turns_df: DataFrame,
    count_tokens: Callable[[Column], Column],
    budget: WindowBudget = WindowBudget(),
    split_above_bytes: int = SPLIT_ABOVE_BYTES,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as training windows with schema ``WINDOW_SCHEMA``.

    A window has ``n_repeated_turns`` context turns followed by ``n_turns`` new turns, starting at the zero-based
    index ``first_turn``. ``loss_spans`` holds the code point offsets of the new assistant messages. Tokens are counted
    on each turn's formatted text, plus one for the BOS token. Turns are never split: one that doesn't fit alongside
    the system turn gets its own window, flagged ``over_budget``. A conversation larger than ``split_above_bytes``
    is distributed across tasks, which doesn't change its windows.

    Turns are ordered by turn (nulls last), role and text; duplicate rows are separate turns. Only a leading system
    turn is repeated in every window. A null role or text is treated as empty, and rows with a null conv_id form one
    conversation. Other columns are ignored, and empty input returns no rows.
    """
    prepare_workers(turns_df.sparkSession)

    @F.arrow_udf("string")
    def format_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
        return pa.array(
            map("".join, map(render_turn, roles.to_pylist(), texts.to_pylist())),
            pa.string(),
        )

    normalized_df = turns_df.select(
        F.col("conv_id").cast("long"),
        "turn",
        text_or_empty("role"),
        text_or_empty("text"),
    )
    order_by = [F.asc_nulls_last("turn"), F.col("role"), F.col("text")]
    token_count = F.greatest(count_tokens(format_turns("role", "text")), F.lit(1)).cast(
        "long"
    )
    oversized_df = _find_oversized_conversations(normalized_df, split_above_bytes)
    join_condition = F.col("conv_id").eqNullSafe(F.col("oversized_id"))

    regular_df = normalized_df.join(
        oversized_df, join_condition, "left_anti"
    ).withColumn("amount", token_count)
    windows_df = _map_sorted_groups(
        regular_df,
        ["conv_id"],
        order_by,
        partial(_pack_conversation, budget=budget),
        WINDOW_SCHEMA,
    )
    if oversized_df.isEmpty():
        return windows_df
    prefix_sums_df = with_prefix_sums(
        normalized_df.join(oversized_df, join_condition, "left_semi"),
        "conv_id",
        order_by,
        token_count,
    )
    pack_section = partial(_pack_section, budget=budget)
    return windows_df.union(
        _map_sorted_groups(
            _assign_sections(prefix_sums_df, budget),
            ["conv_id", "section"],
            ["place"],
            pack_section,
            WINDOW_SCHEMA,
        )
    )


def _find_oversized_conversations(turns_df: DataFrame, max_bytes: int) -> DataFrame:
    size_bytes = F.sum(
        F.octet_length("role").cast("long")
        + F.octet_length("text")
        + _TURN_OVERHEAD_BYTES
    ).alias("size")
    oversized_df = (
        turns_df.groupBy(F.col("conv_id").alias("oversized_id"))
        .agg(size_bytes)
        .where(F.col("size") > max_bytes)
    )
    return broadcast_if_small(oversized_df.select("oversized_id"))


def _assign_sections(prefix_sums_df: DataFrame, budget: WindowBudget) -> DataFrame:
    """Assign each turn to its own section and any that may repeat it: all for the system turn, else at most the next."""
    section_tokens = budget.section_tokens
    max_offset_expr = f"if(place = 0 AND role = 'system', total - 1, least(before + {budget.history_tokens}, total - 1))"
    return prefix_sums_df.drop("turn").selectExpr(
        "*",
        f"explode(sequence(before div {section_tokens}, {max_offset_expr} div {section_tokens})) AS section",
    )


def _pack_conversation(rows: Iterable[dict], budget: WindowBudget) -> Iterator[dict]:
    turns = list(rows)
    prefix_sums = [0, *accumulate(turn["amount"] for turn in turns)]
    for idx, turn in enumerate(turns):
        turn.update(place=idx, before=prefix_sums[idx], total=prefix_sums[-1])
    return _pack_turns(turns, 0, budget)


def _pack_section(rows: Iterable[dict], budget: WindowBudget) -> Iterator[dict]:
    turns = list(rows)
    n_context_turns = sum(
        turn["before"] // budget.section_tokens < turn["section"] for turn in turns
    )
    return _pack_turns(turns, n_context_turns, budget)


def _pack_turns(turns: list[dict], start: int, budget: WindowBudget) -> Iterator[dict]:
    """Pack the turns from index ``start`` onward into windows. Earlier turns are used only as context."""
    prefix_sums = [0, *accumulate(turn["amount"] for turn in turns)]
    section_ids = [turn["before"] // budget.section_tokens for turn in turns]
    n_system = int(turns[0]["place"] == 0 and turns[0]["role"] == "system")
    while start < len(turns):
        n_retained = min(n_system, start)
        available_tokens = budget.max_tokens - 1 - prefix_sums[n_retained]
        history_budget = min(
            budget.history_tokens, available_tokens - turns[start]["amount"]
        )
        history_start = bisect_left(
            prefix_sums, prefix_sums[start] - history_budget, n_retained, start
        )
        # A window containing only the system turn would have no training targets.
        min_stop = max(start, n_system) + 1
        budget_stop = (
            bisect_right(prefix_sums, prefix_sums[history_start] + available_tokens) - 1
        )
        stop = min(
            max(budget_stop, min_stop), bisect_right(section_ids, section_ids[start])
        )
        yield _build_window(
            turns[:n_retained] + turns[history_start:start], turns[start:stop], budget
        )
        start = stop


def _build_window(
    context_turns: list[dict], new_turns: list[dict], budget: WindowBudget
) -> dict:
    text, loss_spans = BOS_TOKEN, []
    for idx, turn in enumerate(context_turns + new_turns):
        opening, body, closing = render_turn(turn["role"], turn["text"])
        text += opening
        if turn["role"] == "assistant" and idx >= len(context_turns):
            loss_spans.append({"start": len(text), "stop": len(text) + len(body)})
        text += body + closing
    n_tokens = 1 + sum(turn["amount"] for turn in context_turns + new_turns)
    return {
        "conv_id": new_turns[0]["conv_id"],
        "first_turn": new_turns[0]["place"],
        "n_turns": len(new_turns),
        "n_repeated_turns": len(context_turns),
        "is_last": new_turns[-1]["before"] + new_turns[-1]["amount"]
        == new_turns[-1]["total"],
        "n_tokens": n_tokens,
        "over_budget": n_tokens > budget.max_tokens,
        "text": text,
        "loss_spans": loss_spans,
    }


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Parse windows and return per-conversation counts and digests of the turns and the text in the loss spans.

    ``turns_sha256`` hashes role, newline, text and newline for each turn. A conversation whose windows are contiguous,
    as most are after formatting, is summarized without a shuffle. The remaining windows are shuffled: hashing is
    sequential, so each conversation streams through a single task, which holds one batch in memory at a time.
    """
    prepare_workers(windows.sparkSession)
    schema = f"summary struct<{_SUMMARY_SCHEMA}>, window struct<{WINDOW_SCHEMA}>"
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                list(_summarize_complete_conversations(batch.to_pylist())), arrow_schema
            )

    first_pass_df = materialize(windows.mapInArrow(summarize_batches, schema))
    remaining_df = first_pass_df.where("window IS NOT NULL").select("window.*")
    summaries_df = first_pass_df.where("summary IS NOT NULL").select("summary.*")
    summaries_df = summaries_df.union(
        _map_sorted_groups(
            remaining_df,
            ["conv_id"],
            ["first_turn"],
            _summarize_conversation,
            _SUMMARY_SCHEMA,
        )
    )
    return summaries_df.withColumns(
        {
            col_name: F.lower(F.hex(col_name))
            for col_name in ("turns_sha256", "loss_sha256")
        }
    )


def _summarize_complete_conversations(windows: list[dict]) -> Iterator[dict]:
    """Yield a ``summary`` for each complete, contiguous conversation, and pass every other ``window`` through."""
    for _, group in groupby(windows, itemgetter("conv_id")):
        sorted_windows = sorted(group, key=itemgetter("first_turn"))
        expected_starts = [
            0,
            *accumulate(window["n_turns"] for window in sorted_windows[:-1]),
        ]
        if (
            sorted_windows[-1]["is_last"]
            and [window["first_turn"] for window in sorted_windows] == expected_starts
        ):
            yield from (
                {"summary": summary}
                for summary in _summarize_conversation(sorted_windows)
            )
        else:
            yield from ({"window": window} for window in sorted_windows)


def _summarize_conversation(windows: Iterable[dict]) -> Iterator[dict]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    summary = dict.fromkeys(
        ("n_turns", "loss_chars", "formatted_chars", "n_windows"), 0
    )
    for window in windows:
        turns = list(parse_turns(window["text"]))[window["n_repeated_turns"] :]
        target_text = "".join(
            unescape(window["text"][span["start"] : span["stop"]])
            for span in window["loss_spans"]
        )
        turns_hash.update("".join(f"{role}\n{text}\n" for role, text in turns).encode())
        loss_hash.update(target_text.encode())
        summary["conv_id"] = window["conv_id"]
        summary["n_turns"] += len(turns)
        summary["loss_chars"] += len(target_text)
        summary["formatted_chars"] += len(window["text"])
        summary["n_windows"] += 1
    yield summary | {
        "turns_sha256": turns_hash.digest(),
        "loss_sha256": loss_hash.digest(),
    }


def _map_sorted_groups(
    rows: DataFrame,
    keys: list[str],
    order_by: Sequence[Column | str],
    func: Callable[[Iterable[dict]], Iterable[dict]],
    schema: str,
) -> DataFrame:
    """Stream each group's rows through ``func`` in sorted order. Many small groups share one Arrow batch."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            chain.from_iterable(batch.to_pylist() for batch in batches),
            itemgetter(*keys),
        )
        for results in batched(
            chain.from_iterable(func(group) for _, group in groups), _ROWS_PER_BATCH
        ):
            yield pa.RecordBatch.from_pylist(list(results), arrow_schema)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order_by)
        .mapInArrow(process_partition, schema)
    )
