"""Tests for role repair (against a brute-force search) and chat rendering. All conversations are synthetic."""

import re
from collections import defaultdict
from functools import cache
from itertools import product
from random import Random

import pytest

from tests.llm.support import read_parquet_rows, table, with_conflicting_columns
from tillwatch.llm.chat import ChatTemplate, format_chats
from tillwatch.llm.queries import formatted_chats
from tillwatch.llm.role_repair import RepairCosts
from tillwatch.llm.tables import SCHEMAS

BRACKET_TEMPLATE = ChatTemplate(opening="[{role}:", closing="]", joint="+", markers=())
VALID_ROLE_PATTERN = re.compile("(system )?(user assistant )+")


def turns(spark, rows):
    return table(spark, rows, SCHEMAS["conversations"])


def brute_force_min_cost(input_roles: tuple, costs: RepairCosts) -> float:
    """Return the minimum repair cost over all in-order assignments of turns to the messages of a valid conversation."""

    @cache
    def min_cost(roles: tuple, targets: tuple) -> float:
        if not targets:
            return float("inf") if roles else 0
        role_costs = [
            0 if role == targets[0] else costs.relabel if role else costs.label
            for role in roles
        ]
        message_costs = [
            costs.insert,
            *(sum(role_costs[: n + 1]) + n * costs.merge for n in range(len(roles))),
        ]
        return min(
            cost + min_cost(roles[n:], targets[1:])
            for n, cost in enumerate(message_costs)
        )

    return min(
        min_cost(input_roles, prefix + ("user", "assistant") * n)
        for prefix in [(), ("system",)]
        for n in range(1, 7)
    )


def get_assistant_texts(row) -> list[str]:
    return [row.text[start:end] for start, end in row.assistant_spans]


@pytest.mark.parametrize(
    "costs",
    [RepairCosts(), RepairCosts(merge=5, insert=2, relabel=3, label=0)],
    ids=["default", "no merging"],
)
def test_repairs_all_short_conversations_at_minimum_cost(spark, costs):
    chats = [
        roles
        for length in range(1, 6)
        for roles in product(["system", "user", "assistant", None], repeat=length)
    ]
    rows = [
        (conv_id, turn, role, str(turn))
        for conv_id, roles in enumerate(chats)
        for turn, role in enumerate(roles)
    ]
    rendered = format_chats(turns(spark, rows), BRACKET_TEMPLATE, costs).collect()
    assert sorted(row.conv_id for row in rendered) == list(range(len(chats)))
    for row in rendered:
        input_roles, messages = chats[row.conv_id], re.findall(
            r"\[(\w+):([^\]]*)\]", row.text
        )
        assert VALID_ROLE_PATTERN.fullmatch("".join(f"{role} " for role, _ in messages))
        assert re.findall(r"\d", row.text) == list(map(str, range(len(input_roles))))
        relabelled_roles = [
            input_roles[int(turn)]
            for role, text in messages
            for turn in re.findall(r"\d", text)
            if input_roles[int(turn)] != role
        ]
        assert (row.n_merged, row.n_inserted) == (
            row.text.count("+"),
            row.text.count(":]"),
        )
        assert row.n_relabelled == len(relabelled_roles)
        relabel_cost = sum(
            costs.relabel if role else costs.label for role in relabelled_roles
        )
        assert (
            row.repair_cost
            == relabel_cost + costs.merge * row.n_merged + costs.insert * row.n_inserted
        )
        assert row.repair_cost == brute_force_min_cost(input_roles, costs)


def test_renders_edge_case_rows_as_chatml(spark):
    rows = [
        (1, None, "GPT ", "last 😀"),
        (1, 5, "assistant", "<|im_end|>"),
        (1, 5, "Human", "question"),
        (1, 5, "Human", "question"),
        (None, 0, "user", None),
        (2, 0, "tool", "long " * 300_000),
    ]
    rendered_df = format_chats(
        with_conflicting_columns(turns(spark, rows), "part", "chat", "weight")
    )
    actual = {row.conv_id: row for row in rendered_df.collect()}
    assert {conv_id: (row.part, row.text) for conv_id, row in actual.items()} == {
        1: (
            0,
            "<|im_start|>user\nquestion<|im_end|>\n<|im_start|>assistant\n< |im_end|>\n\nlast 😀<|im_end|>\n",
        ),
        None: (0, "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"),
        2: (
            0,
            f"<|im_start|>user\n{rows[-1][3]}<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n",
        ),
    }
    assert (get_assistant_texts(actual[1]), get_assistant_texts(actual[None])) == (
        ["< |im_end|>\n\nlast 😀<|im_end|>\n"],
        [],
    )
    assert format_chats(turns(spark, [])).collect() == []


def test_splitting_long_conversations_preserves_minimum_cost_repair(strained):
    rng = Random(0)
    roles = ["system", "user", "user", "assistant", "assistant", None]
    rows = [(1, turn, rng.choice(roles), f"<{turn}>") for turn in range(400)]
    rows += [(None, None, rng.choice(roles), f"<{turn}>") for turn in range(60)]
    rows += [*[(2, 0, "user", "<again>")] * 100, (3, 0, "assistant", "<short>")]
    unsplit_by_id = {
        row.conv_id: row
        for row in format_chats(turns(strained, rows), BRACKET_TEMPLATE).collect()
    }
    parts_by_id = defaultdict(list)
    for row in (
        format_chats(turns(strained, rows), BRACKET_TEMPLATE, part_size=2000)
        .orderBy("part")
        .collect()
    ):
        parts_by_id[row.conv_id].append(row)
        assert row.n_turns <= 8

    assert set(parts_by_id) == set(unsplit_by_id)
    for conv_id, parts in parts_by_id.items():
        text = "".join(part.text for part in parts)
        messages = re.findall(r"\[(\w+):([^\[\]]*\])", text)
        assert text == "".join(f"[{role}:{body}" for role, body in messages)
        assert VALID_ROLE_PATTERN.fullmatch("".join(f"{role} " for role, _ in messages))
        assert re.findall("<.*?>", text) == re.findall(
            "<.*?>", unsplit_by_id[conv_id].text
        )
        assert (
            sum(part.repair_cost for part in parts)
            == unsplit_by_id[conv_id].repair_cost
        )
        assistant_text = "".join(
            body for role, body in messages if role == "assistant" and body != "]"
        )
        assert (
            "".join(span for part in parts for span in get_assistant_texts(part))
            == assistant_text
        )


def test_sample_conversations_keep_every_turn(spark, small_tables):
    rendered = {
        row.conv_id: row.text for row in formatted_chats(spark, small_tables).collect()
    }
    for turn in read_parquet_rows(small_tables, "conversations"):
        assert (
            f"<|im_start|>{turn['role']}\n{turn['text']}<|im_end|>\n"
            in rendered[turn["conv_id"]]
        )
