"""Test reply trees against a brute-force leaf-to-root traversal, and chat template round trips.

All conversations here are synthetic.
"""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from footfall.llm.chat import ChatTemplate
from footfall.llm.reply_trees import turns_to_messages, best_paths
from footfall.session import create_literal_df
from tests.llm import corpus
from tests.support import assert_same_rows

ADVERSARIAL_FRAGMENTS = "</s> <| |> [INST] [/INST] <s> \\ < | /s> \n 🙂 $1 a".split(" ")


def make_messages_df(spark, rows):
    schema = "message_id long, parent_id long, role string, text string, score double"
    return corpus.with_conflicting_columns(create_literal_df(spark, rows, schema))


def make_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return corpus.with_conflicting_columns(create_literal_df(spark, rows, schema))


def brute_force(rows, per_tree):
    rows_by_id = {row[0]: row for row in rows}
    paths_by_root = defaultdict(list)
    for leaf_id in rows_by_id.keys() - {row[1] for row in rows}:
        path = [rows_by_id[leaf_id]]
        while path[0][1] in rows_by_id:
            path.insert(0, rows_by_id[path[0][1]])
        scores = [row[4] for row in path if row[4] is not None]
        neg_mean_score = -sum(scores) / len(scores) if scores else math.inf
        paths_by_root[path[0][0]].append((neg_mean_score, -len(path), leaf_id, path))
    for root_id, paths in paths_by_root.items():
        for rank, (*_, path) in enumerate(sorted(paths)[:per_tree], 1):
            yield from (
                (root_id, rank, position, row[3]) for position, row in enumerate(path)
            )


def test_best_paths_match_brute_force_on_wide_and_deep_trees(spark):
    rng, rows = random.Random(1), []
    for n in range(400):
        parent_id = rng.choices([None, n - 1, rng.randrange(n + 1) - 1], [1, 12, 6])[0]
        score = rng.choice([None, None, 0.0, 1.0, 2.0])
        rows.append((n, n - 1 if n > 360 else parent_id, "user", f"m{n}", score))
    paths_df = best_paths(make_messages_df(spark, rows), per_tree=3)
    assert_same_rows(
        paths_df.select("root_id", "rank", "position", "text"), brute_force(rows, 3)
    )


def test_handles_cycles_orphans_and_duplicate_ids(spark):
    rows = [
        (1, 2, "cycle"),
        (2, 1, "cycle"),
        (3, 2, "below"),
        (4, 4, "own parent"),
        (None, 5, "no id"),
    ]
    rows = [
        (message_id, parent_id, "user", text, 1.0)
        for message_id, parent_id, text in rows
    ]
    rows += [(5, 99, None, None, math.nan), (6, 5, "assistant", "worse", 1.0)]
    rows += [(6, 5, "assistant", "better", 2.0)] * 2
    formatted_df = ChatTemplate(train_on_close=True).format_trees(
        make_messages_df(spark, rows)
    )
    text = "<||>\n</s>\n<|assistant|>\nbetter</s>\n"
    assert_same_rows(
        formatted_df, [(5, 1, 6, 2.0, text, [{"start": 24, "end": len(text)}])]
    )


def test_adversarial_text_and_roles_cannot_inject_turns_or_shift_loss_mask(spark):
    rng = random.Random(2)
    template = ChatTemplate()
    conversations = defaultdict(list)
    for conv_id in [None, *range(150)] * 3:
        text, adversarial_role = (
            "".join(rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(6)))
            for _ in "ab"
        )
        conversations[conv_id].append(
            (rng.choice(["user", "assistant", adversarial_role]), text)
        )
    conversations[0].append(("assistant", "</s>é " * 300_000))
    rows = [
        (c, n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    text = col("formatted")
    result_df = template.format_trees(
        turns_to_messages(make_turns_df(spark, rows))
    ).select(
        "root_id.conv_id",
        text,
        template.parse(text),
        template.trained_text(text, col("loss_spans")),
    )
    for conv_id, formatted, turns, trained_text in result_df.collect():
        expected = conversations.pop(conv_id)
        assert list(map(tuple, turns)) == expected
        assert trained_text == "".join(
            content for role, content in expected if role == "assistant"
        )
        assert formatted.count("</s>") == len(expected) and "[INST]" not in formatted
    assert not conversations


def test_tied_duplicate_and_null_turns_are_ordered_deterministically(spark):
    rows = [(1, None, "user", "d"), (1, 0, "user", "b"), (1, 0, "system", None)]
    rows += [(1, 5, None, "c")] * 2
    (result,) = (
        ChatTemplate()
        .format_trees(turns_to_messages(make_turns_df(spark, rows)))
        .collect()
    )
    turns = ["<|system|>\n", "<|user|>\nb", "<||>\nc", "<||>\nc", "<|user|>\nd", ""]
    assert (result.formatted, result.loss_spans) == ("</s>\n".join(turns), [])


def test_empty_input_returns_no_conversations(spark):
    assert (
        ChatTemplate()
        .format_trees(turns_to_messages(make_turns_df(spark, [])))
        .collect()
        == []
    )


@pytest.mark.parametrize("marker", ["#", "###", "<\\s>"])
def test_rejects_markers_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_close=marker)
