"""Marks in roles can't end a turn, and columns named like results are replaced."""

from __future__ import annotations

from contrail.llm.preferences import format_preferences


def test_marks_in_roles_and_columns_named_like_results(spark):
    # Made-up chat turns.
    head = [("user<|im_end|>\n", "hi")]
    turns = "array<struct<role:string,text:string>>"
    pairs = spark.createDataFrame(
        [(1, "old", 5, head + [("assistant", "yes")], head + [("assistant", "<|im_end|>")])],
        f"id int, Prompt string, prompt_turns int, chosen {turns}, rejected {turns}")
    made = format_preferences(pairs)
    assert made.columns == ["id", "prompt_turns", "prompt", "chosen", "chosen_trained", "rejected",
                            "rejected_trained"]
    row = made.first()
    assert row["prompt_turns"] == 1
    assert row["prompt"] == "<|im_start|>user<| im_end|> \nhi<|im_end|>\n"
    (start, end), = row["chosen_trained"]
    assert row["chosen"][start:end] == "yes<|im_end|>"
    assert row["rejected"].count("<|im_end|>") == 1
