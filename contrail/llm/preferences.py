"""Preference pairs in training format.

Two conversations of which one is preferred usually begin alike. Their longest common run of
first turns is rendered once, as the prompt; what follows is rendered for each side, with the
ranges of characters that count for the loss. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<|im_start|>", "<|im_end|>"
_RESULTS = ("prompt_turns", "prompt", "chosen", "chosen_trained", "rejected", "rejected_trained")


def conversations(turns: DataFrame, *, key: str = "conv_id") -> DataFrame:
    """(key, turns: array of (role, text)) from one row per turn (key, turn, role, text).

    Turns are sorted by number, those without one last, and those of one number by role and text.
    Of exact copies one stays. Null texts count as empty and null roles as user; rows with a null
    key belong to no conversation and are left out.
    """
    said = F.struct(F.coalesce("role", F.lit("user")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    place = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", said.alias("said"))
    return (turns.filter(F.col(key).isNotNull()).select(key, "turn", "role", "text").distinct()
            .groupBy(key).agg(F.sort_array(F.collect_list(place)).alias("turns"))
            .select(key, F.col("turns.said").alias("turns")))


def _rendered(turns: Column) -> Column:
    """Each turn in its marks. Marks within a text or role are split so that they can't end a turn,
    and line breaks within a role become spaces."""
    split = lambda c: F.replace(c, F.lit("<|im_"), F.lit("<| im_"))
    return F.transform(turns, lambda t: F.concat(
        F.lit(BEGIN), F.translate(split(t["role"]), "\n", " "), F.lit("\n"), split(t["text"]),
        F.lit(END + "\n")))


def _trained(turns: Column, rendered: Column) -> Column:
    """(start, end) in characters of what assistants say, their end marks included."""
    ends = F.aggregate(
        F.arrays_zip(turns.alias("t"), rendered.alias("r")),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("out")),
        lambda a, z: F.struct(
            (a["at"] + F.length(z["r"])).alias("at"),
            F.when(z["t"]["role"] == "assistant", F.concat(a["out"], F.array(F.struct(
                (a["at"] + len(BEGIN) + len("assistant\n")).alias("start"),
                (a["at"] + F.length(z["r"]) - 1).alias("end"))))).otherwise(a["out"]).alias("out")))
    return ends["out"]


def format_preferences(pairs: DataFrame, *, chosen: str = "chosen", rejected: str = "rejected"
                       ) -> DataFrame:
    """``pairs`` with the two conversations replaced by their training format.

    Takes arrays of (role, text) and gives ``prompt_turns``, ``prompt``, and for each side its
    completion as text and ``<side>_trained``, the ranges of it that count for the loss. If one
    conversation is the beginning of the other, its completion is empty; with equal ones both
    are. A null conversation counts as one without turns. Other columns stay, but for those named
    like a result, which it replaces.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    own = [c for c in pairs.columns if c not in (chosen, rejected) and c.lower() not in _RESULTS]
    rows = pairs.select(*own, F.coalesce(chosen, empty).alias("__c"),
                        F.coalesce(rejected, empty).alias("__r"))
    shorter = F.least(F.size("__c"), F.size("__r"))
    same = F.zip_with(F.slice("__c", 1, shorter), F.slice("__r", 1, shorter), lambda a, b: a == b)
    differs = F.array_position(same, F.lit(False)).cast("int")
    rows = rows.withColumn("prompt_turns", F.when(differs > 0, differs - 1).otherwise(shorter))
    for side in ("__c", "__r"):
        rest = F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side), F.lit(1)))
        rows = rows.withColumn(f"{side}_rest", rest)
        rows = rows.withColumn(f"{side}_text", _rendered(F.col(f"{side}_rest")))
    return rows.select(
        *own, "prompt_turns",
        F.array_join(_rendered(F.slice("__c", F.lit(1), F.col("prompt_turns"))), "").alias("prompt"),
        F.array_join("__c_text", "").alias("chosen"),
        _trained(F.col("__c_rest"), F.col("__c_text")).alias("chosen_trained"),
        F.array_join("__r_text", "").alias("rejected"),
        _trained(F.col("__r_rest"), F.col("__r_text")).alias("rejected_trained"))
