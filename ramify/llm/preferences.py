"""Chat formatting of preference pairs.

A pair is two conversations, the chosen and the rejected one, that start alike.
Their longest common prefix of turns is rendered once as the prompt; what
follows becomes two completions. Loss belongs only on what the assistant says,
so each completion comes with the spans to learn from. Spans count characters
and fit any tokenizer that reports offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ramify.llm.quality_rules import let
from ramify.llm.spans import starts


def turn_header(role: Column) -> Column:
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


TURN_END = "\n<|end|>\n"


def render(turns: Column) -> Column:
    """The turns as one text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(turn_header(t["role"]), t["text"], F.lit(TURN_END))), "")


def loss_spans(turns: Column, speaker: str) -> Column:
    """Spans (start, end) of what ``speaker`` says in the rendered turns, each with the end mark after it."""
    def span(turn: Column, at: Column) -> Column:
        begin = at + F.length(turn_header(turn["role"]))
        return F.struct(begin.alias("start"), (begin + F.length(turn["text"]) + len(TURN_END)).alias("end"),
                        (turn["role"] == speaker).alias("learned"))

    def place(known: Column) -> Column:
        lengths = F.transform(known, lambda t: F.length(turn_header(t["role"])) + F.length(t["text"]) + len(TURN_END))
        learned = F.filter(F.zip_with(known, starts(lengths), span), lambda s: s["learned"])
        return F.transform(learned, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))

    return let(turns, place)


def format_pairs(turns: DataFrame, pair: str = "pair_id", speaker: str = "assistant") -> DataFrame:
    """(pair, n_prompt_turns, prompt, chosen, rejected, chosen_loss, rejected_loss), one row per pair.

    ``turns`` has the pair's id, ``side`` ("chosen" or "rejected"), ``turn``,
    ``role`` and ``text``. Turns are ordered by number, then role and text; a null
    role or text counts as empty, and rows with another side are ignored. Equal
    conversations, and a side without turns, give empty completions. A
    conversation is one training example, so its turns meet in one row.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sides = [F.sort_array(F.collect_list(F.when(F.col("side") == side, said))).alias(side)
             for side in ("chosen", "rejected")]
    pairs = turns.where(F.col("side").isin("chosen", "rejected")).groupBy(pair).agg(*sides)
    same = F.zip_with("chosen", "rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    first_change = F.array_position(same, False).cast("int")
    common = F.when(first_change > 0, first_change - 1).otherwise(F.size("chosen"))
    parts = pairs.withColumn("n_prompt_turns", common)
    n = F.col("n_prompt_turns")
    rest = {side: F.slice(side, n + 1, F.size(side)) for side in ("chosen", "rejected")}
    return parts.select(
        pair, "n_prompt_turns", render(F.slice("chosen", F.lit(1), n)).alias("prompt"),
        *[render(rest[side]).alias(side) for side in rest],
        *[loss_spans(rest[side], speaker).alias(f"{side}_loss") for side in rest])
