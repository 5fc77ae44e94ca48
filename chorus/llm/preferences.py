"""Chat formatting of preference pairs.

A pair is a chosen and a rejected conversation with one id. The turns they share at the start are
rendered once as the prompt; what follows in each becomes a completion in which only the text of
assistant turns is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END_OF_TURN = "<|end|>\n"


def _turns(side: DataFrame, name: str) -> DataFrame:
    """One row per conversation: its turns in order, exact repeats once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return side.groupBy("conv_id").agg(F.sort_array(F.collect_set(turn)).alias(name))


def _heading(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _completion(turns: str, shared: str) -> Column:
    """Segments ``(text, trained)`` of the turns after the first ``shared`` ones."""
    rest = F.slice(turns, F.col(shared) + 1, F.size(turns))
    return F.flatten(F.transform(rest, lambda t: F.array(
        F.struct(_heading(t).alias("text"), F.lit(False).alias("trained")),
        F.struct(F.concat(t["text"], F.lit(END_OF_TURN)).alias("text"), (t["role"] == "assistant").alias("trained")))))


def preference_examples(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Training examples from two tables with ``conv_id, turn, role, text``.

    Returns ``conv_id, shared_turns, prompt, chosen, rejected``. A completion is an array of segments
    ``(text, trained)``; joined, they give its text. Turns are equal if role and text are, with null
    read as empty. Conversations without a counterpart, or equal to it, give no example; one that
    ends where the other goes on gives an empty completion.
    """
    pairs = _turns(chosen, "_chosen").join(_turns(rejected, "_rejected"), "conv_id")
    same = F.zip_with("_chosen", "_rejected", lambda a, b: F.coalesce(
        (a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    differs = F.array_position(same, False)
    prompt = F.array_join(F.transform(F.slice("_chosen", F.lit(1), F.col("shared_turns")),
                                      lambda t: F.concat(_heading(t), t["text"], F.lit(END_OF_TURN))), "")
    return pairs.withColumn("shared_turns", (differs - 1).cast("int")).where("shared_turns >= 0").select(
        "conv_id", "shared_turns", prompt.alias("prompt"), _completion("_chosen", "shared_turns").alias("chosen"),
        _completion("_rejected", "shared_turns").alias("rejected"))
