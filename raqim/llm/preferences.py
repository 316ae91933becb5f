"""Preference pairs as one prompt and two completions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs of conversations for preference training.

    ``turns`` holds both conversations of each pair: ``pair_id``, ``side``
    ("chosen" or "rejected"), ``turn``, ``role`` and ``text``.  The turns that
    both begin with, up to the first difference in role or text, are the prompt
    and are rendered once.  What follows on either side is its completion.

    Returns one row per rendered turn: ``pair_id``, ``part`` ("prompt",
    "chosen" or "rejected"), ``turn``, ``text`` and ``trained``, which masks all
    but the assistant's turns of a completion.  Joined in order of ``turn``, the
    texts of a part are its full text.  Turns stay rows of their own because a
    conversation may be too long for one task.

    A null text is empty, a null role is "user", and a null turn comes first.
    Of several rows for one turn the smallest by role and text counts.  If both
    sides are equal there is only a prompt, and if one is missing there is none.
    Rows with another ``side``, and other columns, are ignored.
    """
    said = turns.select(
        "pair_id",
        F.coalesce("turn", F.lit(-1)).alias("turn"),
        "side",
        F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"),
    )
    sides = said.groupBy("pair_id", "turn").agg(
        *[F.min(F.when(F.col("side") == side, F.col("said"))).alias(side) for side in ("chosen", "rejected")]
    )
    same = F.col("chosen").eqNullSafe(F.col("rejected"))
    parting = sides.groupBy(F.col("pair_id").alias("of_pair")).agg(F.min(F.when(~same, F.col("turn"))).alias("parting"))
    parted = sides.join(parting, F.col("pair_id").eqNullSafe(F.col("of_pair")))
    shared = F.coalesce(F.col("turn") < F.col("parting"), F.lit(True))
    part = lambda name, said: F.struct(F.lit(name).alias("part"), F.col(said).alias("said"))
    parts = F.when(shared, F.array(part("prompt", "chosen"))).otherwise(F.array(part("chosen", "chosen"), part("rejected", "rejected")))
    # Text that looks like a marker of the format is broken up.
    text = F.replace("found.said.text", F.lit("<|"), F.lit("< |"))
    return (
        parted.select("pair_id", "turn", F.explode(parts).alias("found"))
        .where("found.said is not null")
        .select(
            "pair_id",
            "found.part",
            "turn",
            F.concat(F.lit("<|"), "found.said.role", F.lit("|>\n"), text, F.lit("<|end|>\n")).alias("text"),
            ((F.col("found.part") != "prompt") & (F.col("found.said.role") == "assistant")).alias("trained"),
        )
    )
