"""Chat formatting: conversations logged turn by turn, collapsed to their longest form.

A chat service that logs a conversation after every answer leaves snapshots: the same turns again
and again, each time with a few more. A rolling hash over the turns identifies them. The hash of a
prefix combines the hashes of its turns, each taken with its position; a conversation whose last
hash is the hash of an earlier turn in another one is a prefix of it. Anti-joins drop those, and of
equal conversations all but the one with the smallest id. The others are rendered as one text, in
which each turn stands between markers.

Prefix hashes are 128 bits wide, so that different conversations don't meet by chance. A
conversation becomes one text, so all its turns meet in one task; many conversations that begin
alike do not.

Defined cases: rows without a conversation id are left out; turns are ordered by number, then role
and text, with nulls first; exact repeats of a turn count once; null roles and texts are
rendered as empty and are equal only to nulls; other columns are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowtide.sources.storage import materialize
from rowtide.sources.tables import read_table

TEMPLATE = "<|{role}|>\n{text}\n<|end|>\n"


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """``turns`` with ``h1`` and ``h2``, the hash of the conversation up to and with each turn.

    ``turns`` has ``conv_id`` and ``position`` (from 1), ``role`` and ``text``.
    """
    # xxhash64 skips nulls, so their places are hashed as well.
    nulls = F.concat(F.isnull("role").cast("string"), F.isnull("text").cast("string"))
    own = [F.xxhash64(F.lit(seed), "position", nulls, "role", F.lit("|"), "text") for seed in (1, 2)]
    so_far = Window.partitionBy("conv_id").orderBy("position")
    return turns.withColumns({"h1": F.bit_xor(own[0]).over(so_far), "h2": F.bit_xor(own[1]).over(so_far)})


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of conversations that are no prefix and no copy of another."""
    hashed = materialize(prefix_hashes(turns).select("conv_id", "position", "h1", "h2"))
    size = hashed.groupBy("conv_id").agg(F.max(F.struct("position", "h1", "h2")).alias("last"))
    whole = materialize(size.select("conv_id", F.col("last.position").alias("n_turns"), "last.h1", "last.h2"))
    # One row for each different conversation, and each different prefix that another goes beyond.
    distinct = whole.groupBy("n_turns", "h1", "h2").agg(F.min("conv_id").alias("conv_id"))
    inner = hashed.join(whole.select("conv_id", "n_turns"), "conv_id").where(F.col("position") < F.col("n_turns"))
    continued = inner.select(F.col("position").alias("n_turns"), "h1", "h2").distinct()
    return distinct.join(continued, ["n_turns", "h1", "h2"], "left_anti").select("conv_id", "n_turns")


def render(role: Column, text: Column, template: str = TEMPLATE) -> Column:
    """A turn in the chat template; markers inside the turn's own text are broken up."""
    before, rest = template.split("{role}")
    between, after = rest.split("{text}")
    own = [F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("< |")) for c in (role, text)]
    return F.concat(F.lit(before), own[0], F.lit(between), own[1], F.lit(after))


def format_conversations(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``conv_id``, ``n_turns`` and the rendered ``text`` of every maximal conversation."""
    turns = rows.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull()).distinct()
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = materialize(turns.withColumn("position", F.row_number().over(ordered)))
    kept = maximal_conversations(placed)
    shown = placed.join(kept, "conv_id").select("conv_id", "n_turns", "position", render(F.col("role"), F.col("text"), template).alias("shown"))
    parts = F.array_sort(F.collect_list(F.struct("position", "shown")))
    return shown.groupBy("conv_id", "n_turns").agg(F.array_join(parts["shown"], "").alias("text"))


def training_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal logged conversation as one text in the chat template."""
    return format_conversations(read_table(spark, tables_dir, "conversations"))
