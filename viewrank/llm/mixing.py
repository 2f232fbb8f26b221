"""Mixing sources to target weights by repeating and dropping whole documents.

Sources get weights, the weights share a word budget, and each document is
repeated at its source's rate: ``floor(rate)`` copies, plus one more with a
probability equal to the fraction, drawn from a hash of the document's id.  The
draw depends on nothing else, so a rerun or a retried task takes the same copies.

All steps are DataFrame expressions.  The only grouping is a map-side combined
sum per source, so a source that holds most of the corpus costs one row per task.
The table of sources (one row each) is ordered in one task.

Defined results: a null text has no words; a null source is a source of its own,
ordered last; a source without words has target 0 and its documents are not
taken; an empty table gives an empty mix.  Other columns pass through; helper columns start with ``_mix``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)  # by position of the source in code-point order, repeating
BUDGET = 1.5  # words in the mix, as a share of all words
MAX_RATE = 2.0  # most times a source's words may be repeated
DRAW_SEED = 20_260_228


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_rate: float = MAX_RATE,
) -> DataFrame:
    """``_mix_source, source_size, target`` from rows of ``_mix_source, _mix_size``.

    The budget is shared by weight; a share above ``max_rate`` times its source is
    cut there and the excess shared again.  The fixed point gives every uncut
    source the same words per weight, the *level*: sources are cut in order of
    the level at which they fill up, so running sums over that order find it.
    """
    totals = sizes.groupBy("_mix_source").agg(F.sum("_mix_size").alias("source_size"))
    place = Window.orderBy(F.col("_mix_source").asc_nulls_last())
    by_fill = Window.orderBy("_mix_full", F.col("_mix_source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        ((F.row_number().over(place) - 1) % len(weights) + 1).cast("int"),
    )
    levels = (
        totals.withColumn("_mix_weight", weight)
        .withColumn("_mix_cap", F.col("source_size") * F.lit(float(max_rate)))
        .withColumn("_mix_full", F.col("_mix_cap") / F.col("_mix_weight"))
        .withColumn("_mix_fills", F.row_number().over(by_fill))
        .withColumn("_mix_budget", F.sum("source_size").over(everything) * F.lit(float(budget)))
        .withColumn(
            "_mix_level",
            (F.col("_mix_budget") - F.coalesce(F.sum("_mix_cap").over(before), F.lit(0.0)))
            / F.sum("_mix_weight").over(onward),
        )
        # the first source that does not fill up at its level sets everyone's level
        .withColumn(
            "_mix_level",
            F.min(F.when(F.col("_mix_level") <= F.col("_mix_full"), F.struct("_mix_fills", "_mix_level")))
            .over(everything)
            .getField("_mix_level"),
        )
    )
    target = F.least(F.col("_mix_cap"), F.coalesce(F.col("_mix_level") * F.col("_mix_weight"), F.col("_mix_cap")))
    return levels.select("_mix_source", "source_size", target.alias("target"))


def mix_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: Sequence[float] = WEIGHTS,
    budget: float = BUDGET,
    max_rate: float = MAX_RATE,
    seed: int = DRAW_SEED,
) -> DataFrame:
    """``docs`` with ``_mix_size, _mix_source_size, _mix_target, _mix_copies``."""
    sized = docs.withColumn("_mix_size", word_count(F.col(text_col)))
    sources = source_targets(
        sized.select(F.col(source_col).alias("_mix_source"), "_mix_size"), weights, budget, max_rate
    ).withColumnsRenamed({"source_size": "_mix_source_size", "target": "_mix_target"})
    rate = F.when(F.col("_mix_source_size") > 0, F.col("_mix_target") / F.col("_mix_source_size")).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    copies = F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")
    return (
        sized.join(sources, sized[source_col].eqNullSafe(sources["_mix_source"]))
        .withColumn("_mix_copies", copies)
        .drop("_mix_source")
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as its rate says, columns unchanged."""
    copies = mix_copies(docs, **options).where("_mix_copies > 0")
    repeated = copies.withColumn("_mix_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_mix_copies"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
