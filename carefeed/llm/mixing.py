"""Mixing sources to target weights by Pareto order sampling.

Targets come from water filling: sources share the corpus by weight, none above
``max_copies`` times its own size. Within a source, documents with a higher
preference get more of the target, again by water filling. That gives each
document an expected number of copies: the whole part is certain, and the
fraction is its chance of one more. Pareto order sampling (Rosén 1997) turns
the chances into a sample of fixed size: documents are ranked by their random
odds divided by their inclusion odds, and the first ones that fill the source's
remaining words are taken.

The rank's cut is found in a histogram of 65,536 steps per source, so no
source's documents are sorted in one place, however large it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carefeed.llm.frames import pack, saved, uniform

RANK_STEPS = 1 << 16


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def water_fill(groups: DataFrame, within: list[str], amount: Column, max_copies: float) -> DataFrame:
    """Adds ``share``: ``amount`` split over the rows by ``weight``, none above max_copies * size.

    What a full group cannot take is shared again among the others. Groups fill in
    the order of capacity to weight, so the final level is the highest of the levels
    reached when the groups before each one are taken as full.
    """
    capacity = F.col("size") * F.lit(float(max_copies))
    inside = Window.partitionBy(*(within or [F.lit(0)]))
    filling = inside.orderBy(capacity / F.col("weight"), "weight")
    full = F.coalesce(F.sum(capacity).over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    left = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    reached = groups.withColumn("level", (amount - full) / left)
    level = F.max("level").over(inside)
    return reached.withColumn("share", F.least(capacity, level * F.col("weight"))).drop("level")


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    size: Column,
    preference: Column | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """``documents`` with ``size``, ``source_size``, ``target`` and the ``copies`` the mix takes.

    ``weights`` has one row per source: ``source`` and a positive ``weight``. The
    targets of all sources add up to the size of the corpus. ``preference`` is a
    positive number with few distinct values; documents with twice the preference
    get twice the copies, up to ``max_copies``. By default all are alike.

    A null source is a source of its own; a source without a weight is an error.
    Null preferences count as 1. Documents of size 0 may be taken or not. Equal
    rows are taken alike, so many equal rows move a source's total together. An
    empty table stays empty, and input columns named like the four added are replaced.
    """
    outputs = ("size", "source_size", "target", "copies")
    liking = F.lit(1.0) if preference is None else F.coalesce(preference.cast("double"), F.lit(1.0))
    draw = uniform(*[F.col(f"`{c}`") for c in documents.columns], seed=seed)
    measured = pack(documents, outputs, source=F.col("source"), size=size, liking=liking, draw=draw)
    facts = saved(measured.drop("row"), "mix-sizes")

    groups = facts.groupBy("source", "liking").agg(F.sum("size").alias("size"))
    sources = groups.groupBy("source").agg(F.sum("size").alias("size"))
    weighed = sources.alias("s").join(weights.alias("w"), F.expr("s.source <=> w.source"), "left").select(
        "s.source", "size", F.coalesce("weight", F.raise_error(F.lit("a source has no weight"))).alias("weight")
    )
    corpus = F.sum("size").over(Window.partitionBy(F.lit(0)))
    targets = water_fill(weighed, [], corpus, max_copies).select(
        "source", F.col("size").alias("source_size"), F.col("share").alias("target")
    )
    preferred = groups.alias("g").join(targets.alias("t"), F.expr("g.source <=> t.source")).select(
        "g.source", "liking", "size", "source_size", "target", (F.col("size") * F.col("liking")).alias("weight")
    )
    preferred = preferred.withColumn("weight", F.greatest("weight", F.lit(1e-9)))
    expected = F.when(F.col("size") > 0, F.round(F.col("share") / F.col("size"), 9)).otherwise(F.lit(0.0))
    plan = water_fill(preferred, ["source"], F.col("target"), max_copies).select(
        "source", "liking", "size", "source_size", "target", expected.alias("expected")
    )
    plan = saved(plan.withColumn("chance", F.col("expected") - F.floor("expected")), "mix-plan")

    def planned(rows: DataFrame) -> DataFrame:
        # Pareto rank q = odds(draw) / odds(chance), held as q / (1 + q) in steps.
        chance, draw = F.col("chance"), F.col("draw")
        against = draw * (1 - chance)
        rank = F.floor(against / (against + (1 - draw) * chance) * RANK_STEPS)
        on = F.expr("d.source <=> p.source AND d.liking = p.liking")
        return rows.alias("d").join(plan.drop("size").alias("p"), on).select(
            "d.*", "source_size", "target", "expected", "chance", rank.alias("rank")
        )

    left_over = plan.groupBy("source").agg(F.sum(F.col("chance") * F.col("size")).alias("left_over"))
    steps = planned(facts).filter("chance > 0").groupBy("source", "rank").agg(F.sum("size").alias("size"))
    taken = F.sum("size").over(Window.partitionBy("source").orderBy("rank")) - F.col("size") / 2
    cuts = (
        steps.withColumn("taken", taken)
        .alias("s")
        .join(left_over.alias("l"), F.expr("s.source <=> l.source"))
        .filter("taken <= left_over")
        .groupBy("s.source")
        .agg(F.max("rank").alias("cut"))
    )
    cuts = saved(cuts, "mix-cuts")
    extra = F.coalesce((F.col("chance") > 0) & (F.col("rank") <= F.col("cut")), F.lit(False)).cast("long")
    return (
        planned(measured)
        .alias("m")
        .join(cuts.alias("c"), F.expr("m.source <=> c.source"), "left")
        .select("row.*", "m.size", "source_size", "target", (F.floor("expected") + extra).alias("copies"))
    )


def repeating_weights(documents: DataFrame, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """One weight per source: ``cycle``, repeated over the sources in code-point order, null last."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    place = F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), place + 1)
    return documents.select("source").distinct().select("source", weight.alias("weight"))
