"""Mix the sources of a corpus to target weights by weighted fair queueing.

Every source's documents are shuffled by a hash and queue up in that order. A
document's virtual finish time is the number of its source's words up to and
including it, divided by the source's target. The mix serves documents in the
order of finish times until the budget is spent, so at every moment each source
has been served in proportion to its target. A source whose target exceeds its
size is served again from the start, up to ``max_epochs`` times.

Running sums never pass through one task: a source's documents fall into
``2**bucket_bits`` slices of the hash order; slice sums are added up first, and
windows then run inside a slice. Choose ``bucket_bits`` so that a slice of the
largest source fits a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bazaarlens.llm.text import count_words, documents
from bazaarlens.session import stored

#: Relative weights, dealt in turn to the sources in code point order.
SOURCE_WEIGHTS = (5, 2, 1)


def cycle_weights(sources: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS) -> Column:
    """Weights dealt in turn to sources in code point order, a null source last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                        (place % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, budget_share: float, max_epochs: int) -> DataFrame:
    """Split a budget over sources by weight, none above ``max_epochs`` times its size.

    ``sizes`` has one row per source: source, source_size, weight. What a capped
    source can't take is shared again by weight. With the sources sorted by how
    soon they fill up, the ones before some place are capped, and the rest get
    the same amount per unit of weight; one pass finds that place. The table has
    one row per source, so its order fits a single task. Sources without words
    get a target of 0.
    """
    cap = (F.col("source_size") * max_epochs).cast("double")
    order = Window.orderBy(F.col("_cap") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(1))
    level = (F.col("_budget") - F.col("_capped")) / F.col("_rest")
    ranked = sizes.withColumn("_cap", cap).withColumns({
        "_budget": F.sum("source_size").over(everything) * budget_share,
        "_capped": F.coalesce(F.sum("_cap").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0.0)),
        "_rest": F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing)),
    }).withColumn("_level", F.when(level * F.col("weight") <= F.col("_cap"), level))
    shared = F.max("_level").over(everything)
    return ranked.withColumn("target", F.least(
        F.col("_cap"), F.coalesce(shared * F.col("weight"), F.col("_cap")))) \
        .select("source", "source_size", "target")


def mix_sources(sized: DataFrame, weight: Column | None = None, budget_share: float = 1.5,
                max_epochs: int = 2, bucket_bits: int = 12, time_steps: int = 1 << 16) -> DataFrame:
    """How many times the mix serves each document, and when.

    ``sized`` has the columns source and size (words) and ``key``, a hash that
    shuffles the documents; further columns pass through. ``weight`` is computed
    on a table with one row per source and defaults to :func:`cycle_weights`.
    Adds source_size, target, times (0 to ``max_epochs``) and finish_times, one for
    each time served: sorted by them, all sources keep their shares throughout. The
    budget is spent near time 1. Equal rows are separate documents; a document without words is never served, and an empty
    table gives an empty result. Columns with the names of the added ones are replaced.
    """
    sized = sized.drop("source_size", "target", "times", "finish_times")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    sizes = sizes.withColumn("weight", cycle_weights(sizes) if weight is None else weight)
    targets = source_targets(sizes, budget_share, max_epochs)

    sliced = sized.withColumn("_slice", F.shiftrightunsigned("key", 64 - bucket_bits))
    ahead = Window.partitionBy("source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sliced.groupBy("source", "_slice").agg(F.sum("size").alias("_sum")).select(
        "source", "_slice", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy("source", "_slice").orderBy("key", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    queued = sliced.withColumn("_inside", F.sum("size").over(inside)).alias("d").join(
        slices.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))
        & (F.col("d._slice") == F.col("s._slice"))).join(
        targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source"))).select(
        "d.*", "t.source_size", "t.target", (F.col("s._ahead") + F.col("d._inside")).alias("_served"))

    # Every epoch is one more arrival, a full source later. At time 1 all sources
    # have just reached their targets and the budget is spent.
    finish = [F.try_divide(F.col("_served") + F.col("source_size") * epoch, F.col("target"))
              for epoch in range(max_epochs)]
    # Steps get longer after that, so few are left for large sources with small targets.
    steps = [F.floor(F.when(time > 1, 1 + F.log(time)).otherwise(time) * time_steps) for time in finish]
    per_step = queued.where(F.col("size") > 0).select("size", F.explode(F.array(*steps)).alias("step")) \
        .groupBy("step").agg(F.sum("size").alias("words"))
    before = F.sum("words").over(Window.orderBy("step")) - F.col("words")
    budget = targets.agg(F.sum("target")).scalar()
    # The last step served is the one in which the budget runs out.
    last = per_step.select("step", before.alias("before")).where(F.col("before") < budget - 0.5) \
        .agg(F.max("step")).scalar()
    times = sum((F.when(step <= last, 1).otherwise(0) for step in steps), F.lit(0))
    return queued.withColumn("times", F.when(F.col("size") > 0, times).otherwise(0)) \
        .withColumn("finish_times", F.slice(F.array(*finish), F.lit(1), F.col("times"))) \
        .drop("_slice", "_inside", "_served")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents; per document: its words, its source's words and target, words taken."""
    sized = stored(documents(spark, tables_dir).select(
        "doc_id", "source", count_words(F.col("text")).alias("size"),
        F.xxhash64("doc_id", F.lit("mix")).alias("key")), "mix")
    return mix_sources(sized).select("doc_id", "size", "source_size", "target",
                                     (F.col("size") * F.col("times")).alias("taken"))
