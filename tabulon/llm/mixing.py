"""Mixing of sources to target weights by Efraimidis-Spirakis sampling.

Each source gets a budget of words. A budget above the source's size takes whole epochs first:
every document once, twice or more. The rest is a weighted sample without replacement: each
document draws an exponential key, divided by its quality weight, and the documents with the
smallest keys are taken until their sizes sum to the rest of the budget.

No source is ever sorted as a whole. Sizes are summed per source and slice of the key range,
the slice in which the budget ends is found, and only that slice is sorted. The outcome is one
cut-off key per source; documents are then chosen where they lie, without a shuffle of texts.
Keys come from a hash of the row, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage
from .words import text_or_empty, word_count

MAX_EPOCHS = 3
SLICES = 4096


def quality_weight(text: Column) -> Column:
    """0.1 to 1: the share of a text's characters that aren't symbols or digits."""
    plain = F.length(F.translate(text, "#*$%&|<>{}[]=_~^\\0123456789", ""))
    return F.greatest(F.lit(0.1), F.coalesce(F.try_divide(plain, F.length(text)), F.lit(0.1)))


def with_keys(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
              weight: Column | None = None) -> DataFrame:
    """``row, doc_id, source, size, key``: size in words (null text: 0) and the sampling key.

    The key is mapped from (0, infinity) to (0, 1), which keeps its order and spreads it
    evenly enough to be sliced. ``weight`` defaults to ``quality_weight`` of the text.
    """
    inner = docs.select(F.struct("*").alias("row"), F.col(doc_id).alias("doc_id"),
                        F.col(source).cast("string").alias("source"), F.col(text).alias("text"),
                        (quality_weight(text_or_empty(text)) if weight is None else weight).alias("weight"))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) + 0.5) / float(2 ** 53)
    return inner.select("row", "doc_id", "source", word_count(text_or_empty("text")).alias("size"),
                        (1 - F.pow(uniform, 1 / F.col("weight"))).alias("key"))


def repeating_weights(sizes: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Give the sources, by name and null last, the ``weights`` in turn. One row per source."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), place % len(weights)))


def fill_targets(weighted: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``: the words each source should give, by ``weight`` and ``source_size``.

    Targets sum to the words of all sources. None exceeds ``max_epochs`` times its source; the
    excess goes to the others by weight. Only sums reach the driver: each pass raises the words
    per unit of weight until no further source hits its limit.
    """
    limit, weight = max_epochs * F.col("source_size"), F.col("weight")
    total = weighted.agg(F.sum("source_size")).first()[0] or 0
    rate, last = 0.0, -1.0
    while rate != last:
        full = limit < rate * weight
        held = weighted.agg(F.sum(F.when(full, limit).otherwise(0)).alias("limits"),
                            F.sum(F.when(full, 0.0).otherwise(weight)).alias("open")).first()
        last, rate = rate, max(rate, (total - held.limits) / held.open if held.open else rate)
    return weighted.withColumn("target", F.least(limit.cast("double"), rate * weight))


def plan_mix(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """``source, source_size, target, epochs, cut``: take each document ``epochs`` times, and once
    more if its key is at most ``cut``. The last document counts when that ends nearer the target.
    """
    size = F.col("source_size")
    goals = targets.select(
        F.col("source").alias("goal"), size, "target",
        F.when(size > 0, F.floor(F.col("target") / size)).otherwise(0).cast("int").alias("epochs")
    ).withColumn("rest", F.col("target") - F.col("epochs") * size)
    goals = stage(goals, "mix-goals")
    sliced = keyed.withColumn("slice", F.floor(F.col("key") * SLICES).cast("int"))
    until = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sums = (sliced.groupBy("source", "slice").agg(F.sum("size").alias("words"))
            .withColumn("before", F.coalesce(F.sum("words").over(until), F.lit(0))))
    last = (sums.join(goals, F.col("source").eqNullSafe(F.col("goal")))
            .where((F.col("before") < F.col("rest")) & (F.col("before") + F.col("words") >= F.col("rest")))
            .select("goal", F.col("slice").alias("last_slice"), "before", "rest"))
    last = stage(last, "mix-slices")
    running = F.sum("size").over(Window.partitionBy("goal").orderBy("key", "doc_id"))
    cut = (sliced.join(last, F.col("source").eqNullSafe(F.col("goal")) & (F.col("slice") == F.col("last_slice")))
           .withColumn("to", F.col("before") + running)
           .where(F.col("to") - F.col("size") / 2 <= F.col("rest"))
           .groupBy("goal").agg(F.max("key").alias("cut")))
    # Where even the slice's first document is too much, the cut lies at the slice's lower edge.
    edge = last.select(F.col("goal").alias("edge_goal"), (F.col("last_slice") / SLICES).alias("edge"))
    return (goals.join(edge, F.col("goal").eqNullSafe(F.col("edge_goal")), "left")
            .join(cut.withColumnRenamed("goal", "cut_goal"),
                  F.col("goal").eqNullSafe(F.col("cut_goal")), "left")
            .select(F.col("goal").alias("source"), "source_size", "target", "epochs",
                    F.coalesce("cut", "edge", F.lit(-1.0)).alias("cut")))


def mixing_plan(keyed: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``plan_mix`` for sources that take ``weights`` in turn, stored. Reads ``keyed`` three times."""
    sizes = stage(keyed.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    weighted = stage(repeating_weights(sizes, weights), "source-weights")
    return stage(plan_mix(keyed, fill_targets(weighted, max_epochs)), "mix-plan")


def apply_plan(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """``keyed`` with ``source_size``, ``target`` and ``copies``, the times a document is taken.

    Documents without a source form a source of their own. Empty documents cost nothing and
    follow the same rule; an empty table gives an empty table.
    """
    plan = plan.withColumnRenamed("source", "planned")
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("planned")))
            .withColumn("copies", F.col("epochs") + (F.col("key") <= F.col("cut")).cast("int"))
            .drop("planned", "epochs", "cut"))


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    source: str = "source", weights: tuple[float, ...] = (5.0, 2.0, 1.0),
                    max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row for each time a document is taken."""
    keyed = with_keys(docs, doc_id, text, source)
    plan = mixing_plan(stage(keyed.drop("row"), "mix-keys"), weights, max_epochs)
    return (apply_plan(keyed, plan).where("copies > 0")
            .select("row", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("row.*"))
