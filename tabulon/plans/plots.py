"""Jobs over the forest plot survey (``cover_plots``) and its cover-type lookup.

Every job takes ``(spark, data_dir)``. Profiles are single aggregations over one scan; the
lookup joins see either the 9-row lookup (which the planner broadcasts from its file
size) or per-code aggregates. Nothing here groups rows of one key into one task: the
per-key statistics used (counts, means, moments, exact percentiles over integer values,
approximate percentiles) all merge partial results computed before the shuffle, so the
dominant cover type or area costs no more than any other.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import profile
from ..operators.relational import whole_number_key
from ..session import stage
from ..sources.sinks import publish_table, publish_view
from ..sources.text import inline_table
from ..sources.tables import (COVER_PLOTS, COVER_TYPES, PLOT_COLUMNS, PLOTS_SCHEMA,
                              TERRAIN_FEATURES, read_table)

log = logging.getLogger(__name__)

# The survey's fixed profiling question: plots at or above this elevation (metres) ...
ELEVATION_THRESHOLD = 2749.32
# ... whose cover code is one of these.
COVER_CODES = [1, 2]


def _plots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COVER_PLOTS)


def _cover_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, COVER_TYPES)


def normalised_area(col: str = "wilderness_area") -> Column:
    """Wilderness area with surrounding blanks removed and lower-cased; null stays null."""
    return F.lower(F.trim(F.col(col)))


def _high_elevation() -> Column:
    return F.col("elevation") >= F.lit(ELEVATION_THRESHOLD)


def _in_cover_codes() -> Column:
    return F.col("cover_type").isin(COVER_CODES)


def typed_plots(raw: DataFrame) -> DataFrame:
    """Plot rows in the declared plots schema (column order and types)."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name)
                        for f in PLOTS_SCHEMA.fields])


PLOTS_TABLE = "plots"


def plots_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the survey into the ``plots`` table (replaced on every run), every row kept,
    and return the stored table. The table's schema is logged and its schema report
    (position, name, type, null count) is published as the session view
    ``plots_schema``."""
    typed = typed_plots(_plots(spark, data_dir))
    stored = publish_table(typed, PLOTS_TABLE)
    log.info("plots schema:\n%s", stored.schema.treeString())
    publish_view(profile.schema_report(stored), "plots_schema")
    return stored


def plots_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of the plots table."""
    return profile.table_shape(_plots(spark, data_dir))


def plots_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name, type and null count of every column of the plots table."""
    return profile.schema_report(typed_plots(_plots(spark, data_dir)))


def elevation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum, maximum, mean, sample deviation and range of elevation."""
    return profile.summary_stats(_plots(spark, data_dir), "elevation")


def elevation_cover_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plots at or above the threshold elevation whose cover code is 1 or 2."""
    return profile.count_where(_plots(spark, data_dir), _high_elevation() & _in_cover_codes())


def elevation_share_of_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of all plots that are high and of cover code 1 or 2."""
    return profile.percent_of_total(_plots(spark, data_dir),
                                    _high_elevation() & _in_cover_codes())


def elevation_share_within_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of cover-code-1-or-2 plots that are high."""
    return profile.percent_within(_plots(spark, data_dir), _high_elevation(), _in_cover_codes())


def survey_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profiling figures of the survey in one row, from a single aggregation."""
    plots = _plots(spark, data_dir)
    match = _high_elevation() & _in_cover_codes()
    stats = profile.summary_columns("elevation")
    names = ["min_elevation", "max_elevation", "mean_elevation", "sd_elevation",
             "range_elevation"]
    return plots.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(plots.columns)).cast("int").alias("columns"),
        *[s.alias(n) for s, n in zip(stats, names)],
        F.count_if(match).alias("matched"),
        profile.percent_of_total_column(match).alias("percent_of_all"),
        profile.percent_within_column(_high_elevation(), _in_cover_codes())
        .alias("percent_within_cover"),
    )


def wilderness_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plots per wilderness area value exactly as stored (null is its own value)."""
    return profile.category_distribution(_plots(spark, data_dir), "wilderness_area", "plots")


def cover_label_elevation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean elevation per cover code, shown by the code's label from the lookup."""
    return profile.labelled_average(
        _plots(spark, data_dir).select("cover_type", "elevation"),
        _cover_types(spark, data_dir), "cover_type", "cover_type_key", "cover_type_label",
        "elevation", "avg_elevation")


def _numeric_cover_keys(cover_types: DataFrame) -> DataFrame:
    """Lookup keys that read as whole numbers, as ``cover_type INT``."""
    return (cover_types.select(whole_number_key("cover_type_key", "int").alias("cover_type"))
            .where(F.col("cover_type").isNotNull()).distinct())


def unmatched_cover_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cover codes of plots (null included) that no lookup key names, with plot counts."""
    counts = _plots(spark, data_dir).groupBy("cover_type").agg(
        F.count(F.lit(1)).alias("plots"))
    return counts.join(_numeric_cover_keys(_cover_types(spark, data_dir)),
                       "cover_type", "left_anti")


def elevation_by_area_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plots and mean elevation per (area, cover type), per area, and in total.

    One ``rollup``; ``grouping_id`` tells subtotal rows from groups whose key is null.
    """
    plots = _plots(spark, data_dir).select(
        normalised_area().alias("area"), "cover_type", "elevation")
    rolled = plots.rollup("area", "cover_type").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("plots"),
        F.avg("elevation").alias("avg_elevation"))
    level = (F.when(F.col("_g") == 0, F.lit("pair"))
             .when(F.col("_g") == 1, F.lit("area"))
             .otherwise(F.lit("total")))
    found = rolled.select(level.alias("level"), "area", "cover_type", "plots", "avg_elevation")
    # A rollup of no rows has no total; a plain aggregate has one.
    empty = plots.limit(1).agg(F.count(F.lit(1)).alias("plots")).where("plots = 0").select(
        F.lit("total").alias("level"), F.lit(None).cast("string").alias("area"),
        F.lit(None).cast("int").alias("cover_type"), "plots", F.lit(None).cast("double").alias("avg_elevation"))
    return found.union(empty)


def elevation_histogram(spark: SparkSession, data_dir: str, width: int = 100) -> DataFrame:
    """Plots per ``width``-metre elevation band (band start = floor to a multiple)."""
    e = F.col("elevation")
    start = (e - F.pmod(e, F.lit(width))).cast("int")
    return (_plots(spark, data_dir).where(e.isNotNull())
            .groupBy(start.alias("bin_start")).agg(F.count(F.lit(1)).alias("plots")))


def cover_area_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plots per (normalised area, cover type) and each pair's share of its area."""
    pairs = (_plots(spark, data_dir)
             .groupBy(normalised_area().alias("area"), "cover_type")
             .agg(F.count(F.lit(1)).alias("plots")))
    area_total = F.sum("plots").over(Window.partitionBy("area"))
    return pairs.withColumn("share", F.col("plots") / area_total)


def elevation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and median of elevation per cover type (linear interpolation).

    ``percentile`` keeps one counter per distinct value, so its state is bounded by the
    range of elevations, not by the number of plots, and merges across tasks.
    """
    q = F.percentile("elevation", [0.25, 0.5, 0.75])
    return (_plots(spark, data_dir).where(F.col("elevation").isNotNull())
            .groupBy("cover_type")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("cover_type", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def elevation_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median and population skewness of each numeric feature, from one scan."""
    plots = _plots(spark, data_dir)
    aggs = []
    for i, c in enumerate(TERRAIN_FEATURES):
        aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"mean{i}"),
                 F.percentile(c, 0.5).alias(f"median{i}"), F.skewness(c).alias(f"skew{i}")]
    one_row = plots.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").alias("n"),
                 F.col(f"mean{i}").alias("mean"), F.col(f"median{i}").alias("median"),
                 F.col(f"skew{i}").alias("skewness"))
        for i, c in enumerate(TERRAIN_FEATURES)])
    skew = F.col("skewness")
    return one_row.select(F.inline(rows)).select(
        "feature", "n", "mean", "median",
        F.when(F.isnan(skew), F.lit(None)).otherwise(skew).alias("skewness"),
        (F.col("mean") > F.col("median")).alias("mean_above_median"))


def cover_area_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Between-group share of elevation variance (eta squared) for area, soil and cover.

    One scan: each row is expanded into one (attribute, value) pair per attribute, groups
    are summarised by count, mean and within-group sum of squares (numerically stable
    moments), and the per-attribute decomposition runs over those few group rows.
    """
    plots = _plots(spark, data_dir).where(F.col("elevation").isNotNull())
    pairs = F.array(
        F.struct(F.lit("wilderness_area").alias("attribute"),
                 normalised_area().alias("value")),
        F.struct(F.lit("soil_type").alias("attribute"), F.col("soil_type").alias("value")),
        F.struct(F.lit("cover_type").alias("attribute"),
                 F.col("cover_type").cast("string").alias("value")))
    expanded = plots.select("elevation", F.inline(pairs)).where(F.col("value").isNotNull())
    groups = expanded.groupBy("attribute", "value").agg(
        F.count(F.lit(1)).alias("n_g"), F.avg("elevation").alias("mean_g"),
        (F.var_pop("elevation") * F.count(F.lit(1))).alias("ss_g"))
    per_attr = Window.partitionBy("attribute")
    grand = F.sum(F.col("n_g") * F.col("mean_g")).over(per_attr) / F.sum("n_g").over(per_attr)
    with_grand = groups.withColumn("_mean", grand)
    between_g = F.col("n_g") * F.pow(F.col("mean_g") - F.col("_mean"), 2)
    summary = with_grand.groupBy("attribute").agg(
        F.count(F.lit(1)).alias("groups"),
        F.sum("n_g").alias("rows"),
        F.sum(between_g).alias("_between"),
        F.sum(F.col("ss_g") + between_g).alias("_total"))
    eta = F.when(F.col("_total") != 0, F.col("_between") / F.col("_total"))
    # An attribute without any value still gets its row.
    names = inline_table(spark, [("wilderness_area",), ("soil_type",), ("cover_type",)], "attribute string")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return names.join(summary, "attribute", "left").select(
        "attribute", zero("groups"), zero("rows"), eta.alias("eta_squared"))


def approx_elevation_quantiles(spark: SparkSession, data_dir: str,
                               accuracy: int = 10000) -> DataFrame:
    """Approximate elevation deciles per cover type; rank error at most 1/accuracy.

    Uses Spark's mergeable quantile summaries, so memory per group is bounded.
    """
    ps = [round(0.1 * i, 1) for i in range(1, 10)]
    q = F.percentile_approx("elevation", ps, accuracy)
    per_type = (_plots(spark, data_dir).where(F.col("elevation").isNotNull())
                .groupBy("cover_type").agg(q.alias("_q")))
    p_arr = F.array(*[F.lit(p) for p in ps])
    return per_type.select("cover_type", F.inline(F.arrays_zip(p_arr.alias("p"),
                                                               F.col("_q").alias("q"))))


def plots_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plot rows over all columns (nulls equal to nulls)."""
    return typed_plots(_plots(spark, data_dir)).distinct()


def stratified_plot_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1,
                           seed: int = 42) -> DataFrame:
    """Each plot row chosen independently with probability ``fraction``; a fixed seed
    makes reruns equal. Independent choice gives every cover type (null included) about
    ``fraction`` of its rows."""
    return typed_plots(_plots(spark, data_dir)).sample(
        withReplacement=False, fraction=fraction, seed=seed)


# Plot checks, in order; the first failing one is the row's reason.
PLOT_CHECKS = ["elevation", "aspect", "hillshade", "cover_type"]

PLOTS_VALID_TABLE = "plots_valid"
PLOTS_QUARANTINE_TABLE = "plots_quarantine"


def classify_plots(plots: DataFrame, cover_types: DataFrame) -> DataFrame:
    """Distinct plot rows with ``reason`` = the first failing check, null when valid."""
    keys = _numeric_cover_keys(cover_types).withColumn("_known", F.lit(True))
    joined = plots.join(keys, "cover_type", "left").select(*PLOT_COLUMNS, "_known")
    shade_bad = F.lit(False)
    for c in ("hillshade_9am", "hillshade_noon", "hillshade_3pm"):
        shade_bad = shade_bad | F.col(c).isNull() | ~F.col(c).between(0, 254)
    reason = (F.when(F.col("elevation").isNull() | (F.col("elevation") < 0), F.lit("elevation"))
              .when(F.col("aspect").isNull() | ~F.col("aspect").between(0, 359), F.lit("aspect"))
              .when(shade_bad, F.lit("hillshade"))
              .when(F.col("cover_type").isNull() | F.col("_known").isNull(), F.lit("cover_type")))
    return joined.select(*PLOT_COLUMNS, reason.alias("reason"))


def plots_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check distinct plot rows; write passing rows to ``plots_valid`` and failing rows
    with their reason to ``plots_quarantine``; return ``plot_id, reason`` of failures."""
    staged = stage(classify_plots(plots_dedup(spark, data_dir), _cover_types(spark, data_dir)),
                   "plots-classified")
    publish_table(staged.where(F.col("reason").isNull()).drop("reason"), PLOTS_VALID_TABLE)
    quarantined = publish_table(staged.where(F.col("reason").isNotNull()),
                                PLOTS_QUARANTINE_TABLE)
    return quarantined.select("plot_id", "reason")


def valid_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plot rows that pass every check (computed, no tables written)."""
    classified = classify_plots(plots_dedup(spark, data_dir), _cover_types(spark, data_dir))
    return classified.where(F.col("reason").isNull()).drop("reason")
