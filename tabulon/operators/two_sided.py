"""Values for the two sides of a network, found together: raters and films, users and addresses.

Each link joins one ``u`` and one ``m``. Every node's value depends on those of its neighbours:

    (links of u + penalty) * a[u] + coupling * (sum of b over the neighbours of u) = f[u]

and likewise for ``b``. For given ``b`` every ``a`` is known at once, so only ``b`` has to be found. Its
equations are solved by conjugate gradients: each round sums over the links twice, once for each ``u``
and once for each ``m``, and only a few sums reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import stage


def _apart(values: DataFrame) -> DataFrame:
    """``values`` to join in parts. A broadcast would pass the values of all nodes through the driver, several times a round."""
    return values.hint("shuffle_hash")


def _sums(links: DataFrame, of: str, values: DataFrame, value: str, by: str) -> DataFrame:
    """``by, s``: per ``by`` the sum of what ``values`` has for the neighbours of kind ``of``."""
    return links.join(_apart(values.select(of, F.col(value).alias("_v"))), of).groupBy(by).agg(F.sum("_v").alias("s"))


def solve(links: DataFrame, of_u: DataFrame, of_m: DataFrame, penalty: float, coupling: float,
          close: Callable[[float, float], bool]) -> tuple[DataFrame, DataFrame]:
    """``u, value`` and ``m, value`` for ``links`` (``u, m``, each pair once).

    ``of_u`` holds ``u, n, f`` and ``of_m`` holds ``m, n, f``, n being the number of links. Rounds go on
    until ``close(remainder, least)`` holds for the length of what the equations of ``b`` leave unexplained and
    the smallest value in ``b``.
    """
    def own(f: str, s: str):
        return (F.col(f) - coupling * F.col(s)) / (F.col("n") + penalty)

    # What is left of f once every u has its best value for b = 0.
    best = of_u.select("u", (F.col("f") / (F.col("n") + penalty)).alias("part"))
    scaled = F.col("r") / (F.col("n") + penalty)
    state = stage(_apart(of_m).join(_sums(links, "u", best, "part", "m"), "m").select(
        "m", "n", F.lit(0.0).alias("value"), (F.col("f") - coupling * F.col("s")).alias("r")).withColumn("p", scaled), "network-state")
    remainder, step = state.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * scaled)).first()
    least = 0.0
    while remainder and not close(math.sqrt(remainder), least):
        through = _sums(links, "m", state, "p", "u").join(_apart(of_u.select("u", "n")), "u").select(
            "u", (F.col("s") / (F.col("n") + penalty)).alias("part"))
        q = (F.col("n") + penalty) * F.col("p") - coupling ** 2 * F.col("s")
        applied = stage(_apart(state).join(_sums(links, "u", through, "part", "m"), "m").withColumn("q", q).drop("s"), "network-step")
        length = step / applied.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = applied.withColumns({"value": F.col("value") + length * F.col("p"), "r": F.col("r") - length * F.col("q")})
        remainder, after, least = moved.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * scaled), F.min("value")).first()
        state = stage(moved.withColumn("p", scaled + after / step * F.col("p")).drop("q"), "network-state")
        step = after
    found = _apart(of_u).join(_sums(links, "m", state, "value", "u"), "u").select("u", own("f", "s").alias("value"))
    return found, state.select("m", "value")


def fit_offsets(rows: DataFrame, u: str, m: str, value: str, penalty: float = 5.0,
                error: float = 1e-4) -> tuple[float, DataFrame]:
    """The mean of all values, and ``m, rows, average, offset``: one row for each ``m``.

    A row's value is explained as ``mean + a[u] + b[m]``, so that a harsh rater doesn't lower a film's offset
    ``b``. The offsets minimise the squared errors plus ``penalty`` times their own squares. Rows must be
    unique per (u, m). Offsets are at most ``error`` from the exact solution, as the equations' smallest
    eigenvalue is at least ``penalty``.
    """
    rows = stage(rows.select(F.col(u).alias("u"), F.col(m).alias("m"), F.col(value).cast("double").alias("v")), "offset-rows")
    mean = rows.agg(F.avg("v")).first()[0] or 0.0
    beyond = F.sum(F.col("v") - mean).alias("f")
    of_u = stage(rows.groupBy("u").agg(F.count("*").alias("n"), beyond), "offset-left")
    of_m = stage(rows.groupBy("m").agg(F.count("*").alias("n"), F.avg("v").alias("average"), beyond), "offset-right")
    _, offsets = solve(rows.select("u", "m"), of_u, of_m.drop("average"), penalty, 1.0,
                       lambda remainder, _: remainder <= error * penalty)
    return mean, _apart(of_m).join(offsets, "m").select(F.col("m").alias(m), F.col("n").alias("rows"), "average", F.col("value").alias("offset"))


def network_rank(links: DataFrame, u: str, m: str, damping: float = 0.85, error: float = 1e-4) -> tuple[DataFrame, DataFrame]:
    """``u, neighbours, score`` and ``m, neighbours, score``: how central each node is.

    A node's score is ``(1 - damping) / nodes`` plus ``damping`` times what its neighbours pass on, each of
    them an equal part of its own score to every neighbour. Scores sum to 1. A score divided by the node's
    neighbours fulfils the equations above, with no penalty and a coupling of ``-damping``. Their smallest eigenvalue is
    at least ``1 - damping**2``, which bounds every score's relative error.
    """
    links = stage(links.select(F.col(u).alias("u"), F.col(m).alias("m")).distinct(), "network-links")
    of_u, of_m = (stage(links.groupBy(side).agg(F.count("*").alias("n")), "network-nodes") for side in "um")
    base = (1 - damping) / max(1, of_u.count() + of_m.count())
    # In parts per node, so that the sums keep their precision in a large network.
    found = solve(links, of_u.withColumn("f", F.lit(1.0)), of_m.withColumn("f", F.lit(1.0)), 0.0, -damping,
                  lambda remainder, least: remainder <= error * (1 - damping ** 2) * least)
    return tuple(nodes.join(values, side).select(
        F.col(side).alias(name), F.col("n").alias("neighbours"), (base * F.col("n") * F.col("value")).alias("score"))
        for side, name, nodes, values in (("u", u, of_u, found[0]), ("m", m, of_m, found[1])))
