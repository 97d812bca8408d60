"""Connected components of a link table, computed by joins and aggregates only.

Each round does a large-star and a small-star step: every vertex hands its neighbours to
the smallest vertex it knows. Chains shrink in a logarithmic number of rounds and the
table never grows, whatever the largest component. Minima are pre-aggregated map-side and
the join that follows can be split by adaptive execution, so a hub with very many links
does not land in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .workspace import Workspace


def _round(links: DataFrame) -> DataFrame:
    """links: (u, v) with v < u. Returns links of the same form with the same components."""
    around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = around.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    least = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def _settled(links: DataFrame) -> bool:
    """Whether every vertex has one parent and no parent has a parent of its own."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("u").alias("id"), F.lit(1).alias("up")), F.struct(F.col("v").alias("id"), F.lit(0).alias("up"))))
        .alias("x")).select("x.*")
    return ends.groupBy("id").agg(F.sum("up").alias("ups"), F.min("up").alias("down")).where(
        "ups > 1 or (ups = 1 and down = 0)").isEmpty()


def connected_components(links: DataFrame, work: Workspace) -> DataFrame:
    """One row (id, component) for every vertex of ``links`` (columns a, b); component is the
    smallest id reachable. Null ends and loops are ignored; repeated links do no harm.
    """
    state = work.keep(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .distinct())
    while not _settled(state):
        following = work.keep(_round(state))
        work.drop(state)
        state = following
    roots = state.select(F.col("v").alias("id")).distinct()
    return state.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        roots.select("id", F.col("id").alias("component")))
