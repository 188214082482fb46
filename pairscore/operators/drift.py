"""How far the distribution of a value in groups of rows is from that in a reference table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distribution_distance(rows: DataFrame, reference: DataFrame, group: str, feature: str, value: str) -> DataFrame:
    """``group, feature, n, distance`` for every group and feature of ``rows``.

    ``n`` counts the values that aren't NULL. The distance is that of Kolmogorov and Smirnov: the greatest difference
    between the two shares of values up to any point; NULL if either side has no value.

    Both tables are counted by value first, so the running sums see each distinct value once, however many rows there are.
    Between two neighbouring values of a group only the reference's share grows, so it is looked at just
    before and at each value of the group, never at all values of the reference.
    """
    counts = rows.groupBy(group, feature, value).agg(F.count(value).alias("n"))
    points = (reference.where(F.col(value).isNotNull()).groupBy(feature, value).agg(F.count(F.lit(1)).alias("here"))
              .unionByName(counts.select(feature, value, F.lit(0).cast("long").alias("here")).where(F.col(value).isNotNull()))
              .groupBy(feature, value).agg(F.sum("here").alias("here")))
    everything, upto = Window.partitionBy(feature), Window.partitionBy(feature).orderBy(value)
    total = F.sum("here").over(everything)
    shares = points.select(feature, value, F.try_divide(F.sum("here").over(upto), total).alias("at"),
                           F.try_divide(F.sum("here").over(upto) - F.col("here"), total).alias("before"))

    mine, mine_upto = Window.partitionBy(group, feature), Window.partitionBy(group, feature).orderBy(F.col(value).asc_nulls_first())
    size, reached = F.sum("n").over(mine), F.sum("n").over(mine_upto)
    apart = counts.join(shares, [feature, value], "left").select(
        group, feature, "n", F.greatest(F.abs(F.col("at") - F.try_divide(reached, size)),
                                        F.abs(F.col("before") - F.try_divide(reached - F.col("n"), size))).alias("apart"))
    return apart.groupBy(group, feature).agg(F.sum("n").alias("n"), F.max("apart").alias("distance"))
