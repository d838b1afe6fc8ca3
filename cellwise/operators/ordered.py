"""Running sums in a given order that spread every group over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellwise.runtime import reliable_checkpoint


def running_sums(rows: DataFrame, keys: list[str], order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add running sums within each group of ``keys``, in the order of the columns ``order``.

    ``sums`` maps each new column to the column that it adds up, the row's own value included. No two rows of a group
    may be equal in ``order``. The rows are sorted over all tasks by key and order, so that one large group fills
    many parts; each part adds up its own rows, and the totals of the parts before it come from a small table.
    """
    spread = rows.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id())
    # Written down, since the borders between parts come from a sample and could differ the next time.
    spread = reliable_checkpoint(rows.sparkSession)(spread)
    totals = spread.groupBy(*keys, "_part").agg(*[F.sum(c).alias(f"_{new}") for new, c in sums.items()])
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "_part", *[F.coalesce(F.sum(f"_{new}").over(before), F.lit(0)).alias(f"_{new}") for new in sums])
    within = Window.partitionBy(*keys, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        spread.join(carried, [*keys, "_part"])
        .withColumns({new: F.col(f"_{new}") + F.sum(c).over(within) for new, c in sums.items()})
        .drop("_part", *[f"_{new}" for new in sums])
    )
