"""Running totals over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltide.sources.store import Workspace


def running_totals(rows: DataFrame, groups: Sequence[str], order: Sequence[str], sizes: Mapping[str, Column],
                   work: Workspace) -> DataFrame:
    """``rows`` with the totals of whole numbers over the rows before each one in its group.

    ``sizes`` maps the name of each total to what it adds up.  Rows are
    range-partitioned by group and order and written with their partition's
    number.  The totals of a group's earlier partitions and a running sum
    inside the partition make up the result, so a group is never in one task.
    Group columns must not be null; rows equal in all order columns may swap
    places.
    """
    groups, order, names = list(groups), list(order), list(sizes)
    ranged = work.save(rows.repartitionByRange(*groups, *order).withColumn("__part", F.spark_partition_id())
                       .withColumns({f"__{n}": size.cast("long") for n, size in sizes.items()}), f"ranged-{names[0]}")
    parts = ranged.groupBy("__part", *groups).agg(*[F.sum(f"__{n}").alias(f"__all_{n}") for n in names])
    of_group, inside = Window.partitionBy(*groups).orderBy("__part"), Window.partitionBy("__part", *groups).orderBy(*order)
    earlier = parts.select("__part", *groups, *[
        (F.sum(f"__all_{n}").over(of_group) - F.col(f"__all_{n}")).alias(f"__earlier_{n}") for n in names])
    running = {f"__inside_{n}": F.sum(f"__{n}").over(inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(f"__{n}") for n in names}
    return (ranged.withColumns(running).join(earlier, ["__part", *groups])
            .select(*rows.columns, *[(F.col(f"__earlier_{n}") + F.col(f"__inside_{n}")).alias(n) for n in names]))
