"""Running totals within groups, for any number of groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohorts.workspace import materialize


def with_prefix_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    **value_exprs: Column
) -> DataFrame:
    """Add a column for each named expression in ``value_exprs`` with its exclusive prefix sum within the group.

    Rows are range-partitioned evenly, so a large group spans many tasks. Only a partition's last group can
    continue into the next partition, so one subtotal per partition is gathered and broadcast. The partitions
    are materialized because their boundaries are sampled. Null is treated as a separate group;
    ``order_cols`` must have no ties.
    """
    group_key = F.struct(*group_cols) if group_cols else F.struct(F.lit(0))
    partitioned = materialize(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partitioned = partitioned.withColumn("_group", group_key)

    subtotals = partitioned.groupBy("_range", "_group").agg(
        *(F.sum(expr).alias(name) for name, expr in value_exprs.items())
    )
    last_groups = subtotals.groupBy("_range").agg(
        F.max(F.struct("_group", *value_exprs)).alias("last")
    )
    partition_offsets = last_groups.select("_range", "last.*").select(
        F.lead("_range").over(Window.orderBy("_range")).alias("_range"),
        "_group",
        *(
            F.sum(name).over(Window.partitionBy("_group").orderBy("_range")).alias(name)
            for name in value_exprs
        ),
    )

    preceding_window = (
        Window.partitionBy("_range", "_group")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sums = {
        name: F.zeroifnull(name) + F.zeroifnull(F.sum(expr).over(preceding_window))
        for name, expr in value_exprs.items()
    }
    return (
        partitioned.join(F.broadcast(partition_offsets), ["_range", "_group"], "left")
        .withColumns(sums)
        .drop("_range", "_group")
    )
