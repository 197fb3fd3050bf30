"""Window functions over groups that may be too large for one task.

The rows are range-partitioned in sort order, which splits a large group into consecutive slices.
Windows run within each slice, and the values they need from other slices come from a carry-over
table. At most one group spans each partition boundary, so that table has no more rows than there
are partitions and is broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    lag,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from marketpanel.operators.joins import join_null_safe
from marketpanel.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
_CARRIED_COLUMN = "_carried"


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within each group."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[Column | str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> "OrderedGroups":
        """Range-partition and materialize `df`, since recomputing it could move the boundaries."""
        partitioned = df.repartitionByRange(*keys, *order)
        return cls(
            materialize(partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())),
            keys,
            order,
        )

    @property
    def rows(self) -> DataFrame:
        """The rows with the columns added so far."""
        return self.sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter the rows that subsequent windows operate on."""
        return replace(self, sliced=materialize(self.sliced.where(condition)))

    def with_total_before(self, name: str, weight: Column) -> "OrderedGroups":
        """Add the cumulative sum of `weight` over the group's preceding rows, 0 for its first."""
        totals = self.sliced.groupBy(*self.keys, _SLICE_COLUMN).agg(
            F.sum(weight).alias(_CARRIED_COLUMN)
        )
        prior_slices = self._across().rowsBetween(Window.unboundedPreceding, -1)
        prior_rows = self._inside().rowsBetween(Window.unboundedPreceding, -1)
        total = zeroifnull(_CARRIED_COLUMN) + zeroifnull(F.sum(weight).over(prior_rows))
        carryover = totals.withColumn(
            _CARRIED_COLUMN, F.sum(_CARRIED_COLUMN).over(prior_slices)
        )
        return self._with(name, total, carryover)

    def with_previous(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of the previous row's columns, null for the group's first row."""
        return self._with_neighbour(name, struct(*columns), back=1)

    def with_next(self, name: str, columns: Sequence[str]) -> "OrderedGroups":
        """Add a struct of the next row's columns, null for the group's last row."""
        return self._with_neighbour(name, struct(*columns), back=-1)

    def _with_neighbour(self, name: str, value: Column, back: int) -> "OrderedGroups":
        is_boundary = lag(_SLICE_COLUMN, -back).over(self._inside()).isNull()
        boundary_rows = self.sliced.withColumn("_at_cut", is_boundary).where("_at_cut")
        carried = lag(value, back).over(self._across())
        carryover = boundary_rows.select(
            *self.keys, _SLICE_COLUMN, carried.alias(_CARRIED_COLUMN)
        )
        neighbour = coalesce(lag(value, back).over(self._inside()), _CARRIED_COLUMN)
        return self._with(name, neighbour, carryover)

    def _with(self, name: str, column: Column, carryover: DataFrame) -> "OrderedGroups":
        carryover = broadcast(carryover.where(col(_CARRIED_COLUMN).isNotNull()))
        joined = join_null_safe(
            self.sliced, carryover, [*self.keys, _SLICE_COLUMN], "left"
        )
        return replace(
            self, sliced=joined.withColumn(name, column).drop(_CARRIED_COLUMN)
        )

    def _inside(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.order)

    def _across(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(_SLICE_COLUMN)


def with_row_number(
    df: DataFrame, name: str, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based row number per group; `order` must be unique within each group."""
    counted = OrderedGroups.of(df, keys, order).with_total_before(name, lit(1)).rows
    return counted.withColumn(name, col(name) + 1)


def with_descending_rank(
    df: DataFrame,
    name: str,
    keys: Sequence[str],
    value_col: str,
    average_ties: bool = False,
) -> DataFrame:
    """Add each row's 1-based descending rank within its group, or null if `value_col` is null.

    With `average_ties`, tied rows get their average rank instead of the minimum. Equal values are
    aggregated before sorting, so a large tie does not cause skew.
    """
    counts = df.where(col(value_col).isNotNull()).groupBy(*keys, value_col).count()
    cumulative = OrderedGroups.of(counts, keys, [desc(value_col)]).with_total_before(
        name, col("count")
    )
    rank_offset = (col("count") + 1) / 2 if average_ties else 1
    ranks = cumulative.rows.select(
        *keys, value_col, (col(name) + rank_offset).alias(name)
    )
    return df.join(ranks, [*keys, value_col], "left")
