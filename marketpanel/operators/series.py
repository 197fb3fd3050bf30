"""Vectorised per-key time series operations, for when window functions are unsuitable or slow."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Maps ascending epoch days and their values to arrays of the same length. NaN represents null.
SeriesFunction = Callable[[np.ndarray, np.ndarray], Sequence[ArrayLike]]


def map_series(
    rows: DataFrame,
    key: str,
    value_col: str,
    func: SeriesFunction,
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply `func` to each key's time series of `value_col`.

    Returns the key, `date` and `output_cols` (as doubles) for every input row. The input must have
    one row per key and date, so that the number of dates bounds the size of each group.
    """

    def apply_to_group(series: pa.Table) -> pa.Table:
        series = series.sort_by("date")
        epoch_days = series["date"].cast(pa.int32()).to_numpy()
        results = func(epoch_days, series[value_col].to_numpy())
        outputs = {
            name: pa.array(values, from_pandas=True)
            for name, values in zip(output_cols, results)
        }
        return pa.table({key: series[key], "date": series["date"], **outputs})

    projected = rows.select(key, "date", col(value_col).cast("double"))
    schema_fields = [
        f"{key} {dict(rows.dtypes)[key]}",
        "date date",
        *(f"{n} double" for n in output_cols),
    ]
    return projected.groupBy(key).applyInArrow(apply_to_group, ", ".join(schema_fields))
