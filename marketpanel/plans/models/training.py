"""What makes training repeatable."""

import math

from pyspark.sql import DataFrame

SEED = 7

# Every pass of a learner is a job, so small inputs get a few short tasks and large ones full tasks.
_FEW_TASKS = 4
_ROWS_PER_SMALL_TASK = 10_000
_ROWS_PER_FULL_TASK = 1_000_000


def repartition_deterministically(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Partition and sort rows by their unique key, in a way that depends only on the rows.

    Seeded learners sample by position, so this gives the same model on any cluster and input order.
    """
    short_tasks = min(_FEW_TASKS, 1 + n_rows // _ROWS_PER_SMALL_TASK)
    n_partitions = max(short_tasks, math.ceil(n_rows / _ROWS_PER_FULL_TASK))
    return rows.repartition(n_partitions, *key).sortWithinPartitions(*key)
