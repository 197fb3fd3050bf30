"""Expressions for normalizing strings and mapping conditions to labels."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, translate, trim, when


def canonical(text: Column) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters only."""
    return translate(trim(text), string.ascii_lowercase, string.ascii_uppercase)


def get_matching_labels(**conditions: Column) -> Column:
    """Return the names of the true conditions in argument order, treating null as false."""
    return array_compact(
        array(*(when(cond, label) for label, cond in conditions.items()))
    )
