"""Parse unquoted CSV text stored in a column, where each value has its own header."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    get,
    lit,
    nullif,
    split,
    transform,
    trim,
)

from marketpanel.functions.text import canonical


def split_lines(body: Column) -> Column:
    """Split text on LF or CRLF and drop blank lines."""
    return F.filter(split(body, r"\r?\n"), lambda line: trim(line) != "")


def parse_header(lines: Column) -> Column:
    """Return the first line's trimmed, uppercased column names, or null if there are no lines."""
    return transform(fields_of(get(lines, 0)), canonical)


def get_data_lines(lines: Column) -> Column:
    """Return the lines after the header."""
    return F.slice(lines, 2, array_size(lines))


def fields_of(line: Column) -> Column:
    """Split a line on commas without trimming the fields."""
    return split(line, ",")


def find_column_index(header: Column, name: str) -> Column:
    """Return the zero-based index of the first column with this uppercase name, or null."""
    return (nullif(array_position(header, name), lit(0)) - 1).cast("int")


def get_field(fields: Column, index: Column | str) -> Column:
    """Return the trimmed field at a zero-based index, or null if the index is out of range."""
    return trim(get(fields, index))
