"""Operators that prepare a text corpus for training language models.

Input documents have an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- every row is a document, even if its id is null or duplicated, and null ids sort last;
- empty input produces empty output with the usual schema;
- operators that return documents preserve all other columns, regardless of name, except that added
  columns overwrite existing columns of the same name.
"""
