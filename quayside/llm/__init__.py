"""Operators that turn a table of documents into training data. Nothing else in the library depends on them.

Unless documented otherwise:

- Operators read only their documented columns, so extra columns may have any name. Functions that return documents
  pass extra columns through.
- Null text is treated as an empty string, and text is never truncated, regardless of length.
- Empty input produces an empty result with the usual schema.
- Results are independent of input partitioning. Intermediate tables are written under
  `spark.checkpoint.dir`, so losing an executor only requires rerunning its tasks.
"""
