"""Operators that prepare a text corpus for training language models.

Each operator is a module that works on DataFrames; `jobs` applies them to the tables in an input
directory. All operators follow three conventions:

- Unless documented otherwise, all input rows are preserved, including duplicates, and null text is
  treated as an empty string.
- Added columns overwrite input columns of the same name; all other columns are preserved.
- Results that must be computed only once are materialized under `spark.checkpoint.dir`, so losing
  an executor only requires retrying its running tasks.
"""
