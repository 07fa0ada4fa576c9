"""Batch jobs, grouped by topic. Each takes a session and an input directory and returns a DataFrame.

Jobs that write output take an `output_dir`, which defaults to a new directory under
`spark.checkpoint.dir`. A `.sql` file next to a job defines its expected result in DuckDB SQL, and
the tests compare the two.
"""
