"""Predefined queries: functions that take (spark, data_dir), run one job and return its result.

`data_dir` contains the tables defined in `landloom.sources.tables`. Jobs write any files or tables
to a new directory under `spark.checkpoint.dir`; call `landloom.plans` directly to set the location.

Each `<area>_sql` module is a reference implementation in plain DuckDB SQL that uses different
algorithms. The tests compare its results with the Spark results.
"""
