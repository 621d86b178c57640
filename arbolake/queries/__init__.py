"""Jobs and reports, each exposed as a function that takes `(spark, folder)` and returns a DataFrame.

`folder` is a read-only snapshot (see `arbolake.sources.snapshot`): jobs run in a fresh lake
initialized from its tables. Each module has a companion `_sql` module that defines the same results
in DuckDB SQL, which the tests use as an independent reference implementation.
"""
