"""The jobs. Each takes a session and a data folder and returns a DataFrame.

The folder holds the tables as `<name>.parquet`, or is a store that a load has written. A job that
writes takes `output_dir`, the folder of its store; without one it makes a trial run in scratch
space. The input is never changed.

Beside each module, `<module>_sql` states the same results in DuckDB SQL for the tests.
"""
