"""The jobs, one package per subject.

In each package, ``jobs`` holds the entry points: they take a session and a data folder, and return a DataFrame. The
other modules hold the work itself as functions of DataFrames. A ``.sql`` file states a job's result in DuckDB SQL.
"""
