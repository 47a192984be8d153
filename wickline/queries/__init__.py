"""Ready-made queries: functions of a session and the folder that holds the input tables.

A query that runs a job gives it a fresh workspace in the shared scratch folder and returns what the job stored.
Beside each module, a ``*_sql`` module states the same results in DuckDB SQL, which the tests compare them with.
"""
