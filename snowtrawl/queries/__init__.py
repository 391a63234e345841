"""Ready-made queries: functions of a session and a folder of landed tables.

Each one runs a job or a report with the parameters in ``settings`` and returns a flat DataFrame.
Whatever it writes goes to a new store in the checkpoint folder, so the landed tables and any
production store stay as they are.

A constant ``<QUERY>_SQL`` next to a function states the same result in DuckDB SQL, apart from
columns whose values are free, such as UUIDs. The tests compare the two.
"""
