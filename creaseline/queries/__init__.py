"""Ready-made reports. Each takes a session and the folder that holds the input tables.

A report whose job writes tables puts them in a new scratch warehouse. To keep those tables,
call the job in `creaseline.plans` or `creaseline.streaming` with a warehouse of your own.
The `*_sql` modules state the same results in DuckDB's SQL, which the tests compare against.
"""
