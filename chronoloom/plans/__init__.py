"""The bank's jobs, with one package per subject area.

In each package, `queries.py` defines a function taking `(spark, data_dir)` for every job. It runs the job on a
directory of source tables and returns the result; any output is written to a scratch directory. `sql.py` defines
the equivalent DuckDB queries, and the tests compare the two.
"""

from datetime import datetime

# Default run timestamp for the queries.
RUN_TIME = datetime(2025, 2, 1, 12)
RUN_DAY = RUN_TIME.date()
