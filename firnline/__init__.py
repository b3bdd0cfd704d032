"""firnline: explain and predict daily avalanche danger levels from 10-minute sensor readings.

The library is organised as Spark DataFrame transformations:

* ``sources``   - readers for the stored inputs (readings, sensor text files, bulletin pages,
  the wide rating export) and parsers that turn them into typed tables.
* ``functions`` - column expressions shared by many jobs (grid arithmetic, safe correlation,
  season index, rating code parsing).
* ``operators`` - DataFrame -> DataFrame building blocks (merge, grid, profiling, correlation,
  features, resampling, models, evaluation, diagnostics).
* ``plans``     - end-to-end jobs that read the tables of a data folder and compose operators.
* ``streaming`` - Structured Streaming ingestion that keeps stored tables up to date.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
