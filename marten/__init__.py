"""marten: product and business analytics as Spark DataFrame jobs.

Sub-packages:

* ``sources``   -- readers, sinks and storage layouts (CSV, zipped CSV, Parquet,
  JDBC, year-partitioned, bucketed and range-clustered tables).
* ``functions`` -- ``Column`` helpers (text normalisation, number and date
  parsing, version keys, weekend flags, conditional aggregates).
* ``operators`` -- reusable DataFrame operators (profiling, integrity checks,
  outliers, shares, running totals, statistical tests).
* ``plans``     -- end-to-end analyses per subject area, built from the above.
* ``streaming`` -- the file-arrival refresh job.
"""

__version__ = "0.1.0"
