"""payflow: payment-transaction ingest, fraud screening and star-schema loading on Spark.

The library is a set of DataFrame-to-DataFrame functions with I/O at the edges:

* ``payflow.sources``   -- reading landed batch files and writing lake zones.
* ``payflow.functions`` -- column expressions (parsing, money, fraud rules).
* ``payflow.operators`` -- cleaning, screening, star schema, reports and checks.
* ``payflow.plans``     -- whole jobs and the query catalogue over a table folder.
* ``payflow.streaming`` -- the same jobs run continuously over newly landed files.
"""

__version__ = "0.1.0"
