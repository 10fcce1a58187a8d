"""prodlytics: product-analytics jobs for a desktop video editor, built on Spark.

The library turns client event logs, shop web logs, order tables and member
snapshots into device lifecycle reports, behaviour labels, purchase funnels,
subscription renewal rates and customer and order marts, together with the
imports and exports that feed and publish them.

Layout:

* ``prodlytics.sources``   -- reading and writing: declared table schemas,
  warehouse partitions, delimited text, JDBC imports and exports, documents.
* ``prodlytics.functions`` -- Column helpers: UTC and local dates from epochs,
  reporting periods, code decodes, size-checked broadcasts.
* ``prodlytics.operators`` -- pure DataFrame-to-DataFrame analytics.
* ``prodlytics.plans``     -- runnable jobs that read tables, apply operators
  and write results; each ``*_job(spark, base_dir, ...)`` returns a DataFrame.
* ``prodlytics.streaming`` -- Structured Streaming versions of the jobs that
  must stay current as rows arrive.
"""

__version__ = "0.1.0"
