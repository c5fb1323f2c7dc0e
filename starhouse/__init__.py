"""starhouse: a Spark-native builder and checker for a traveller-arrival star schema.

The library reads raw arrival records, city temperatures, city demographics, an airport
list and SAS code-label files; shapes them into one fact table and four dimensions; writes
and registers them; profiles any table; and reports data-quality violations. Every step is
a DataFrame transformation, so Catalyst plans it and the cluster runs it.

Layout:

* ``functions`` - Column-to-Column helpers (SAS day numbers, ISO week dates, missing values).
* ``sources``   - readers and writers (CSV, label text, Parquet, views, raw tables by name).
* ``operators`` - generic DataFrame operators (shaping, profiling, checks, latest version
  per key, connected components, exact and approximate quantiles).
* ``plans``     - the warehouse jobs and reports built from those operators.
* ``streaming`` - Structured Streaming jobs over arriving records.
"""

__version__ = "0.1.0"
