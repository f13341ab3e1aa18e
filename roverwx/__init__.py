"""roverwx: Spark-native processing of rover surface-weather telemetry.

The package turns per-sol sensor product files into consolidated, typed tables
aligned on the spacecraft clock, and computes the reports a mission weather
team reads from them: daily means, seasonal statistics, samples, box
statistics, histograms, kernel densities, wind roses and data-quality checks.

Every operator takes and returns a Spark DataFrame, so the work is planned by
Catalyst and runs distributed; nothing measurement-sized is collected to the
Spark driver.

Layout:

* ``sources``   - reading stored tables, the archive manifest, CSV products and sinks
* ``functions`` - column expressions (clock text, solar time, file names, units)
* ``operators`` - reusable DataFrame -> DataFrame building blocks
* ``plans``     - the consolidation jobs and the reports composed from operators
* ``streaming`` - Structured Streaming versions of ingest and daily aggregates
* ``jobs``      - one function per named job, taking ``(spark, table_folder)``
"""

__version__ = "0.1.0"
