"""orbitlake: incremental ELT of date-windowed JSON feeds on Spark.

The package turns landed feed pages and per-key lookup documents into
bronze, silver and gold tables.  Every operator is a function from
DataFrames (or Columns) to DataFrames (or Columns), so it composes with
``DataFrame.transform`` and leaves planning to Catalyst.

Subpackages:

* ``functions``  column expressions (dates, measures, counts in arrays)
* ``operators``  DataFrame operators (nesting, columns, joins, merges, layout)
* ``sources``    landed feed pages, lookup payloads, stored tables
* ``plans``      the bronze, silver and gold stages, the cursor, audits
* ``streaming``  Structured Streaming drivers of the same stages
"""

__version__ = "0.1.0"
