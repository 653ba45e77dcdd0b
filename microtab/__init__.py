"""microtab: weighted analysis of survey and loan microdata on Spark.

The library reads coded survey records, mortgage applications and census
area tables, selects cohorts, derives bands and labels, computes weighted
populations, rates, medians, shares and tie-aware rankings, and joins the
results to geographic areas.  Every operator takes and returns Spark
DataFrames or Columns, so the same code runs on a laptop or a cluster.

Sub-packages:

* ``functions`` - Column expressions (flags, bands, keys, text, sphere area).
* ``operators`` - DataFrame operators (filters, joins, aggregates, shares,
  rankings, bins, row numbering).
* ``sources``   - readers and writers (tables, loan fields, codebooks,
  fixed-width records, area estimates and boundaries).
* ``plans``     - the ready-made analyses built from the operators.
* ``streaming`` - incremental ingest of fixed-width records.
"""

__version__ = "0.1.0"
