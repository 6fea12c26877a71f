"""kilowatt: EV charging analytics as Spark DataFrame operators.

The library cleans raw charging-session exports and zone occupancy readings,
describes demand, utilization and revenue, forecasts demand with Spark ML,
derives surge and discount tariffs with their projected effect on revenue,
and scores pricing policies against recorded history.

Every operator is a function from DataFrames to a DataFrame built from
Spark's built-in column expressions, so Catalyst plans it and it runs on a
cluster as well as on a laptop.  Package layout:

* ``kilowatt.functions``  - column expressions (time parsing, calendar parts,
  clamps, rounding, period labels, safe ratios).
* ``kilowatt.sources``    - declared schemas, readers and writers.
* ``kilowatt.operators``  - the operators, grouped by subject.
* ``kilowatt.plans``      - jobs that read tables from a folder, run the
  operators and write results.
* ``kilowatt.streaming``  - Structured Streaming ingest of sessions and readings.
"""

__version__ = "0.1.0"
