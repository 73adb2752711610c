"""vitalake: an intensive-care records lakehouse on Spark.

The package loads raw hospital tables into a bronze layer, cleans them into
silver (including compression of the date-shifted time axis), models ICU vital
signs as a star schema in gold, answers reports over that star, and keeps
dictionary tables current from change-data-capture messages.

Sub-packages:

* ``functions``  - column expressions (time rescaling, minute keys, trimming).
* ``sources``    - readers, writers, the layered lake, JDBC and CSV jobs, bronze ingest.
* ``operators``  - table-level transforms: silver cleaning, the star, numbering,
  data-quality checks, profiling and load comparison.
* ``plans``      - reports and whole-flow jobs built from the operators.
* ``streaming``  - change-message parsing and the Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
