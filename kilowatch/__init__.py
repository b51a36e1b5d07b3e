"""kilowatch: smart-meter profiling and anomaly detection on Spark.

Context notifications (NGSI v1 JSON) sent by homes are flattened into numeric
readings, totalled per home and across the fleet in tumbling windows, learned
as cyclic time-slot profiles and tested against those profiles.  Every step is
a DataFrame -> DataFrame function, so the same code runs as a batch job over
stored tables or inside a Structured Streaming query.

Layout:

- ``sources``    declared schemas and readers for the stored tables and files
- ``functions``  column expressions: number rules, JSON text, keys, formats
- ``operators``  table-to-table steps: parse, flatten, total, fit, detect
- ``plans``      whole batch jobs over a folder of tables
- ``streaming``  the continuous jobs (ingest, totals, modeler, detectors)
"""

__version__ = "0.1.0"
