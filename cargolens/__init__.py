"""cargolens: shipment-event analytics on Apache Spark.

The package turns a log of shipment events (and the raw records of the event
topic) into the tables behind logistics operations: delay flags, current
shipment state, route performance in event-time windows, risk scores,
warehouse bottlenecks, regional trends, SLA violations, alerts, dashboard
panels and report datasets.

Every operator is a plain function from DataFrames to a DataFrame built from
Spark's own expressions, so batch jobs and Structured Streaming share the
same logic and Catalyst plans the whole computation.

Layout:

- ``functions``  column-level helpers: exact rounding, bands, timestamp parsing
- ``sources``    table scans, topic decoding/encoding, sinks and the work folder
- ``operators``  the analytics themselves, grouped by subject
- ``plans``      ready-made jobs of ``(spark, data_dir)`` that read the stored
                 tables and run one operator with its default parameters
- ``streaming``  Structured Streaming jobs over the event topic
"""

from cargolens.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
