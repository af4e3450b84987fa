"""tidewater: keyed event processing on Spark, in batch and streaming form.

The package turns raw message-broker dumps, parcel status batches, pickup-point
scans and application event logs into analysis tables.  Every job is a plain
DataFrame (or Structured Streaming) plan, so Catalyst and adaptive execution pick
the physical strategy and the same code scales from a laptop to a cluster.

Layout:

* ``functions``  - column expressions: lenient decoding, JSON members, flags.
* ``sources``    - table loaders, record schemas, topic and event-log readers.
* ``operators``  - reusable DataFrame -> DataFrame building blocks.
* ``plans``      - named jobs of the form ``job(spark, data_dir) -> DataFrame``.
* ``streaming``  - Structured Streaming jobs, replay and sink helpers.
"""

__version__ = "0.1.0"
