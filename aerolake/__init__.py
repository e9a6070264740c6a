"""aerolake: air-quality telemetry analytics on Spark.

The package turns landed sensor messages (keyed JSON documents from a REST
API, delivered through a topic) into typed long-format readings, and builds
reports, data-quality checks, geographic lookups, streaming jobs and models
on top of them.  Every transform is a plain ``DataFrame -> DataFrame`` or
``Column -> Column`` function, so batch and streaming jobs share the same
logic and Catalyst plans the whole chain.

Layout:

- ``functions``: column expressions (key, time, value, geo and text rules).
- ``sources``: readers and writers for messages, archives and recorded polls.
- ``operators``: DataFrame transforms (readings, reports, statistics, quality,
  geography, archives, polling, models).
- ``plans``: named jobs that read tables from a folder and run one operator
  chain, returning a DataFrame.
- ``streaming``: Structured Streaming jobs over the message topic.
"""

__version__ = "0.1.0"
