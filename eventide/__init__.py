"""eventide: event analytics on Apache Spark.

DataFrame-in, DataFrame-out operators for clickstreams, application logs,
shop events, service call traces, sensor telemetry, alarms and payments, in
batch and in Structured Streaming.

Subpackages:

* ``sources``   - readers and decoders for raw feeds (JSON messages, text lines,
                  delimited files, positional CSV).
* ``functions`` - column expressions (tokenising, time arithmetic, rule
                  predicates, hashing, user functions).
* ``operators`` - reusable DataFrame operators (windows, top-N, joins, ordered
                  sequences, event patterns, traces, time series).
* ``plans``     - complete batch jobs over a folder of tables.
* ``streaming`` - continuous forms of the jobs, checkpointed and resumable.
"""

__version__ = "0.1.0"
