"""Continuous forms of the jobs, in Structured Streaming.

Every stream reads a landing folder of files (the form a message-bus
export or a replay of a table takes), keeps its progress in a checkpoint
folder, and writes results so that a stop and restart from the checkpoint
neither loses nor repeats rows: Spark's file sink where the plan is a pure
streaming plan, and micro-batch outputs keyed by batch id where a step runs
per micro-batch (``eventide.sinks.write_batch_output``).
"""
