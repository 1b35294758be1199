"""Continuous versions of the batch jobs, on Structured Streaming.

Each job reads files landing in a folder, keeps its progress in a checkpoint
location and writes its result table so that a stop and restart neither loses
nor repeats a row: aggregations keep running state in the state store and
rewrite the (small) result each micro-batch; appends go through the exactly-once
file sink or through writes keyed by batch id that a replayed batch overwrites.
"""
