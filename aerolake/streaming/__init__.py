"""Structured Streaming jobs over the message topic.

Every job reads the topic as a stream, applies the same transforms as the
batch jobs, and writes to a checkpointed sink, so stopping and restarting on
the same checkpoint neither loses nor repeats output.
"""
