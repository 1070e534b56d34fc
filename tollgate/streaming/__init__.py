"""Structured Streaming versions of the landing and metrics jobs.

Every stream keeps its progress in a checkpoint folder and writes each
micro-batch's outputs into folders named by batch id, overwriting them when a
batch is replayed after a restart, so outputs hold every row exactly once.
"""
