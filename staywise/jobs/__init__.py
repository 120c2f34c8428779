"""Batch jobs that write their results to storage.

Each job writes under ``output_dir``, or a new scratch directory if none is given. Jobs are idempotent:
rerunning after an interruption produces the same rows as a single successful run.
"""
