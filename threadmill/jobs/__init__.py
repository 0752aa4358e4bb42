"""Batch jobs that write tables.

A job reads the dataset at ``source``, commits its changes to ``target`` and returns a report.
If ``target`` is omitted, it writes to a new directory in the shared scratch space. Jobs that
apply a log resume from any existing tables at ``target`` and skip log rows already applied
there, so they are safe to rerun after an interruption or when the log has new rows.
"""
