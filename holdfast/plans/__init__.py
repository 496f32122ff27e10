"""Batch jobs. Each reads from the given input paths, writes under ``output``, and returns its main result.

Rerunning a job overwrites its previous output.
"""
