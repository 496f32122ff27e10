"""Structured Streaming jobs that read files from landing directories.

Each job stores its checkpoint under ``output`` and returns the started query. When restarted with the
same ``output``, it resumes from the checkpoint without losing or duplicating data.
"""
