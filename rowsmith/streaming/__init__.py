"""Streaming jobs that read an input table and incrementally update output tables.

Each job processes the available files, ``files_per_batch`` at a time, and returns the stored
result. Given an ``interval`` such as ``"1 minute"``, it polls for new files until it is
interrupted. In both modes, a later call with the same ``output_dir`` resumes from the
checkpoint in that directory.
"""
