"""Structured Streaming jobs.

Each job is a class that accepts any stream with the expected schema, stores its checkpoint and tables under one
directory, and resumes from there on restart. Module-level functions run the jobs on the stored input tables.
"""
