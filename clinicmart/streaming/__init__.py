"""Structured Streaming versions of the jobs.

Export files land in a folder and are read as a file stream.  Each job keeps
its progress in a checkpoint folder, so a stopped job resumes after the last
committed batch, and writes every batch idempotently (a replayed batch
overwrites what it wrote before), so nothing is lost or written twice.
"""
