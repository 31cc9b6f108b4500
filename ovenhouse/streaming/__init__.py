"""Structured Streaming versions of the landing jobs.

Landing files are read with a file stream source and a declared schema; every
query keeps a checkpoint, so a stopped stream restarts where it left off and
neither loses nor repeats rows.
"""
