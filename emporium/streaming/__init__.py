"""Structured Streaming jobs over the raw order tables.

Every job reads a raw table as a file stream under its declared schema,
keeps its progress and state in a checkpoint, and writes exactly-once:
keyed results are appended per micro-batch together with the batch id
(merge-on-read), and readers take each key's row from the latest batch, so a
batch replayed after a crash changes nothing and no file is ever deleted.
"""
