"""Structured Streaming jobs built from the batch operators via ``foreachBatch``.

Every job keeps its progress in a checkpoint folder and writes each micro-batch as one
replaceable batch of its output tables, so a replayed micro-batch after a failure writes nothing
twice and a restart from the checkpoint loses nothing.
"""
