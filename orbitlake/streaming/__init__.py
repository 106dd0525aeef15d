"""Structured Streaming drivers of the ELT stages.

Each driver reads landed rows as a file stream, processes every micro-batch
with ``foreachBatch`` (merges are not streaming operators) or a stateful
streaming aggregate, and keeps its progress in a checkpoint folder, so a
restarted query resumes where it stopped without writing a batch twice.
"""
