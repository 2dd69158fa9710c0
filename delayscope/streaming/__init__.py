"""Structured Streaming jobs over delay events arriving as files.

Every job reads a landing folder of Parquet files with the delays schema,
keeps its progress and operator state in a checkpoint folder (so a restart
resumes without losing or double-counting rows), and writes its results into
keyed change batches (see :mod:`delayscope.sources.keyed`) indexed by the
micro-batch id, so a replayed micro-batch overwrites its own output.
"""
