"""Streaming jobs that incrementally update their results as Parquet files arrive in an inbox folder.

Each call processes the files added since the previous one in micro-batches, then stops. Checkpoints and
state are saved in the lake, so a call can be interrupted or rerun without losing or duplicating rows.
"""
