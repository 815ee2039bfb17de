"""Structured Streaming jobs that keep reports current as files arrive.

Each job reads a folder of arriving Parquet files with a declared schema,
keeps its progress in a checkpoint folder (so a restart resumes exactly
where it stopped) and writes each micro-batch to its own ``batch_id=N``
folder. A replayed batch overwrites its own folder, so replays are
idempotent, and readers fold the batches by key.
"""
