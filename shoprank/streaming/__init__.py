"""Structured Streaming jobs that keep order lines, per-product signals and per-brand daily
views current as the logs arrive. Progress lives in a checkpoint under the shared checkpoint
folder, so a stopped job resumes where it left off without losing or double-counting rows."""
