"""Structured Streaming jobs over directories of Parquet files.

Each job's ``run`` processes all available files and stops. Rerunning with the same directories resumes from the
checkpoint, even after a crash. No event-time watermark is set, because late messages must never be dropped.
"""
