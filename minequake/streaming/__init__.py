"""Structured Streaming forms of the live feeds.

Every stream here has a batch twin built from the same transformation, so a
stream drained to completion gives the batch result. Jobs that must return a
DataFrame run their stream with ``availableNow`` into a checkpointed Parquet
sink below the session's checkpoint folder and return that sink as a table.
"""
