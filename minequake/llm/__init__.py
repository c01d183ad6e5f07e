"""Operators for preparing text corpora, and the jobs that run them.

Each module holds one operator that takes and returns DataFrames; ``jobs`` reads
the tables of a folder and applies an operator to all of their rows.
"""
