"""Folders of tables in which one table is replaced."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def with_table(root: str, name: str, table: DataFrame, scratch: str) -> str:
    """A folder below ``scratch`` that has ``table`` under ``name`` and links to the other tables of ``root``."""
    folder = os.path.join(scratch, f"with-{name}")
    os.makedirs(folder)
    for file in os.listdir(root):
        if file != f"{name}.parquet":
            os.symlink(os.path.join(root, file), os.path.join(folder, file))
    table.write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
