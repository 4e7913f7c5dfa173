"""Dealing rows to tasks, so that what one task sorts or groups does not grow with the table."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows dealt to one task, about.
TASK_ROWS = 250_000


def deal(rows: DataFrame, *key: str, table: DataFrame) -> DataFrame:
    """Deal rows to tasks by their key; the number of tasks follows the rows of `table`, where they come from.

    Groups and windows over the key, or over it and more columns, then need no further shuffle.
    Counting a stored table reads only the footers of its files.
    """
    return rows.repartition(max(1, -(-table.count() // TASK_ROWS)), *key)
