"""The study's standing jobs and reports.

Each is a function of a session and the folder that holds the study's tables; see `Study`. Where
plain SQL can state a result, `sql/` has it, and the tests hold the query to it.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def load_equivalent_sql(name: str, folder: Path = SQL_FOLDER) -> str:
    """A query as one DuckDB statement, over views named after the tables.

    A line `-- include: x` stands for the common table expressions in `sql/shared/x.sql`.
    """
    return re.sub(
        r"(?m)^-- include: (\w+)$",
        lambda line: load_equivalent_sql(line[1], SQL_FOLDER / "shared"),
        (folder / f"{name}.sql").read_text(encoding="utf-8"),
    )
