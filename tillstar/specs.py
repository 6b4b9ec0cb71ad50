"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

Each ``<name>.sql`` file sits next to the job of the same name. It is written for clarity rather than speed,
and the tests compare the job's output against it. A ``-- uses: a, b`` line declares the queries it depends on.
"""

import re
from collections.abc import Iterable
from pathlib import Path


class SqlSpecs:
    """A registry of the reference queries in this package and any ``extra_folders``."""

    def __init__(self, extra_folders: Iterable[Path] = ()):
        folders = [Path(__file__).parent, *extra_folders]
        self._bodies = {
            path.stem: path.read_text("utf-8")
            for folder in folders
            for path in folder.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._bodies

    def __getitem__(self, name: str) -> str:
        """Return a self-contained query over the input tables, with its dependencies inlined as CTEs."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._bodies[cte]})" for cte in self._parents_first(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _parents_first(self, name: str) -> list[str]:
        declarations = re.findall(r"^-- uses: (.*)", self._bodies[name], re.MULTILINE)
        dependencies = [dep for line in declarations for dep in line.split(", ")]
        return list(
            dict.fromkeys(
                [
                    *(cte for dep in dependencies for cte in self._parents_first(dep)),
                    name,
                ]
            )
        )
