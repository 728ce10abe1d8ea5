"""Reference SQL definitions of the jobs, in DuckDB's dialect, for testing the Spark plans.

``sql/<job>.sql`` defines the expected result as simply as possible, ignoring scalability. It may reference
input tables, other jobs' results and the shared steps in ``sql/steps`` by name. To reuse a definition with a different
source table, start the file with the comment ``Throughout, read <new> for <old>.`` or ``In <step>, read ...``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")
_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN) (\w+)")
_TABLE_OVERRIDE_PATTERN = re.compile(
    r"^-- (?:Throughout|In (\w+)), read (\w+) for (\w+)\.$", re.MULTILINE
)


def defined_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a SQL definition."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def sql_definition(job: str) -> str:
    """Build a single query for ``job`` that reads only the input tables, with its dependencies as CTEs."""
    queries = {
        path.stem: path.read_text(encoding="utf-8") for path in _SQL_DIR.rglob("*.sql")
    }
    for step, new_table, old_table in _TABLE_OVERRIDE_PATTERN.findall(queries[job]):
        for name in [step] if step else queries:
            queries[name] = queries[name].replace(
                f"FROM {old_table}", f"FROM {new_table}"
            )

    def resolve_deps(name: str) -> list[str]:
        sources = dict.fromkeys(
            source
            for source in _SOURCE_TABLE_PATTERN.findall(queries[name])
            if source in queries
        )
        return [step for source in sources for step in (*resolve_deps(source), source)]

    ctes = ",\n".join(
        f"{name} AS MATERIALIZED (\n{queries[name]})"
        for name in dict.fromkeys(resolve_deps(job))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{queries[job]})" if ctes else queries[job]
