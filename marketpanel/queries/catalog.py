"""Job discovery and the reference SQL that defines each job's expected result."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from marketpanel.queries import (
    deliveries,
    learning,
    loading,
    markets,
    names,
    profiling,
    quality,
    sensitivity,
    streams,
)

JOB_MODULES = (
    loading,
    markets,
    sensitivity,
    names,
    profiling,
    deliveries,
    quality,
    streams,
    learning,
)

_USES_DIRECTIVE = "-- uses:"


def discover_jobs(*modules) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``modules`` (default: all job modules) in definition order."""
    return {
        name: member
        for module in modules or JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def load_reference_queries() -> dict[str, str]:
    """Build a standalone DuckDB query over the source tables for each file in ``sql/``.

    The queries favour simplicity over scalability, and the tests compare the Spark jobs against
    them. A file declares its dependencies in ``-- uses:`` lines, and ``{{name}}`` inlines a whole
    query so that it can run on different input.
    """
    sql_dir = files(__package__) / "sql"
    sql_by_name = {
        f.name.removesuffix(".sql"): f.read_text("utf-8") for f in sql_dir.iterdir()
    }

    def parse_dependencies(name: str) -> list[str]:
        lines = (
            line
            for line in sql_by_name[name].splitlines()
            if line.startswith(_USES_DIRECTIVE)
        )
        return [
            dep for line in lines for dep in line.removeprefix(_USES_DIRECTIVE).split()
        ]

    def resolve_dependencies(name: str) -> dict[str, None]:
        return {
            cte: None
            for dep in parse_dependencies(name)
            for cte in (*resolve_dependencies(dep), dep)
        }

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in (*resolve_dependencies(name), name)
        )
        ctes = re.sub(r"\{\{(\w+)\}\}", lambda match: build_query(match[1]), ctes)
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sorted(sql_by_name)}
