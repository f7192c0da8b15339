"""Readable reference implementations of the jobs in DuckDB SQL, used by the tests to compute expected results.

Each statement lives in the `sql` directory next to its job and queries the input tables as views. It can
include another statement as a subquery with a `$name` placeholder.
"""

from importlib.resources import files
from string import Template

PACKAGES = ("lockstep.plans", "lockstep.streaming")


def _load_templates() -> dict[str, Template]:
    return {
        file.name.removesuffix(".sql"): Template(file.read_text(encoding="utf-8"))
        for package in PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def load_statements() -> dict[str, str]:
    """Return all statements keyed by name, with subquery placeholders expanded."""
    templates = _load_templates()

    def expand(name: str) -> str:
        template = templates[name]
        return template.substitute(
            {
                subquery: f"(\n{expand(subquery)})"
                for subquery in template.get_identifiers()
            }
        )

    return {name: expand(name) for name in sorted(templates)}
