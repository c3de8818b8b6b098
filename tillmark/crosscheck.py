"""Load the DuckDB reference SQL used to validate the results of the Spark queries.

Each package stores its statements in its ``sql`` directory. They favour readability over speed,
read the source tables as views of the same names, and reference other statements as ``${name}``.
"""

from pathlib import Path
from string import Template


def load_reference_sql(name: str) -> str:
    """Load ``<name>.sql`` and expand its references into an executable statement."""
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"Expected one statement named {name}, found {len(paths)}.")
    return expand_sql_references(paths[0].read_text(encoding="utf-8"))


def expand_sql_references(statement: str) -> str:
    """Replace every ``${name}`` with the stored statement of that name, as a subquery."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{load_reference_sql(name)})" for name in template.get_identifiers()}
    )
