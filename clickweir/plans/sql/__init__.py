"""Reference implementations of the plans in DuckDB SQL over the stored tables.

The tests compare each plan with the query of the same name. A file may start with a
`-- uses: a, b` header to include other files' queries as CTEs with those names.
"""

import re
from importlib import resources


def has_statement(name: str) -> bool:
    return (resources.files(__name__) / f"{name}.sql").is_file()


def load_statement(name: str) -> str:
    """Load `<name>.sql` as a self-contained query, inlining its dependencies as CTEs."""
    query = (
        (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8").strip()
    )
    header = re.match(r"-- uses: (.+)\n", query)
    if not header:
        return query
    ctes = ",\n".join(
        f"{dep} AS (\n{load_statement(dep)}\n)" for dep in header[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query[header.end():]}\n)"
