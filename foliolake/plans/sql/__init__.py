"""Plain DuckDB SQL that states what a named query returns. The tests compare the two."""

import re
from importlib.resources import files


def load_sql(name: str) -> str:
    """The SQL in ``<name>.sql``, in which ``${other}`` stands for the content of ``other.sql``."""
    text = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda mention: f"(\n{load_sql(mention[1])})", text)
