"""Column name quoting for SQL expressions.

Operators that span dozens of columns build their expressions as SQL strings. This takes one JVM call per
column, whereas building the same expression from Column objects takes dozens.
"""


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, so headers containing dots, spaces or keywords are safe to use."""
    return "`" + name.replace("`", "``") + "`"
