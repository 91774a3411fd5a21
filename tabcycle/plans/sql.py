"""Shared SQL fragments for each dataset's `sql` module.

Those modules define the expected job output as DuckDB reference queries. They favour readability
over performance, and the tests compare job results against them.
"""


def number(expr: str) -> str:
    """Build SQL that parses a decimal string as a finite double, or returns null."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({expr}, ' ') AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def json_object(expr: str) -> str:
    """Build SQL that returns `expr` if it is a valid JSON object, and null otherwise."""
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def json_number(document: str, key: str) -> str:
    return number(f"({document} ->> '{key}')")


def json_string(document: str, key: str) -> str:
    return f"CASE WHEN json_type({document}, '{key}') = 'VARCHAR' THEN {document} ->> '{key}' END"


def expand_template(template: str, names, separator: str = ", ") -> str:
    """Substitute each name for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def build_union_all(template: str, names) -> str:
    """Render one SELECT per name and combine them with UNION ALL."""
    return expand_template(template, names, " UNION ALL ")
