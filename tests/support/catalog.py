"""All built-in queries and their SQL equivalents, where defined."""

from __future__ import annotations

import inspect

from tonebridge.queries.catalog import all_queries

QUERIES = all_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
