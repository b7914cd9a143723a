"""Checks of table and column names before they become part of a database statement."""

from __future__ import annotations

import re


def checked_name(name: str, parts: int = 3) -> str:
    """``name`` itself, if it is up to ``parts`` runs of letters, digits and underscores, dotted.

    A schema-qualified table such as ``dbo.dst_events`` has two parts; a column has one.
    """
    if re.fullmatch(r"\w+(\.\w+){0,%d}" % (parts - 1), name, re.ASCII):
        return name
    raise ValueError(f"not a plain table or column name: {name!r}")
