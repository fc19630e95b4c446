"""Helpers for column references and literals."""

from __future__ import annotations

from datetime import date
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: Any) -> Column:
    """Create a literal like `lit`, also supporting dates before the year 1000, which input typos can produce."""
    return F.expr(f"DATE '{value}'") if type(value) is date else F.lit(value)
