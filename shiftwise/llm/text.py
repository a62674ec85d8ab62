"""Column expressions for text, shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The white space that separates words: space, and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"


def column(name: str) -> Column:
    """The column of exactly this name, dots and backquotes included."""
    return F.col("`" + name.replace("`", "``") + "`")


def whole(name: str) -> Column:
    """A text column with null as the empty text."""
    return F.coalesce(column(name), F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order, without empty strings."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")
