"""LIKE pattern matching for user-supplied search terms."""

import re

from pyspark.sql import Column

from wardlens.functions.columns import ColumnOrName, as_column

_ESCAPED_CHARACTER = re.compile(r"\\(.)", re.DOTALL)
_SPECIAL_CHARACTERS = "%_\\"


def like_pattern(term: str | None) -> str:
    """Build a LIKE pattern that matches the term anywhere in a string.

    ``%`` and ``_`` are wildcards and a backslash escapes the next character. Spark rejects a
    backslash before a non-special character, so those backslashes are removed.
    """
    return _ESCAPED_CHARACTER.sub(
        lambda match: match[0] if match[1] in _SPECIAL_CHARACTERS else match[1],
        f"%{term or ''}%",
    )


def contains_term(text: ColumnOrName, term: str | None) -> Column:
    """Check whether text contains the term, ignoring case. ``None`` matches any non-null text."""
    return as_column(text).ilike(like_pattern(term))
