"""Column expressions over the list texts of the CRM export, e.g. ``['Pizza', 'Sushi']``.

The lists are plain text, never parsed as JSON: they are split at every comma
and the brackets and single quotes are stripped from the pieces.  This keeps
the exact token semantics of the mart (empty lists count one empty token,
tokens are compared untrimmed) and runs as native Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from a list token to get its value: '[' , ']' and the single quote.
LIST_PUNCTUATION = r"[\[\]']"
LIST_SEPARATOR = ","


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_tokens(c: str | Column) -> Column:
    """Raw tokens of a list text split at every comma; an empty text gives one empty token."""
    return F.split(_col(c), LIST_SEPARATOR, -1)


def token_value(token: str | Column) -> Column:
    """Token without brackets and single quotes, outer spaces trimmed, null if then empty."""
    return F.nullif(F.trim(F.regexp_replace(_col(token), LIST_PUNCTUATION, "")), F.lit(""))


def token_key(row_id: str | Column, token: str | Column) -> Column:
    """Hex SHA-256 of the id followed directly by the space-trimmed raw token; null for a null id."""
    return F.sha2(F.concat(_col(row_id), F.trim(_col(token))), 256)


def distinct_token_count(c: str | Column) -> Column:
    """Number of distinct tokens after removing brackets and quotes, untrimmed and case-sensitive.

    ``[]`` counts 1 (one empty token), ``['a', 'a']`` counts 2 (``a`` and `` a``);
    a null text gives null.
    """
    tokens = F.split(F.regexp_replace(_col(c), LIST_PUNCTUATION, ""), LIST_SEPARATOR, -1)
    return F.array_size(F.array_distinct(F.array_compact(tokens)))


def normalized_name(c: str | Column) -> Column:
    """Outer white space (any Unicode space) trimmed and letters lower-cased: ``'CAFÉ '`` → ``café``."""
    return F.lower(F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", ""))
