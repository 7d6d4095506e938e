"""Text expressions shared by reports and digests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from termwatch.sources.staging import empty_as_null

__all__ = ["empty_as_null", "or_absent", "html_escape", "html_cell_text", "split_addresses"]

# Characters escaped in HTML cell text, in the order they are replaced
# ("&" first, so that the entities of the others stay intact).
HTML_ESCAPES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))

# Separator of addresses inside a list of e-mails.
ADDRESS_SEPARATOR = ", "


def or_absent(column: Column, absent_text: str) -> Column:
    """NULL (or '') becomes the fallback text."""
    return F.coalesce(empty_as_null(column.cast("string")), F.lit(absent_text))


def html_escape(column: Column) -> Column:
    out = column
    for raw, entity in HTML_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def html_cell_text(column: Column, is_timestamp: bool = False) -> Column:
    """Escaped display text of one cell; NULL becomes an empty cell."""
    # The text of a zone-free timestamp is the same in every session; its first 19 characters end at the second.
    text = F.substring(column.cast("string"), 1, 19) if is_timestamp else column.cast("string")
    return F.coalesce(html_escape(text), F.lit(""))


def split_addresses(emails: Column) -> Column:
    """Distinct non-empty pieces of an e-mail list, pieces kept as stored."""
    pieces = F.split(emails, ADDRESS_SEPARATOR)
    return F.array_distinct(F.filter(pieces, lambda piece: piece != F.lit("")))
