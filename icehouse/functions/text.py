"""Text cleaning and parsing of typed form input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outer white space as Python's str.strip sees it for form text: blanks, tabs,
# newlines, carriage returns, form feeds, vertical tabs.  Spark's trim() only
# removes blanks, so a regular expression is used instead.
_OUTER_SPACE = r"^\s+|\s+$"
_SIGNED_INT = r"^[+-]?[0-9]+$"
_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Product aliases typed on the quotation form and the catalogue id each one
# stands for (after outer white space is removed and the text is upper-cased).
SKU_ALIASES = {
    "1": "BR1KG",
    "1KG": "BR1KG",
    "B1KG": "BR1KG",
    "BOLSA 1": "BR1KG",
    "BOLSA 1KG": "BR1KG",
    "1 KILOGRAMO": "BR1KG",
    "BOLSA DE HIELO DE 1 KILOGRAMO": "BR1KG",
    "3": "BR3KG",
    "3KG": "BR3KG",
    "B3KG": "BR3KG",
    "BOLSA 3": "BR3KG",
    "BOLSA 3KG": "BR3KG",
    "3 KILOGRAMOS": "BR3KG",
    "BOLSA DE HIELO DE 3 KILOGRAMOS": "BR3KG",
    "5": "BR5KG",
    "5KG": "BR5KG",
    "B5KG": "BR5KG",
    "BOLSA 5": "BR5KG",
    "BOLSA 5KG": "BR5KG",
    "5 KILOGRAMOS": "BR5KG",
    "BOLSA DE HIELO DE 5 KILOGRAMOS": "BR5KG",
    "15": "BR15KG",
    "15KG": "BR15KG",
    "B15KG": "BR15KG",
    "BOLSA 15": "BR15KG",
    "BOLSA 15KG": "BR15KG",
    "15 KILOGRAMOS": "BR15KG",
    "BOLSA DE HIELO DE 15 KILOGRAMOS": "BR15KG",
}


def strip_text(text: Column) -> Column:
    """Remove outer white space (tabs and newlines included); null stays null."""
    return F.regexp_replace(text, _OUTER_SPACE, "")


def is_blank(text: Column) -> Column:
    """True for null, empty or white-space-only text."""
    return F.coalesce(strip_text(text), F.lit("")) == F.lit("")


def is_int_text(text: Column) -> Column:
    """True when the text, stripped, is a signed integer that fits an int."""
    stripped = strip_text(text)
    return F.coalesce(
        stripped.rlike(_SIGNED_INT) & stripped.try_cast("int").isNotNull(), F.lit(False)
    )


def int_or_zero(text: Column) -> Column:
    """Blank -> 0, signed integer text -> its value, anything else -> null."""
    stripped = strip_text(text)
    return (
        F.when(is_blank(text), F.lit(0))
        .when(stripped.rlike(_SIGNED_INT), stripped.try_cast("int"))
    )


def is_decimal_text(text: Column) -> Column:
    """True when the text, stripped, is a plain decimal number like -3.5 or .25."""
    return F.coalesce(strip_text(text).rlike(_DECIMAL), F.lit(False))


def money_or_zero(text: Column) -> Column:
    """Blank -> 0.00, decimal text -> its value rounded half-up to cents."""
    stripped = strip_text(text)
    return (
        F.when(is_blank(text), F.lit(0).cast("decimal(10,2)"))
        .when(
            stripped.rlike(_DECIMAL),
            F.round(stripped.try_cast("decimal(30,10)"), 2).try_cast("decimal(10,2)"),
        )
    )


def normalize_sku(text: Column) -> Column:
    """Catalogue id for a typed product: strip, upper-case, then map aliases.

    Unknown text comes back upper-cased; null comes back as ''.
    """
    cleaned = F.upper(F.coalesce(strip_text(text), F.lit("")))
    aliases = F.create_map(*[F.lit(x) for pair in SKU_ALIASES.items() for x in pair])
    return F.coalesce(F.try_element_at(aliases, cleaned), cleaned)


def zero_pad(number: Column, width: int) -> Column:
    """Decimal text of a whole number padded with zeros to at least ``width``.

    ``lpad`` would cut longer numbers (``lpad('1000', 3, '0')`` is '100'), so a
    format string is used.
    """
    return F.format_string(f"%0{width}d", number.cast("bigint"))
