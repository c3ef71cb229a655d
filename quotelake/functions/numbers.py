"""Brazilian number formats: '.' groups thousands, ',' is the decimal mark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?\d+([eE][+-]?\d+)?\z"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Price text on a quote page: 'R$', optional spaces, digits (optionally
# grouped in threes by '.'), a decimal comma and decimals.
PRICE_TEXT = r"^R\$ *(\d{1,3}(?:\.\d{3})+|\d+),(\d+)\z"


def parse_quantity(text: Column) -> Column:
    """Share quantity such as '1.234.567' -> 1234567.0; null when unparsable."""
    digits = F.trim(F.regexp_replace(text, r"\.", ""))
    return F.when(digits.rlike(_INTEGER), digits.try_cast("double"))


def parse_weight(text: Column) -> Column:
    """Percent with decimal comma such as '50,250' -> 50.25 (still a percent)."""
    value = F.trim(F.translate(text, ",", "."))
    return F.when(value.rlike(_DECIMAL), value.try_cast("double"))


def is_price_text(text: Column) -> Column:
    return F.coalesce(text.rlike(PRICE_TEXT), F.lit(False))


def parse_price_text(text: Column) -> Column:
    """'R$ 1.234,56' -> 1234.56; null unless the whole text is a price."""
    number = F.concat(F.regexp_replace(F.regexp_extract(text, PRICE_TEXT, 1), r"\.", ""),
                      F.lit("."), F.regexp_extract(text, PRICE_TEXT, 2))
    return F.when(is_price_text(text), number.try_cast("double"))
