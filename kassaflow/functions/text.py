"""Display text as the store's pages show it, and literal case-insensitive search.

Numbers use ',' between thousands groups and '.' before the fraction, dates are
ISO days, and the currency sign and labels are parameters that default to the
store's own (tenge, Russian labels).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Currency suffix and labels the store's pages print (tenge sign; Russian words for
# "pieces", "in stock", "no", "no data" and "no details").
CURRENCY = " ₸"
PIECES = " шт."
IN_STOCK = "В наличии"
NOT_IN_STOCK = "Нет"
NO_DATA = "Нет данных"
NO_DETAILS = "Нет деталей"
NO_PRODUCTS = "-"
# The notice after a purchase: the order was paid by the given method, its status is now Paid.
PAID_BY = "✅ Заказ успешно оплачен через "
STATUS_IS_PAID = "Статус обновлен на Paid."


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_pattern(x: Column | str, pattern: str) -> Column:
    """``format_number`` with a decimal-format pattern (the Python wrapper takes only a digit count)."""
    return F.call_function("format_number", _col(x), F.lit(pattern))


def money(x: Column | str, currency: str = CURRENCY) -> Column:
    """Grouped amount with up to three fraction digits, e.g. 1200.50 -> '1,200.5 ₸'."""
    return F.concat(number_pattern(x, "#,##0.###"), F.lit(currency))


def plain_price(x: Column | str, currency: str = CURRENCY) -> Column:
    """Ungrouped amount with up to two fraction digits, e.g. 1200.50 -> '1200.5 ₸'."""
    return F.concat(number_pattern(x, "0.##"), F.lit(currency))


def day_text(ts: Column | str) -> Column:
    """Calendar day of a timestamp as yyyy-MM-dd."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def ref_text(key: Column | str) -> Column:
    """Reference number as shown in lists: '#' and the decimal id."""
    return F.concat(F.lit("#"), _col(key).cast("string"))


def joined_name(*parts: Column | str) -> Column:
    """Name parts joined by one space; NULL parts are skipped with their space."""
    return F.concat_ws(" ", *[_col(p) for p in parts])


def or_placeholder(text: Column | str, placeholder: str) -> Column:
    """The text, or ``placeholder`` when it is NULL or empty."""
    return F.coalesce(F.nullif(_col(text), F.lit("")), F.lit(placeholder))


def purchase_notice(method: Column | str) -> Column:
    """The notice that a buyer sees after paying by ``method``, which is shown as sent."""
    return F.concat(F.lit(PAID_BY), _col(method), F.lit("!\n" + STATUS_IS_PAID))


def contains_term(columns: list[str], term: str, sep: str = "") -> Column:
    """True when the cells joined by ``sep`` (NULL cells skipped) contain ``term``, ignoring case.

    The match is literal: ``%`` and ``_`` are ordinary characters and nothing is
    trimmed or normalised. An empty term matches every row.
    """
    if term == "":
        return F.lit(True)
    text = F.concat_ws(sep, *[F.col(c) for c in columns])
    return F.lower(text).contains(F.lit(term.lower()))
