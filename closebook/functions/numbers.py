"""Rounding and price arithmetic."""

from closebook.config import PRICE_PLACES

_NUMBER_PATTERN = r"^\s*[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*$"


def round_half_up(value: str, scale: int) -> str:
    """Round to ``scale`` decimal places with ties away from zero, e.g. 1.005 to 1.01.

    The result matches Spark's ``round``. Since that allocates a BigDecimal per row, it is used only
    as a fallback for values that are near a tie or too large to round reliably as doubles.
    """
    scaled = f"({value}) * 1e{scale}"
    return (
        f"if(abs({scaled} - rint({scaled})) < 0.499D AND abs({scaled}) < 1e12,"
        f" rint({scaled}) / 1e{scale} + 0D, round({value}, {scale}))"
    )


def to_ticks(value: str, scale: int = PRICE_PLACES) -> str:
    """Convert a rounded amount to a whole number of ticks, each of size ``10 ** -scale``.

    Sums and differences of ticks are exact, so floating-point error does not push a quotient that
    is an exact decimal tie to the wrong side before rounding.
    """
    return f"rint(({value}) * 1e{scale})"


def percent_change(new: str, old: str) -> str:
    """Return the unrounded percent change from ``old`` to ``new``; null if ``old`` is null or 0."""
    return f"(try_divide(({new}) - ({old}), {old}) * 100)"


def rounded_return(close: str, prior_close: str, scale: int) -> str:
    """Return the percent change between two staged prices, rounded to ``scale`` decimal places."""
    change = f"try_divide(({to_ticks(close)} - {to_ticks(prior_close)}) * 100, {to_ticks(prior_close)})"
    return round_half_up(change, scale)


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return f"if(abs({value}) < double('inf'), {value}, NULL)"


def truncate_to_bigint(value: str) -> str:
    """Truncate a value toward zero; return null if it is not finite or overflows a bigint."""
    return f"try_cast({value} AS bigint)"


def is_number(text: str) -> str:
    """Check for decimal or scientific notation. A cast alone would accept ``1d`` and ``inf``."""
    return f"({text} RLIKE r'{_NUMBER_PATTERN}')"
