"""Spark SQL expression text for the column rules.

Rules are written once as SQL text and turned into Columns with ``F.expr`` or
applied in bulk with ``selectExpr``: a whole projection then costs one call
into the JVM, and Catalyst sees exactly the same expressions as with the
Column API.
"""

from __future__ import annotations

from rentgrid.functions.text import _FOLD_DST, _FOLD_PAIRS, _FOLD_SRC, _STRIP


def lit(text: str) -> str:
    """SQL string literal of ``text``."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def strip(e: str) -> str:
    return f"regexp_replace({e}, {lit(_STRIP)}, '')"


def digits_number(e: str) -> str:
    return f"coalesce(try_cast(regexp_replace({e}, '[^0-9]', '') AS DOUBLE), 0.0D)"


def leading_integer_or_null(e: str) -> str:
    return f"try_cast(regexp_extract({strip(e)}, '^[0-9]+', 0) AS DOUBLE)"


def leading_integer(e: str) -> str:
    return f"coalesce({leading_integer_or_null(e)}, 0.0D)"


def fold_ascii(e: str) -> str:
    out = f"translate({e}, {lit(_FOLD_SRC)}, {lit(_FOLD_DST)})"
    for ch, to in _FOLD_PAIRS.items():
        out = f"replace({out}, {lit(ch)}, {lit(to)})"
    return out


def normalize_name(e: str) -> str:
    return fold_ascii(f"lower(regexp_replace({strip(e)}, ' +', ' '))")
