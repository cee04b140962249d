"""Text column functions: stripping, digits, leading integers, ASCII folding.

All are native Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from rentgrid.config import MISSING

# White space as Python's str.strip() sees it: Unicode White_Space plus the
# four ASCII information separators.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col(c), _STRIP, "")


def digits_number(c) -> Column:
    """Every ASCII digit of the text read as one number; 0.0 when there is none."""
    kept = F.regexp_replace(col(c), "[^0-9]", "")
    return F.coalesce(kept.try_cast("double"), F.lit(0.0))


def leading_integer(c) -> Column:
    """The digit run that starts the stripped text; 0.0 when it does not start with one."""
    return F.coalesce(leading_integer_or_null(c), F.lit(0.0))


def leading_integer_or_null(c) -> Column:
    run = F.regexp_extract(strip(c), "^[0-9]+", 0)
    return run.try_cast("double")


def _latin_fold_table() -> tuple[str, str, dict]:
    """Single-character ASCII folds of Latin letters, derived from Unicode
    decomposition, plus the letters that fold to two characters."""
    src, dst = [], []
    for code in range(0x00C0, 0x0250):
        ch = chr(code)
        base = unicodedata.normalize("NFKD", ch)
        ascii_base = "".join(b for b in base if ord(b) < 128)
        if len(ascii_base) == 1 and ascii_base != ch:
            src.append(ch)
            dst.append(ascii_base)
    # Latin letters without a decomposition.
    singles = {"Ð": "D", "ð": "d", "Đ": "D", "đ": "d", "Ø": "O", "ø": "o", "Ł": "L",
               "ł": "l", "Ħ": "H", "ħ": "h", "ı": "i", "Ŧ": "T", "ŧ": "t", "ƒ": "f"}
    for ch, to in singles.items():
        if ch not in src:
            src.append(ch)
            dst.append(to)
    pairs = {"ß": "ss", "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "Þ": "TH", "þ": "th",
             "Ĳ": "IJ", "ĳ": "ij"}
    return "".join(src), "".join(dst), pairs


_FOLD_SRC, _FOLD_DST, _FOLD_PAIRS = _latin_fold_table()


def fold_ascii(c) -> Column:
    """Fold accented Latin letters to ASCII (á to a, ñ to n, ß to ss)."""
    out = F.translate(col(c), _FOLD_SRC, _FOLD_DST)
    for ch, to in _FOLD_PAIRS.items():
        out = F.replace(out, F.lit(ch), F.lit(to))
    return out


def fold_ascii_py(text: str) -> str:
    """Python twin of :func:`fold_ascii`, for tests and small helpers."""
    out = text.translate(str.maketrans(_FOLD_SRC, _FOLD_DST))
    for ch, to in _FOLD_PAIRS.items():
        out = out.replace(ch, to)
    return out


def lower_fold(c) -> Column:
    """Lower-case and fold to ASCII, without trimming."""
    return fold_ascii(F.lower(col(c)))


def normalize_name(c) -> Column:
    """Strip, collapse runs of spaces, lower-case and fold to ASCII.

    Used for neighbourhood and place names, so that spelling variants group
    together. Idempotent.
    """
    return fold_ascii(F.lower(F.regexp_replace(strip(c), " +", " ")))
