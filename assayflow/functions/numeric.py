"""Number parsing and potency unit conversion as Spark column expressions.

All functions return ``Column`` objects, so they stay inside whole-stage
codegen and can be used in ``select``, ``filter`` and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A numeric text: optional surrounding white space around an optional sign
# and digits with an optional decimal point (or a point followed by digits)
# and an optional e/E exponent, or inf/infinity in any case.  Nothing else
# counts: no thousands separators, units, comparison signs, type suffixes
# (7.5d), hex floats, underscores or NaN.  Group 1 is the number itself.
NUMBER_PATTERN = (r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                  r"|[+-]?(?i:inf|infinity))\s*$")

# Texts that tabular readers conventionally treat as a missing value.  An
# assay record whose structure is one of these is reported as having no
# structure at all rather than an unresolvable one.
MISSING_WORDS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# The lowest IC50 (nM) that the log conversion accepts; smaller, zero and
# negative values are raised to it, which maps them to pIC50 19.
IC50_FLOOR_NM = 1e-10


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: Column | str) -> Column:
    """Text -> double, or NULL when the text is not a plain number.

    ``' 7.5 '`` gives 7.5, ``'1e3'`` 1000 and ``'inf'`` infinity, while
    ``'>10'``, ``'7,5'``, ``'7.5d'``, ``'0x1p3'``, ``'1_0'``, ``'NaN'`` and
    the empty string give NULL.  One regular expression extracts the number
    (the empty string when the text does not match), and ``try_cast`` turns
    it into a double, so the text is scanned once even where the optimizer
    repeats the expression inside a filter.
    """
    return F.regexp_extract(_col(c), NUMBER_PATTERN, 1).try_cast("double")


def ic50_to_pic50(ic50_nm: Column | str) -> Column:
    """9 - log10(IC50 in nM), with the IC50 floored at 1e-10 nM.

    Zero and negative values give 19, infinity gives minus infinity and a
    missing value stays missing (``greatest`` would otherwise skip the NULL
    and turn it into 19).
    """
    x = _col(ic50_nm)
    floored = F.greatest(x, F.lit(IC50_FLOOR_NM))
    return F.when(x.isNotNull(), F.lit(9.0) - F.log10(floored))


def pic50_to_ic50(pic50: Column | str) -> Column:
    """10^(9 - pIC50) in nM, not clipped; NULL stays NULL."""
    return F.pow(F.lit(10.0), F.lit(9.0) - _col(pic50))


def is_missing_word(c: Column | str) -> Column:
    """True when the text is NULL or exactly one of :data:`MISSING_WORDS`."""
    x = _col(c)
    return x.isNull() | x.isin(*MISSING_WORDS)
