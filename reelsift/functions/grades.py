"""Grade normalisation as one chain of built-in expressions (no Python UDF).

A grade is put on a scale where 1 is best. The first rule that applies wins:

* NULL -> ``missing``.
* With ASCII spaces removed (``g``), a finite ASCII decimal ``x`` (sign and exponent allowed) ->
  ``x / m`` where ``m`` is the least power of ten that is >= 1 and >= ``x`` -> ``numeric``.
* The leftmost ``A/B`` in ``g`` (each operand digits, dots, digits; or a dot and digits):
  divisor zero or an operand with several dots -> ``bad_fraction`` (text ``g``);
  quotient above 1 -> ``out_of_range`` (the text as given); otherwise the quotient -> ``fraction``.
* The first word character, upper-cased, is F, D, C, B or A -> points 1, 4, 7, 10, 13, plus or
  minus 1 for the last of the ``+``/``-`` signs directly after it, over 14 -> ``letter``.
* Anything else -> ``unparsed`` (text ``g``).
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letter grades and their points before the division by 14.
LETTER_POINTS = {"F": 1, "D": 4, "C": 7, "B": 10, "A": 13}

# Python-style float literal without underscores, NaN or infinity.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Operand of a fraction; digits are any Unicode decimal digits, as in the scraper's patterns.
_OPERAND = r"(\d+\.*\d*|\.\d+)"
_FRACTION = r"(?U)" + _OPERAND + "/" + _OPERAND
_LETTER = r"(?U)^\W*(\w)"
_SIGNS = r"(?U)^\W*\w([+-]*)"

# All decimal digits beyond ASCII and their ASCII equivalents, so that fractions in them divide.
_NON_ASCII_DIGITS = "".join(c for c in map(chr, range(128, sys.maxunicode + 1)) if c.isdecimal())
_ASCII_DIGITS = "".join(str(unicodedata.decimal(c)) for c in _NON_ASCII_DIGITS)


def _ascii_digits(c: Column) -> Column:
    return F.translate(c, _NON_ASCII_DIGITS, _ASCII_DIGITS)


def _scale_to_unit(x: Column) -> Column:
    """x / m with m the least power of ten that is >= 1 and >= x."""
    guess = F.pow(F.lit(10.0), F.ceil(F.log10(x)))
    m = (F.when(guess < x, guess * 10)
         .when((guess / 10 >= x) & (guess / 10 >= 1), guess / 10)
         .otherwise(guess))
    return F.when(x <= 1, x).otherwise(x / m)


def _decimal_text(x: Column) -> Column:
    """Text of a number from 0 to 1 without an exponent."""
    text = x.cast("string")
    plain = F.regexp_replace(text.try_cast("decimal(38,37)").cast("string"), "0+$", "")
    return F.when(text.contains("E"), F.coalesce(plain, text)).otherwise(text)


def grade_columns(raw: Column) -> tuple[Column, Column, Column]:
    """Return ``(grade, grade_score, grade_kind)`` for a raw grade column."""
    g = F.replace(raw, F.lit(" "), F.lit(""))

    is_decimal = g.rlike(_DECIMAL)
    x = F.when(is_decimal, g.try_cast("double"))
    numeric_ok = is_decimal & x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))

    a_txt = F.regexp_extract(g, _FRACTION, 1)
    b_txt = F.regexp_extract(g, _FRACTION, 2)
    has_fraction = g.rlike(_FRACTION)
    a = _ascii_digits(a_txt).try_cast("double")
    b = _ascii_digits(b_txt).try_cast("double")
    several_dots = a_txt.rlike(r"\..*\.") | b_txt.rlike(r"\..*\.")
    bad = several_dots | b.isNull() | a.isNull() | (b == 0)
    quotient = F.try_divide(a, b)

    first = F.upper(F.regexp_extract(g, _LETTER, 1))
    signs = F.regexp_extract(g, _SIGNS, 1)
    points = F.try_element_at(
        F.create_map(*[e for k, v in LETTER_POINTS.items() for e in (F.lit(k), F.lit(v))]), first
    )
    last_sign = F.substring(signs, -1, 1)
    adjust = F.when(last_sign == "+", 1).when(last_sign == "-", -1).otherwise(0)

    kind = (F.when(raw.isNull(), "missing")
            .when(numeric_ok, "numeric")
            .when(has_fraction & bad, "bad_fraction")
            .when(has_fraction & (quotient > 1), "out_of_range")
            .when(has_fraction, "fraction")
            .when(points.isNotNull(), "letter")
            .otherwise("unparsed"))
    score = (F.when(kind == "numeric", _scale_to_unit(x))
             .when(kind == "fraction", quotient)
             .when(kind == "letter", (points + adjust) / 14.0))
    grade = (F.when(score.isNotNull(), _decimal_text(score))
             .when(kind == "out_of_range", raw)
             .when(kind != "missing", g))
    return grade, score, kind


def with_grades(df, raw_col: str = "grade_raw"):
    grade, score, kind = grade_columns(F.col(raw_col))
    return (df.withColumn("grade_kind", kind)
              .withColumn("grade_score", score)
              .withColumn("grade", grade))
