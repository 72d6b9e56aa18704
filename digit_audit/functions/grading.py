"""Grades and verdicts as column expressions.

Two different scales are used on purpose:

* the four-level first-digit scale (``first_digit_level``) for the d1 MAD;
* the three-level grade (``mad_grade``) applied to every dimension, whose
  seven grades combine into one verdict (``final_verdict``).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from digit_audit.functions.digits import double_digit_string
from digit_audit.functions.dimensions import NORMAL_CODES, SECONDARY_CODES, name_aliases, BY_CODE

# Four-level first-digit scale and its upper cut-offs.
CONFORMS = "Conforms to Benford"
SLIGHT = "Slight deviation"
MARGINAL = "Marginal deviation"
SIGNIFICANT = "Significant deviation"
LEVEL_CUTOFFS = (0.006, 0.012, 0.015)

# Three-level grades and the verdict strings.
CLOSE = "Close conformity (highly natural)"
ACCEPTABLE = "Acceptable (natural)"
NONCONFORMITY = "Nonconformity (unnatural)"
SEVERE = "Severe nonconformity (severely unnatural)"
GRADE_CUTOFFS = (0.007, 0.015)

GRADE_RANK = {CLOSE: 0, ACCEPTABLE: 1, NONCONFORMITY: 2}


def first_digit_level(mad: Column, cutoffs: tuple[float, float, float] = LEVEL_CUTOFFS) -> Column:
    """Four-level conformity of a first-digit MAD; NULL stays NULL."""
    return (
        F.when(mad.isNull(), F.lit(None).cast("string"))
        .when(mad < cutoffs[0], CONFORMS)
        .when(mad < cutoffs[1], SLIGHT)
        .when(mad < cutoffs[2], MARGINAL)
        .otherwise(SIGNIFICANT)
    )


def mad_grade(mad: Column, cutoffs: tuple[float, float] = GRADE_CUTOFFS) -> Column:
    """Three-level grade of a MAD, the same cut-offs for every dimension."""
    return (
        F.when(mad.isNull(), F.lit(None).cast("string"))
        .when(mad < cutoffs[0], CLOSE)
        .when(mad < cutoffs[1], ACCEPTABLE)
        .otherwise(NONCONFORMITY)
    )


def legacy_text_grade(mad: Column) -> Column:
    """Three-level grade as a comparison of printed text would give it.

    Grading by the first five characters of a MAD's shortest print sends to
    nonconformity every value whose print lacks such a prefix: 0, values below
    1e-4 (printed in scientific form), exactly 0.01, and values below 0.001
    with one significant digit (printed like 5e-04).  Others grade as usual.
    """
    one_digit = F.length(double_digit_string(mad)) == 1
    lacks_prefix = (mad == 0) | (mad < 0.0001) | (mad == 0.01) | ((mad < 0.001) & one_digit)
    return F.when(mad.isNull(), F.lit(None).cast("string")).when(lacks_prefix, NONCONFORMITY).otherwise(mad_grade(mad))


def grade_rank(grade: Column) -> Column:
    """0 close, 1 acceptable, 2 nonconformity; used to keep the worst grade."""
    return F.when(grade == CLOSE, 0).when(grade == ACCEPTABLE, 1).when(grade == NONCONFORMITY, 2)


def rank_grade(rank: Column) -> Column:
    return F.when(rank == 0, CLOSE).when(rank == 1, ACCEPTABLE).when(rank == 2, NONCONFORMITY)


def nonconformity_count(grades: list[Column]) -> Column:
    """Number of nonconforming grades; NULL when any grade is NULL."""
    total = None
    for g in grades:
        term = (g == NONCONFORMITY).cast("int")
        total = term if total is None else total + term
    return total


def _three_valued_case(rules: list[tuple[Column, str]], otherwise: str) -> Column:
    """First true rule wins; a NULL rule met before any true one gives NULL."""
    expr = None
    for cond, value in rules:
        step = (F.when if expr is None else expr.when)(cond.isNull(), F.lit(None).cast("string"))
        expr = step.when(cond, value)
    return expr.otherwise(otherwise)


def final_verdict(grades: Mapping[str, Column]) -> Column:
    """Combine seven grades (keyed by dimension code) into one verdict.

    In order: all seven close -> close conformity; core nonconforming and both
    secondary tests nonconforming -> severe; core not nonconforming, fewer than
    two secondary and fewer than three normal nonconforming -> acceptable;
    otherwise nonconformity.  SQL three-valued logic throughout.
    """
    all_close = None
    for code in BY_CODE:
        term = grades[code] == CLOSE
        all_close = term if all_close is None else all_close & term
    core_bad = grades["d1"] == NONCONFORMITY
    sec_n = nonconformity_count([grades[c] for c in SECONDARY_CODES])
    normal_n = nonconformity_count([grades[c] for c in NORMAL_CODES])
    rules = [
        (all_close, CLOSE),
        (core_bad & (sec_n == 2), SEVERE),
        (~core_bad & (sec_n < 2) & (normal_n < 3), ACCEPTABLE),
    ]
    return _three_valued_case(rules, NONCONFORMITY)


def recode_dimension(raw: Column) -> Column:
    """Code ('d1', ...) of a dimension name after trimming; NULL when unknown."""
    aliases = name_aliases()
    mapping = F.create_map(*[F.lit(x) for pair in aliases.items() for x in pair])
    return F.try_element_at(mapping, F.trim(raw))


def dimension_title(code: Column) -> Column:
    """English title-case name of a dimension code."""
    mapping = F.create_map(*[F.lit(x) for c, d in BY_CODE.items() for x in (c, d.title)])
    return F.try_element_at(mapping, code)


def dimension_sentence(code: Column) -> Column:
    """English sentence-case name of a dimension code, as used in reports."""
    mapping = F.create_map(*[F.lit(x) for c, d in BY_CODE.items() for x in (c, d.sentence)])
    return F.try_element_at(mapping, code)
