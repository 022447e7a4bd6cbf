"""Supplier grade bands and product barcode checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grade bands on the rounded delivery rate: lower bound (inclusive) and label, best first.
GRADE_BANDS = ((80, "A - Excellent"), (60, "B - Good"), (40, "C - Average"))
LOWEST_GRADE = "D - Poor"


def supplier_grade(rate: Column, bands=GRADE_BANDS, lowest: str = LOWEST_GRADE) -> Column:
    """First band whose lower bound the rate reaches; a null rate gets the lowest grade."""
    expr = None
    for bound, label in bands:
        cond = rate >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(lowest))


# Barcode lengths accepted as standard (EAN-8, UPC-A, EAN-13, GTIN-14).
BARCODE_LENGTHS = (8, 12, 13, 14)


def barcode_reason(code: Column) -> Column:
    """'empty', 'non_digit', 'bad_length', 'bad_check' or 'ok' (the first that applies)."""
    n = F.length(code)
    payload_rev = F.reverse(F.substr(code, F.lit(1), n - 1))
    weighted = F.aggregate(
        F.sequence(F.lit(0), n - 2),
        F.lit(0).cast("long"),
        lambda acc, i: acc
        + F.substr(payload_rev, i + 1, F.lit(1)).try_cast("long") * F.when(i % 2 == 0, 3).otherwise(1),
    )
    check = F.pmod(F.lit(10) - F.pmod(weighted, F.lit(10)), F.lit(10))
    last = F.substr(code, n, F.lit(1)).try_cast("long")
    return (
        F.when(code == "", F.lit("empty"))
        .when(~code.rlike(r"^[0-9]+\z"), F.lit("non_digit"))
        .when(~n.isin(*BARCODE_LENGTHS), F.lit("bad_length"))
        .when(check != last, F.lit("bad_check"))
        .otherwise(F.lit("ok"))
    )
