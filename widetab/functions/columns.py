"""Column expressions shared by the operators. All run inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; everything else passes through."""
    return F.nanvl(c, F.lit(None).cast("double"))


def sql_double(v: float) -> str:
    """A Spark SQL double literal that round-trips ``v`` exactly."""
    v = float(v)
    if v != v:
        return "CAST('NaN' AS DOUBLE)"
    if v in (float("inf"), float("-inf")):
        return f"CAST('{'-' if v < 0 else ''}Infinity' AS DOUBLE)"
    return f"({v!r}D)"


def sql_array(values) -> str:
    """A literal ``array<double>`` in SQL; NaN entries become NULL."""
    items = ", ".join("CAST(NULL AS DOUBLE)" if float(v) != float(v) else sql_double(v) for v in values)
    return f"array({items})"


def feature_array(width: int, prefix: str = "x") -> Column:
    """The positional columns ``x0 … x<width-1>`` as one ``array<double>``, NaN as NULL.

    Wide expressions are written as SQL text (one call into the JVM instead of thousands of
    Column round trips) and kept compact: the columns are gathered once and NaN is mapped by
    a lambda, so generated code stays far below the JVM method-size limit.
    """
    cols = ", ".join(f"CAST(`{prefix}{j}` AS DOUBLE)" for j in range(width))
    return F.expr(f"transform(array({cols}), v -> nanvl(v, CAST(NULL AS DOUBLE)))")


def has_nan(arr: Column) -> Column:
    """True when any element of a double array is NaN."""
    return F.exists(arr, lambda x: F.isnan(x))


def argmax(arr: Column) -> Column:
    """0-based index of the largest element, the lowest index on ties; NULL if any is NaN."""
    return F.when(has_nan(arr), F.lit(None)).otherwise(
        (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
    )


def one_hot(label: Column, width: int) -> Column:
    """Indicator ``array<double>`` with 1.0 at ``label`` (0-based)."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(width - 1)),
        lambda i: F.when(i == label, F.lit(1.0)).otherwise(F.lit(0.0)),
    )


def round_half_even(c: Column) -> Column:
    """Round to a whole number, halves to the even neighbour."""
    return F.bround(c, 0).cast("long")


def canonical_class(c: Column) -> Column:
    """Trimmed class text, first letter upper-case and the rest lower-case."""
    t = F.trim(c)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def class_group(c: Column) -> Column:
    """'normal' for the Normal class (any case, surrounding spaces ignored), else 'abnormal'."""
    return F.when(F.lower(F.trim(c)) == "normal", F.lit("normal")).otherwise(F.lit("abnormal"))


def lookup(key: Column, mapping: dict, default=None) -> Column:
    """Map ``key`` through a small literal dictionary."""
    expr = None
    for k, v in mapping.items():
        expr = (F.when(key == F.lit(k), F.lit(v)) if expr is None
                else expr.when(key == F.lit(k), F.lit(v)))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
