"""Column expressions shared by every operator.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A value counts as a number when, trimmed of blanks, it is a plain decimal
# with an optional sign and an optional fractional part after a point.
PLAIN_DECIMAL = r"^\s*([+-]?[0-9]+(\.[0-9]+)?)\s*$"


def parse_decimal(col: Column) -> Column:
    """String to double: plain decimals with a point parse, anything else is null."""
    return F.regexp_extract(col, PLAIN_DECIMAL, 1).try_cast("double")


def as_double(name: str, dtype: T.DataType) -> Column:
    """Read a column as double whatever its stored type (strings are parsed)."""
    col = F.col(f"`{name}`")
    if isinstance(dtype, T.StringType):
        return parse_decimal(col)
    if isinstance(dtype, T.DoubleType):
        return col
    return col.try_cast("double")


def guarded(den: Column, default: float = 1.0) -> Column:
    """Denominator that falls back to ``default`` when null or zero."""
    return F.when(den.isNull() | (den == 0), F.lit(default)).otherwise(den)


def flag(cond: Column, null_as_zero: bool = True) -> Column:
    """Boolean condition as 1.0/0.0; a null condition is 0.0 or stays null."""
    value = cond.cast("double")
    return F.coalesce(value, F.lit(0.0)) if null_as_zero else value


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0.0))


def clip_low(col: Column, low: float) -> Column:
    """Null-preserving lower clip (``greatest`` would turn null into ``low``)."""
    return F.when(col < low, F.lit(low)).otherwise(col)


def clip_between(col: Column, low: Column, high: Column) -> Column:
    """Null-preserving two-sided clip."""
    return F.when(col < low, low).when(col > high, high).otherwise(col)


def code_level(col: Column) -> Column:
    """Numeric code written with one decimal ('1.0'); null becomes 'nan'.

    The null test comes first: the formatter writes a null argument as text
    (cut to 'n' by the precision), so it never returns null.
    """
    return F.when(col.isNull(), F.lit("nan")).otherwise(F.format_string("%.1f", col))


# ---------------------------------------------------------------- SQL text
#
# Wide projections (hundreds of expressions) are written as SQL text and
# submitted in one ``spark.sql`` call: building them from Column objects
# costs one driver-to-JVM round trip per operator, which dominates planning
# time for a 287-column export.

PLAIN_DECIMAL_SQL = "r'^\\s*([+-]?[0-9]+(\\.[0-9]+)?)\\s*$'"


def q(name: str) -> str:
    """Quoted SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def dlit(x: float) -> str:
    """Double literal in SQL text."""
    if x != x:
        return "double('NaN')"
    if x in (float("inf"), float("-inf")):
        return "double('Infinity')" if x > 0 else "double('-Infinity')"
    return f"{float(x)!r}D"


def parse_decimal_sql(expr: str) -> str:
    return f"try_cast(regexp_extract({expr}, {PLAIN_DECIMAL_SQL}, 1) AS DOUBLE)"


def as_double_sql(name: str, dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return parse_decimal_sql(q(name))
    if isinstance(dtype, T.DoubleType):
        return q(name)
    return f"try_cast({q(name)} AS DOUBLE)"


def guarded_sql(den: str, default: float = 1.0) -> str:
    return f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 THEN {dlit(default)} ELSE ({den}) END)"


def flag_sql(cond: str, null_as_zero: bool = True) -> str:
    value = f"CAST(({cond}) AS DOUBLE)"
    return f"coalesce({value}, 0D)" if null_as_zero else value


def z_sql(expr: str) -> str:
    return f"coalesce({expr}, 0D)"


def sql_on(df, statement: str) -> "DataFrame":
    """Run ``statement`` with ``{t}`` bound to ``df`` (a temporary view), as one SQL call."""
    import uuid

    name = f"_panelrisk_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(name)
    spark = df.sparkSession
    try:
        return spark.sql(statement.format(t=name))
    finally:
        spark.catalog.dropTempView(name)


def select_sql(df, exprs) -> "DataFrame":
    """``SELECT exprs FROM df`` submitted as one SQL statement."""
    body = ", ".join(exprs).replace("{", "{{").replace("}", "}}")
    return sql_on(df, f"SELECT {body} FROM {{t}}")
