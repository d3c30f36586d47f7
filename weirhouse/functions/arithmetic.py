"""Functions available to derived-column expressions in addition to the Spark SQL built-ins.

These are SQL UDFs, which Spark inlines into the query plan. They never raise an error for any
input, and they return null if an argument is null.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import SparkSession


class SqlFunction(NamedTuple):
    """The parts of a ``CREATE FUNCTION`` statement."""

    parameters: str
    returns: str
    body: str


def _build_divide_sql(a: str, b: str) -> str:
    infinity = (
        f"CASE WHEN {a} < 0 THEN double('-inf') WHEN {a} >= 0 THEN double('inf') END"
    )
    return f"if({b} = 0, {infinity}, {a} / {b})"


def _build_gcd_sql(result_expr: str) -> str:
    """Build SQL that runs Euclid's algorithm on ``(a, b)`` and returns ``abs(result_expr)``.

    In ``result_expr``, ``pair[0]`` is the GCD up to sign. The algorithm takes at most 1.45 iterations
    per bit of the smaller operand (Lamé's theorem), so typical small quantities need only a few.
    """
    return f"""aggregate(
        sequence(0, 2 + int(1.45 * log2(1 + least(abs(double(a)), abs(double(b)))))),
        array(a, b),
        (pair, step) -> if(pair[1] = 0, pair, array(pair[1], pair[0] % pair[1])),
        pair -> try_cast(abs({result_expr}) AS bigint))"""


# Use the top 53 bits of the hash to match the precision of a double.
_UNIFORM_RANDOM_SQL = "(xxhash64(seed, row_key) >>> 11) / pow(2, 53)"

FUNCTIONS = {
    # Division in which x / 0 is -Infinity for negative x and +Infinity otherwise.
    "divide": SqlFunction("a double, b double", "double", _build_divide_sql("a", "b")),
    # The remainder with the sign of the divisor: floor_mod(7, -3) is -2.
    "floor_mod": SqlFunction(
        "a double, b double",
        "double",
        "try_mod(a, b) + if(signum(try_mod(a, b)) * signum(b) < 0, b, 0)",
    ),
    "root": SqlFunction(
        "n double, x double", "double", f"pow(x, {_build_divide_sql('1', 'n')})"
    ),
    # Returns -Infinity for 0 and NaN for negative inputs, where the built-in ln returns null.
    "natural_log": SqlFunction(
        "x double",
        "double",
        "CASE WHEN x = 0 THEN double('-inf') WHEN x < 0 THEN double('nan') ELSE ln(x) END",
    ),
    "asec": SqlFunction("x double", "double", f"acos({_build_divide_sql('1', 'x')})"),
    "acsc": SqlFunction("x double", "double", f"asin({_build_divide_sql('1', 'x')})"),
    "acot": SqlFunction("x double", "double", f"atan({_build_divide_sql('1', 'x')})"),
    "gcd": SqlFunction(
        "a bigint, b bigint", "bigint", _build_gcd_sql("pair[0]::decimal(19)")
    ),
    # Returns null if both operands are 0 or the result overflows.
    "lcm": SqlFunction(
        "a bigint, b bigint",
        "bigint",
        _build_gcd_sql(
            "(a div CASE pair[0] WHEN 0 THEN NULL WHEN -1 THEN 1 ELSE pair[0] END) * b::decimal(19)"
        ),
    ),
    # Returns 1 for n <= 0 and null for n > 20.
    "fact": SqlFunction(
        "n bigint", "bigint", "if(n < 0, 1, factorial(try_cast(n AS int)))"
    ),
    "sum_of": SqlFunction(
        "terms array<double>",
        "double",
        "aggregate(terms, 0D, (total, term) -> total + term)",
    ),
    "product_of": SqlFunction(
        "terms array<double>",
        "double",
        "aggregate(terms, 1D, (total, term) -> total * term)",
    ),
    "golden_ratio": SqlFunction("", "double", "(1 + sqrt(5)) / 2"),
    # Uniform random values in [0, 1) and 0..n-1. They hash a unique row key, so unlike rand() they
    # are deterministic across task retries. Different seeds give independent values.
    "random_draw": SqlFunction(
        "row_key string, seed bigint", "double", _UNIFORM_RANDOM_SQL
    ),
    "random_int": SqlFunction(
        "row_key string, seed bigint, n int", "int", f"int({_UNIFORM_RANDOM_SQL} * n)"
    ),
}


def register_functions(spark: SparkSession, names: Iterable[str] = FUNCTIONS) -> None:
    """Register the named functions (all by default) as temporary functions in the session."""
    for name in names:
        parameters, return_type, body = FUNCTIONS[name]
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({parameters}) "
            f"RETURNS {return_type} RETURN {body}"
        )
