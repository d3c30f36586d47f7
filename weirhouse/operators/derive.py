"""Derived columns defined by Spark SQL expressions that may reference input columns and each other."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from graphlib import CycleError, TopologicalSorter

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from weirhouse.functions.arithmetic import FUNCTIONS, register_functions

_STRING_LITERAL_PATTERN = re.compile(r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*\"""")
_FUNCTION_CALL_PATTERN = re.compile(r"(\w+)\s*\(")
# Matches identifiers other than function names, struct fields and cast target types.
_IDENTIFIER_PATTERN = re.compile(r"`([^`]+)`|(?<![\w.])(?<!\bas )(\w+)\b(?!\s*\()")


def derive_columns(
    df: DataFrame, expressions: Mapping[str, str], hidden: Collection[str] = ()
) -> DataFrame:
    """Add one column per expression, resolving dependencies regardless of declaration order.

    The result has the input columns followed by the derived columns in declaration order, excluding
    those in ``hidden``. Each expression is evaluated once per row, however many others reference
    it. Columns that already exist are not recomputed.

    Raises:
        ValueError: if expressions have a circular dependency or reference an unknown name.
    """
    existing = {name.lower() for name in df.columns}
    new_exprs = {
        name: expr for name, expr in expressions.items() if name.lower() not in existing
    }
    columns = [*df.columns, *new_exprs]
    if unknown := sorted(set(hidden) - set(columns)):
        raise ValueError(f"unknown hidden columns: {', '.join(unknown)}")
    function_names = {
        name
        for expr in new_exprs.values()
        for name in _FUNCTION_CALL_PATTERN.findall(_normalize_expression(expr))
    }
    register_functions(df.sparkSession, sorted(function_names & FUNCTIONS.keys()))
    for names in _iter_dependency_levels(new_exprs):
        try:
            df = df.selectExpr(
                "*", *(f"({new_exprs[name]}) AS `{name}`" for name in names)
            )
        except AnalysisException as error:
            raise ValueError(
                f"cannot derive {', '.join(names)}: {error.getMessage()}"
            ) from error
    return df.selectExpr(*(f"`{name}`" for name in columns if name not in hidden))


def _normalize_expression(expr: str) -> str:
    return " ".join(_STRING_LITERAL_PATTERN.sub(" ", expr).lower().split())


def _iter_dependency_levels(
    expressions: Mapping[str, str],
) -> Iterator[tuple[str, ...]]:
    """Yield groups of expression names in topological order, each depending only on earlier groups."""
    declared = {name.lower(): name for name in expressions}
    sorter = TopologicalSorter()
    for name, expr in expressions.items():
        references = {
            quoted or unquoted
            for quoted, unquoted in _IDENTIFIER_PATTERN.findall(
                _normalize_expression(expr)
            )
        }
        sorter.add(
            name,
            *(
                declared[reference]
                for reference in sorted(references & declared.keys())
            ),
        )
    try:
        sorter.prepare()
    except CycleError as error:
        raise ValueError(f"cyclic expressions: {' -> '.join(error.args[1])}") from error
    while sorter.is_active():
        ready = sorter.get_ready()
        yield ready
        sorter.done(*ready)
