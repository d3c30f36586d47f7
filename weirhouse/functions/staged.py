"""Null handling and type validation for staged string fields.

These helpers return SQL strings, because they are applied to every field of wide exports and each
result is used in a single ``selectExpr``.
"""

from __future__ import annotations

from dataclasses import dataclass

# Strings that represent a missing value in exports.
NULL_TOKENS = ("", "NULL", "null")


def is_null_token(col_name: str) -> str:
    """Return a predicate that checks for a null token; it evaluates to null for a null field."""
    return f"`{col_name}` IN {NULL_TOKENS}"


def is_present(col_name: str) -> str:
    """Return a predicate that checks the field has a value; it never evaluates to null."""
    return f"(`{col_name}` IS NOT NULL AND NOT {is_null_token(col_name)})"


def null_if_missing(col_name: str) -> str:
    """Return an expression that converts null tokens to null and leaves other values unchanged."""
    return f"if({is_null_token(col_name)}, NULL, `{col_name}`)"


@dataclass(frozen=True)
class FieldType:
    """A data type with an exact string format, stricter than Spark's casts, which trim and parse leniently.

    ``always_converts`` is false if a string can match the pattern and still fail the cast.
    """

    name: str
    sql_type: str
    pattern: str
    always_converts: bool = True

    def fits(self, col_name: str) -> str:
        """Return a predicate that checks the field is valid for this type."""
        return self._matches(f"`{col_name}`") + self._converts(col_name)

    def fits_unless_missing(self, col_name: str) -> str:
        """Return a predicate that checks the field is missing or valid; it never evaluates to null."""
        return f"(`{col_name}` IS NULL OR {is_null_token(col_name)} OR {self.fits(col_name)})"

    def parse(self, expr: str) -> str:
        """Return SQL that casts a string expression to this type, yielding null for malformed values."""
        return f"if({self._matches(expr)}, try_cast({expr} AS {self.sql_type}), NULL)"

    def _matches(self, expr: str) -> str:
        return f"{expr} RLIKE r'\\A{self.pattern}\\z'"

    def _converts(self, col_name: str) -> str:
        return (
            ""
            if self.always_converts
            else f" AND try_cast(`{col_name}` AS {self.sql_type}) IS NOT NULL"
        )


DATE = FieldType(
    "date", "date", r"(19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}", always_converts=False
)
INTEGER = FieldType("integer", "int", r"-?[0-9]{1,9}")
AMOUNT = FieldType("amount", "decimal(18,4)", r"-?[0-9]{1,9}(\.[0-9]{1,4})?")
