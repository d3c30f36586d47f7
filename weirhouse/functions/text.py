"""String helpers for tokenization, query strings, code lookups and key-value store keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from weirhouse.functions.binding import bind


def split_words(text: Column | str) -> Column:
    """Split on spaces into non-empty tokens, without normalization; null for null input."""
    return F.array_remove(F.split(text, " "), "")


def get_query_param(query: Column, name: str) -> Column:
    """Return the last value of ``name`` in a query string like ``a=1&b=2``, or null if absent."""
    padded_query = F.concat(F.lit("&"), query)
    prefix = f"&{name}="
    value = F.substring_index(F.substring_index(padded_query, prefix, -1), "&", 1)
    return F.when(padded_query.contains(prefix), value)


def parse_query_params(query: Column) -> Column:
    """Extract the ``name`` and last ``value`` of each parameter, dropping segments without ``=``."""
    segments = F.filter(F.split(query, "&"), lambda segment: segment.contains("="))
    params = F.transform(
        segments,
        lambda segment, position: F.struct(
            F.substring_index(segment, "=", 1).alias("name"),
            position.alias("position"),
            F.substr(segment, F.instr(segment, "=") + 1).alias("value"),
        ),
    )

    def deduplicate_by_name(sorted_params: Column) -> Column:
        return F.filter(
            sorted_params,
            lambda param, i: ~F.get(sorted_params, i + 1)["name"].eqNullSafe(
                param["name"]
            ),
        )

    return bind(F.sort_array(params), deduplicate_by_name)


def code_to_label(code_col: Column, labels: Sequence[str]) -> Column:
    """Map a 1-based string code to its label, or to null if the code is unknown."""
    entries = ", ".join(
        f"'{code}', '{label}'" for code, label in enumerate(labels, start=1)
    )
    return F.try_element_at(F.expr(f"map({entries})"), code_col)


def bit_positions(bits: Column) -> Column:
    """Format the set bit positions of a 64-bit integer in ascending order, e.g. 9 as ``{0, 3}``."""
    candidates = F.sequence(F.lit(0), F.length(F.bin(bits)) - 1)
    positions = F.filter(candidates, lambda position: F.bit_get(bits, position) == 1)
    return F.concat(F.lit("{"), F.array_join(positions, ", "), F.lit("}"))


def build_store_key(separator: str, *parts: Column | str) -> Column:
    """Build a record key for a key-value store; plain strings are treated as literals."""
    return F.concat_ws(separator, *(F.lit(part) for part in parts))
