"""Tests for derived columns: dependency resolution, custom functions and the derive_table job."""

import math
from datetime import date
from itertools import permutations, product

import pytest

from tests.support import assert_rows
from weirhouse.operators.derive import derive_columns
from weirhouse.plans.warehouse.derived import derive_table
from weirhouse.sources.formats import WAREHOUSE_TEXT
from weirhouse.sources.schemas import create_literal_table
from weirhouse.sources.stored import StoredTable

INF, NAN = math.inf, math.nan


@pytest.fixture
def source(spark, folder):
    schema = {"dw_dt": "date", "secret": "string", "amount": "string"}
    table = StoredTable(folder / "source", schema, WAREHOUSE_TEXT, {"p_dw_dt": "dw_dt"})
    rows = [
        (date(2016, 1, 1), "s", "2.5"),
        (date(2016, 1, 2), "t", "NULL"),
        (date(2016, 1, 2), "u", "x"),
    ]
    table.replace(create_literal_table(spark, rows, schema))
    return table


@pytest.mark.parametrize("names", list(permutations(["twice", "date", "both"])))
def test_values_are_independent_of_declaration_order(spark, names):
    expressions = {
        "twice": "id * 2 + length('both') - year(cast('0004-01-01' AS date))",
        "date": "TWICE + 1",
        "both": "`date` * twice",
    }
    df = derive_columns(spark.range(3, 4), {name: expressions[name] for name in names})
    assert df.columns == ["id", *names]
    assert df.first().asDict() == {"id": 3, "twice": 6, "date": 7, "both": 42}


def test_preserves_existing_columns_and_resolves_hidden_columns(spark):
    df = derive_columns(
        spark.range(3, 4),
        {"id": "99", "step": "id + 1", "result": "step * 2"},
        hidden=["step"],
    )
    assert_rows(df, [(3, 8)])


def test_nondeterministic_column_is_evaluated_once_per_row(spark):
    df = derive_columns(
        spark.range(200), {"copy": "draw", "draw": "rand()", "gap": "draw - copy"}
    )
    assert df.filter("gap != 0 OR copy != draw").isEmpty()


@pytest.mark.parametrize(
    ("expressions", "message"),
    [
        ({"a": "b + 1", "b": "a + 1"}, "cyclic"),
        ({"a": "a + 1"}, "cyclic"),
        ({"a": "nowhere + 1"}, "nowhere"),
    ],
)
def test_rejects_invalid_expressions_before_writing(
    source, folder, expressions, message
):
    with pytest.raises(ValueError, match=message):
        derive_table(source, folder / "out" / "target", expressions)
    assert not (folder / "out").exists()


def test_derive_table_casts_and_hides_columns_and_preserves_partitions(source, folder):
    expressions = {"tag": "secret || amount * 2"}
    target = derive_table(
        source,
        folder / "target",
        expressions,
        {"amount": "double"},
        ["secret", "dw_dt"],
    )
    assert target.folder_values() == ["2016-01-01", "2016-01-02"]
    assert_rows(
        target.read(),
        [(2.5, "s5.0", date(2016, 1, 1)), *[(None, None, date(2016, 1, 2))] * 2],
    )


def test_integer_functions_match_python_within_64_bit_range(spark):
    # The two large numbers are consecutive Fibonacci numbers, the worst case for Euclid's algorithm.
    numbers = [
        0,
        1,
        -1,
        6,
        -21,
        20,
        21,
        7540113804746346429,
        4660046610375530309,
        2**63 - 1,
        -(2**63),
    ]
    pairs = list(product(numbers, repeat=2))

    def null_on_overflow(value):
        return value if value < 2**63 else None

    df = create_literal_table(
        spark,
        [*pairs, (None, 3), (3, None), (None, None)],
        {"a": "bigint", "b": "bigint"},
    )
    expected = [
        (
            a,
            b,
            null_on_overflow(math.gcd(a, b)),
            null_on_overflow(math.lcm(a, b)) if a or b else None,
            math.factorial(max(a, 0)) if a <= 20 else None,
        )
        for a, b in pairs
    ]
    null_rows = [(None, 3, None, None, None), (3, None, None, None, 6), (None,) * 5]
    assert_rows(
        derive_columns(df, {"g": "gcd(a, b)", "l": "lcm(a, b)", "f": "fact(a)"}),
        expected + null_rows,
    )


def test_floating_point_function_edge_cases(spark):
    cases = {
        "divide(0, 0)": INF,
        "divide(-2, 0)": -INF,
        "divide(NULL, 0)": None,
        "divide(1, NULL)": None,
        "floor_mod(7, -3)": -2.0,
        "floor_mod(-7, 3)": 2.0,
        "floor_mod(6, -3)": 0.0,
        "floor_mod(1, 0)": None,
        "root(3, 27)": 3.0,
        "root(2, -4)": NAN,
        "natural_log(0)": -INF,
        "natural_log(-1)": NAN,
        "asec(0.5)": NAN,
        "acsc(2)": math.pi / 6,
        "acot(0)": math.pi / 2,
        "sum_of(array(1, 2, 4))": 7.0,
        "product_of(array(2, NULL))": None,
        "golden_ratio() * (golden_ratio() - 1)": 1.0,
    }
    df = derive_columns(
        spark.range(1),
        {f"case_{n}": expr for n, expr in enumerate(cases)},
        hidden=["id"],
    )
    assert_rows(df, [tuple(cases.values())])
