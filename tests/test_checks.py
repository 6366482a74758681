from collections import Counter
from dataclasses import replace

import pytest

from caretime.layers.tables import get_table_layer
from caretime.quality import checks
from caretime.quality.suite import ALL_CHECKS
from tests.helpers import assert_same_rows, collect_rows

T = "silver_sample"
ROWS = [
    (1, "a", 0),
    (2, "a", 24),
    (3, "b", 25),
    (4, "b", -25),
    (5, None, None),
    (6, "c", 0),
]

# Each case pairs a check with the expected first-column values of its failing rows.
VIOLATION_CASES = [
    (*checks.not_null(T, "key"), [5]),
    (checks.unique(T, "key"), ["a", "b"]),
    (checks.foreign_key(T, "key", "known", "id"), [3, 4, 6]),
    (checks.in_range(T, "amount", 0, 24), [3, 4]),
    (
        replace(checks.in_range(T, "amount", 0, 25, inclusive=False), name="open"),
        [1, 3, 4, 6],
    ),
    (
        checks.RowRule(table=T, name="rule", holds="amount > 0", where="key != 'c'"),
        [1, 4],
    ),
    (
        checks.ZeroSumCheck(table=T, name="cancels", group="key", amount="amount"),
        [1, 2],
    ),
    (
        checks.QueryCheck(
            table=T, name="query", find=lambda dfs: dfs[T].filter("n = 6")
        ),
        [6],
    ),
    (*checks.not_null(T, "n"), []),
]


@pytest.fixture(scope="module")
def tables(spark):
    return {
        T: spark.createDataFrame(ROWS, "n int, key string, amount int"),
        "known": spark.createDataFrame([("a",), ("a",), ("B",), (None,)], "id string"),
    }


@pytest.mark.parametrize(
    "check, failing", VIOLATION_CASES, ids=[check.name for check, _ in VIOLATION_CASES]
)
def test_check_returns_expected_failing_rows(check, failing, tables):
    assert sorted(row[0] for row in collect_rows(check.failing_rows(tables))) == failing


def test_failure_counts_match_failing_rows(tables):
    results_df = checks.evaluate_checks([check for check, _ in VIOLATION_CASES], tables)
    assert_same_rows(
        results_df,
        [(T, "silver", c.name, "error", len(rows)) for c, rows in VIOLATION_CASES],
    )
    assert checks.has_errors(results_df)


def test_warnings_do_not_fail_a_run(tables):
    results_df = checks.evaluate_checks(
        [replace(VIOLATION_CASES[0][0], severity="warn"), VIOLATION_CASES[-1][0]],
        tables,
    )
    assert collect_rows(checks.summarize_check_results(results_df)) == [
        (T, "silver", 2, 1, 1, "warn")
    ]
    assert not checks.has_errors(results_df)


def test_suite_declares_each_check_once():
    check_keys = {(check.table, check.name) for check in ALL_CHECKS}
    assert len(ALL_CHECKS) == len(check_keys) == 102
    checks_per_layer = Counter(get_table_layer(table) for table, _ in check_keys)
    assert checks_per_layer == {"source": 28, "bronze": 29, "silver": 25, "gold": 20}
