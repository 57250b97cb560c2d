"""Test the load jobs against an embedded, process-local database."""

import random
import uuid
from decimal import Decimal
from types import SimpleNamespace

import pytest
from runledger.plans.loads import balances
from runledger.plans.loads.balances import (
    bounded_balance,
    per_day_job,
    sliced_daily_balances,
)
from runledger.plans.loads.late_days import reload_late_days
from runledger.plans.loads.quality import validate_facts
from runledger.sources.tables import read_table
from tests.compare import sorted_rows
from tests.samples import at, day, fact, frame


def facts(*rows):
    return frame("daily_facts", list(rows))


def test_invalid_facts_are_quarantined_with_all_failure_reasons(spark, tmp_path):
    late_fact = fact(1, at(1), updated_at=at(5))
    future_dated_fact = fact(3, at(9), updated_at=at(8), amount=None, account_id=None)
    source = facts(
        late_fact, late_fact, fact(2, None, fact_type=" "), future_dated_fact
    )
    valid, quarantined = validate_facts(source, str(tmp_path))
    assert sorted_rows(valid.select("ds", "write_seq", "copies")) == [(day(1), 1, 2)]
    expected_reasons = [
        (2, ["no_time", "no_type"]),
        (3, ["no_account", "no_amount", "future"]),
    ]
    assert sorted_rows(quarantined.select("write_seq", "reasons")) == expected_reasons


@pytest.mark.parametrize(
    "bounds", [("0", "500"), ("-9000", "9000"), ("100.5", "300"), ("-7", "-7")]
)
def test_skewed_account_balance_matches_sequential_calculation(
    spark, tables, tiny_tasks, bounds
):
    rng = random.Random(bounds[0])
    amounts = [
        rng.choice([None, Decimal(rng.randrange(-9000, 9000)) / 100])
        for _ in range(3000)
    ]
    data_dir = tables(
        daily_facts=[fact(i, at(), amount=amount) for i, amount in enumerate(amounts)]
    )
    [expected] = bounded_balance(
        (SimpleNamespace(amount=amount) for amount in amounts), *bounds
    )
    assert sorted_rows(sliced_daily_balances(spark, data_dir, *bounds)) == [
        (day(8), 1, *expected)
    ]


def test_per_day_function_receives_all_rows_of_skewed_account_in_one_call(
    spark, tables, tiny_tasks, monkeypatch
):
    def count_rows(rows, lower, upper, balance=None):
        yield sum(1 for _ in rows), Decimal(0), 1

    monkeypatch.setattr(balances, "bounded_balance", count_rows)
    data_dir = tables(daily_facts=[fact(i, at()) for i in range(3000)])
    assert sorted_rows(per_day_job(spark, data_dir)) == [(day(8), 1, 3000, 0, 1)]
