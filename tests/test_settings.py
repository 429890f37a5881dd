"""Test up-front settings validation, JSON serialization and month ranges."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from shopcensus.jobs.queries import FINANCIAL_YEAR
from shopcensus.settings import Settings, shift_month

MONTHS = st.builds("{}{:02d}".format, st.integers(1990, 2090), st.integers(1, 12))


@pytest.mark.parametrize(
    ("fields", "complaint"),
    [
        ({"first_month": "202101"}, "reversed"),
        ({"last_month": "202013"}, "YYYYMM"),
        ({"gap_month": 202008}, "YYYYMM"),
        ({"catalog_excluded_months": "201912"}, "YYYYMM"),
        ({"tier_bounds": (3, 2, 5)}, "must rise"),
        ({"tier_bounds": (1, 1, 5)}, "must rise"),
        ({"max_categories": (1, 2)}, "three values"),
        ({"fence_iqrs": -1}, "negative"),
    ],
)
def test_rejects_invalid_settings(fields, complaint):
    with pytest.raises(ValueError, match=complaint):
        Settings(**fields)


@pytest.mark.parametrize("settings", [FINANCIAL_YEAR, Settings(tier_bounds=[1, 2, 3])])
def test_settings_json_round_trip(settings):
    assert Settings.from_json(settings.to_json()) == settings


@given(MONTHS, st.integers(0, 40))
def test_months_are_unique_sorted_and_consecutive(first_month, offset):
    months = Settings(
        first_month=first_month, last_month=shift_month(first_month, offset)
    ).months
    assert months == sorted(set(months))
    assert len(months) == offset + 1
    assert {shift_month(month, -index) for index, month in enumerate(months)} == {
        first_month
    }
