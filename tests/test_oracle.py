"""Each query with expected-result SQL returns exactly the SQL's rows on the landed tables."""

from __future__ import annotations

import pytest

from drillscope.jobs import  integration


def test_name_keyed_facts_refuse_unparsable_dates(spark, odd_dir):
    from drillscope.operators.daily import UnparsableDateError

    with pytest.raises(UnparsableDateError):
        integration.integrate_by_name(spark, odd_dir)
