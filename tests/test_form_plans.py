"""Test form plans that can't be expressed in SQL against a per-document reference model."""

import pytest

from fleetfolio.plans.registry import PLANS
from tests import form_model
from tests.support import assert_rows_equal


@pytest.mark.parametrize("name", [name for name in PLANS if hasattr(form_model, name)])
def test_plan_matches_reference_model(spark, data_dir, name):
    assert_rows_equal(PLANS[name](spark, data_dir), getattr(form_model, name)(data_dir))
