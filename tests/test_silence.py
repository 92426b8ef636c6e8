import pytest

from opsbeam.operators.silence import SILENT_SERVICES_SQL
from opsbeam.plans.metrics import silent_services
from tests.compare import assert_same
from tests.conftest import duck


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_matches_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    got = silent_services(spark, data_dir)
    assert got.count() > 0
    assert_same(got, duck(data_dir), SILENT_SERVICES_SQL)
