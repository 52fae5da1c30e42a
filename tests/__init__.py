"""Library tests. All names, addresses and sales in the test data are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
