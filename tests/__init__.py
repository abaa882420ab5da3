"""Library test suite. Requires TEST_DATA_DIR to point to the directory containing the sample tables."""

import pytest

pytest.register_assert_rewrite("tests.comparison")
