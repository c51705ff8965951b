import pytest

pytest.register_assert_rewrite("tests.event_log", "tests.helpers")
