"""Tests for the library. All people, answers and files used in them are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support")
