"""Sample folders for the corpus operators."""

from __future__ import annotations

import pytest

from tests.conftest import data_root


@pytest.fixture(scope="session")
def sf01() -> str:
    return str(data_root() / "sf0.1")
