"""Fixtures for the corpus tests."""

import pytest


@pytest.fixture(scope="session")
def sample(data_root):
    """Return the path of a sample dataset with 1,000 documents."""
    return str(data_root / "sf0.01")
