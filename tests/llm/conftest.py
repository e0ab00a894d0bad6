import pytest


@pytest.fixture(scope="session")
def sample(data_root) -> str:
    """Return the directory of a sample corpus with 1,000 documents."""
    return str(data_root / "sf0.01")
