import pytest


@pytest.fixture(scope="session")
def sample(test_data) -> str:
    return str(test_data / "sf0.01")
