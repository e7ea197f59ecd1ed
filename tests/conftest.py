import os

import pytest

from vellum.session import build_session, scratch_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", 8)
    scratch_root(session)
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return f"{data_root}/sf0.01"


def odd_dir(data_root: str) -> str | None:
    path = f"{data_root}/odd"
    return path if os.path.isdir(path) else None
