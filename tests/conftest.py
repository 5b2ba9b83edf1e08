"""One local Spark session for all tests."""

from __future__ import annotations

import pytest

from auditload.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8)
    yield session
    session.stop()
