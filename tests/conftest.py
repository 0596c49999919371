"""Shared fixtures: one local Spark session and the table folders."""

from __future__ import annotations

import tempfile

import pytest

from assayflow.session import build_session
from frames import data_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app_name="assayflow-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return data_dir("odd")


@pytest.fixture()
def workdir():
    return tempfile.mkdtemp(prefix="assayflow-test-")
