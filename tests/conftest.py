import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the package too: put the repository on their path.
os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (os.path.dirname(os.path.dirname(os.path.abspath(__file__))), os.environ.get("PYTHONPATH", "")) if p)
os.environ.setdefault("TZ", "UTC")


@pytest.fixture(scope="session")
def spark():
    from tripgrid.session import build_session

    session = build_session(
        "local[4]",
        spark__sql__shuffle__partitions="8",
        spark__checkpoint__dir=tempfile.mkdtemp(prefix="tripgrid-test-"),
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
