"""An autouse serialization check for all corpus operator tests."""

import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Assert that pickled task code references no `syncgauge` module outside `syncgauge.llm`.

    Only that subpackage is shipped to executors with a job.
    """
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, obj) -> bytes:
        pickled = original_dumps(serializer, obj)
        assert not re.findall(rb"syncgauge\.(?!llm)[\w.]+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
