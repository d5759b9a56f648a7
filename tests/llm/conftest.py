"""Shared fixtures for the training-data operator tests."""

import io

import pytest
from pyspark import cloudpickle
from pyspark.serializers import CloudPickleSerializer

from rateloom.llm.tables import SCHEMAS, read_corpus
from tests.llm.support import EDGE_CASE_DOCUMENTS, with_conflicting_columns
from tests.support import make_df


@pytest.fixture(params=["sample", "odd", "empty"])
def documents(request, spark):
    """Parametrize a test over sample documents, documents with edge cases in every column, and an empty corpus."""
    if request.param == "sample":
        return read_corpus(spark, request.getfixturevalue("sample_dir"), "documents")
    return with_conflicting_columns(
        make_df(
            spark,
            EDGE_CASE_DOCUMENTS if request.param == "odd" else [],
            SCHEMAS["documents"],
        )
    )


class SelfContained(cloudpickle.Pickler):
    """Pickler that rejects library code outside ``rateloom.llm``, which executors would have to import."""

    def reducer_override(self, value):
        module = getattr(value, "__module__", None) or ""
        assert module.startswith("rateloom.llm") or not module.startswith(
            "rateloom"
        ), f"a task would need {module}"
        return super().reducer_override(value)


@pytest.fixture(autouse=True)
def self_contained_tasks(monkeypatch):
    """Assert that every function serialized for the executors is self-contained."""

    def checked_dumps(serializer, obj):
        buffer = io.BytesIO()
        SelfContained(buffer).dump(obj)
        return buffer.getvalue()

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
