"""Spark session whose Python workers can import the library, and a maker of small document tables."""

from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, (ROOT, os.environ.get("PYTHONPATH"))))


@pytest.fixture
def documents(spark):
    """Makes documents with an extra column whose name an operator might use itself."""

    def make(texts):
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, value string")

    return make
