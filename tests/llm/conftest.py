"""Small documents for the operators of vantage.llm."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs_of(spark):
    """Documents numbered from 0 with the given texts."""

    def make(*texts):
        rows = [(i, text, "en", "web") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")

    return make
