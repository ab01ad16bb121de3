import os
import sys

import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))

from odd_rows import LONG, PROSE


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with every odd case: nulls, empty and blank texts, repeats, ties and a long text."""
    edited = PROSE[:20] + ["green"] + PROSE[21:]
    rows = [
        (1, " ".join(PROSE)), (2, " ".join(PROSE)), (3, " ".join(edited)), (3, " ".join(edited)),
        (4, None), (5, ""), (6, " \n\t "), (7, "Été ▁ 東京 🎉\x00 end"), (8, LONG), (9, "short one"), (None, "no id here"),
        (None, None), (10, "first line that is long enough to count as a line of its own\n" + " ".join(PROSE) + "\n"),
    ]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    # Columns whose names the operators might use themselves.
    return docs.withColumns({name: F.lit("mine") for name in ("key", "node", "doc", "a", "b", "digest", "size")})


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.filter("false")
