import os
from pathlib import Path

import pytest

# Python workers import the library from here, wherever the tests are started.
ROOT = str(Path(__file__).parents[2])
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def corpus(spark):
    """A function from (doc_id, text[, source]) rows to a documents frame."""

    def make(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make
