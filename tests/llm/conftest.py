import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) or (doc_id, text, lang, source) rows, with a clashing extra column."""

    def build(rows):
        full = [(*r, *[None] * (4 - len(r)), "extra") for r in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, node string")

    return build
