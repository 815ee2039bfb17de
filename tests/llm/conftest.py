import pytest
from pyspark.sql import DataFrame

DOCS = "doc_id long, text string, lang string, source string, kept string, row string, key string"


@pytest.fixture
def make_docs(spark):
    """Documents of (doc_id, text, lang, source) rows, with columns whose names operators also use."""
    def make(rows) -> DataFrame:
        full = [(*r, *[None] * (4 - len(r)), "x", None, "y") for r in rows]
        return spark.createDataFrame(full, DOCS).repartition(3)
    return make
