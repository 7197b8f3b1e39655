import pytest


@pytest.fixture
def texts(spark):
    """Build a documents table from texts; ids count from 1 unless given."""
    def make(rows, source="a"):
        full = [(i + 1, r, source) if not isinstance(r, tuple) else r for i, r in enumerate(rows)]
        return spark.createDataFrame(full, "doc_id long, text string, source string")
    return make
