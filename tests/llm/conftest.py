import pytest


@pytest.fixture
def documents(spark):
    """Documents from (id, text) pairs, with a column whose name could clash."""

    def build(rows, more="string"):
        return spark.createDataFrame([(i, t, "src", "x") for i, t in rows],
                                     f"doc_id bigint, text string, source string, file {more}")

    return build
