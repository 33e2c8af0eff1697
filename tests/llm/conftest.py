import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    """Makes a documents table from (id, text) or (id, text, lang) rows, with a column whose name could clash."""

    def make(*rows):
        full = [(r[0], r[1], r[2] if len(r) > 2 else None, "s", len(r[1] or "")) for r in rows]
        return spark.createDataFrame(full, DOCS).selectExpr("*", "1 AS n_words").repartition(3)

    return make
