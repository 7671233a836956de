"""Small made-up documents with odd rows, and extra columns named like the operators' own."""

import pytest

DOCS = "doc_id long, text string, source string, key string, row string, word string, n string, runs string, rank string"
ODD = [(901, None), (902, ""), (903, " \n\t "), (None, "no id here"), (904, "same row twice"), (904, "same row twice")]


@pytest.fixture
def make_docs(spark):
    def make(rows, sources=("web",)):
        return spark.createDataFrame(
            [(i, t, sources[at % len(sources)], *"krwnxy") for at, (i, t) in enumerate([*rows, *ODD])], DOCS)

    return make
