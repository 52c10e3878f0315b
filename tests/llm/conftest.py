import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, kind string, text_hash string, size string"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text) or (doc_id, text, source); extra columns clash with internal names."""
    def build(rows):
        return spark.createDataFrame([(r[0], r[1], None, r[2] if len(r) > 2 else None, "x", "y", None) for r in rows],
                                     DOCUMENTS)
    return build


#: Made-up texts: absent, blank, one word, very long, unusual white space and repeated rows.
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "word"), (5, "long text of words " * 20_000), (6, "a b  c\r\n d "),
       (7, "same row twice here"), (7, "same row twice here"), (None, "no id at all"), (8, "Ünïcode 中文 🙂 text")]


@pytest.fixture(scope="session")
def odd(documents):
    return documents(ODD)
