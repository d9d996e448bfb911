import pytest

from railpulse.session import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(8, app="corpus-tests", shuffle_partitions=4)


@pytest.fixture(scope="session")
def corpus(spark):
    """Texts made up for the tests: copies, near copies, odd white space, nulls, and a column named like a result."""
    words = [f"w{i * 37 % 101}x{i}" for i in range(60)]
    long = " ".join(words)
    texts = [long, long, long.replace(" ", "\t\n", 1), long + " end", None, "", " ", "a b", "a b", "one line of five words\nShort.\nanother line of five words here", "intro words that nobody else has\none line of five words\nShort.\nlast", "word " * 3000, "9" * 5000, "ÄÖ ß 漢字 ́"]
    rows = [(i, text, "s1" if i % 3 else None, 7) for i, text in enumerate(texts)] + [(3, "repeated identifier", "s2", 7), (None, long, "s2", 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n_words long")
