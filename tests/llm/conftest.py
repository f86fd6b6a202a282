import pytest

#: Invented texts of awkward shapes: missing, empty, blank, repeated, accented, split characters, very long.
TEXTS = [
    None,
    "",
    " \n\t ",
    "one",
    "The quick brown fox jumps over the lazy dog near the river bank today.",
    "The quick brown fox jumps over the lazy dog near the river bank today.",
    "Zażółć gęślą jaźń — 東京都 👩‍👩‍👧 naïve\u00a0café\u200b end",
    "a  b   c\n\n\nd \t e 'tis it's WE'LL 12345  ",
    "x" * 5_000,
    "word " * 20_000,
]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with the texts above, one without an id or source, one repeated, and clashing extra columns."""
    rows = [(k, text, "en", ("web", "books", None)[k % 3], len(text or ""), "k", "p", 7) for k, text in enumerate(TEXTS)]
    rows += [rows[4], (None, "no id at all here, only text", None, None, None, None, None, None)]
    columns = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, path string, size int"
    return spark.createDataFrame(rows, columns).repartition(3)
