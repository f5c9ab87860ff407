import pytest

# Names that operators also use for their own columns.
CLASHING = "kept string, shard int, slot string, host int, path int, rule int, verdict int, size string, row int, key string, score string, leaks int, last_pass int, source string, _measures int"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Rows with NULLs, empty, blank and very long texts, repeats, and columns whose names operators use too."""
    extra = ("a", 1, "b", 2, 3, 4, 5, "c", 6, "d", "e", 7, 8)
    prose = "one more line of plain words that says nothing new.\n" * 3
    rows = [
        (1, prose, *extra, "web", 9),
        (1, prose, *extra, "web", 9),
        (2, None, *extra, "web", 9),
        (3, "", *extra, None, 9),
        (4, " \n\t \n", *extra, "é", 9),
        (None, "a text without an id", *extra, None, 9),
        (None, None, *extra, None, None),
        (5, "word " * 60_000, *extra, "web", 9),
        (6, "x" * 200_000, *extra, "web", 9),
        (7, "naïve café 中文 𝒳\0", *extra, "web", 9),
    ]
    return spark.createDataFrame(rows, f"doc_id long, text string, {CLASHING}")
