"""Small documents with odd rows, made up for the tests."""

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

SHARED = "This line stands in many documents.\n"
LONG = " ".join(f"word{i % 977}" for i in range(40000))
#: (doc_id, text, lang, source, n_chars), made up for the tests: nulls, empty and
#: very long texts, copies, near copies, shared lines, personal data that is no one's.
ROWS = [
    (1, SHARED + "One two three four five six seven.", "en", "a", 1),
    (2, "  " + SHARED.upper() + "Another text\n\nwith a gap.", "en", "a", 1),
    (3, None, None, None, None),
    (4, "", "en", None, 0),
    (5, "One two three four five six seven. " * 30, "en", "b", 1),
    (6, "One two three four five six seven. " * 30, "en", "b", 1),
    (7, LONG, "en", "b", 1),
    (8, LONG + " end", "de", "c", 1),
    (9, SHARED * 3 + "ÄÖÜ ß é\t  \U0001f600 tail", "de", "", 1),
    (10, "Mail a.b@c.org_x@y.net or 10.0.0.256 1.2.3.4.5 4111 1111 1111 1111, +1 (555) 010-9999!", "fr", "d", 1),
    (11, "5500 0000 0000 0004 4111-1111-1111-1112 call 555-010-9999 now", "fr", "d", 1),
    (12, "1" * 3000 + "@" + "a." * 3000 + " x", None, "e", 1),
    (13, " \n \n\t", "es", "e", 1),
]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs(spark):
    """The rows with further columns whose names clash with those that operators use."""
    frame = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    return frame.selectExpr("*", "1 AS size", "2 AS length", "'x' AS fp", "0.5 AS score", "3 AS `group`")


@pytest.fixture
def scratch(spark):
    from labsluice.operators.lineage import ScratchArea

    area = ScratchArea(spark, "test-corpus")
    yield area
    area.close()
