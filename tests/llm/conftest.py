import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, size long, copies long, "
          "part int, digest string, score double, fingerprint string")

#: Made up for the tests: nulls, blanks, repeats, ties, one very long text and text without words or letters.
TEXTS = {
    1: "One small text about rivers and the towns beside them, with a few more words to fill it up.",
    2: "One small text about rivers and the towns beside them, with a few more words to fill it up.",
    3: None, 4: "", 5: " \t\n ", 6: "12 34 !!", 7: "word", 8: "Ünï cödé wörds \U0001F600 中文",
    9: "long " * 30_000 + "end", 10: "One SMALL text about rivers and the towns beside them, with a few more words to fill it up.",
    11: "under the MIT license. Apache License, Version 2.0", 12: "a b c d e f g",
}


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd texts and columns whose names the operators use themselves."""
    rows = [(i, t, None if i == 7 else "en", None if i % 4 == 0 else f"s{i % 3}", 0, -1, -1, -1, "x", 0.5, "y")
            for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
