"""Stages of the corpus pipeline, and tables whose columns have the names that operators use themselves."""

import datetime
from tillstar.llm import decontamination

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, owner string"
# Sentences invented for the test.
ONE = "the old mill by the river was sold to a baker who grinds rye and oats there every single morning"
TWO = "seven grey geese crossed the frozen lake while two children counted them aloud from the wooden pier"


def rows(*texts):
    return [(k, text, lang, "s", len(text or ""), "r", "o") for k, text, lang in texts]


def test_only_the_text_with_a_leak_goes(spark):
    docs = spark.createDataFrame(rows((1, ONE, "en"), (1, TWO, "en"), (None, ONE, "en"), (2, None, None)), SCHEMA)
    got = decontamination.remove_leaks(docs, spark.createDataFrame([(7, ONE)], "item_id long, text string"))
    assert got.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in got.collect()) == [(1, TWO), (2, "")]
