"""What the stages that keep or rewrite documents do with odd rows. All texts are made up."""

import pytest

from bastion.llm import decontaminate, language, secrets, simhash

ROWS = [(1, "the river was high in spring", "en", 7), (1, "the river was high in spring", "en", 7), (None, None, None, 8), (3, "", None, 9),
        (4, "12 !", "en", None), (5, "token = abcdef99 " * 3000, "en", 1)]


@pytest.mark.parametrize("stage, kept", [
    (secrets.mask_secrets, [1, 1, 3, 4, 5, None]),
    (language.keep_known_language, [1, 1, 5]),
    (simhash.keep_one_of_each, None),
    (lambda docs: decontaminate.drop_contaminated(docs, docs.selectExpr("4 as item_id", "'high in spring' as text").limit(1)), [3, 4, 5, None]),
])
def test_stages_take_odd_rows_and_empty_tables(spark, stage, kept):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, spans int")
    out = stage(docs)
    assert out.columns == docs.columns
    rows = out.collect()
    if kept is not None:
        assert sorted((r["doc_id"] for r in rows), key=lambda i: (i is None, i)) == kept
    assert {r["spans"] for r in rows} <= {r[3] for r in ROWS}
    assert stage(docs.limit(0)).count() == 0
