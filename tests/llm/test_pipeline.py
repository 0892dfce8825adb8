"""Each stage of the corpus pipeline keeps its promises about rows and columns."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

# Names that operators use for their own columns.
CLASHING = ["size", "taken", "source_size", "target", "id", "spans", "bits", "score", "component_id"]


@pytest.fixture(scope="module")
def docs(spark, tiny):
    given = spark.read.parquet(f"{tiny}/documents.parquet")
    rows = [(10_000_000 + i, text, None, None, None) for i, text in enumerate([None, "", "Mail jo@example.org now.", "Mail jo@example.org now."])]
    odd = spark.createDataFrame(rows, given.schema)
    return given.unionByName(odd).withColumns({name: F.lit("kept") for name in CLASHING}).cache()


@pytest.mark.parametrize("number", range(len(pipeline.STAGES)))
def test_stage_keeps_rows_columns_and_clean_texts(spark, tiny, docs, number):
    name, stage = pipeline.STAGES[number]
    result = stage(spark, docs, tiny)
    assert sorted(result.columns) == sorted(docs.columns)
    before, after = ({r.doc_id: r for r in rows.collect()} for rows in (docs, result))
    assert after.keys() <= before.keys() and len(after) == result.count()
    assert all(r["size"] == "kept" for r in after.values())
    odd = {i - 10_000_000 for i in after if i >= 10_000_000}
    assert odd == {"near_duplicates": {0, 2} if 10_000_000 in after else {2}, "mixing": odd & {2, 3}}.get(name, {0, 1, 2, 3})
    if name == "personal_data":
        assert "jo@example.org" not in after[10_000_002].text and after[10_000_000].text is None
    elif name != "mixing":
        assert all(after[i].text == before[i].text for i in after)
    assert stage(spark, docs.limit(0), tiny).count() == 0
