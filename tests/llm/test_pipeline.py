"""The corpus pipeline's stages, each on what the one before it kept."""

import corpus_pipeline
from vellum import storage
from vellum.llm.queries import read


def test_each_stage_works_on_what_the_last_one_kept(spark, small):
    docs = read(spark, small, "documents")
    columns, seen = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        docs = storage.checkpoint(stage(spark, docs, small))
        seen.append({row.doc_id for row in docs.select("doc_id").collect()})
        if name != "packing":
            assert docs.columns == columns, name
    given = {row.doc_id for row in read(spark, small, "documents").collect()}
    good, different, masked, mixed, packed = seen
    assert given > good >= different == masked >= mixed == packed and packed
    pieces = docs.groupBy("sequence_id").agg({"length": "sum"}).collect()
    assert all(0 < row[1] <= 4096 for row in pieces)
