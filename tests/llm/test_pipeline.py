"""The corpus pipeline on small tables made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_operators import prose


def test_one_document_of_each_group_of_copies_stays(spark, scratch):
    notice, passage = "All rights to this text are reserved by its authors", prose(7000, 60)

    def text(seed):
        return "\n".join([notice, *(prose(seed * 100 + n, 55) for n in range(12)), passage])

    first = text(0)
    near = first.replace(first.split("\n")[3].split(" ")[20], "zzz", 1)
    texts = [first, first, near, *(text(i) for i in range(1, 15)), text(3), None, ""]
    documents = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(0, 0)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept) == {0, *range(3, 17), 18}
    assert kept[0] == first and all(notice not in kept[i] and passage not in kept[i] for i in range(3, 17))
    assert corpus_pipeline.run(spark, scratch).select("doc_id").distinct().count() == len(kept)
