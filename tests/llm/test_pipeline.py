import corpus_pipeline
from pyspark.sql import functions as F
from texts import ODD, prose

from tidemark.llm.storage import documents


def test_each_stage_takes_effect_and_keeps_clean_documents(spark, corpus, scratch):
    clean = [(i, prose(i, 200), f"s{i % 4}") for i in range(100, 140)]
    copies = [(200 + i, prose(100, 200) + "\nShort end.", "s0") for i in range(5)]
    junk = [(300 + i, " | ".join(prose(i, 90).split()), "s1") for i in range(10)]
    corpus(ODD + clean + copies + junk + [(None, prose(5, 90))]).write.parquet(f"{scratch}/documents.parquet")
    labels = [(r[0], int(r[0] < 300), 0) for r in clean + junk]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    clashing = ("rows", "times", "copy", "removed", "measures", "n_words", "n_lines", "size", "taken", "id")
    docs, ids = documents(spark, scratch).withColumns({c: F.lit("x") for c in clashing}), []
    for _, stage in corpus_pipeline.STAGES[:4]:
        out = stage(spark, docs, scratch)
        assert out.dtypes == docs.dtypes
        out.write.parquet(path := f"{scratch}/stage{len(ids)}")
        docs = spark.read.parquet(path)
        ids.append([r["doc_id"] for r in docs.collect()])
    good, lines, near, mixed = ids
    assert {r[0] for r in clean + copies} <= set(good) and not {r[0] for r in junk} & set(good)
    assert {r[0] for r in clean} <= set(lines)
    # One of each group stays; the row without id does too.
    assert {r[0] for r in clean} <= set(near) and len(set(near)) == len(near) and not set(near) & {r[0] for r in copies[1:]}
    assert set(mixed) <= set(near) and max(map(mixed.count, set(mixed))) <= 3
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {r["doc_id"] for r in packed} == set(mixed)


def test_empty_tables_pass_through(spark, corpus, scratch):
    corpus([]).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
