"""The corpus pipeline over a small folder of tables made for the test."""

import corpus_pipeline
from tests.llm.rows import edited, prose


def test_pipeline(spark, tmp_path):
    import random
    rnd = random.Random(2)
    item = prose(rnd, 40)
    texts = {k: prose(rnd, 90) for k in range(60)}
    texts |= {100: texts[0], 101: edited(rnd, texts[1], 1), 102: item + " " + prose(rnd, 30), 103: None, 104: "12 34", 105: "漢字仮名交じり文" * 30,
              106: prose(rnd, 60) + " write to someone@example.org now"}
    rows = [(k, t, None if k == 105 else "en", 7, len(t or ""), "extra") for k, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[5]], "doc_id long, text string, lang string, row int, n_chars long, score string")
    folder = f"file://{tmp_path}"
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, folder).columns == docs.columns, name
    redacted = corpus_pipeline.without_personal_data(spark, docs, folder).where("doc_id = 106").first()
    assert "[EMAIL]" in redacted.text and "@" not in redacted.text and redacted.n_chars == len(redacted.text)

    got = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    assert sorted(got) == [*range(60), 106]
    assert got[3].text == texts[3] and len(got[3].ids) == 4 * got[3].n_tokens


def test_near_duplicates_without_an_id_of_their_own(spark):
    import random
    rnd = random.Random(4)
    a, b, c, d = (prose(rnd, 200) for _ in range(4))
    rows = [(None, a), (None, a + " end"), (None, b), (1, c), (1, c + " end"), (1, d), (2, d + " end"), (None, d), (3, None)]
    left = corpus_pipeline.one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    groups = [(r.doc_id, next((k for k, t in enumerate((a, b, c, d)) if r.text and r.text.startswith(t)), None)) for r in left]
    assert sorted(groups, key=repr) == sorted([(None, 0), (None, 1), (1, 2), (1, 3), (3, None)], key=repr)
