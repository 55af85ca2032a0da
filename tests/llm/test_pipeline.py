"""The corpus pipeline on a small corpus with one case for each stage, and on odd rows."""

import random

import corpus_pipeline


def test_near_copies(spark):
    """Two texts of 100 words that share 87 of 105 shingles, 83 %, are near copies; those that share 84 of 108, 78 %, are not."""
    words = [f"w{i}" for i in range(100)]
    other = [f"v{i}" for i in range(100)]
    rows = [(1, words), (2, words[:91] + [f"x{i}" for i in range(9)]), (3, other), (4, other[:88] + [f"y{i}" for i in range(12)])]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    assert {r["doc_id"] for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3, 4}


def test_rows_stored_twice(spark):
    """One of two equal rows stays, with its whole text."""
    texts = {i: " ".join(f"w{i}x{j}" for j in range(50)) for i in range(4)}
    docs = spark.createDataFrame([(i, texts[i], "en") for i in (0, 1, 1, 2, 3, 3, 3)], "doc_id long, text string, lang string")
    for stage in (corpus_pipeline.drop_near_duplicates, corpus_pipeline.cut_repeats):
        docs = corpus_pipeline.saved(stage(spark, docs, ""), "test_stage")
    assert sorted(map(tuple, docs.collect())) == [(i, t, "en") for i, t in texts.items()]


def test_stages(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randrange(2, 9))) for _ in range(n))
    texts = {i: prose(80) for i in range(60)}
    toxic = range(40, 52)
    for i in toxic:  # made-up insults, learned from the labels
        texts[i] += " blurgh snarfle blurgh"
    item, passage = prose(30), prose(60)
    texts[60] = texts[1] + " end"
    texts[61], texts[62] = prose(50) + " " + passage, prose(50) + " " + passage
    texts[63] = prose(40) + " " + item
    texts |= {64: None, 65: ""}
    folder = str(tmp_path)
    spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(50)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, texts[5].split()[3])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), "test_stage")
        assert docs.columns == columns
        kept.append({r["doc_id"]: r["text"] for r in docs.collect()})
    clean = set(texts) - set(toxic)
    assert set(kept[0]) == clean and set(kept[1]) == clean - {60}
    assert set(kept[2]) == set(kept[1]) and kept[2][61] == texts[61] and kept[2][62] == " ".join(texts[62].split()[:50])
    assert set(kept[3]) == set(kept[2]) - {63}
    assert {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").collect()} == set(kept[3])
