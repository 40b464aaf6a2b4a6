"""The corpus pipeline on small made-up documents."""

import corpus_pipeline


def test_stages_take_effect(spark, scratch):
    good = "It was the first day of the year and all of them had to be at the river by nine. " * 4
    # Invented credential, not a real one.
    rows = [(i, f"{good} Number {i} of {i * 7} and {i * 13} went home by {i} again. " * 3, "en", "s", 0) for i in range(1, 90)]
    rows += [(200 + i, "junk### %%% $$$word&&& " * (20 + i), "en", "s", 0) for i in range(60)]
    rows += [(300, rows[0][1], "en", "s", 0), (301, "A note of the day. password = hunter2hunter2 was told to us.", "en", "s", 0),
             (302, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(r[0], int(r[0] < 200), 0) for r in rows if r[0] < 300], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        docs = docs.checkpoint()
    kept = {r.doc_id: r.text for r in docs.collect()}
    assert not any(200 <= i < 260 for i in kept) and 1 in kept and 300 not in kept
    assert kept[301] == "A note of the day. [secret] was told to us."
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == set(kept)


def test_decisions_are_made_row_by_row(spark, scratch):
    good = "It was the first day of the year and all of them had to be at the river by nine. " * 4
    text = [f"{good} Number {i} of {i * 7} and {i * 13} went home by {i} again. " * 3 for i in range(90)]
    other = " ".join(f"the {i * i} boats of {i} were out at sea" for i in range(60))
    junk = [(500 + i, "junk### %%% $$$word&&& " * (20 + i)) for i in range(60)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    learnt = [(i, t) for i, t in enumerate(text)] + junk
    spark.createDataFrame([(i, int(i < 500), 0) for i, _ in learnt], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{scratch}/labels.parquet")
    # A poor text shares its id with a good one, and poor and good rows have no id.
    odd = [(1000, text[1]), (1000, junk[30][1]), (None, junk[31][1]), (None, text[2])]
    docs = spark.createDataFrame([(*r, "en", "s", 0) for r in learnt + odd], schema)
    kept = {(r.doc_id, r.text) for r in corpus_pipeline.keep_good_text(spark, docs, scratch).collect()}
    assert kept & set(odd) == {odd[0], odd[3]}
    # Copies with one id, without any id, and near copies under one id; rows without text all stay.
    odd = [(7, text[3])] * 3 + [(None, text[3])] + [(None, other)] * 2 + [(9, other + " today"), (9, other + " again")] + [(None, None)] * 2
    for rows, expected in ((odd, [7, 9, None, None]), (odd[4:6], [None]), (odd[6:8], [9]), ([], [])):
        docs = spark.createDataFrame([(*r, "en", "s", 0) for r in rows], schema)
        kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, scratch).collect()
        assert sorted((r.doc_id for r in kept), key=lambda i: (i is None, i)) == expected
