"""What the stages of the corpus pipeline keep, on small tables made up for the test."""

import corpus_pipeline as pipeline

LONG = "the quick brown fox number {} jumps over the lazy dog near the old river bank"


def test_repeated_lines_go_and_so_do_documents_of_nothing_else(spark):
    a, b, c = (LONG.format(x) for x in ("seven", "nineteen", "thirty"))
    rows = [(1, f"{a}\n{b}"), (2, f"{b}\n{c}"), (3, f"{a}\n{b.replace('lazy', 'hazy')}"), (4, ""), (5, None), (6, " \n")]
    plain = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id: r.text for r in pipeline.drop_repeated_lines(spark, plain, "").collect()}
    assert kept == {1: rows[0][1], 2: c, 4: "", 5: None, 6: " \n"}

    counted = plain.selectExpr("*", "length(text) AS n_chars", "'x' AS source")
    left = pipeline.drop_repeated_lines(spark, counted, "")
    assert left.schema == counted.schema
    assert {r.doc_id: r.n_chars for r in left.collect()} == {i: None if t is None else len(t) for i, t in kept.items()}


def test_one_document_of_each_group_stays(spark):
    words = [f"w{k}" for k in range(120)]
    rows = [(7, " ".join(words)), (3, " ".join(words[:-1])), (9, " ".join(words).upper()), (4, " ".join(words[::-1])), (5, ""), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = pipeline.drop_near_duplicates(spark, docs, "")
    assert {r.doc_id for r in left.collect()} == {3, 4, 5, 6} and left.columns == docs.columns


def test_documents_with_benchmark_items_go(spark, tmp_path):
    item = " ".join(f"item{k}" for k in range(25))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"before {item} after"), (2, " ".join(item.split()[:10])), (3, None), (4, LONG)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id for r in pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path)).collect()} == {2, 3, 4}
