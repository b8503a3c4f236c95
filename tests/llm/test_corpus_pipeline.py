from collections import Counter

import corpus_pipeline
from churnwise.session import written

DOCS = "doc_id long, text string, source string"


def after(spark, stage, rows):
    docs = written(spark.createDataFrame(rows, DOCS).repartition(3), "test-documents")
    out = stage(spark, docs, "")
    assert out.columns == docs.columns
    return Counter(map(tuple, out.collect()))


def words(start, n=40):
    return " ".join(f"w{i * i + start}" for i in range(n))


def test_stages_tell_rows_apart_whose_ids_repeat_or_are_missing(spark):
    # made-up documents
    same, other, clean, last = words(0), words(10_000), words(20_000), words(30_000)
    rows = [(1, same, "a"), (1, same, "a"), (2, same, "a"), (2, other, "a"), (None, clean, "a"), (None, clean, "a"), (None, last, "a"), (None, same, "a")]
    want = Counter([(1, same, "a"), (2, other, "a"), (None, clean, "a"), (None, last, "a")])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for limit in (threshold, "-1"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        assert after(spark, corpus_pipeline.drop_exact_copies, rows) == want
        assert after(spark, corpus_pipeline.drop_near_copies, rows) == want
        # one source, so the mix takes every row once
        assert after(spark, corpus_pipeline.mix_sources, rows) == Counter(rows)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_the_last_stage_gives_tokens_to_train_on(spark):
    # made-up documents
    docs = spark.createDataFrame([(1, "Hello there", "a"), (2, None, None)], DOCS)
    some, none = corpus_pipeline.tokenise(spark, docs, "").orderBy("doc_id").collect()
    assert (some.source, len(some.token_ids)) == ("a", some.n_tokens) and some.n_tokens > 1
    assert (none.source, none.token_ids, none.n_tokens) == (None, [], 0)
