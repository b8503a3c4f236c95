import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.llm import queries
from churnwise.llm.labelled import labelled_sample
from churnwise.llm.toxicity_crf import CrfModel, fit_crf, read_chain, score_texts, toxicity


def held_out(rows, column):
    pairs = [(r.score, r[column]) for r in rows if r.held_out and r[column] is not None]
    good, bad = [s for s, y in pairs if y == 1], [s for s, y in pairs if y == 0]
    return np.mean([(a > b) + (a == b) / 2 for a in good for b in bad]), pairs


@pytest.mark.parametrize("query, column, cut", [("document_toxicity", "toxic", 0.7), ("document_quality", "quality", 0.3)])
def test_held_out_accuracy(spark, sf_mid, query, column, cut):
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    scores = getattr(queries, query)(spark, sf_mid)
    rows = scores.join(labels, "doc_id", "left").collect()
    assert len(rows) == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    area, pairs = held_out(rows, column)
    assert area > 0.8
    assert np.mean([(s >= cut) == (y == 1) for s, y in pairs]) > 0.93


def test_chain_equals_the_plain_recursion():
    draw = np.random.default_rng(1)
    model = CrfModel(np.zeros(1), np.array([[0.3, -1.0], [-0.4, 0.8]]), np.array([0.1, -0.7]), np.zeros(3))
    lengths = [5, 0, 1, 17, 3]
    gain, upto = draw.normal(0, 3, sum(lengths)), np.cumsum([0, *lengths])
    got = read_chain(gain, upto, model)
    for a, b in zip(upto, upto[1:]):
        node = np.exp(np.stack([np.zeros(b - a), gain[a:b]], -1))
        ahead = [np.exp(model.start) * node[0]] if b > a else []
        for n in node[1:]:
            ahead.append((ahead[-1] @ np.exp(model.moves)) * n)
        back = [np.ones(2)]
        for n in node[:0:-1]:
            back.append(np.exp(model.moves) @ (n * back[-1]))
        for i, (x, y) in enumerate(zip(ahead, back[::-1])):
            assert got[a + i] == pytest.approx((x * y)[1] / (x * y).sum())


def test_short_comments_train_the_chain():
    # made-up insults among made-up words, one to seven words a comment
    draw = np.random.default_rng(3)
    labels = np.arange(400) % 4 == 0
    texts = [" ".join([*(f"w{i}" for i in draw.integers(0, 50, draw.integers(0, 7))), "grumblo" if y else "end"]) for y in labels]
    scores, spans = score_texts(["w1 grumblo w2", "w1 w3 w2", "grumblo", "end"], fit_crf(texts, labels))
    assert min(scores[0], scores[2]) > 0.7 > max(scores[1], scores[3])
    assert spans == [[(3, 10)], [], [(0, 7)], []]


def test_spans_name_the_offending_words(spark):
    # made-up insults among made-up words
    draw = np.random.default_rng(2)
    plain = [f"w{i}" for i in range(50)]
    texts = [" ".join(draw.choice(plain, 30)) for _ in range(200)]
    labels = np.arange(200) % 4 == 0
    texts = [t + (" grumblo snorf" if y else "") + " end" for t, y in zip(texts, labels)]
    model = fit_crf(texts, labels)
    rows = [(1, "Some été w1 GRUMBLO, w2"), (2, "w1 w2"), (3, None), (4, ""), (5, "!!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.t for r in docs.select("doc_id", toxicity(model, F.col("text")).alias("t")).collect()}
    assert [(s.start, s.end) for s in got[1].spans] == [(12, 19)]
    assert got[1].score > 0.7 > max(got[i].score for i in (2, 3, 4, 5))


def test_the_labelled_sample_is_bounded_by_rows_and_length(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(50)] + [(2, "x" * 300), (3, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "doc_id long, toxic int")
    sample = labelled_sample(docs, labels, "toxic", 10, longest=200)
    assert len(sample) == 10 and sample["text"].str.len().max() < 10
    assert labelled_sample(docs, labels, "toxic", 100, longest=200)["text"].tolist() == [*sorted(f"text {i}" for i in range(50)), ""]
