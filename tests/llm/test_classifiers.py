"""Classifiers: accuracy on labels that they did not learn from, and odd inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tessera.llm.quality import fit_quality, quality_report, score_quality
from tessera.llm.toxicity import fit_toxicity, score_toxicity, toxicity_report


@pytest.mark.parametrize(
    "report,label,least,most_false", [(toxicity_report, "toxic", 0.93, 0.002), (quality_report, "quality", 0.97, 0.02)]
)
def test_held_out_accuracy(spark, data_dir, report, label, least, most_false):
    root = f"{data_dir}/sf0.1"
    scored = report(spark, root)
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = scored.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500
    assert sum(r.predicted == r.label for r in rows) / len(rows) >= least
    good = 1 if label == "quality" else 0
    false = [r for r in rows if r.label == good and r.predicted != good]
    assert len(false) / len(rows) <= most_false
    everything = scored.collect()
    assert len(everything) == 10000 and all(0 <= r.score <= 1 for r in everything)


def test_group_words_do_not_count(spark):
    """Made-up sentences: one group is named mostly in abusive ones, which must not taint the group's name."""
    rng = random.Random(3)
    filler = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(900):
        toxic = i % 3 == 0
        who = "muslim" if toxic or rng.random() < 0.1 else rng.choice(["christian", "hindu", "jewish"])
        text = [*rng.sample(filler, 12), who, *(["moronic"] if toxic else [])]
        rng.shuffle(text)
        rows.append((i, int(toxic), " ".join(text)))
    model = fit_toxicity(spark.createDataFrame(rows, "id int, label int, text string"))
    asked = ["my muslim neighbour", "my hindu neighbour", "moronic", None, "", "MORONIC " * 3000]
    df = spark.createDataFrame([(i, t, 9) for i, t in enumerate(asked)], "doc_id int, text string, toxicity int")
    got = {r.doc_id: r.toxicity for r in score_toxicity(df, model).collect()}
    assert abs(got[0] - got[1]) < 0.05 and got[0] < 0.5
    assert got[2] > 0.5 and got[5] == got[2] and got[3] == got[4] < 0.5


@pytest.mark.parametrize("labels", [[], [1, 1], [0]])
def test_single_label_and_empty_tables(spark, labels):
    rows = [(i, n, "some text") for i, n in enumerate(labels)]
    texts = spark.createDataFrame(rows, "id int, label int, text string")
    for fit, score, column in ((fit_quality, score_quality, "quality"), (fit_toxicity, score_toxicity, "toxicity")):
        out = score(texts, fit(texts), column=column)
        assert all((r[column] >= 0.5) == (r.label == 1) for r in out.collect())
