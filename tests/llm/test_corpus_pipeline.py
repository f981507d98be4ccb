"""The corpus pipeline on a small folder that the test builds, with null and repeated ids and clashing columns."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from supportlake.llm import queries
from supportlake.llm.labelled import fold

WORDS = [a + b for a in "ka ro mi tu se lo ve na pi do".split() for b in "lan ter dos vik mur zen pol gar".split()]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented texts. "grumbor" marks toxic ones, and item 1 of the benchmark stands in three rows."""
    rng = random.Random(31)
    root = str(tmp_path_factory.mktemp("pipeline"))
    item = prose(rng, 30)
    rows, labels = [], []
    for i in range(600):
        toxic = i % 5 == 0
        rows.append((i, prose(rng, 40) + (" grumbor" * 3 if toxic else ""), "en", f"s{i % 3}"))
        labels.append((i, int(toxic), int(not toxic)))
    copied = prose(rng, 60)
    rows += [(700, copied, "de", "s0"), (701, copied + " end", "de", "s1"), (None, prose(rng, 50), None, None), (None, f"{prose(rng, 20)} {item} end", "en", "s1"),
             (702, f"{item} {prose(rng, 9)}", "en", "s2"), (702, "a clean row with the id of another", "en", "s2"), (703, None, "en", "s0"), (704, "", "en", "s0")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").withColumns(
        {"n_chars": F.length("text"), "score": F.lit(0.25), "rank": F.lit("x"), "label": F.lit(7)})
    docs.repartition(3).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_judges_rows_and_keeps_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    clean = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert clean.columns == docs.columns and {r.score for r in clean.select("score").distinct().collect()} == {0.25}
    kept = {r.doc_id for r in clean.collect()}
    assert sum(i in kept for i in range(0, 600, 5)) <= 6 and sum(i in kept for i in range(600) if i % 5) >= 470
    left = [(r.doc_id, r.text) for r in corpus_pipeline.drop_leaks(spark, docs, folder).where("doc_id is null or doc_id >= 700").collect()]
    assert sorted(i for i, _ in left if i) == [700, 701, 702, 703, 704] and sum(i is None for i, _ in left) == 1
    assert (702, "a clean row with the id of another") in left


def test_all_stages_run_one_after_the_other(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    ids = [r.doc_id for r in got]
    assert len(ids) > 400 and 700 in ids and 701 not in ids and ids.count(None) == 1 and ids.count(702) == 1
    assert {r["rank"] for r in got} == {"x"} and all(0 < r.repeats <= 2 for r in got)


def test_published_scores_keep_their_fold_and_threshold(spark, folder):
    truth = spark.read.parquet(f"{folder}/labels.parquet")
    for query, label, folds, out, cut in ((queries.toxicity_scores, "toxic", 5, 0, 0.5), (queries.quality_scores, "quality", 4, 2, 0.7)):
        found = query(spark, folder)
        rows = found.join(truth, "doc_id", "left").withColumn("fold", fold("doc_id", folds)).collect()
        assert len(rows) == 608 and all(r.held_out == (r.fold == out) and r.predicted == (r.score >= cut) and 0 <= r.score <= 1 for r in rows)
        held = [r for r in rows if r.held_out and r[label] is not None]
        assert sum(r.predicted == r[label] for r in held) > 0.95 * len(held)


def test_fingerprints_are_compared_with_the_edited_text(spark, folder):
    docs = sorted(((r.doc_id, r.text or "") for r in spark.read.parquet(f"{folder}/documents.parquet").where("doc_id < 600").collect()), reverse=True)
    own = folder + "/few"
    spark.createDataFrame(docs[:40], "doc_id long, text string").write.parquet(f"{own}/documents.parquet")
    got = {r.doc_id: r for r in queries.document_fingerprints(spark, own).collect()}
    for (i, text), (_, following) in zip(docs[:40], docs[1:40] + docs[:1]):
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= got[i].near_next < got[i].near_edited < 1
