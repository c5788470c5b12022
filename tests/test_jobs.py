"""Round trips, jobs, training quality and stream-versus-batch checks."""

import os
import tempfile

from pyspark.sql import functions as F

from bloomline.operators import models, prepare, scoring
from bloomline.operators import training as tr
from bloomline.plans import jobs, model_reports
from bloomline.sources import csv as csv_source
from bloomline.tables import read_table

FIELDS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


def fresh(name: str) -> str:
    return tempfile.mkdtemp(prefix=f"bloomline-test-{name}-")


def multiset(df):
    return sorted((tuple(str(v) for v in r) for r in df.collect()))


def test_csv_typing_and_round_trip(spark):
    # Made-up hand-typed lines covering each malformed-number form.
    rows = [("5.1", " 3.5", "1", "0.2", "setosa"), ("5,1", "5.1cm", "?", "NA", "Setosa "),
            ("", None, "1e1", "-2.50", "NA"), ("7", "3", "5", "2", 'vir"ginica, note\nsecond line')]
    df = spark.createDataFrame(rows, "sepal_length string, sepal_width string, petal_length string, "
                                     "petal_width string, species string")
    path = os.path.join(fresh("csv"), "sheet")
    csv_source.write_csv(df.coalesce(1), path)
    typed = csv_source.scan_csv(spark, path, FIELDS, ("species",))
    got = {r.species: tuple(r)[:4] for r in typed.collect()}
    assert got["setosa"] == (5.1, 3.5, 1.0, 0.2)
    assert got["Setosa "] == (None, None, None, None)
    assert got[None] == (None, None, 10.0, -2.5)
    assert got['vir"ginica, note\nsecond line'] == (7.0, 3.0, 5.0, 2.0)
    again = os.path.join(fresh("csv2"), "sheet")
    csv_source.write_csv(typed.select(*[F.col(c).cast("string") for c in typed.columns]).coalesce(1), again)
    assert multiset(csv_source.scan_csv(spark, again, FIELDS, ("species",))) == multiset(typed)


def test_processing_is_idempotent(spark, sf0001):
    once = prepare.clean_staging(read_table(spark, sf0001, "staging_rows"))
    twice = prepare.clean_staging(once)
    assert once.count() == twice.count()


def test_saving_replaces_only_that_version(spark, sf0001):
    w = read_table(spark, sf0001, "model_weights")
    store = os.path.join(fresh("models"), "weights")
    six = models.network_rows(spark, models.fetch_network(w, "flower-mlp", 6))
    three = models.network_rows(spark, models.fetch_network(w, "flower-mlp", 3))
    jobs.save_model(six, store)
    jobs.save_model(six, store)
    jobs.save_model(three, store)
    stored = models.read_weights(spark, store)
    assert stored.count() == 2 * 163
    assert stored.where("version = 6").exceptAll(six).count() == 0


def test_unloadable_version_fails_with_its_defect(spark, sf0001):
    w = read_table(spark, sf0001, "model_weights")
    try:
        models.fetch_network(w, "flower-mlp", 5)
    except ValueError as e:
        assert "missing positions" in str(e)
    else:
        raise AssertionError("version 5 lacks a row and must not load")


def test_training_reaches_heldout_bar_at_any_partitioning(spark, sf001):
    training = prepare.training_rows(prepare.clean_staging(read_table(spark, sf001, "staging_rows")))
    fit, held = jobs.split_heldout(training)
    accs = []
    for parts in (1, 4):
        net = tr.train(fit.repartition(parts), tr.TrainSettings(steps=60))
        accs.append(jobs.heldout_accuracy(held, net))
    assert min(accs) >= 0.90
    assert abs(accs[0] - accs[1]) < 0.01


def test_validation_job_counts(spark, sf0001):
    r = model_reports.validation_job(spark, sf0001).first()
    assert 0 <= r.correct <= r.total and r.accuracy == r.correct / r.total


def test_score_table_uses_current_version(spark, sf0001):
    out = jobs.score_table(spark, sf0001, predictions=os.path.join(fresh("pred"), "p"))
    assert {r.version for r in out.select("version").distinct().collect()} == {6}
    scored = scoring.add_class(scoring.add_logits(prepare.clean_staging(read_table(spark, sf0001, "staging_rows")),
                                                  models.fetch_network(read_table(spark, sf0001, "model_weights"),
                                                                       "flower-mlp", 6)))
    assert out.count() == scored.count()


def test_retrain_ends_early_when_nothing_is_new(spark, sf0001):
    features = read_table(spark, sf0001, "specimen_features")
    targets = read_table(spark, sf0001, "specimen_targets")
    staged = prepare.stamp_ingest_time(prepare.attach_labels(features, targets).select(
        "sepal_length_cm", "sepal_width_cm", "petal_length_cm", "petal_width_cm", "target"))
    out = jobs.retrain(spark, features, targets, staged, read_table(spark, sf0001, "model_weights"),
                       read_table(spark, sf0001, "model_catalog"), read_table(spark, sf0001, "model_promotions"),
                       fresh("retrain")).first()
    assert out.new_rows == 0 and out.status == "nothing_new" and not out.promoted


def test_command_line_writes_a_report(spark, sf0001):
    from bloomline.__main__ import main

    out = os.path.join(fresh("cli"), "class_balance")
    assert main(["report", "class_balance", "--tables", sf0001, "--out", out]) == 0
    shares = [r.share for r in spark.read.parquet(out).collect()]
    assert abs(sum(shares) - 1.0) < 1e-9
