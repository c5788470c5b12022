"""Scoring from SQL against the reports in generated code, and with one step replaced at a time."""

import numpy as np

from bloomline.operators import models
from bloomline.operators.sql_scoring import register_scorer
from bloomline.tables import read_table


def test_each_step_can_be_replaced(spark, sf0001):
    net = models.fetch_network(read_table(spark, sf0001, "model_weights"), "flower-mlp", 6)
    rows = [(1, [5.1, 3.5, 1.4, 0.2], "6.5;3.0;5.8;2.2"), (2, None, "5.1;3.5;1.4;0.2"), (3, [5.1, None, 1.4, 0.2], None)]
    spark.createDataFrame(rows, "id int, features array<float>, typed string").createOrReplaceTempView("measured")

    def labels(**steps):
        register_scorer(spark, "classify_measured", net, "id int", **steps)
        return {r.id: r.label for r in spark.sql("SELECT * FROM classify_measured(TABLE(measured))").collect()}

    assert labels() == {1: "setosa", 2: None, 3: None}
    read = lambda batch: [t and [float(x) for x in t.split(";")] for t in batch.column("typed").to_pylist()]
    assert labels(parse=read) == {1: "virginica", 2: "setosa", 3: None}
    assert labels(score=lambda x: np.tile([0.0, 1.0, 1.0], (len(x), 1))) == {1: "versicolor", 2: None, 3: None}
    assert labels(label=lambda logits: [f"class {k}" for k in logits.argmax(axis=1)]) == {1: "class 0", 2: None, 3: None}
    spark.sql("SELECT * FROM measured WHERE id > 5").createOrReplaceTempView("measured_none")
    assert spark.sql("SELECT * FROM classify_measured(TABLE(measured_none))").count() == 0
