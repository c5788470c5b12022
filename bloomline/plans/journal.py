"""A journal of finished steps, so that a chain of jobs stopped anywhere is completed by its next run."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import SparkSession

_SCHEMA = "run bigint, step string, outcome string"


class Journal:
    """Steps of the current run, kept as a small table at ``path``.

    The run left unfinished, if any, goes on; otherwise a new one begins
    (numbered from 1). One chain at a time may use a journal.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], _SCHEMA).write.mode("append").parquet(path)  # so that there is a table to read
        rows = spark.read.schema(_SCHEMA).parquet(path)
        last = rows.selectExpr("max(run)").first()[0] or 0  # a handful of rows a day
        self.done = {r.step: json.loads(r.outcome) for r in rows.where(rows.run == last).collect()}
        self.run = last
        if not self.done or "finished" in self.done:
            self.run, self.done = last + 1, {}

    def step(self, name: str, work: Callable[[], object]):
        """The outcome of ``work``, which runs only if this run has not finished the step before.

        A stop between the work and its note repeats the work, so it must
        replace what it wrote before, not add to it. Outcomes are plain JSON
        values.
        """
        if name not in self.done:
            outcome = work()
            self.note(name, outcome)
            self.done[name] = outcome
        return self.done[name]

    def note(self, name: str, outcome) -> None:
        row = self.spark.createDataFrame([(self.run, name, json.dumps(outcome))], _SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)
