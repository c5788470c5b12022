"""Whole jobs: collection, processing, CSV to lake, training, gating and promotion.

Jobs take explicit locations (JDBC URL and table, lake folders, model
stores). The ``*_from_tables`` style entry points take the folder of
stored tables and write under a fresh workspace folder, so reruns never
touch the inputs.
"""

from __future__ import annotations

import math
import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.network import Network, all_finite, cross_entropy
from ..operators import models, prepare, scoring
from ..operators import training as tr
from ..operators.sampling import assign_batches as batches, shard_rows as shards
from ..schema import DATA_COLUMNS, DEFAULT_MODEL, DEFAULT_VERSION, LABEL_NAMES, MEASUREMENTS, TARGET, layer_shapes
from ..sources import csv as csv_source
from ..sources import jdbc, merging, parquet
from ..session import cut_lineage, path_exists
from ..tables import read_table
from .common import processed_rows, weights, workspace
from .journal import Journal

STAGING_TABLE = "STAGING_ROWS"
FIELD_NUMBERS = ("sepal_length", "sepal_width", "petal_length", "petal_width")


# ------------------------------------------------------------ ingestion


def collection_job(spark: SparkSession, features: DataFrame, targets: DataFrame, url: str,
                   table: str = STAGING_TABLE, at=None, connections: int = 16) -> DataFrame:
    """Join feature and label frames, stamp one ingest time, replace the staging table.

    At most ``connections`` tasks write to the database at once, whatever
    the cluster size. Measurements are stored as their exact text (empty for NULL), since
    many databases cannot hold NaN, and cast back in the returned staging table.
    """
    labelled = prepare.attach_labels(features, targets).select(*DATA_COLUMNS)
    staged = prepare.stamp_ingest_time(labelled, at if at is not None else datetime.now(timezone.utc))
    as_text = staged.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in MEASUREMENTS})
    jdbc.sink_jdbc(as_text, url, table, num_partitions=connections,
                   createTableColumnTypes=", ".join(f"{c} VARCHAR(40)" for c in MEASUREMENTS))
    return jdbc.scan_jdbc(spark, url, table).withColumns({c: F.col(c).try_cast("double") for c in MEASUREMENTS})


def collect_from_tables(spark: SparkSession, root: str, url: str | None = None) -> DataFrame:
    """The collection job over the stored feature and label frames, into an embedded database."""
    url = url or jdbc.embedded_url(os.path.basename(workspace(spark, "staging")).replace("-", "_"))
    return collection_job(spark, read_table(spark, root, "specimen_features"),
                          read_table(spark, root, "specimen_targets"), url)


def stage_rows(spark: SparkSession, root: str, url: str | None = None,
               table: str = STAGING_TABLE) -> DataFrame:
    """Replace a database table with the stored staging rows and read it back."""
    url = url or jdbc.embedded_url(os.path.basename(workspace(spark, "sink")).replace("-", "_"))
    jdbc.sink_jdbc(read_table(spark, root, "staging_rows"), url, table)
    return jdbc.scan_jdbc(spark, url, table)


def processing_job(spark: SparkSession, url: str, table: str, lake: str, partitions: int = 4,
                   bounds: tuple | None = None, types: dict | None = None, **options) -> DataFrame:
    """Staging table to clean lake Parquet in ``partitions`` even parts; returns the lake.

    The default of 4 parts suits small tables; for large ones choose about
    one part per gigabyte of output so every write task stays small.

    ``bounds`` = (column, lower, upper, parts) reads the table in parallel.
    ``types`` casts columns a database keeps in another type, e.g. doubles
    stored as text where the database cannot hold NaN; text that is not a
    number (such as an empty field) becomes NULL. ``options`` go to the
    database connection (user, password, driver).
    """
    raw = jdbc.scan_jdbc(spark, url, table, *(bounds or ()), **options)
    if types:
        raw = raw.select(*[F.col(c).try_cast(types[c]).alias(c) if c in types else F.col(c) for c in raw.columns])
    # The even parts need two passes; a live table must not change between them.
    parquet.sink_parquet(cut_lineage(prepare.clean_staging(raw)), lake, partitions)
    return spark.read.parquet(lake)


def csv_to_lake_job(spark: SparkSession, csv_path: str, lake: str, dictionary_path: str | None = None,
                    label: str = "species") -> DataFrame:
    """CSV export to label-encoded lake Parquet, keeping the label dictionary as a table."""
    typed = csv_source.scan_csv(spark, csv_path, FIELD_NUMBERS, (label,))
    dictionary = prepare.category_dictionary(typed, label)
    dictionary_path = dictionary_path or lake.rstrip("/") + "_dictionary"
    dictionary.write.mode("overwrite").parquet(dictionary_path)
    dictionary = spark.read.parquet(dictionary_path)
    encoded = prepare.rename_column(prepare.encode_categories(typed, label, dictionary), label, TARGET)
    parquet.sink_parquet(encoded, lake, None)
    return spark.read.parquet(lake)


def combined_training_table(spark: SparkSession, lake: str) -> DataFrame:
    """One training table from a lake that holds files of both ingest routes.

    Files of the CSV route name their measurements without the unit and hold
    the species as text; the measurements go to the columns of the database
    route, the species to its code, or -1 when it is missing or not exactly
    one of the known names. Every row of every file is kept, and every
    measurement is a double, whatever number type its file has.
    """
    names = dict(zip(FIELD_NUMBERS, MEASUREMENTS))

    def alike(part: DataFrame) -> DataFrame:
        part = part.withColumnsRenamed(names)
        if "species" in part.columns:
            code = F.array_position(F.array(*map(F.lit, LABEL_NAMES)), F.col("species")) - 1
            part = part.withColumn(TARGET, F.coalesce(code, F.lit(-1)))
        return part.select(*[F.col(c).cast("double") for c in MEASUREMENTS], F.col(TARGET).cast("bigint"))

    return parquet.scan_alike(spark, lake, alike)


def compact_lake_job(spark: SparkSession, lake: str, n: int = 4) -> DataFrame:
    """Merge the lake's small files into at most ``n``, undisturbing to readers and streams; returns its rows."""
    merging.merge_files(spark, lake, n)
    return merging.read_lake(spark, lake)


# ------------------------------------------------------------ model store


def save_model(net_rows: DataFrame, store: str) -> DataFrame:
    """Store weight rows, replacing only the (model, version) written; returns the store."""
    models.save_weights(net_rows, store)
    return models.read_weights(net_rows.sparkSession, store)


def register_version(spark: SparkSession, catalog: str, model: str, version: int,
                     settings: tr.TrainSettings, labels=LABEL_NAMES,
                     features=MEASUREMENTS, heldout_accuracy: float | None = None) -> DataFrame:
    """Add a (model, version) entry to a catalog store.

    It holds the feature names in order, labels, settings, held-out accuracy
    and the widths of the network's layers, from the inputs to the classes.
    """
    shapes = layer_shapes(len(features), len(labels))
    row = spark.createDataFrame(
        [(model, int(version), list(features), list(labels), datetime.now(timezone.utc),
          float(settings.learning_rate), int(settings.steps if settings.batch_size is None else settings.epochs),
          int(settings.batch_size or 0), heldout_accuracy, [len(features), *(n_out for n_out, _ in shapes)])],
        "model string, version bigint, feature_names array<string>, labels array<string>, "
        "created_at timestamp, learning_rate double, epochs int, batch_size int, heldout_accuracy double, "
        "widths array<int>")
    (row.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model", "version").parquet(catalog))
    return spark.read.parquet(catalog)


def next_version(weights_df: DataFrame, catalog: DataFrame, model: str) -> int:
    """1 + the largest version of ``model`` stored or registered (1 when none)."""
    both = weights_df.select("model", "version").unionByName(catalog.select("model", "version"))
    top = both.where(F.col("model") == model).agg(F.max("version")).collect()[0][0]
    return 1 if top is None else int(top) + 1


# ------------------------------------------------------------ training


def split_heldout(training: DataFrame):
    """(train, held-out) by the content rule, so equal rows fall on the same side."""
    return training.where(~prepare.is_heldout()), training.where(prepare.is_heldout())


def heldout_accuracy(heldout: DataFrame, net: Network) -> float | None:
    return scoring.accuracy(scoring.score(heldout, net)).collect()[0]["accuracy"]


def train_classifier(spark: SparkSession, root: str, model: str = "candidate", version: int = 1,
                     settings: tr.TrainSettings | None = None) -> DataFrame:
    """Fit the classifier to the processed rows; returns its 163 parameter rows."""
    training = prepare.training_rows(processed_rows(spark, root))
    fit, _ = split_heldout(training)
    net = tr.train(fit, settings or tr.TrainSettings(), model=model, version=version)
    return models.network_rows(spark, net)


def train_on_replicas(spark: SparkSession, root: str, model: str = "candidate", version: int = 1, steps: int = 400,
                      learning_rate: float = 0.005, batch_size: int = 64) -> DataFrame:
    """Fit the classifier by mini-batches on as many replicas as tasks run at once; returns its parameter rows.

    Unlike a full-batch step, which reads every row for one update, an epoch
    here makes many updates in one Spark job. The replicas pass over their
    rows until each has taken about ``steps`` steps, at least twice and at
    most 100 times, so large tables need few epochs.
    """
    fit, _ = split_heldout(prepare.training_rows(processed_rows(spark, root)))
    replicas, rows = spark.sparkContext.defaultParallelism, fit.count()
    epochs = min(100, max(2, math.ceil(steps * batch_size * replicas / rows))) if rows else 0
    settings = tr.TrainSettings(learning_rate=learning_rate, batch_size=batch_size, epochs=epochs, shards=replicas)
    return models.network_rows(spark, tr.train(fit, settings, model=model, version=version))


def warm_start(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, start_version: int = 4,
               version: int | None = None, settings: tr.TrainSettings | None = None) -> DataFrame:
    """Continue training from a stored loadable version; optimiser state starts fresh."""
    w = weights(spark, root)
    start = models.fetch_network(w, model, start_version)
    training = prepare.training_rows(processed_rows(spark, root))
    fit, _ = split_heldout(training)
    settings = settings or tr.TrainSettings(learning_rate=0.005, steps=40)
    new_version = version if version is not None else next_version(
        w, read_table(spark, root, "model_catalog"), model)
    net = tr.train(fit, settings, start=start, model=model, version=new_version)
    return models.network_rows(spark, net)


def adam_steps_fixed_start(spark: SparkSession, root: str, steps: int = 30, lr: float = 0.05,
                           model: str = "adam-check", version: int = 1) -> DataFrame:
    """Exactly ``steps`` full-batch Adam steps from flower-mlp version 1."""
    start = models.fetch_network(weights(spark, root), DEFAULT_MODEL, 1)
    training = prepare.training_rows(processed_rows(spark, root))
    net = tr.adam_from(training, start, steps, lr, model, version)
    return models.network_rows(spark, net)


def learning_rate_sweep(spark: SparkSession, root: str, rates=(0.001, 0.01, 0.05),
                        settings: tr.TrainSettings | None = None) -> DataFrame:
    """Held-out accuracy of the classifier trained at each learning rate."""
    base = settings or tr.TrainSettings()
    training = cut_lineage(prepare.training_rows(processed_rows(spark, root)))
    fit, held = split_heldout(training)
    trials = [tr.TrainSettings(**{**base.__dict__, "learning_rate": float(lr)}) for lr in rates]
    if base.batch_size is None:
        nets = tr.train_many(fit, trials)
    else:
        nets = [tr.train(fit, s) for s in trials]
    scored = scoring.score_versions(held, [renumbered(n, k) for k, n in enumerate(nets)], keep=list(DATA_COLUMNS))
    acc = scoring.accuracy(scored, by=["version"]).select("version", "accuracy")
    rate_of = spark.createDataFrame([(k, float(lr)) for k, lr in enumerate(rates)], "version bigint, learning_rate double")
    return rate_of.join(acc, "version", "left").select(
        "learning_rate", F.col("accuracy").alias("heldout_accuracy"))


def renumbered(net: Network, k: int) -> Network:
    """The same parameters under version ``k`` (to score several trials in one pass)."""
    return Network(net.model, k, net.params, net.shapes)


def batch_gradient(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, version: int = 1) -> DataFrame:
    """Gradient of the mean loss for every parameter of a stored version."""
    net = models.fetch_network(weights(spark, root), model, version)
    training = prepare.training_rows(processed_rows(spark, root))
    g, _, _ = tr.batch_gradient(training, net)
    return tr.gradient_rows(spark, g)


def shard_rows(spark: SparkSession, root: str, replicas: int = 2, seed: int = 0, epoch: int = 0) -> DataFrame:
    return shards(prepare.training_rows(processed_rows(spark, root)), replicas, seed, epoch)


def assign_batches(spark: SparkSession, root: str, replicas: int = 2, batch_size: int = 64) -> DataFrame:
    return batches(shard_rows(spark, root, replicas), replicas, batch_size)


def training_job(spark: SparkSession, lake: str, weights_df: DataFrame, catalog: DataFrame,
                 store: str, catalog_store: str, model: str = DEFAULT_MODEL,
                 settings: tr.TrainSettings | None = None, version: int | None = None) -> tuple[DataFrame, float | None]:
    """Train a version on the lake, store its weights and catalog entry.

    Without ``version`` it gets the next free number; with one, it replaces
    what is stored under that number. Returns the stored rows of the version
    and its held-out accuracy.
    """
    settings = settings or tr.TrainSettings()
    lake_rows = parquet.scan_parquet_dir(spark, lake).select(*DATA_COLUMNS)
    training = prepare.training_rows(lake_rows)
    fit, held = split_heldout(training)
    if version is None:
        if path_exists(spark, store):
            weights_df = weights_df.select("model", "version").unionByName(models.read_weights(spark, store).select("model", "version"))
        version = next_version(weights_df, catalog, model)
    net = tr.train(fit, settings, model=model, version=version)
    stored = save_model(models.network_rows(spark, net), store)
    accuracy = heldout_accuracy(held, net)
    register_version(spark, catalog_store, model, version, settings, heldout_accuracy=accuracy)
    return stored.where((F.col("model") == model) & (F.col("version") == version)), accuracy


def train_from_tables(spark: SparkSession, root: str) -> DataFrame:
    """The training job over the stored staging rows, processed into a fresh lake."""
    space = workspace(spark, "training")
    lake = os.path.join(space, "lake")
    parquet.sink_parquet(processed_rows(spark, root), lake)
    stored, _ = training_job(spark, lake, weights(spark, root), read_table(spark, root, "model_catalog"),
                             os.path.join(space, "weights"), os.path.join(space, "catalog"))
    return stored


# ------------------------------------------------------------ validation and promotion


def record_model_metrics(spark: SparkSession, processed: DataFrame, weights_df: DataFrame,
                         metrics_store: str, model: str = DEFAULT_MODEL,
                         version: int = DEFAULT_VERSION) -> DataFrame:
    """Accuracy and loss of one version, upserted into a metrics table keyed by (model, version).

    Both figures come from one aggregation pass over the scored rows.
    """
    net = models.fetch_network(weights_df, model, version)
    scored = scoring.add_class(scoring.add_logits(processed, net))
    usable = F.col(TARGET).between(0, 2) & all_finite(F.col("logits"))
    out = scored.agg(
        F.count_if(F.col("class") == F.col(TARGET)).cast("bigint").alias("correct"),
        F.count(F.lit(1)).cast("bigint").alias("total"),
        F.avg(F.when(usable, cross_entropy(F.col("logits"), F.col(TARGET)))).alias("loss"),
    ).select(F.lit(model).alias("model"), F.lit(int(version)).cast("bigint").alias("version"),
             "correct", "total",
             F.try_divide(F.col("correct").cast("double"), F.col("total")).alias("accuracy"), "loss")
    (out.repartition(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("model", "version").parquet(metrics_store))
    stored = spark.read.schema(out.schema).parquet(metrics_store)
    return stored.where((F.col("model") == model) & (F.col("version") == version)).select(
        "model", F.col("version").cast("bigint"), "correct", "total", "accuracy", "loss")


def record_metrics_from_tables(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                               version: int = DEFAULT_VERSION) -> DataFrame:
    store = os.path.join(workspace(spark, "metrics"), "model_metrics")
    return record_model_metrics(spark, processed_rows(spark, root), weights(spark, root), store, model, version)


def gate(candidates: DataFrame, current: DataFrame, min_accuracy: float, max_drop: float) -> DataFrame:
    """Status of each candidate: 'alert' when unloadable, too weak or worse than current."""
    c = candidates.alias("c").join(current.alias("cur"), "model", "left")
    alert = (F.col("accuracy").isNull() | (F.col("accuracy") < min_accuracy)
             | F.coalesce(F.col("current_accuracy") - F.col("accuracy") > max_drop, F.lit(False)))
    return c.select("model", "version", "accuracy", "current_version", "current_accuracy",
                    F.when(alert, F.lit("alert")).otherwise(F.lit("valid")).alias("status"))


def version_accuracy(processed: DataFrame, weights_df: DataFrame, versions: DataFrame) -> DataFrame:
    """Accuracy of the loadable versions among ``versions`` (one pass over the rows)."""
    nets = models.fetch_networks(weights_df, versions)
    return scoring.accuracy(scoring.score_versions(processed, nets, keep=list(DATA_COLUMNS)),
                            by=["model", "version"]).select("model", "version", "accuracy")


def validation_gate(spark: SparkSession, root: str, model: str = DEFAULT_MODEL, version: int = 8,
                    min_accuracy: float = 0.90, max_drop: float = 0.01,
                    gate_store: str | None = None) -> DataFrame:
    """Gate one candidate version against the version in service; the result is recorded."""
    w = weights(spark, root)
    promotions = read_table(spark, root, "model_promotions")
    processed = processed_rows(spark, root)
    current = models.current_versions(promotions).where(F.col("model") == model)
    wanted = current.select("model", "version").unionByName(
        spark.createDataFrame([(model, int(version))], "model string, version bigint"))
    acc = version_accuracy(processed, w, wanted)
    cur = current.join(acc, ["model", "version"], "left").select(
        "model", F.when(F.col("accuracy").isNotNull(), F.col("version")).alias("current_version"),
        F.col("accuracy").alias("current_accuracy"))
    cand = spark.createDataFrame([(model, int(version))], "model string, version bigint").join(
        acc, ["model", "version"], "left")
    result = cut_lineage(gate(cand, cur, min_accuracy, max_drop))
    path = gate_store or os.path.join(workspace(spark, "gate"), "validation_gate")
    result.write.mode("append").parquet(path)
    return result


def promote_model(spark: SparkSession, root: str, min_accuracy: float = 0.90, max_drop: float = 0.01,
                  promotions_store: str | None = None) -> DataFrame:
    """Per model: the highest valid candidate above the current version, else the current one.

    A promotion row is appended for every promoted model. With a
    ``promotions_store`` the history is kept there: the first run copies the
    stored one, later runs read and extend it.
    """
    w = weights(spark, root)
    path = promotions_store or os.path.join(workspace(spark, "promotions"), "model_promotions")
    promotions = _kept(read_table(spark, root, "model_promotions"), path, "model")
    processed = processed_rows(spark, root)
    current = models.current_versions(promotions)
    loadable = models.loadable_versions(w)
    cands = loadable.alias("l").join(current.alias("c"), F.col("l.model") == F.col("c.model")).where(
        F.col("l.version") > F.col("c.version")).select("l.model", "l.version")
    acc = version_accuracy(processed, w, cands.unionByName(current))
    cur = current.join(acc, ["model", "version"], "left").select(
        "model", F.when(F.col("accuracy").isNotNull(), F.col("version")).alias("current_version"),
        F.col("accuracy").alias("current_accuracy"))
    gated = gate(cands.join(acc, ["model", "version"], "left"), cur, min_accuracy, max_drop)
    best = gated.where(F.col("status") == "valid").groupBy("model").agg(F.max("version").alias("best"))
    out = cut_lineage(current.join(best, "model", "left")
                      .select("model", F.coalesce("best", "version").alias("version"),
                              (F.col("best").isNotNull() & (F.col("best") != F.col("version"))).alias("promoted")))
    new_rows = out.where("promoted").select("model", "version", F.current_timestamp().alias("promoted_at"),
                                            F.lit("promote").alias("action"))
    new_rows.select(*promotions.columns).write.mode("append").partitionBy("model").parquet(path)
    return out


def score_table(spark: SparkSession, root: str, model: str = DEFAULT_MODEL,
                predictions: str | None = None) -> DataFrame:
    """Score the processed rows with the version in service now; write the predictions table."""
    w = weights(spark, root)
    current = models.current_versions(read_table(spark, root, "model_promotions")).where(
        F.col("model") == model).collect()
    if not current:
        raise ValueError(f"model {model!r} has never been promoted")
    version = int(current[0]["version"])
    net = models.fetch_network(w, model, version)
    scored = scoring.add_label(scoring.add_class(scoring.add_logits(processed_rows(spark, root), net)))
    scored = scored.withColumns({"model": F.lit(model), "version": F.lit(version).cast("bigint")})
    path = predictions or os.path.join(workspace(spark, "predictions"), "predictions")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ------------------------------------------------------------ incremental processing and retraining


def incremental_processing_job(spark: SparkSession, staging: DataFrame, lake: str) -> DataFrame:
    """Append to the lake the processed rows of staging data that it does not hold yet.

    New rows are the multiset difference between all processed staging rows
    and the lake (NULL equals NULL, NaN equals NaN), so late rows of a known
    run are found, a rerun adds nothing, and a run stopped at any point is
    completed by the next. Rows are shuffled only where checksums differ.
    Returns the appended rows.
    """
    new = prepare.clean_staging(staging).select(*DATA_COLUMNS)
    if path_exists(spark, lake):
        new = prepare.detect_few_new_rows(new, parquet.scan_parquet_dir(spark, lake))
    new = cut_lineage(new)
    new.write.mode("append").parquet(lake)
    return new


def retrain_job(spark: SparkSession, root: str, min_accuracy: float = 0.90, max_drop: float = 0.01,
                model: str = DEFAULT_MODEL, settings: tr.TrainSettings | None = None, keep: str | None = None) -> DataFrame:
    """The daily chain over the stored tables (see :func:`retrain`), which keeps its own tables in the folder ``keep``."""
    return retrain(spark, read_table(spark, root, "specimen_features"), read_table(spark, root, "specimen_targets"),
                   read_table(spark, root, "staging_rows"), weights(spark, root),
                   read_table(spark, root, "model_catalog"), read_table(spark, root, "model_promotions"),
                   keep or workspace(spark, "retrain"), min_accuracy, max_drop, model, settings)


def _replace_parts(rows: DataFrame, path: str, *parts: str) -> None:
    """Write rows into a table partitioned by ``parts``, replacing only the partitions they belong to.

    Such a write leaves no success marker; appending no rows afterwards does.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)
    rows.limit(0).write.mode("append").partitionBy(*parts).parquet(path)


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def _kept(first: DataFrame, path: str, *parts: str) -> DataFrame:
    """The table kept at ``path``, started from ``first`` unless a finished copy is there."""
    spark = first.sparkSession
    if not _complete(spark, path):
        _replace_parts(first, path, *parts)
    return spark.read.schema(first.schema).parquet(path).select(*first.columns)


def _of_run(rows: DataFrame, run: int) -> DataFrame:
    return rows.withColumn("run", F.lit(run).cast("bigint"))


def retrain(spark: SparkSession, features: DataFrame, targets: DataFrame, staging: DataFrame,
            weights_df: DataFrame, catalog: DataFrame, promotions: DataFrame, space: str,
            min_accuracy: float = 0.90, max_drop: float = 0.01, model: str = DEFAULT_MODEL,
            settings: tr.TrainSettings | None = None) -> DataFrame:
    """The daily chain; returns one summary row of what each step decided.

    detect and stage new rows -> process them into the lake -> train ->
    store -> validate -> record metrics -> gate -> promote. Ends early
    (promoted false, version NULL) when nothing is new.

    The tables staging, lake, weights, catalog, metrics, promotions and
    journal are kept in the folder ``space``. The first run starts them from
    the given frames; give the same folder each day, and every run reads and
    extends what the one before it left. Staging, lake and promotions have
    one partition per run, which a repeated step replaces; the journal notes
    finished steps. A run stopped anywhere is therefore completed by the
    next, and no row is lost, staged twice or promoted twice. The lake takes
    only the rows of the current run, so its history isn't read for that.
    """
    place = lambda name: os.path.join(space, name)
    columns = staging.columns
    staged = _kept(_of_run(staging, 0), place("staging"), "run")
    weights_df = _kept(weights_df, place("weights"), "model", "version")
    catalog = _kept(catalog, place("catalog"), "model", "version")
    promotions = _kept(_of_run(promotions, 0), place("promotions"), "run")
    journal = Journal(spark, place("journal"))
    run, lake = journal.run, place("lake")

    def stage() -> int:
        source = prepare.attach_labels(features, targets).select(*DATA_COLUMNS)
        new = cut_lineage(prepare.detect_few_new_rows(cut_lineage(source), staged.where(F.col("run") < run)))
        _replace_parts(_of_run(prepare.stamp_ingest_time(new).select(*columns), run), place("staging"), "run")
        return new.count()

    def process() -> None:
        rows = spark.read.schema(staged.schema).parquet(place("staging"))
        if _complete(spark, lake):
            rows = rows.where(F.col("run") == run)
        clean = prepare.clean_staging(rows.select(*columns, "run"))
        _replace_parts(clean.select(*DATA_COLUMNS, "run"), lake, "run")

    def train() -> float | None:
        return training_job(spark, lake, weights_df, catalog, place("weights"), place("catalog"), model, settings, version)[1]

    def validate() -> dict:
        stored = models.read_weights(spark, place("weights"))
        processed = parquet.scan_parquet_dir(spark, lake).select(*DATA_COLUMNS)
        own = record_model_metrics(spark, processed, stored, place("metrics"), model, version).first()["accuracy"]
        current = models.current_versions(promotions.where(F.col("run") < run)).where(F.col("model") == model)
        row = current.join(version_accuracy(processed, stored, current), ["model", "version"], "left").first()
        known = row is not None and row["accuracy"] is not None
        weak = own is None or own < min_accuracy or known and row["accuracy"] - own > max_drop
        return {"accuracy": own, "current_version": int(row["version"]) if known else None,
                "current_accuracy": row["accuracy"] if known else None, "status": "alert" if weak else "valid"}

    def promote() -> bool:
        if checked["status"] == "valid":
            row = spark.createDataFrame([(model, version, "promote")], "model string, version bigint, action string")
            row = _of_run(row.withColumn("promoted_at", F.current_timestamp()), run)
            _replace_parts(row.select(*promotions.columns), place("promotions"), "run")
        return checked["status"] == "valid"

    new_rows = journal.step("staged", stage)
    if new_rows:
        journal.step("processed", process)
        version = journal.step("numbered", lambda: next_version(weights_df, catalog, model))
        heldout = journal.step("trained", train)
        checked = journal.step("validated", validate)
        promoted = journal.step("promoted", promote)
        summary = [new_rows, model, version, heldout, checked["accuracy"], checked["current_version"], checked["current_accuracy"],
                   checked["status"], promoted]
    else:
        summary = [0, model, None, None, None, None, None, "nothing_new", False]
    journal.step("finished", lambda: summary)
    return spark.createDataFrame(
        [tuple(summary)], "new_rows bigint, model string, version bigint, heldout_accuracy double, accuracy double, "
        "current_version bigint, current_accuracy double, status string, promoted boolean")
