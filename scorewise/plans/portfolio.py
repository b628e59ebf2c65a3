"""The risk models over time: a new version per month, what became of their scores, and how the portfolio moves."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorewise.operators import clustering as clu
from scorewise.operators import evaluation as ev
from scorewise.operators.scoring import positive_probability
from scorewise.operators.snapshots import month_ends, monthly_totals, rfm_snapshots
from scorewise.operators.split import stratified_split
from scorewise.plans import scoring as sc
from scorewise.plans import training as tr
from scorewise.plans.store import load_pipeline, model_store, read_or_build, table_exists
from scorewise.sources.tables import read_requests, read_transactions

BANDS = 10
RUNS_AT_A_TIME = 3
LOW, HIGH = "Low Risk", "High Risk"


class ModelVersions:
    """Risk models trained on snapshots of the customers, under root.

    Every training run has a folder of its own and is never written again. A version exists once its row is in
    root/versions, which is the last and one small write of a run; the highest version is in production. One writer adds versions at a time.
    """

    SCHEMA = "as_of timestamp, version int, model string, roc_auc double, n_customers bigint, run_id string"

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def rows(self) -> DataFrame:
        """One row per training run; version, model, roc_auc and run_id are null where a snapshot couldn't be trained on."""
        path = f"{self.root}/versions"
        return self.spark.read.schema(self.SCHEMA).parquet(path) if table_exists(self.spark, path) else self.spark.createDataFrame([], self.SCHEMA)

    def load(self, version: int) -> PipelineModel:
        """The winner of a version, with its preprocessing."""
        row = self.rows().where(F.col("version") == version).first()
        if row is None:
            raise FileNotFoundError(f"no version {version} under {self.root}")
        return load_pipeline(f"{self.root}/runs/{row['run_id']}/{row['model']}", row["run_id"])

    def add(self, tx: DataFrame, customers: DataFrame, as_of: dt.datetime) -> None:
        """Train on the customers of a snapshot of tx and save the winner as the next version."""
        self.add_all(tx, [(as_of, customers)])

    def add_all(self, tx: DataFrame, snapshots: list[tuple[dt.datetime, DataFrame]]) -> None:
        """Train on several snapshots, some at a time, and save the winners as the next versions, in the order given.

        A training run has many short steps, in which it can't use all cores; those of another run fill them.
        """
        with ThreadPoolExecutor(max_workers=RUNS_AT_A_TIME) as pool:
            runs = [pool.submit(self._run, customers) for _, customers in snapshots]
            try:
                for (as_of, customers), run in zip(snapshots, runs):
                    self._save(tx, customers, as_of, run.result())
            finally:
                pool.shutdown(cancel_futures=True)

    def _run(self, customers: DataFrame) -> tr.Comparison | None:
        try:
            return self._train(customers)
        except ValueError:  # too few customers, or a class that can't be split
            return None

    def _save(self, tx: DataFrame, customers: DataFrame, as_of: dt.datetime, run: tr.Comparison | None) -> None:
        if run:
            tr.append_run_record(self.spark, tx, run)
            last = self.rows().agg(F.max("version")).first()[0] or 0
            row = (as_of, last + 1, run.winner, run.aucs[run.winner], run.n, run.run_id)
        else:
            row = (as_of, None, None, None, customers.count(), None)
        self.spark.createDataFrame([row], self.SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")

    def _train(self, customers: DataFrame) -> tr.Comparison:
        segments, cached = clu.assign_segments(customers)
        split = None
        try:
            labelled = clu.proxy_labels(segments)
            split = stratified_split(labelled, tr.LABEL, "CustomerId", tr.TEST_SHARE, tr.SEED).persist()
            sides = split.groupBy("split").agg(F.count_distinct(tr.LABEL).alias("classes")).collect()
            if [r["classes"] for r in sides] != [2, 2]:
                raise ValueError("both classes are needed on both sides of the split")
            return tr.compare_candidates(self.spark, split, f"{self.root}/runs")
        finally:
            cached.unpersist()
            if split is not None:
                split.unpersist()


def _snapshots(spark: SparkSession, tx: DataFrame, store: str) -> tuple[list[dt.datetime], DataFrame]:
    """The month ends of tx, and each customer's values at them with k, the number of the month end."""
    totals = read_or_build(spark, f"{store}/monthly_totals", lambda: monthly_totals(tx))
    instants = month_ends(totals)
    rows = read_or_build(spark, f"{store}/month_ends", lambda: rfm_snapshots(totals, instants))
    number = F.array_position(F.array(*(F.timestamp_micros(F.lit(_micros(i))) for i in instants)), F.col("as_of")) if instants else F.lit(0)
    return instants, rows.withColumn("k", number.cast("int") - 1)


def _micros(instant: dt.datetime) -> int:
    return (instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def _scored(model: PipelineModel, customers: DataFrame, *keep: str) -> DataFrame:
    """The columns in keep and p, the probability of being high risk."""
    return model.transform(customers.select(*keep, *[F.col(c).cast("double").alias(c) for c in tr.RFM if c not in keep])).select(*keep, positive_probability().alias("p"))


def _versions(spark: SparkSession, tx: DataFrame) -> tuple[ModelVersions, list[dt.datetime], DataFrame]:
    store = model_store(spark, tx)
    versions = ModelVersions(spark, f"{store}/monthly")
    instants, snapshots = _snapshots(spark, tx, store)
    # One row per month.
    known = {r["t"] for r in versions.rows().select(F.unix_micros("as_of").alias("t")).collect()}
    versions.add_all(tx, [(as_of, snapshots.where(F.col("k") == k).select("CustomerId", *tr.RFM))
                          for k, as_of in enumerate(instants) if _micros(as_of) not in known])
    return versions, instants, snapshots


def customer_rfm_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of each customer at the end of each month of the transactions."""
    tx = read_transactions(spark, data_dir)
    return rfm_snapshots(tx, month_ends(tx))


def retrain_risk_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the risk models at each month's end that has no version yet; all versions, with the latest in production."""
    versions, _, _ = _versions(spark, read_transactions(spark, data_dir))
    rows = versions.rows()
    latest = rows.agg(F.max("version")).scalar()
    stage = F.when(F.col("version").isNull(), "Failed").when(F.col("version") == latest, "Production").otherwise("Archived")
    return rows.select("as_of", "version", "model", "roc_auc", "n_customers", stage.alias("stage"))


def risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each month's version told which customers would have no transaction in the month after it."""
    versions, instants, snapshots = _versions(spark, read_transactions(spark, data_dir))
    saved = {r["t"]: r["version"] for r in versions.rows().select(F.unix_micros("as_of").alias("t"), "version").collect()}
    # A customer without new rows has the same number of them a month later.
    later = snapshots.select("CustomerId", (F.col("k") - 1).alias("k"), F.col("Frequency").alias("then"))
    followed = snapshots.join(later, ["CustomerId", "k"]).withColumn("inactive", (F.col("then") == F.col("Frequency")).cast("int"))
    schema = "as_of timestamp, n_customers bigint, n_inactive bigint, roc_auc double, high_risk_inactive_rate double, low_risk_inactive_rate double"
    rows = []
    for k, as_of in enumerate(instants[:-1]):
        customers, version = followed.where(F.col("k") == k), saved[_micros(as_of)]
        scored = _scored(versions.load(version), customers, "CustomerId", "inactive") if version else customers.select("inactive", F.lit(None).cast("double").alias("p"))
        scored = scored.persist()
        high = F.col("p") > 0.5
        n, inactive, of_high, of_low = scored.agg(F.count("*"), F.sum("inactive"), F.avg(F.when(high, F.col("inactive"))), F.avg(F.when(~high, F.col("inactive")))).first()
        rows.append((as_of, n, inactive, ev.roc_auc(scored, "p", "inactive").first()["auc"], of_high, of_low))
        scored.unpersist()
    return spark.createDataFrame(rows, schema)


def risk_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, how many customers moved between the risk categories since the month before, under one model."""
    tx = read_transactions(spark, data_dir)
    store = tr.ensure_models(spark, tx)
    model, _, _ = tr.load_winner(spark, store)
    instants, snapshots = _snapshots(spark, tx, store)
    now = _scored(model, snapshots, "CustomerId", "k").select("CustomerId", "k", F.when(F.col("p") > 0.5, HIGH).otherwise(LOW).alias("to_category"))
    before = now.select("CustomerId", (F.col("k") + 1).alias("k"), F.col("to_category").alias("from_category"))
    moves = (now.where("k > 0").join(before, ["CustomerId", "k"], "left").fillna("New", "from_category")
             .groupBy("k", "from_category", "to_category").agg(F.count("*").alias("n")))
    # Six rows per month, also for moves that no customer made.
    grid = spark.createDataFrame([(k, as_of, a, b) for k, as_of in enumerate(instants) if k for a in ("New", LOW, HIGH) for b in (LOW, HIGH)],
                                 "k int, as_of timestamp, from_category string, to_category string")
    counted = grid.join(moves, ["k", "from_category", "to_category"], "left").fillna(0, "n")
    totals = counted.groupBy("k", "from_category").agg(F.sum("n").alias("all"))
    return counted.join(totals, ["k", "from_category"]).select(
        "as_of", "from_category", "to_category", F.col("n").alias("n_customers"), F.try_divide(F.col("n").cast("double"), F.col("all")).alias("share"))


def _band(p: Column) -> Column:
    return F.least(F.floor(p * BANDS), F.lit(BANDS - 1)).cast("int")


def score_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the distribution of request scores over ten bands beside that of the customers the model was trained on."""
    tx = read_transactions(spark, data_dir)
    store = tr.ensure_models(spark, tx)
    run, (model, _, _) = tr.current_run(spark, store), tr.load_winner(spark, store)
    trained = tr.split_customers(spark, tx, store).where("split = 'train'")
    training = read_or_build(spark, f"{run['folder']}/training_bands", lambda: _scored(model, trained, "CustomerId").groupBy(_band(F.col("p")).alias("band")).agg(F.count("*").alias("n")))
    all_trained = training.agg(F.sum("n")).scalar()

    arrived = read_requests(spark, data_dir).groupBy("request_id").agg(F.min("received_at").alias("t"))
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("t") / 86_400).cast("int"))
    scores = sc.score_rfm_requests(spark, data_dir).join(arrived, "request_id").select(day.alias("day"), _band(F.col("risk_probability")).alias("band"))
    per_day = scores.groupBy("day").agg(F.count("*").alias("n_day"), *(F.count_if(F.col("band") == b).alias(str(b)) for b in range(BANDS)))
    bands = per_day.unpivot(["day", "n_day"], [str(b) for b in range(BANDS)], "band", "n_scores").withColumn("band", F.col("band").cast("int"))
    # Ten rows at most.
    rows = (bands.join(F.broadcast(training), "band", "left")
            .select("day", "band", "n_day", "n_scores", (F.col("n_scores") / F.col("n_day")).alias("share"), (F.coalesce("n", F.lit(0)) / all_trained).alias("training_share")))
    drift = rows.groupBy("day").agg((F.sum(F.abs(F.col("share") - F.col("training_share"))) / 2).alias("drift"))
    return rows.join(drift, "day").select("day", "band", "n_day", "n_scores", "share", "training_share", "drift")
