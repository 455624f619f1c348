"""Delivery jobs: parse loan tapes, quarantine bad lines, upsert the stored panel and score it.

The stored current panel is a folder of immutable versions. A merge reads the
latest version and the new candidates, keeps one row per ``(id, time)`` with a
map-side-combined ``max(struct)`` and writes the next version; applying the
same deliveries again yields the same rows. Older versions are kept, so a
failed merge never damages the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditspark.operators.features import pd_feature_panel
from creditspark.plans.model_jobs import frozen_eta, frozen_models
from creditspark.plans.panel_reports import load_panel
from creditspark.session import new_run_dir
from creditspark.sources import files
from creditspark.sources.loan_tape import parse_lines, quarantine
from creditspark.sources.panel import latest_per_key
from creditspark.sources.tables import PANEL_COLUMNS, read_table
from creditspark.operators.glm import link_inverse

STORE_COLUMNS = PANEL_COLUMNS + ["delivered_at", "source", "__file_name", "__line_no"]


def ingest_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the loan tapes into typed rows; write parsed rows and the quarantine as tables."""
    lines = read_table(spark, data_dir, "panel_csv_lines")
    run = new_run_dir(spark, "ingest_panel_csv")
    parse_lines(lines).write.mode("errorifexists").parquet(run + "/parsed")
    quarantine(lines).write.mode("errorifexists").parquet(run + "/quarantine")
    return spark.read.parquet(run + "/parsed")


def quarantine_panel_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "panel_csv_lines")
    path = new_run_dir(spark, "quarantine_panel_csv") + "/quarantine"
    quarantine(lines).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


class PanelStore:
    """Versioned Parquet table of the current panel under one folder.

    Each write has a folder of its own, so one that was interrupted is ignored and does not block the next.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[str]:
        """Folders of the finished versions, oldest first."""
        found = (f"{self.root}/{d}" for d in files.names(self.spark, self.root) if d.startswith("v="))
        return [path for path in found if files.exists(self.spark, f"{path}/_SUCCESS")]

    def latest(self) -> DataFrame | None:
        v = self.versions()
        return self.spark.read.parquet(v[-1]) if v else None

    def write(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/v={len(self.versions()):05d}-{uuid.uuid4().hex[:8]}"
        df.select(*STORE_COLUMNS).write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def table_candidates(panel: DataFrame) -> DataFrame:
    return panel.select(*PANEL_COLUMNS, "delivered_at", F.lit("table").alias("source"),
                        F.lit(None).cast("string").alias("__file_name"), F.lit(None).cast("long").alias("__line_no"))


def csv_candidates(parsed: DataFrame) -> DataFrame:
    at = F.to_timestamp(F.concat(F.col("delivered_on").cast("string"), F.lit(" 00:00:00 UTC")), "yyyy-MM-dd HH:mm:ss z")
    return parsed.select(*PANEL_COLUMNS, at.alias("delivered_at"), F.lit("csv").alias("source"),
                         F.col("file_name").alias("__file_name"), F.col("line_no").alias("__line_no"))


def merge(current: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep, per (id, time), the latest delivery; ties: csv over table, later file, larger line number."""
    rank = F.when(F.col("source") == "csv", F.lit(1)).otherwise(F.lit(0))
    both = current.unionByName(candidates).withColumn("__rank", rank)
    order = ["delivered_at", "__rank", "__file_name", "__line_no"]
    picked = latest_per_key(both, ["id", "time"], order, STORE_COLUMNS + ["__rank"])
    return picked.select(*STORE_COLUMNS)


def upsert_deliveries(spark: SparkSession, data_dir: str, store: PanelStore) -> DataFrame:
    """Seed the store from the delivered records if empty, then merge the parsed loan tapes."""
    base = store.latest()
    if base is None:
        base = store.write(table_candidates(load_panel(spark, data_dir)))
    lines = read_table(spark, data_dir, "panel_csv_lines")
    return store.write(merge(base, csv_candidates(parse_lines(lines))))


def upsert_panel_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "upsert_panel_deliveries")
    quarantine(read_table(spark, data_dir, "panel_csv_lines")).write.mode("errorifexists").parquet(run + "/quarantine")
    stored = upsert_deliveries(spark, data_dir, PanelStore(spark, run + "/current_panel"))
    return stored.select(*PANEL_COLUMNS, "delivered_at", "source")


def _step(spark: SparkSession, run: str, name: str, write) -> str:
    """Run one step unless it finished before: each attempt writes its own folder."""
    for attempt in files.names(spark, f"{run}/{name}"):
        if files.exists(spark, f"{run}/{name}/{attempt}/_SUCCESS"):
            return f"{run}/{name}/{attempt}"
    path = f"{run}/{name}/attempt-{uuid.uuid4().hex[:8]}"
    write(path)
    return path


def production_scoring_run(spark: SparkSession, data_dir: str, run_dir: str | None = None, model: str = "pd_logit_ref") -> DataFrame:
    """Parse and quarantine tapes, upsert the panel, derive PD features and write reference PDs by period.

    Each step writes its own folder under ``run_dir``; rerunning with the same
    ``run_dir`` resumes after the last finished step.
    """
    run = run_dir or new_run_dir(spark, "production_scoring_run")
    lines = read_table(spark, data_dir, "panel_csv_lines")
    _step(spark, run, "quarantine", lambda p: quarantine(lines).write.mode("errorifexists").parquet(p))
    store = PanelStore(spark, run + "/current_panel")
    if len(store.versions()) < 2:
        upsert_deliveries(spark, data_dir, store)
    panel = store.latest()

    def features(p):
        feats = pd_feature_panel(panel.select(*PANEL_COLUMNS)).repartitionByRange("split", "time", "id")
        feats.write.mode("errorifexists").partitionBy("split").parquet(p)

    feats = spark.read.parquet(_step(spark, run, "features", features))
    link, terms = frozen_models(spark, data_dir)[model]

    def scores(p):
        scored = feats.select("id", "time", "split", frozen_eta(terms).alias("eta")).withColumn("pd", link_inverse(F.col("eta"), link))
        scored.repartitionByRange("time", "id").write.mode("errorifexists").partitionBy("time").parquet(p)

    out = spark.read.parquet(_step(spark, run, "scores", scores))
    return out.select("id", F.col("time").cast("int"), "split", "eta", "pd")
