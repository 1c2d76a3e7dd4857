"""Keeping a feature model current: adding new months to it, and watching how far they drift from it."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.functions.calendar import month_start
from lookalike.operators import features as feat
from lookalike.operators.features import FeatureModel, save_feature_model
from lookalike.plans import sql_parts as sql
from lookalike.plans.common import Inputs, run_dir
from lookalike.sources import records as rec
from lookalike.sources.sinks import current_version, overwrite_table, read_table

#: Deliveries from this time on are new to the models that jobs fit on the past.
CUTOFF = datetime(2026, 6, 1, tzinfo=timezone.utc)
SUMMARY = "labels array<string>, n_rows bigint, n_valid bigint, numbers array<struct<mean:double,squares:double,lo:double,hi:double>>"


def loaded_before(cutoff: datetime) -> Column:
    return F.col("loaded_at") < F.lit(cutoff)


def _in_month(month: date) -> Column:
    after = date(month.year + month.month // 12, month.month % 12 + 1, 1)
    start, end = (F.lit(datetime(d.year, d.month, 1, tzinfo=timezone.utc)) for d in (month, after))
    return (F.col("loaded_at") >= start) & (F.col("loaded_at") < end)


def delivery_months(inputs: Inputs) -> list[date]:
    """First days of the UTC months in which session rows were delivered."""
    return sorted(row[0] for row in inputs.moments.select(month_start(F.col("loaded_at"))).distinct().collect())


def add_month(inputs: Inputs, month: date, store: str) -> None:
    """Save the summary of one month's deliveries at ``store``, replacing what the month gave before.

    Only that month's rows are read.
    """
    records = rec.moment_records(inputs.moments.where(_in_month(month)))
    feat.summarise(records, rec.ID).write.mode("overwrite").parquet(f"{store}/summaries/loaded_month={month}")


def model_until(inputs: Inputs, month: date, store: str) -> FeatureModel:
    """The model of the summaries at ``store`` up to ``month``."""
    summaries = inputs.spark.read.schema(f"{SUMMARY}, loaded_month date").parquet(f"{store}/summaries")
    return FeatureModel.from_summary(summaries.where(F.col("loaded_month") <= F.lit(month)), feat.select_features(inputs.records(), rec.ID), rec.ID)


def update_feature_model(
    spark: SparkSession, base_dir: str, months: Iterable[date] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Add months of deliveries to the saved feature model; return what the model was after each month.

    ``months`` are the first days of the months to add, by default all that have
    rows. With the ``out_dir`` of earlier runs, the model there is continued, in
    ``<out_dir>/feature_model``. The order of adding months makes no difference,
    and a month added again replaces its earlier rows.
    """
    inputs, store = Inputs(spark, base_dir), run_dir(spark, "update_feature_model", out_dir)
    months = delivery_months(inputs) if months is None else sorted(months)
    for month in months:
        add_month(inputs, month, store)
    summaries = spark.read.schema(f"{SUMMARY}, loaded_month date").parquet(f"{store}/summaries")
    kept = {row.loaded_month: row.n for row in summaries.groupBy("loaded_month").agg(F.sum("n_valid").alias("n")).collect()}
    path, rows = f"{store}/history", []
    if current_version(spark, path):  # months before the first one added are as they were
        rows = [tuple(row) for row in read_table(spark, path).collect() if row.loaded_month < months[0]]
    for month in sorted(m for m in kept if m >= months[0]):
        model = model_until(inputs, month, store)
        save_feature_model(model, f"{store}/feature_model")
        labels = {row.column_name: row["count"] for row in model.vocabulary.groupBy("column_name").count().collect()}
        for s in model.stats:
            n_labels = labels.get(s.column_name, 0) if s.role == feat.CATEGORICAL else None
            rows.append((month, s.column_name, sum(n for m, n in kept.items() if m <= month), n_labels, s.mean, s.std))
    schema = "loaded_month date, column_name string, n_rows bigint, n_labels bigint, mean double, deviation double"
    return overwrite_table(spark.createDataFrame(rows, schema).coalesce(1), path)


def feature_drift(spark: SparkSession, base_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """How far each month's new deliveries lie from those before ``cutoff``, feature by feature.

    The model is fitted on the rows delivered before ``cutoff``. A shift of 1 is
    one standard deviation of the training data.
    """
    inputs = Inputs(spark, base_dir)
    model = FeatureModel.fit(rec.moment_records(inputs.moments.where(loaded_before(cutoff))), rec.ID)
    new = rec.moment_records(inputs.moments.where(~loaded_before(cutoff)), ("loaded_at",))
    return model.drift(new, month_start(F.col("loaded_at")).alias("loaded_month"))


# -- Reference SQL (DuckDB over the input tables) ----------------------------

_LOADED_MONTH = "CAST(date_trunc('month', DATE '1970-01-01' + CAST(epoch_us(loaded_at) // 86400000000 AS INTEGER)) AS DATE)"
_LONG_LABELS = " UNION ALL ".join(f"SELECT loaded_month, '{c}' AS column_name, {c} AS label FROM dated" for c in rec.CATEGORICAL)


def _unpivoted(source: str, columns: dict[str, str]) -> str:
    return " UNION ALL ".join(f"SELECT loaded_month, '{c}' AS column_name, {x} FROM {source} GROUP BY loaded_month" for c, x in columns.items())


UPDATE_FEATURE_MODEL_SQL = sql.with_ctes(
    sql.RECORDS,
    f"dated AS (SELECT *, {_LOADED_MONTH} AS loaded_month FROM records)",
    "months AS (SELECT DISTINCT loaded_month FROM dated)",
    f"label_counts AS (SELECT m.loaded_month, l.column_name, l.label, count(*) AS n FROM months m JOIN ({_LONG_LABELS}) l "
    "ON l.loaded_month <= m.loaded_month WHERE l.label IS NOT NULL GROUP BY ALL)",
    "vocabularies AS (SELECT *, CAST(row_number() OVER (PARTITION BY loaded_month, column_name ORDER BY n DESC, label) - 1 AS DOUBLE) AS idx FROM label_counts)",
    "kept AS (SELECT m.loaded_month, " + ", ".join([f"v_{c}.idx AS {c}" for c in rec.CATEGORICAL] + [f"CAST(r.{c} AS DOUBLE) AS {c}" for c in rec.NUMERIC])
    + " FROM months m JOIN dated r ON r.loaded_month <= m.loaded_month "
    + " ".join(f"JOIN vocabularies v_{c} ON v_{c}.loaded_month = m.loaded_month AND v_{c}.column_name = '{c}' AND v_{c}.label = r.{c}" for c in rec.CATEGORICAL)
    + f" WHERE {sql.valid_numbers('r')})",
    "figures AS (" + _unpivoted("kept", {c: f"count(*) AS n_rows, avg({c}) AS mean, stddev_samp({c}) AS deviation" for c in rec.FEATURES}) + ")",
) + (
    "SELECT m.loaded_month, f.column_name, coalesce(g.n_rows, 0) AS n_rows, "
    f"CASE WHEN f.column_name IN ('product', 'device', 'status') THEN (SELECT count(*) FROM label_counts l WHERE l.loaded_month = m.loaded_month AND l.column_name = f.column_name) END AS n_labels, "
    f"g.mean, g.deviation FROM months m CROSS JOIN (SELECT unnest([{', '.join(repr(c) for c in rec.FEATURES)}]) AS column_name) f "
    "LEFT JOIN figures g ON g.loaded_month = m.loaded_month AND g.column_name = f.column_name"
)


def _shift(c: str, i: int) -> str:
    x = f"s.idx_{c}" if c in rec.CATEGORICAL else f"s.{c}"
    missing = f"s.{c} IS NULL" + (f" OR {sql.is_nan(f's.{c}')}" if c in sql.FLOAT_COLUMNS else "")
    unseen = f"s.{c} IS NOT NULL AND s.idx_{c} IS NULL" if c in rec.CATEGORICAL else "false"
    shift = f"CASE WHEN NOT usable THEN NULL WHEN const{i} THEN 0.0e0 ELSE ({x} - mean{i}) / std{i} END"
    return f"({missing}) AS missing{i}, ({unseen}) AS unseen{i}, {shift} AS x{i}"


def feature_drift_sql(cutoff: datetime = CUTOFF) -> str:
    past = f"epoch_us(loaded_at) < {int(cutoff.timestamp() * 1e6)}"
    known = " AND ".join(f"v_{c}.idx IS NOT NULL" for c in rec.CATEGORICAL)
    joins = " ".join(f"LEFT JOIN vocab v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.label = s.{c}" for c in rec.CATEGORICAL)
    columns = {
        c: f"count(*) AS n_rows, count(*) FILTER (missing{i}) AS n_missing, count(*) FILTER (unseen{i}) AS n_unseen, "
        f"avg(x{i}) AS mean_shift, stddev_samp(x{i}) AS deviation"
        for i, c in enumerate(rec.FEATURES)
    }
    return sql.with_ctes(
        sql.RECORDS.replace("records AS", "all_records AS"),
        f"records AS (SELECT * FROM all_records WHERE {past})",
        sql.VOCAB,
        sql.raw_cte("raw_records", "records", "moment_id"),
        sql.stats_cte("raw_records"),
        f"judged AS (SELECT s.*, ({sql.valid_numbers('s')} AND {known}) AS usable, "
        + ", ".join(f"v_{c}.idx AS idx_{c}" for c in rec.CATEGORICAL) + f" FROM (SELECT * FROM all_records WHERE NOT {past}) s {joins})",
        f"shifted AS (SELECT {_LOADED_MONTH} AS loaded_month, "
        + ", ".join(_shift(c, i) for i, c in enumerate(rec.FEATURES))
        + " FROM judged s CROSS JOIN stats)",
    ) + _unpivoted("shifted", columns)


FEATURE_DRIFT_SQL = feature_drift_sql()
