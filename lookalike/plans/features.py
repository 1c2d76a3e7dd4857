"""Jobs over the feature pipeline: record shaping, vocabularies, encodings.

Every job reads the session table of a data folder; the feature model is
always fitted on all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookalike.operators import features as feat
from lookalike.plans import sql_parts as sql
from lookalike.operators.features import load_feature_model, save_feature_model
from lookalike.plans.common import Inputs, fit_features, run_dir
from lookalike.sources import records as rec
from lookalike.sources.sinks import overwrite_table
from lookalike.sources.tables import work_root


def moment_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every session row as a record: id plus the 17 features."""
    return Inputs(spark, base_dir).records()


def calendar_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each session's UTC start hour, day, month and year."""
    m = rec.with_calendar(Inputs(spark, base_dir).moments)
    return m.select("moment_id", "started_at", "start_hour", "start_day", "start_month", "start_year")


def select_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The feature list inferred from the record table's schema."""
    records = Inputs(spark, base_dir).records()
    return feat.features_table(spark, feat.select_features(records, rec.ID))


def category_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labels of each categorical column numbered by descending frequency."""
    return feat.category_vocabulary(Inputs(spark, base_dir).records(), list(rec.CATEGORICAL))


def encode_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Category indices of the rows whose three labels are known."""
    records = Inputs(spark, base_dir).records()
    work_root(spark)
    vocab = feat.category_vocabulary(records, list(rec.CATEGORICAL)).checkpoint()
    model = feat.FeatureModel(
        rec.ID,
        tuple(
            feat.FeatureStat(i, c, feat.CATEGORICAL, None, None, False)
            for i, c in enumerate(rec.CATEGORICAL)
        ),
        vocab,
        feat.vocabulary_bytes(vocab),
    )
    indexed = model.with_indices(records)
    known = F.col("_idx_product").isNotNull() & F.col("_idx_device").isNotNull() & F.col("_idx_status").isNotNull()
    return indexed.where(known).select(
        rec.ID, *[F.col(f"_idx_{c}").alias(f"{c}_idx") for c in rec.CATEGORICAL]
    )


def assemble_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unstandardised vectors of the encodable rows."""
    inputs = Inputs(spark, base_dir)
    return fit_features(inputs).assemble(inputs.records())


def feature_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean, sample deviation and constancy of every feature."""
    return fit_features(Inputs(spark, base_dir)).statistics_table(spark)


def feature_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    """One standardised vector per encodable session row."""
    inputs = Inputs(spark, base_dir)
    return fit_features(inputs).encode(inputs.records())


def standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reference points standardised with the statistics fitted on sessions."""
    inputs = Inputs(spark, base_dir)
    return fit_features(inputs).encode(inputs.point_records(), id_col="point_id")


def feature_model_roundtrip(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save the fitted model as tables, reload it, and encode the reference points."""
    inputs = Inputs(spark, base_dir)
    path = f"{run_dir(spark, 'feature_model_roundtrip', out_dir)}/feature_model"
    save_feature_model(fit_features(inputs), path)
    return load_feature_model(spark, path).encode(inputs.point_records(), id_col="point_id")


def rejected_rows(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Session and reference rows that encoding drops, with the reason; written as a quarantine table."""
    inputs = Inputs(spark, base_dir)
    model = fit_features(inputs)
    moments = model.rejected(inputs.records()).select(F.lit("moments").alias("source"), "record_id", "reason")
    points = model.rejected(inputs.point_records(), id_col="point_id").select(
        F.lit("reference_points").alias("source"), "record_id", "reason"
    )
    out = run_dir(spark, "rejected_rows", out_dir)
    return overwrite_table(moments.unionByName(points), f"{out}/quarantine")


def overwrite_result_table(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the record table twice in replace mode and read back the single copy."""
    path = f"{run_dir(spark, 'overwrite_result_table', out_dir)}/records"
    records = Inputs(spark, base_dir).records()
    overwrite_table(records, path)
    return overwrite_table(records, path)


# -- Reference SQL (DuckDB over the input tables) ----------------------------

_REC_COLS = "moment_id, " + ", ".join(rec.FEATURES)

MOMENT_RECORDS_SQL = sql.with_ctes(sql.RECORDS) + f"SELECT {_REC_COLS} FROM records"

CALENDAR_FEATURES_SQL = (
    sql.with_ctes(sql.RECORDS.replace(", loaded_at FROM", ", loaded_at, started_at FROM"))
    + "SELECT moment_id, started_at, start_hour, start_day, start_month, start_year FROM records"
)

SELECT_FEATURES_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{c}', '{'categorical' if i < len(rec.CATEGORICAL) else 'numeric'}')" for i, c in enumerate(rec.FEATURES)
) + ") AS t(position, column_name, role)"

CATEGORY_VOCABULARY_SQL = sql.with_ctes(sql.RECORDS, sql.VOCAB) + "SELECT column_name, label, idx, n_rows FROM vocab"

ENCODE_CATEGORIES_SQL = sql.with_ctes(sql.RECORDS, sql.VOCAB) + (
    "SELECT r.moment_id, v_product.idx AS product_idx, v_device.idx AS device_idx, v_status.idx AS status_idx "
    "FROM records r "
    + " ".join(
        f"JOIN vocab v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.label = r.{c}" for c in rec.CATEGORICAL
    )
)

ASSEMBLE_VECTORS_SQL = sql.with_ctes(*sql.ENCODING_CTES[:3]) + "SELECT moment_id, raw FROM raw_records"

FEATURE_STATISTICS_SQL = sql.with_ctes(*sql.ENCODING_CTES[:4]) + " UNION ALL ".join(
    f"SELECT {i} AS position, '{c}' AS column_name, mean{i} AS mean, std{i} AS std, const{i} AS constant FROM stats"
    for i, c in enumerate(rec.FEATURES)
)

FEATURE_ENCODING_SQL = sql.with_ctes(*sql.ENCODING_CTES) + "SELECT moment_id, features FROM encoded"

STANDARDIZE_SQL = sql.with_ctes(
    *sql.ENCODING_CTES[:4],
    sql.POINTS,
    sql.raw_cte("raw_points", "points", "point_id"),
    sql.encoded_cte("encoded_points", "raw_points", "point_id"),
) + "SELECT point_id, features FROM encoded_points"


def _reason_sql(alias: str) -> str:
    parts = []
    for c in rec.FEATURES:
        parts.append(f"CASE WHEN {alias}.{c} IS NULL THEN 'null:{c}' END")
        if c in rec.CATEGORICAL:
            parts.append(f"CASE WHEN v_{c}.idx IS NULL THEN 'unseen:{c}' END")
        elif c in sql.FLOAT_COLUMNS:
            parts.append(f"CASE WHEN {sql.is_nan(f'{alias}.{c}')} THEN 'nan:{c}' END")
    return "coalesce(" + ", ".join(parts) + ")"


def _rejected_from(source: str, id_col: str, label: str) -> str:
    joins = " ".join(
        f"LEFT JOIN vocab v_{c} ON v_{c}.column_name = '{c}' AND v_{c}.label = s.{c}" for c in rec.CATEGORICAL
    )
    return (
        f"SELECT * FROM (SELECT '{label}' AS source, s.{id_col} AS record_id, {_reason_sql('s')} AS reason "
        f"FROM {source} s {joins}) WHERE reason IS NOT NULL"
    )


REJECTED_ROWS_SQL = sql.with_ctes(sql.RECORDS, sql.VOCAB, sql.POINTS) + (
    _rejected_from("records", "moment_id", "moments") + " UNION ALL " + _rejected_from("points", "point_id", "reference_points")
)

STREAM_REJECTED_ROWS_SQL = sql.with_ctes(sql.RECORDS, sql.VOCAB) + _rejected_from("records", "moment_id", "moments")
