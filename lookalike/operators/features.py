"""Feature engineering: from raw record columns to standardised vectors.

The encoding is ordinal: each categorical label is replaced by its rank in a
vocabulary ordered by descending frequency (ties by label), then every feature
is standardised with the mean and sample deviation fitted on a training table.
A row with a NULL or unseen label, or a NULL or NaN number, cannot be encoded
and is dropped; :meth:`FeatureModel.rejected` lists such rows with a reason.

The fitted model is two small tables: the vocabulary ``(column_name, label,
idx, n_rows)`` and the statistics ``(position, column_name, role, mean, std,
constant)``. Statistics are sized by the feature count and are inlined into
the encoding expression as literals; the vocabulary is joined, broadcast when
its counted size allows it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookalike.operators.sizing import BROADCAST_BYTES
from lookalike.sources.tables import work_root

CATEGORICAL = "categorical"
NUMERIC = "numeric"

_NUMBERS = "array<struct<mean:double,squares:double,lo:double,hi:double>>"

# In-memory bytes of one vocabulary row when broadcast, besides its label.
_VOCAB_ROW_BYTES = 64


@dataclass(frozen=True)
class FeatureSpec:
    """Position, name and role of one feature."""

    position: int
    column_name: str
    role: str


@dataclass(frozen=True)
class FeatureStat:
    """Fitted mean and sample deviation of one feature; ``constant`` when min = max."""

    position: int
    column_name: str
    role: str
    mean: float | None
    std: float | None
    constant: bool


def select_features(df: DataFrame, id_col: str) -> list[FeatureSpec]:
    """Split the columns of a record table into categorical and numeric features.

    Text columns are categorical, numeric and boolean columns numeric; the id is
    never a feature. Categoricals come first, each group in record order.
    """
    cats, nums = [], []
    for field in df.schema.fields:
        if field.name == id_col:
            continue
        if isinstance(field.dataType, T.StringType):
            cats.append(field.name)
        elif isinstance(field.dataType, (T.NumericType, T.BooleanType)):
            nums.append(field.name)
        else:
            raise TypeError(
                f"column {field.name!r} of type {field.dataType.simpleString()} cannot be a "
                "feature; derive numbers from it first (for example calendar parts)"
            )
    names = cats + nums
    return [
        FeatureSpec(i, name, CATEGORICAL if i < len(cats) else NUMERIC)
        for i, name in enumerate(names)
    ]


def features_table(spark: SparkSession, specs: list[FeatureSpec]) -> DataFrame:
    """The feature list as a table ``(position, column_name, role)``."""
    schema = "position int, column_name string, role string"
    return spark.createDataFrame([(s.position, s.column_name, s.role) for s in specs], schema)


def category_vocabulary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Number each column's non-NULL labels 0, 1, ... by descending row count.

    Ties are ordered by label (code-point order). Each column is counted on its
    own over all rows. The count aggregates partially on the map side, so the
    shuffle carries one row per distinct label and task.
    """
    if not columns:
        return df.sparkSession.createDataFrame([], "column_name string, label string, idx int, n_rows bigint")
    long = df.unpivot([], list(columns), "column_name", "label")
    counts = (
        long.where(F.col("label").isNotNull())
        .groupBy("column_name", "label")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )
    order = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("label").asc())
    return counts.select(
        "column_name",
        "label",
        (F.row_number().over(order) - 1).cast("int").alias("idx"),
        "n_rows",
    )


def summarise(records: DataFrame, id_col: str) -> DataFrame:
    """Partial statistics of a record table: one row per combination of categories.

    ``labels`` holds the combination, ``n_rows`` all its rows and ``n_valid``
    those without a missing value. ``numbers`` has the mean, the squared
    deviations from it, the minimum and the maximum of every numeric feature over the
    valid rows. Summaries of parts of a table are merged by a plain union, and
    :meth:`FeatureModel.from_summary` fits on them what it would fit on all rows.
    One aggregate in one scan gives all of it, without a copy of any row.
    """
    specs = select_features(records, id_col)
    cats = [s.column_name for s in specs if s.role == CATEGORICAL]
    nums = [s.column_name for s in specs if s.role == NUMERIC]
    ok = [F.col(c).isNotNull() for c in cats]
    ok += [F.col(c).isNotNull() & ~F.isnan(c) if _is_float(records, c) else F.col(c).isNotNull() for c in nums]
    rows = records.select(*cats, reduce(lambda a, b: a & b, ok, F.lit(True)).alias("_ok"), *[_numeric_value(records, c).alias(c) for c in nums])
    n_valid = F.count_if("_ok")
    numbers = []
    for c in nums:
        x = F.when(F.col("_ok"), F.col(c))
        numbers.append(F.struct(F.avg(x).alias("mean"), (F.var_pop(x) * n_valid).alias("squares"), F.min(x).alias("lo"), F.max(x).alias("hi")))
    grouped = rows.groupBy(*cats).agg(
        F.count("*").alias("n_rows"), n_valid.alias("n_valid"), F.array(*numbers).cast(_NUMBERS).alias("numbers")
    )
    return grouped.select(F.array(*cats).cast("array<string>").alias("labels"), "n_rows", "n_valid", "numbers")


def _vocabulary(summary: DataFrame, cats: list[str]) -> DataFrame:
    """``(column_name, label, idx, n_rows, n_valid)`` from a summary."""
    names = F.array(*[F.lit(c) for c in cats]).cast("array<string>")
    long = summary.select("n_rows", "n_valid", F.posexplode("labels").alias("_at", "label")).where(F.col("label").isNotNull())
    counts = long.groupBy(F.get(names, F.col("_at")).alias("column_name"), "label").agg(F.sum("n_rows").alias("n_rows"), F.sum("n_valid").alias("n_valid"))
    order = Window.partitionBy("column_name").orderBy(F.col("n_rows").desc(), F.col("label").asc())
    return counts.select("column_name", "label", (F.row_number().over(order) - 1).cast("int").alias("idx"), "n_rows", "n_valid")


def _pooled_statistics(summary: DataFrame, vocab: DataFrame, cats: list[str], nums: list[str]) -> dict[str, Row]:
    """``n, mean, std, lo, hi`` of every feature over the valid rows, category indices included.

    Means are pooled first, then the deviations around them, which stays exact
    for large values.
    """
    names = F.array(*[F.lit(c) for c in nums]).cast("array<string>")
    parts = summary.where("n_valid > 0").select(F.col("n_valid").alias("n"), F.posexplode("numbers").alias("_at", "_x"))
    parts = parts.select(F.get(names, F.col("_at")).alias("column_name"), "n", "_x.*")
    idx = F.col("idx").cast("double")
    labels = vocab.where("n_valid > 0").select("column_name", F.col("n_valid").alias("n"), idx.alias("mean"), F.lit(0.0).alias("squares"), idx.alias("lo"), idx.alias("hi"))
    parts = parts.union(labels)
    means = parts.groupBy("column_name").agg(F.sum("n").alias("total"), (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("pooled"))
    off = F.col("mean") - F.col("pooled")
    squares = F.sum(F.col("squares") + F.col("n") * off * off)
    pooled = parts.join(F.broadcast(means), "column_name").groupBy("column_name", "total", "pooled").agg(
        F.when(F.col("total") > 1, F.sqrt(squares / (F.col("total") - 1))).alias("std"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    return {row.column_name: row for row in pooled.collect()}


def vocabulary_bytes(vocab: DataFrame) -> dict[str, int]:
    """Estimated in-memory size of each column's part of a vocabulary."""
    size = F.sum(F.octet_length("label") + F.lit(_VOCAB_ROW_BYTES)).alias("size")
    return {r.column_name: r.size for r in vocab.groupBy("column_name").agg(size).collect()}


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.FloatType, T.DoubleType))


def _numeric_value(df: DataFrame, name: str) -> Column:
    col = F.col(name)
    if isinstance(df.schema[name].dataType, T.BooleanType):
        col = col.cast("int")
    return col.cast("double")


@dataclass
class FeatureModel:
    """A fitted ordinal encoding plus standardisation.

    ``stats`` holds one entry per feature; ``vocabulary`` is a DataFrame
    ``(column_name, label, idx, n_rows)`` and ``vocab_bytes`` the measured size of
    each column's part.
    """

    id_col: str
    stats: tuple[FeatureStat, ...]
    vocabulary: DataFrame
    vocab_bytes: dict[str, int]

    @property
    def dim(self) -> int:
        return len(self.stats)

    @property
    def categorical(self) -> list[str]:
        return [s.column_name for s in self.stats if s.role == CATEGORICAL]

    @property
    def numeric(self) -> list[str]:
        return [s.column_name for s in self.stats if s.role == NUMERIC]

    @property
    def feature_names(self) -> list[str]:
        return [s.column_name for s in self.stats]

    # -- fitting -------------------------------------------------------------

    @classmethod
    def fit(cls, records: DataFrame, id_col: str) -> FeatureModel:
        """Fit vocabularies on all rows and statistics on the encodable rows, in one scan.

        On its own training table every non-NULL label is in the vocabulary, so a
        row is encodable exactly when its labels are non-NULL and its numbers are
        neither NULL nor NaN.
        """
        # Written once to the shared folder, so that later steps never rescan
        # the training table and a lost executor loses nothing.
        work_root(records.sparkSession)
        return cls.from_summary(summarise(records, id_col).checkpoint(), select_features(records, id_col), id_col)

    @classmethod
    def from_summary(cls, summary: DataFrame, specs: list[FeatureSpec], id_col: str) -> FeatureModel:
        """Fit on the partial statistics of :func:`summarise`, or on a union of several."""
        cats = [s.column_name for s in specs if s.role == CATEGORICAL]
        nums = [s.column_name for s in specs if s.role == NUMERIC]
        work_root(summary.sparkSession)
        vocab = _vocabulary(summary, cats).checkpoint()
        pooled = _pooled_statistics(summary, vocab, cats, nums)
        stats = []
        for s in specs:
            r = pooled.get(s.column_name)
            constant = r is not None and r.lo == r.hi
            mean, std = (None, None) if r is None else (r.pooled, r.std)
            stats.append(FeatureStat(s.position, s.column_name, s.role, mean, 0.0 if constant and std is not None else std, constant))
        return cls(id_col, tuple(stats), vocab.drop("n_valid"), vocabulary_bytes(vocab))

    def statistics_table(self, spark: SparkSession) -> DataFrame:
        schema = "position int, column_name string, mean double, std double, constant boolean"
        rows = [(s.position, s.column_name, s.mean, s.std, s.constant) for s in self.stats]
        return spark.createDataFrame(rows, schema)

    # -- encoding ------------------------------------------------------------

    def _vocab_for(self, column: str) -> DataFrame:
        v = self.vocabulary.where(F.col("column_name") == F.lit(column)).select(
            F.col("label").alias(f"_label_{column}"), F.col("idx").alias(f"_idx_{column}")
        )
        if self.vocab_bytes.get(column, 0) <= BROADCAST_BYTES:
            v = F.broadcast(v)
        return v

    def with_indices(self, df: DataFrame) -> DataFrame:
        """Add ``_idx_<column>`` (NULL when the label is NULL or unseen) by left joins."""
        out = df
        for c in self.categorical:
            v = self._vocab_for(c)
            out = out.join(v, out[c] == v[f"_label_{c}"], "left").drop(f"_label_{c}")
        return out

    def _valid(self, df: DataFrame) -> Column:
        conds = [F.col(f"_idx_{c}").isNotNull() for c in self.categorical]
        for c in self.numeric:
            cond = F.col(c).isNotNull()
            if _is_float(df, c):
                cond = cond & ~F.isnan(F.col(c))
            conds.append(cond)
        return reduce(lambda a, b: a & b, conds)

    def _raw_value(self, df: DataFrame, s: FeatureStat) -> Column:
        if s.role == CATEGORICAL:
            return F.col(f"_idx_{s.column_name}").cast("double")
        return _numeric_value(df, s.column_name)

    def raw_columns(self, records: DataFrame) -> DataFrame:
        """Encodable rows with raw feature values as columns ``_x0 .. _x<dim-1>``."""
        indexed = self.with_indices(records)
        kept = indexed.where(self._valid(indexed))
        return kept.withColumns({f"_x{s.position}": self._raw_value(kept, s) for s in self.stats})

    def assemble(self, records: DataFrame, id_col: str | None = None) -> DataFrame:
        """``(id, raw)``: unstandardised vectors of the encodable rows."""
        id_col = id_col or self.id_col
        indexed = self.with_indices(records)
        kept = indexed.where(self._valid(indexed))
        raw = F.array(*[self._raw_value(kept, s) for s in self.stats])
        return kept.select(id_col, raw.alias("raw"))

    def _standardised(self, df: DataFrame, s: FeatureStat) -> Column:
        if s.constant or s.std is None or s.std == 0.0:
            return F.lit(0.0)
        return (self._raw_value(df, s) - F.lit(float(s.mean))) / F.lit(float(s.std))

    def encode(self, records: DataFrame, id_col: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
        """``(id, features, *keep)``: standardised vectors of the encodable rows.

        A feature constant in training maps to 0 whatever the value.
        """
        id_col = id_col or self.id_col
        indexed = self.with_indices(records)
        kept = indexed.where(self._valid(indexed))
        vec = F.array(*[self._standardised(kept, s) for s in self.stats])
        return kept.select(id_col, vec.alias("features"), *keep)

    def rejected(self, records: DataFrame, id_col: str | None = None) -> DataFrame:
        """``(record_id, reason)`` for every row that :meth:`encode` drops.

        The reason names the first failing feature in feature order:
        ``null:<column>``, ``unseen:<column>`` or ``nan:<column>``.
        """
        id_col = id_col or self.id_col
        indexed = self.with_indices(records)
        reasons = []
        for s in self.stats:
            c = F.col(s.column_name)
            reasons.append(F.when(c.isNull(), F.lit(f"null:{s.column_name}")))
            if s.role == CATEGORICAL:
                reasons.append(
                    F.when(F.col(f"_idx_{s.column_name}").isNull(), F.lit(f"unseen:{s.column_name}"))
                )
            elif _is_float(indexed, s.column_name):
                reasons.append(F.when(F.isnan(c), F.lit(f"nan:{s.column_name}")))
        reason = F.coalesce(*reasons)
        return (
            indexed.select(F.col(id_col).alias("record_id"), reason.alias("reason"))
            .where(F.col("reason").isNotNull())
        )

    def drift(self, records: DataFrame, period: Column) -> DataFrame:
        """``(period, column_name, n_rows, n_missing, n_unseen, mean_shift, deviation)`` of records that the model was not fitted on.

        ``n_missing`` counts NULL and NaN values, ``n_unseen`` labels that are not
        in the vocabulary. Mean and deviation are those of the standardised
        values of rows that the model can encode.
        """
        indexed = self.with_indices(records)
        indexed = indexed.withColumns({"_ok": self._valid(indexed), "_period": period})
        figures = []
        for s in self.stats:
            c = F.col(s.column_name)
            missing = c.isNull() | F.isnan(c) if _is_float(indexed, s.column_name) else c.isNull()
            unseen = c.isNotNull() & F.col(f"_idx_{s.column_name}").isNull() if s.role == CATEGORICAL else F.lit(False)
            x = F.when(F.col("_ok"), self._standardised(indexed, s))
            figures.append(F.struct(
                F.lit(s.column_name).alias("column_name"), F.count("*").alias("n_rows"), F.count_if(missing).alias("n_missing"),
                F.count_if(unseen).alias("n_unseen"), F.avg(x).alias("mean_shift"), F.stddev_samp(x).alias("deviation"),
            ))
        name = indexed.select(period).columns[0]
        months = indexed.groupBy(F.col("_period").alias(name)).agg(F.array(*figures).alias("_figures"))
        return months.select(name, F.explode("_figures").alias("_f")).select(name, "_f.*")


def save_feature_model(model: FeatureModel, path: str) -> None:
    """Write the model as two Parquet tables below ``path`` (replacing earlier ones)."""
    spark = model.vocabulary.sparkSession
    rows = [
        (s.position, s.column_name, s.role, s.mean, s.std, s.constant, model.id_col, model.vocab_bytes.get(s.column_name))
        for s in model.stats
    ]
    schema = (
        "position int, column_name string, role string, mean double, std double, "
        "constant boolean, id_col string, vocab_bytes bigint"
    )
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{path}/statistics")
    model.vocabulary.write.mode("overwrite").parquet(f"{path}/vocabulary")


def load_feature_model(spark: SparkSession, path: str) -> FeatureModel:
    """Read a model written by :func:`save_feature_model`."""
    rows = spark.read.parquet(f"{path}/statistics").orderBy("position").collect()
    stats = tuple(
        FeatureStat(r.position, r.column_name, r.role, r.mean, r.std, bool(r.constant)) for r in rows
    )
    vocab = spark.read.parquet(f"{path}/vocabulary")
    return FeatureModel(rows[0].id_col, stats, vocab, {r.column_name: r.vocab_bytes or 0 for r in rows})
