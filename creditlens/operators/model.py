"""Default-probability model: split, preprocessing, weighted logistic fit, scoring.

The model is an MLlib ``PipelineModel``, so preprocessing constants are
saved and reloaded with the classifier:

1. ``SQLTransformer``: numeric nulls take the training median, then
   (x - mean) / population deviation, with the constants as literals;
   categorical nulls become 'Unknown'.
2. ``StringIndexer`` (levels in ascending code-point order, unseen levels
   kept apart) + ``OneHotEncoder`` dropping only the unseen slot: one
   indicator per training level, an unseen level encodes as all zeros.
3. ``VectorAssembler``: numeric block, then the indicators.
4. Logistic regression with balanced class weights and an L2 penalty
   ``1 / (C * sum of weights)`` on raw coefficients: the same optimum as
   a penalty C on the summed weighted log loss with a free intercept.

Only bounded results reach the Spark driver: class counts, one median, mean and
deviation per numeric feature, the category levels, and per step of the fit
the summed gradient and curvature.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.config import MODEL_CATEGORICAL, MODEL_NUMERIC, SEED, UNKNOWN_LEVEL
from creditlens.operators.logistic import newton_fit
from creditlens.operators.stats import imputation_constants
from creditlens.session import checkpoint_root
from creditlens.sources.tables import LOAN_BOOK_COLUMNS

LABEL = "default_flag"
# Each look at the hashes cuts the rows it is about into 2**12 buckets, until
# at most so many rows are left to be ranked one by one.
_BUCKET_BITS = 12
_RANKED = 100_000


def _quotas(class_rows: dict[int, int], fraction: float) -> dict[int, int]:
    """Validation rows per class: ceil(fraction * n) shared by largest remainder."""
    import math

    n = sum(class_rows.values())
    v = math.ceil(fraction * n - 1e-9)
    if len(class_rows) == 1:
        return {c: v for c in class_rows}
    exact = {c: v * k / n for c, k in class_rows.items()}
    quota = {c: math.floor(x) for c, x in exact.items()}
    left = v - sum(quota.values())
    for c in sorted(class_rows, key=lambda c: (-(exact[c] - quota[c]), c))[:left]:
        quota[c] += 1
    return quota


def _straddling(table: list, need: dict[int, int]) -> dict[int, tuple[int, int, int]]:
    """Per class, the bucket in which the running total passes ``need``: its number, the rows still needed from it, and its size."""
    found = {}
    for c in need:
        before = 0
        for r in sorted((r for r in table if r["_l"] == c), key=lambda r: r["_b"]):
            if before + r["_n"] > need[c]:
                found[c] = (r["_b"], need[c] - before, r["_n"])
                break
            before += r["_n"]
    return found


def with_split_hashes(features: DataFrame, seed: int = SEED, key_cols: Sequence[str] | None = None) -> DataFrame:
    """Add the two content hashes by which ``stratified_split`` orders rows.

    A table written with them can leave out the columns that only the split
    needs, so that its passes over the rows read little.
    """
    content = [F.col(c) for c in (key_cols or LOAN_BOOK_COLUMNS) if c in features.columns]
    # The first hash passes over nulls, so the second tells their places.
    second = F.hash(F.lit(seed + 1), *[c.isNull() for c in content]).cast("long")
    return features.withColumns({"_h1": F.xxhash64(F.lit(seed), *content), "_h2": second})


def stratified_split(
    features: DataFrame,
    label: str = LABEL,
    fraction: float = 0.25,
    seed: int = SEED,
    key_cols: Sequence[str] | None = None,
    ranked: int = _RANKED,
) -> DataFrame:
    """Add ``split`` ('train' or 'validation'): ceil(fraction * n) rows held
    out in class proportion, chosen by a seeded hash of the row content.

    Rows are ordered within their class by a 64-bit content hash (a second
    hash, of the places of nulls, breaks ties). The top bits of the
    hash cut each class into 4096 buckets; bucket totals (a few thousand
    numbers) show which buckets fall entirely below or above the class
    quota, so most rows are marked by a literal condition on the hash. The
    one bucket that straddles the quota is cut again by the next bits until
    at most ``ranked`` rows are left in it, and only these are ranked row by
    row. Identical rows hash alike; if such a group straddles the quota it
    is split by input partition, so even a very large group of copies is
    never gathered into one task. The chosen multiset of rows depends only
    on the seed and the row content.

    Rows that come from ``with_split_hashes`` are split by the hashes they
    have, which are left out of the result.
    """
    lab = F.col(label).cast("int")
    base = features if {"_h1", "_h2"} <= set(features.columns) else with_split_hashes(features, seed, key_cols)

    def buckets(rows: DataFrame, bits: int) -> list:
        # At most labels x 4096 rows, so the Spark driver can take them.
        return rows.groupBy(lab.alias("_l"), F.shiftright("_h1", 64 - bits).alias("_b")).agg(F.count(F.lit(1)).alias("_n")).collect()

    def by_class(values: dict) -> Column:
        return reduce(lambda rest, c: F.when(lab == c, F.lit(values[c]).cast("long")).otherwise(rest), values, F.lit(None).cast("long"))

    def edge(cut: dict, bits: int) -> Column:
        """The bucket that straddles the quota of a row's class; all rows come before it if the class is held out whole."""
        return by_class({c: cut[c][0] if c in cut else 1 << bits for c in quota})

    bits = _BUCKET_BITS
    table = buckets(base, bits)
    class_rows: dict[int, int] = {}
    for r in table:
        class_rows[r["_l"]] = class_rows.get(r["_l"], 0) + r["_n"]
    quota = _quotas(class_rows, fraction)
    cut = _straddling(table, quota)
    while bits + _BUCKET_BITS < 64 and any(size > ranked for _, _, size in cut.values()):
        table = buckets(base.filter(F.shiftright("_h1", 64 - bits) == edge(cut, bits)), bits + _BUCKET_BITS)
        cut = _straddling(table, {c: left for c, (_, left, _) in cut.items()})
        bits += _BUCKET_BITS

    # Each condition names the hash once, so that it is computed once.
    bucket, limit = F.shiftright("_h1", 64 - bits), edge(cut, bits)
    need = by_class({c: left for c, (_, left, _) in cut.items()})
    settled = base.filter(bucket != limit).withColumn("_val", bucket < limit)
    # The straddling buckets are materialized once so that the partition and row ids used below are
    # fixed even if the input would place rows differently when read again.
    checkpoint_root(features.sparkSession)
    # They are numbered after the filter, so that nothing else of the other rows is computed.
    places = {"_need": need, "_pid": F.spark_partition_id(), "_mid": F.monotonically_increasing_id()}
    boundary = base.filter(bucket == limit).withColumns(places).checkpoint(eager=True)
    key = [label, "_h1", "_h2", "_pid"]
    by_key = Window.partitionBy(label).orderBy("_h1", "_h2", "_pid").rowsBetween(Window.unboundedPreceding, -1)
    groups = (
        boundary.groupBy(*key, "_need")
        .agg(F.count(F.lit(1)).alias("_kn"))
        .withColumn("_kb", F.coalesce(F.sum("_kn").over(by_key), F.lit(0)))
        .select(*key, "_kn", (F.col("_need") - F.col("_kb")).alias("_take"))
    )
    within = Window.partitionBy(*key).orderBy("_mid")
    marked = (
        boundary.drop("_need")
        .join(groups, key)
        .withColumn(
            "_val",
            F.when(F.col("_take") >= F.col("_kn"), True)
            .when(F.col("_take") <= 0, False)
            .otherwise(F.row_number().over(within) <= F.col("_take")),
        )
    )
    cols = [c for c in features.columns if c not in ("_h1", "_h2")]
    out = settled.select(*cols, "_val").unionByName(marked.select(*cols, "_val"))
    return out.select(*cols, F.when(F.col("_val"), "validation").otherwise("train").alias("split"))


def split_summary(split: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per (split, label)."""
    return split.groupBy("split", F.col(label).cast("int").alias(label)).agg(F.count(F.lit(1)).alias("rows")).orderBy(
        "split", label
    )


def model_frame(
    df: DataFrame,
    numeric: Sequence[str] = MODEL_NUMERIC,
    categorical: Sequence[str] = MODEL_CATEGORICAL,
    label: str = LABEL,
) -> DataFrame:
    """The model's inputs that exist in ``df`` plus a double ``label``
    (0 when the label column is absent).

    The default categorical set includes risk_segment, which is derived
    from the label (every default is 'High'), so validation scores are
    optimistic; ``MODEL_CATEGORICAL_NO_LEAK`` leaves it out.
    """
    cols = [c for c in (*numeric, *categorical) if c in df.columns]
    target = F.col(label).cast("double") if label in df.columns else F.lit(0.0)
    return df.select(*cols, target.alias("label"))


def impute_category(df: DataFrame, cols: Sequence[str], value: str = UNKNOWN_LEVEL) -> DataFrame:
    """Replace nulls in the categorical columns with a constant level."""
    return df.withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit(value)) for c in cols if c in df.columns})


def class_balance_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Balanced weight n / (k * n_c) for each label value present."""
    counts = df.groupBy(F.col(label).cast("int").alias(label)).agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.agg(F.sum("rows").alias("_n"), F.count(F.lit(1)).alias("_k")).withColumn("_one", F.lit(1))
    return (
        counts.withColumn("_one", F.lit(1))
        .join(F.broadcast(totals), "_one")
        .select(label, "rows", (F.col("_n") / (F.col("_k") * F.col("rows"))).alias("weight"))
        .orderBy(label)
    )


def category_levels(df: DataFrame, cols: Sequence[str] = MODEL_CATEGORICAL) -> DataFrame:
    """One-hot levels of each categorical feature with row counts and their
    0-based position in ascending code-point order; null is 'Unknown'."""
    names = [c for c in cols if c in df.columns]
    pairs = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(c).cast("string"), F.lit(UNKNOWN_LEVEL)).alias("level"))
            for c in names
        ]
    )
    counts = df.select(F.inline(pairs)).groupBy("feature", "level").agg(F.count(F.lit(1)).alias("rows"))
    # Code-point order of the UTF-8 bytes equals code-point order of the text.
    order = Window.partitionBy("feature").orderBy(F.encode("level", "UTF-8"))
    return counts.select("feature", "level", (F.row_number().over(order) - 1).cast("int").alias("position"), "rows")


def _preprocess_sql(constants: list[dict], categorical: Sequence[str]) -> str:
    parts = ["*"]
    for k in constants:
        c = k["feature"]
        parts.append(
            f"(COALESCE(CAST(`{c}` AS DOUBLE), {k['median']!r}D) - {k['mean']!r}D) / {k['scale']!r}D AS `{c}__z`"
        )
    for c in categorical:
        parts.append(f"COALESCE(CAST(`{c}` AS STRING), '{UNKNOWN_LEVEL}') AS `{c}__lvl`")
    return "SELECT " + ", ".join(parts) + " FROM __THIS__"


def fit_default_model(
    train: DataFrame,
    numeric: Sequence[str] = MODEL_NUMERIC,
    categorical: Sequence[str] = MODEL_CATEGORICAL,
    label: str = LABEL,
    c: float = 1.0,
    max_iter: int = 1000,
    tol: float = 1e-10,
    newton_inputs: int = 1000,
) -> PipelineModel:
    """Fit preprocessing and the weighted logistic regression on ``train``.

    The optimum is found by Newton's method, in about ten passes over the
    rows. Its curvature has a number per pair of inputs, so with more than
    ``newton_inputs`` inputs and levels MLlib's gradient method finds it, in
    hundreds of passes.

    Raises ValueError when the label has a single class: the fit would
    otherwise drive the intercept to infinity.
    """
    counts = {int(r[0]): int(r[1]) for r in train.groupBy(F.col(label).cast("int")).count().collect()}
    if len(counts) < 2:
        raise ValueError(f"the training label {label} has a single class; a default model cannot be fitted")
    n = sum(counts.values())
    weights = {k: n / (len(counts) * v) for k, v in counts.items()}
    cat = [x for x in categorical if x in train.columns]
    constants = imputation_constants(train, [x for x in numeric if x in train.columns])
    weight = F.lit(0.0)
    for k, w in weights.items():
        weight = F.when(F.col(label).cast("int") == k, F.lit(w)).otherwise(weight)
    data = train.withColumns({"_label": F.col(label).cast("double"), "_weight": weight})
    stages = [SQLTransformer(statement=_preprocess_sql(constants, cat))]
    onehot = []
    if cat:
        stages.append(
            StringIndexer(
                inputCols=[f"{x}__lvl" for x in cat],
                outputCols=[f"{x}__idx" for x in cat],
                stringOrderType="alphabetAsc",
                handleInvalid="keep",
            )
        )
        stages.append(OneHotEncoder(inputCols=[f"{x}__idx" for x in cat], outputCols=[f"{x}__oh" for x in cat], dropLast=True))
        onehot = [f"{x}__oh" for x in cat]
    numbers = [f"{k['feature']}__z" for k in constants]
    stages.append(VectorAssembler(inputCols=numbers + onehot, outputCol="_features"))
    prepared = Pipeline(stages=stages).fit(data)
    levels = [len(x) for x in prepared.stages[1].labelsArray] if cat else []
    ready = prepared.transform(data)
    if len(numbers) + sum(levels) <= newton_inputs:
        rows = ready.select("_label", "_weight", *numbers, *[f"{x}__idx" for x in cat])
        classifier = _classifier(train.sparkSession, newton_fit(rows, levels, 1.0 / c, max_iter, tol))
    else:
        classifier = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol="_weight",
            regParam=1.0 / (c * n),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=max_iter,
            tol=tol,
        ).fit(ready)
    return PipelineModel([*prepared.stages, classifier])


def _classifier(spark: SparkSession, beta: np.ndarray) -> LogisticRegressionModel:
    """MLlib's model with the given intercept and weights."""
    jvm = spark.sparkContext._jvm
    weights = spark.sparkContext._gateway.new_array(jvm.double, len(beta) - 1)
    for i, value in enumerate(beta[1:]):
        weights[i] = float(value)
    name = f"LogisticRegression_{uuid.uuid4().hex[:12]}"
    fitted = jvm.org.apache.spark.ml.classification.LogisticRegressionModel(name, jvm.org.apache.spark.ml.linalg.DenseVector(weights), float(beta[0]))
    return LogisticRegressionModel(fitted).setFeaturesCol("_features")


def model_terms(model: PipelineModel) -> list[tuple[str, float]]:
    """('intercept', b) followed by one (name, weight) per model input."""
    assembler = next(s for s in model.stages if s.__class__.__name__ == "VectorAssembler")
    names = [c[: -len("__z")] for c in assembler.getInputCols() if c.endswith("__z")]
    idx = [s for s in model.stages if s.__class__.__name__ == "StringIndexerModel"]
    if idx:
        cats = [c[: -len("__lvl")] for c in idx[0].getInputCols()]
        for feature, levels in zip(cats, idx[0].labelsArray):
            names += [f"{feature}={level}" for level in levels]
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    return [("intercept", float(lr.intercept))] + list(zip(names, coefs))


def score(model: PipelineModel, df: DataFrame, column: str = "default_probability") -> DataFrame:
    """``df`` with the class-1 probability of ``model``; other columns unchanged."""
    scored = model.transform(df)
    return scored.select(*df.columns, vector_to_array("probability")[1].alias(column))


def predict(model: PipelineModel, df: DataFrame, label: str = LABEL, keep: Sequence[str] = ()) -> DataFrame:
    """label, prediction at threshold 0.5 and class-1 probability, after
    the ``keep`` columns of ``df``."""
    scored = model.transform(df)
    return scored.select(
        *[F.col(c) for c in keep],
        F.col(label).cast("int").alias("label"),
        F.col("prediction").cast("int").alias("prediction"),
        vector_to_array("probability")[1].alias("probability"),
    )


def score_portfolio(features: DataFrame, model_path: str | None) -> DataFrame:
    """Every feature row plus ``default_probability`` from the saved model.

    Without a saved model at ``model_path`` the rows come back unchanged;
    a model that exists but cannot be loaded raises.
    """
    spark = features.sparkSession
    if model_path is None or not path_exists(spark, model_path):
        return features
    return score(PipelineModel.load(model_path), features)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


# --- DuckDB statements, over a ``loan_book`` view, for tests. -------------


def _model_sql() -> dict[str, str]:
    from creditlens.operators.features import FEATURES_CTE

    levels = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, COALESCE(CAST({c} AS VARCHAR), 'Unknown') AS level FROM features"
        for c in MODEL_CATEGORICAL
    )
    return {
        "class_balance_weights": FEATURES_CTE
        + """
SELECT default_flag, count(*) AS rows,
  (SELECT count(*) FROM features) / ((SELECT count(DISTINCT default_flag) FROM features) * count(*)) AS weight
FROM features GROUP BY default_flag""",
        "category_levels": FEATURES_CTE
        + f""",
lv AS ({levels})
SELECT feature, level, CAST(row_number() OVER (PARTITION BY feature ORDER BY level) - 1 AS INTEGER) AS position,
  rows
FROM (SELECT feature, level, count(*) AS rows FROM lv GROUP BY feature, level)""",
        "stratified_validation_split": FEATURES_CTE
        + """,
c AS (SELECT default_flag, count(*) AS n_c FROM features GROUP BY default_flag),
t AS (SELECT sum(n_c) AS n, CAST(ceil(0.25 * sum(n_c)) AS BIGINT) AS v, count(*) AS k FROM c),
q AS (SELECT default_flag, n_c, v, n, k, floor(v * n_c / n) AS base, v * n_c / n - floor(v * n_c / n) AS rem FROM c, t),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, default_flag) AS rk,
             v - sum(base) OVER () AS leftover FROM q),
quota AS (SELECT default_flag, n_c,
            CAST(CASE WHEN k = 1 THEN v ELSE base + CASE WHEN rk <= leftover THEN 1 ELSE 0 END END AS BIGINT) AS val
          FROM r)
SELECT 'train' AS split, default_flag, n_c - val AS rows FROM quota WHERE n_c - val > 0
UNION ALL
SELECT 'validation' AS split, default_flag, val AS rows FROM quota WHERE val > 0""",
    }


_SQL = _model_sql()
CLASS_BALANCE_WEIGHTS_SQL = _SQL["class_balance_weights"]
CATEGORY_LEVELS_SQL = _SQL["category_levels"]
STRATIFIED_SPLIT_SIZES_SQL = _SQL["stratified_validation_split"]
