"""Distributions, correlations and quantiles of the feature table.

Exact quantiles are found in two steps at every size: a quantile sketch
brackets the wanted values, and only the few values inside a bracket are
counted and ranked.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.config import BOUNDED_KEYS, CORRELATION_COLUMNS, MODEL_CATEGORICAL, MODEL_NUMERIC, NUMERIC_INPUTS
from creditlens.operators.features import FEATURES_CTE as _CTE
from creditlens.operators.moments import task_moments
from creditlens.sources.sinks import saved


# A sketched quantile's rank is off by at most one row in this many. One task
# merges the sketches of all others, so finer ones cost more than they save.
SKETCH_ACCURACY = 2_000


def per_group_lookup(df: DataFrame, per_group: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join a one-row-per-group table back to the rows of its groups.

    When every key has a bounded number of values (``BOUNDED_KEYS``) the
    group table is broadcast, so rows of a hot group never meet in one
    shuffle partition; otherwise the join is left to the planner and AQE,
    which broadcasts at run time when the measured size is small and
    splits skewed partitions otherwise.
    """
    small = F.broadcast(per_group) if all(k in BOUNDED_KEYS for k in keys) else per_group
    return df.join(small, list(keys))


def _bracket(value: Column, probs: Sequence[float]) -> list[Column]:
    """For each probability, two values that enclose its quantile, give or take the one value next to them."""
    slack = 3 / SKETCH_ACCURACY
    # All ends are read from one sketch.
    ends = F.percentile_approx(value, [min(max(p + move, 0.0), 1.0) for p in probs for move in (-slack, slack)], SKETCH_ACCURACY)
    out = []
    for i, p in enumerate(probs):
        out.append(F.min(value) if p <= slack else ends[2 * i])
        out.append(F.max(value) if p >= 1 - slack else ends[2 * i + 1])
    return out


def _outside(value: Column, low: Column, high: Column) -> list[Column]:
    """How many values lie below a bracket, the last of them, and the first above it."""
    return [F.count_if(value < low), F.max(F.when(value < low, value)), F.min(F.when(value > high, value))]


def _values_at(inside: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The values at the ranks ``_low`` and ``_low`` + 1 of each key, the second only if it has a value of its own.

    ``inside`` holds the bracketed values ``_v`` with the rank ``_low``
    wanted among them.
    """
    counted = inside.groupBy(*keys, "_low", "_v").agg(F.count(F.lit(1)).alias("_n"))
    upto = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_v"))
    ranked = counted.withColumn("_upto", upto)
    low = F.min(F.when(F.col("_upto") >= F.col("_low"), F.col("_v"))).alias("_at")
    return ranked.groupBy(*keys).agg(low, F.min(F.when(F.col("_upto") >= F.col("_low") + 1, F.col("_v"))).alias("_next"))


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float]) -> DataFrame:
    """Exact quantiles per group, interpolated linearly between order statistics.

    For sorted non-null values x_1..x_m the p-quantile is the linear
    interpolation at position 1 + p(m - 1) (numpy's default). Returns the
    group columns, ``values`` (m) and ``q0``, ``q1``, ... in ``probs`` order;
    groups without values have no row. A null group is a group.

    One pass sketches each group, a second counts the values below each
    bracket and one more ranks those inside it: a few rows in a
    thousand, whatever the size of the group.
    """
    g = [f"_g{i}" for i in range(len(group_cols))]
    vals = df.select(*[F.col(c).alias(n) for c, n in zip(group_cols, g)], F.col(value_col).cast("double").alias("_v"))
    vals = vals.filter(F.col("_v").isNotNull())
    ends = [end.alias(f"_e{i}") for i, end in enumerate(_bracket(F.col("_v"), probs))]
    sketch = vals.groupBy(*g).agg(F.count(F.lit(1)).alias("values"), *ends)
    bounded = all(c in BOUNDED_KEYS for c in group_cols)

    def lookup(rows: DataFrame, table: DataFrame) -> DataFrame:
        named = table.select(*[F.col(n).alias(f"{n}_") for n in g], *[c for c in table.columns if c not in g])
        same = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"{n}_")) for n in g], F.lit(True))
        return rows.join(F.broadcast(named) if bounded else named, same).drop(*[f"{n}_" for n in g])

    outside = []
    for i in range(len(probs)):
        found = _outside(F.col("_v"), F.col(f"_e{2 * i}"), F.col(f"_e{2 * i + 1}"))
        outside += [c.alias(f"{name}{i}") for name, c in zip(("_b", "_last", "_first"), found)]
    known = lookup(lookup(vals, sketch).groupBy(*g).agg(*outside), sketch)
    slots = []
    for i, p in enumerate(probs):
        position = F.floor(F.lit(float(p)) * (F.col("values") - 1)) + 1
        within = F.col("_v").between(F.col(f"_e{2 * i}"), F.col(f"_e{2 * i + 1}"))
        slots.append(F.when(within, F.struct(F.lit(i).alias("_q"), (position - F.col(f"_b{i}")).alias("_low"))))
    inside = lookup(vals, known).select(*g, "_v", F.explode(F.array_compact(F.array(*slots))).alias("_s")).select(*g, "_v", "_s.*")
    at = _values_at(inside, [*g, "_q"]).groupBy(*g).agg(
        *[F.max(F.when(F.col("_q") == i, F.col(side))).alias(f"{side}{i}") for i in range(len(probs)) for side in ("_at", "_next")]
    )
    out = []
    for i, p in enumerate(probs):
        exact = F.lit(float(p)) * (F.col("values") - 1)
        low = F.when(F.floor(exact) + 1 == F.col(f"_b{i}"), F.col(f"_last{i}")).otherwise(F.col(f"_at{i}"))
        step = F.coalesce(F.col(f"_next{i}"), F.col(f"_first{i}"), low) - low
        out.append((low + step * (exact - F.floor(exact))).alias(f"q{i}"))
    return lookup(at, known).select(*[F.col(n).alias(c) for n, c in zip(g, group_cols)], "values", *out)


def loan_amount_histogram(features: DataFrame, col: str = "current_loan_amount", bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min to max, empty bins kept.

    A constant range is widened by 0.5 each way; the maximum falls in the
    last bin. Range and bins are tiny one-row or ``bins``-row frames.
    """
    values = features.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    rng = values.agg(F.min("v").alias("lo0"), F.max("v").alias("hi0")).filter(F.col("lo0").isNotNull())
    rng = rng.select(
        F.when(F.col("lo0") == F.col("hi0"), F.col("lo0") - 0.5).otherwise(F.col("lo0")).alias("lo"),
        F.when(F.col("lo0") == F.col("hi0"), F.col("hi0") + 0.5).otherwise(F.col("hi0")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    # The range is a single row, looked up by every value through a constant key.
    binned = values.withColumn("_k", F.lit(1)).join(F.broadcast(rng.withColumn("_k", F.lit(1))), "_k")
    counts = (
        binned.select(F.least(F.lit(bins).cast("long"), F.floor((F.col("v") - F.col("lo")) / F.col("w")) + 1).alias("bin"))
        .groupBy("bin")
        .agg(F.count(F.lit(1)).alias("loans"))
    )
    grid = rng.select("lo", "w", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
            F.coalesce(F.col("loans"), F.lit(0)).cast("long").alias("loans"),
        )
        .orderBy("bin")
    )


def correlation_matrix(features: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, 400 rows for 20.

    Each pair uses the rows where both values are present, in one pass
    over the data. Every task reduces its Arrow batches with vectorized
    numpy to per-cell counts, means, M2 and co-moments (each batch
    centered by its own means, batches combined with the parallel update
    formulas), plus minima and maxima to detect constant columns. Only
    k*k rows per task are shuffled; tasks are combined per cell in the
    same way. A column constant over a pair's rows, or fewer than two
    rows, gives null.
    """
    names = [c for c in cols if c in features.columns]
    x = features.select(*[F.col(c).cast("double").alias(c) for c in names])
    schema = "i int, j int, n double, mx double, my double, m2x double, m2y double, c double, lo double, hi double, lo_y double, hi_y double"
    tasks = x.mapInPandas(task_moments(len(names)), schema).filter(F.col("n") > 0)
    cell = Window.partitionBy("i", "j")
    total = F.sum("n").over(cell)
    tasks = tasks.withColumns(
        {"_mx": F.sum(F.col("n") * F.col("mx")).over(cell) / total, "_my": F.sum(F.col("n") * F.col("my")).over(cell) / total}
    )
    dx = F.col("mx") - F.col("_mx")
    dy = F.col("my") - F.col("_my")
    cells = tasks.groupBy("i", "j").agg(
        F.sum("n").alias("n"),
        (F.sum("m2x") + F.sum(F.col("n") * dx * dx)).alias("sxx"),
        (F.sum("m2y") + F.sum(F.col("n") * dy * dy)).alias("syy"),
        (F.sum("c") + F.sum(F.col("n") * dx * dy)).alias("sxy"),
        F.min("lo").alias("lo"),
        F.max("hi").alias("hi"),
        F.min("lo_y").alias("lo_y"),
        F.max("hi_y").alias("hi_y"),
    )
    # A column varies over a pair's rows when its min and max there differ.
    varies = (F.col("hi") > F.col("lo")) & (F.col("hi_y") > F.col("lo_y")) & (F.col("n") >= 2)
    corr = F.when(F.col("i") == F.col("j"), F.when(varies, F.lit(1.0))).otherwise(
        F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    )
    grid = features.sparkSession.range(len(names) * len(names)).select(
        (F.col("id") / len(names)).cast("int").alias("i"), (F.col("id") % len(names)).cast("int").alias("j")
    )
    label = F.array(*[F.lit(c) for c in names])
    return grid.join(cells.select("i", "j", corr.alias("corr")), ["i", "j"], "left").select(
        F.element_at(label, F.col("i") + 1).alias("col_x"),
        F.element_at(label, F.col("j") + 1).alias("col_y"),
        "corr",
    )


def box_plot_stats(features: DataFrame, col: str = "current_loan_amount", by: str = "risk_segment") -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count of ``col`` per ``by`` group.

    Quartiles are exact (``exact_quantiles``); the fences, one row per
    group, are joined back to the values and Spark broadcasts them at
    run time when they are small, which a box plot's groups are.
    """
    values = saved(features.select(by, F.col(col).cast("double").alias("_v")).filter(F.col("_v").isNotNull()), "box-values")
    q = exact_quantiles(values, [by], "_v", [0.25, 0.5, 0.75]).select(
        by, "values", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(by, (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"), (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"))
    spread = (
        per_group_lookup(values, fences, [by])
        .groupBy(by)
        .agg(
            F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("lower_whisker"),
            F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("upper_whisker"),
            F.count_if((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi"))).alias("outliers"),
        )
    )
    return q.join(spread, by).select(
        by, "values", "q1", "median", "q3", "iqr", "lower_whisker", "upper_whisker", "outliers"
    ).orderBy(by)


def approx_amount_quantiles_by_purpose(features: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 95th percentile of loan amount per purpose.

    Spark's mergeable quantile sketch keeps a fixed-size summary per group,
    with rank error at most m / ``accuracy`` (0.01% at the default).
    """
    return (
        features.filter(F.col("purpose").isNotNull() & F.col("current_loan_amount").isNotNull())
        .groupBy("purpose")
        .agg(
            F.count(F.lit(1)).alias("values"),
            F.percentile_approx("current_loan_amount", [0.25, 0.5, 0.75, 0.95], accuracy).alias("_q"),
        )
        .select(
            "purpose",
            "values",
            *[F.col("_q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p95"))],
        )
    )


def approx_numeric_medians(features: DataFrame, cols: Sequence[str] = MODEL_NUMERIC, accuracy: int = 100000) -> DataFrame:
    """Approximate median of each numeric model feature, exact counts.

    One aggregate pass with one fixed-size sketch per column; rank error
    at most m / ``accuracy``.
    """
    names = [c for c in cols if c in features.columns]
    aggs = []
    for c in names:
        aggs += [F.count(c).alias(f"n_{c}"), F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"m_{c}")]
    wide = features.agg(*aggs)
    rows = F.array(
        *[F.struct(F.lit(c).alias("feature"), F.col(f"n_{c}").alias("non_null"), F.col(f"m_{c}").alias("median")) for c in names]
    )
    return wide.select(F.inline(rows)).filter(F.col("non_null") > 0)


def exact_medians(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[int, float]]:
    """Non-null count and exact median of each column that has a value.

    All columns share each pass: one sketches them, the next counts the
    values below each column's bracket, and the last ranks the few inside.
    Where both ends of a bracket are equal, as in columns with few distinct
    values, all values inside are the same and need no ranking.
    """
    if not cols:
        return {}
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    found = typed.agg(*[F.struct(F.count(c).alias("n"), *[e.alias(x) for e, x in zip(_bracket(F.col(c), [0.5]), "ab")]).alias(c) for c in cols]).first()
    known = [c for c in cols if found[c]["n"]]
    if not known:
        return {}
    counts = []
    for c in known:
        low, high = F.lit(found[c]["a"]), F.lit(found[c]["b"])
        named = [x.alias(n) for n, x in zip(("below", "last", "first"), _outside(F.col(c), low, high))]
        counts.append(F.struct(*named, F.count_if(F.col(c).between(low, high)).alias("inside")).alias(c))
    beside = typed.agg(*counts).first()
    # The rank of the lower middle value among those inside the bracket.
    rank = {c: (found[c]["n"] - 1) // 2 + 1 - beside[c]["below"] for c in known}
    wide = [c for c in known if found[c]["a"] != found[c]["b"]]
    # Adding 0.0 turns a negative zero into zero.
    at = {c: (found[c]["a"] + 0.0, found[c]["a"] + 0.0 if rank[c] < beside[c]["inside"] else None) for c in known if c not in wide}
    if wide:
        slots = [
            F.when(
                F.col(c).between(found[c]["a"], found[c]["b"]),
                F.struct(F.lit(c).alias("feature"), F.col(c).alias("_v"), F.lit(rank[c]).alias("_low")),
            )
            for c in wide
        ]
        inside = typed.select(F.inline(F.array_compact(F.array(*slots))))
        at |= {r["feature"]: (r["_at"], r["_next"]) for r in _values_at(inside, ["feature"]).collect()}
    medians = {}
    for c in known:
        low, above = at[c]
        low = low if rank[c] else beside[c]["last"]
        above = beside[c]["first"] if above is None else above
        medians[c] = (found[c]["n"], low if found[c]["n"] % 2 else (low + above) / 2)
    return medians


def exact_cuts(df: DataFrame, cols: Sequence[str], parts: int = 10) -> dict[str, list[float]]:
    """The values that cut each column into ``parts`` of equal size; columns without values have none.

    Cut k is the value at rank floor(k * m / parts) + 1 of the m non-null
    values. With c values at most v, the part ceil(parts * c / m) of v is
    1 plus the number of cuts up to v, so equal values share a part.
    """
    typed = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    slack = 3 / SKETCH_ACCURACY
    around = lambda c, move: F.percentile_approx(c, [min(k / parts + move, 1.0) for k in range(1, parts)], SKETCH_ACCURACY)
    found = typed.agg(*[F.struct(F.count(c).alias("n"), around(c, -slack).alias("low"), around(c, slack).alias("high")).alias(c) for c in cols]).first()
    cuts = {c: list(found[c]["low"]) if found[c]["n"] else [] for c in cols}
    # Where both ends of a bracket are equal, the cut is known: columns with few distinct values need no second look.
    wide = [(c, k) for c in cols for k in range(len(cuts[c])) if found[c]["low"][k] != found[c]["high"][k]]
    if wide:
        below = typed.agg(*[F.count_if(F.col(c) < found[c]["low"][k]) for c, k in wide]).first()
        slots = []
        for (c, k), n in zip(wide, below):
            rank = (k + 1) * found[c]["n"] // parts + 1 - n
            slot = F.struct(F.lit(c).alias("feature"), F.lit(k).alias("cut"), F.col(c).alias("_v"), F.lit(rank).alias("_low"))
            slots.append(F.when(F.col(c).between(found[c]["low"][k], found[c]["high"][k]), slot))
        inside = typed.select(F.inline(F.array_compact(F.array(*slots))))
        for row in _values_at(inside, ["feature", "cut"]).collect():
            cuts[row["feature"]][row["cut"]] = row["_at"]
    return cuts


def information_value(
    features: DataFrame, numeric: Sequence[str] = MODEL_NUMERIC, text: Sequence[str] = MODEL_CATEGORICAL, label: str = "default_flag"
) -> DataFrame:
    """Per model input, its number of bins and how strongly these separate defaults from other loans.

    A numeric input has ten bins of equal size (fewer where values
    repeat), a text input one for each text, and nulls are a bin of their
    own. With the shares p of all defaults and q of all other loans in a
    bin, each count raised by a half, the value is the sum of
    (p - q) * ln(p / q); null if all loans have the same label.
    """
    rows = saved(features.select(*numeric, *text, F.col(label).cast("int").alias("_bad")), "inputs")
    total = rows.agg(F.count_if(F.col("_bad") == 1).alias("bad"), F.count_if(F.col("_bad") == 0).alias("good")).first()
    bins = {c: F.col(c).cast("string") for c in text}
    for c, cuts in exact_cuts(rows, numeric).items():
        upto = sum(((F.col(c) >= cut).cast("int") for cut in cuts), F.lit(0))
        bins[c] = F.when(F.col(c).isNotNull(), upto.cast("string"))
    long = rows.select("_bad", F.inline(F.array(*[F.struct(F.lit(c).alias("feature"), b.alias("bin")) for c, b in bins.items()])))
    counts = long.groupBy("feature", "bin").agg(F.count_if(F.col("_bad") == 1).alias("d"), F.count_if(F.col("_bad") == 0).alias("g"))
    p, q = (F.col("d") + 0.5) / (total["bad"] or None), (F.col("g") + 0.5) / (total["good"] or None)
    return counts.groupBy("feature").agg(F.count("*").alias("bins"), F.sum((p - q) * F.log(p / q)).alias("information_value"))


def imputation_constants(df: DataFrame, cols: Sequence[str] = MODEL_NUMERIC) -> list[dict]:
    """Median, then mean and population deviation after median filling.

    The medians (one number per column, a bounded result) come to the
    Spark driver and enter the second pass as literals; that pass is one
    aggregate. A deviation of 0 becomes 1, and an all-null column is left
    out. Returns one dict per column in ``cols`` order.
    """
    names = [c for c in cols if c in df.columns]
    df = saved(df.select(*names), "numeric") if names else df
    med = exact_medians(df, names)
    kept = [c for c in names if c in med]
    if not kept:
        return []
    aggs = []
    for c in kept:
        filled = F.coalesce(F.col(c).cast("double"), F.lit(float(med[c][1])))
        aggs += [F.avg(filled).alias(f"mean_{c}"), F.stddev_pop(filled).alias(f"sd_{c}")]
    row = df.agg(*aggs).first()
    out = []
    for c in kept:
        sd = row[f"sd_{c}"]
        out.append(
            {
                "feature": c,
                "non_null": int(med[c][0]),
                "median": float(med[c][1]),
                "mean": float(row[f"mean_{c}"]),
                "scale": float(sd) if sd and not math.isnan(sd) and sd > 0 else 1.0,
            }
        )
    return out


def numeric_imputation_stats(features: DataFrame, cols: Sequence[str] = MODEL_NUMERIC) -> DataFrame:
    """Median fill value and standardization constants per numeric feature.

    The same constants the model stage computes on its training rows,
    here over all given rows: at most one small row per feature.
    """
    rows = [
        (k["feature"], k["non_null"], k["median"], k["mean"], k["scale"])
        for k in imputation_constants(features, cols)
    ]
    return features.sparkSession.createDataFrame(
        rows, "feature string, non_null long, median double, mean double, scale double"
    )


def null_rate_and_mean(df: DataFrame, cols: Sequence[str] = NUMERIC_INPUTS) -> DataFrame:
    """Per column: all rows, null fraction and mean of non-null values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in cols:
        aggs += [F.count(c).alias(f"n_{c}"), F.avg(c).alias(f"m_{c}")]
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col("_rows").alias("rows"),
                F.try_divide(F.col("_rows") - F.col(f"n_{c}"), F.col("_rows")).alias("null_rate"),
                F.col(f"m_{c}").alias("mean"),
            )
            for c in cols
        ]
    )
    return wide.select(F.inline(rows))


def holdout_vs_book_drift(book: DataFrame, holdout: DataFrame, cols: Sequence[str] = NUMERIC_INPUTS) -> DataFrame:
    """Null rates and means of each shared numeric input in the book and holdout.

    Each side is one aggregate pass producing one row per column; the two
    small results are joined on the column name.
    """
    shared = [c for c in cols if c in book.columns and c in holdout.columns]
    b = null_rate_and_mean(book, shared).select(
        "feature", F.col("rows").alias("book_rows"), F.col("null_rate").alias("book_null_rate"), F.col("mean").alias("book_mean")
    )
    h = null_rate_and_mean(holdout, shared).select(
        "feature",
        F.col("rows").alias("holdout_rows"),
        F.col("null_rate").alias("holdout_null_rate"),
        F.col("mean").alias("holdout_mean"),
    )
    return b.join(h, "feature").select(
        "feature",
        "book_rows",
        "holdout_rows",
        "book_null_rate",
        "holdout_null_rate",
        "book_mean",
        "holdout_mean",
        (F.col("holdout_mean") - F.col("book_mean")).alias("mean_shift"),
    )


# --- DuckDB statements, over a ``loan_book`` view, for tests. -------------

LOAN_AMOUNT_HISTOGRAM_SQL = _CTE + """,
vals AS (SELECT current_loan_amount AS v FROM features WHERE current_loan_amount IS NOT NULL),
rng0 AS (SELECT min(v) AS lo0, max(v) AS hi0 FROM vals),
rng AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
               CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM rng0 WHERE lo0 IS NOT NULL),
rw AS (SELECT lo, (hi - lo) / 50 AS w FROM rng),
counts AS (SELECT least(50, CAST(floor((v - lo) / w) AS BIGINT) + 1) AS bin, count(*) AS loans FROM vals, rw GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, lo + (b.bin - 1) * w AS lower, lo + b.bin * w AS upper,
  COALESCE(c.loans, 0) AS loans
FROM rw, (SELECT range AS bin FROM range(1, 51)) b LEFT JOIN counts c ON c.bin = b.bin"""


def _corr_sql() -> str:
    names = CORRELATION_COLUMNS
    aggs, cells = [], []
    for i, a in enumerate(names):
        for j in range(i, len(names)):
            b = names[j]
            pair = f"CAST({b} AS DOUBLE), CAST({a} AS DOUBLE)"
            aggs.append(f"regr_sxy({pair}) AS sxy_{i}_{j}, regr_sxx({pair}) AS sxx_{i}_{j}, regr_syy({pair}) AS syy_{i}_{j}")
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            lo, hi = min(i, j), max(i, j)
            if i == j:
                expr = f"CASE WHEN sxx_{lo}_{hi} > 0 THEN 1.0 END"
            else:
                expr = (
                    f"CASE WHEN sxx_{lo}_{hi} > 0 AND syy_{lo}_{hi} > 0 "
                    f"THEN greatest(-1.0, least(1.0, sxy_{lo}_{hi} / sqrt(sxx_{lo}_{hi} * syy_{lo}_{hi}))) END"
                )
            cells.append(f"struct_pack(col_x := '{a}', col_y := '{b}', corr := CAST({expr} AS DOUBLE))")
    return (
        ",\nm AS (SELECT " + ",\n  ".join(aggs) + " FROM features)\n"
        "SELECT unnest(list_value(" + ",\n  ".join(cells) + "), recursive := true) FROM m"
    )


CORRELATION_MATRIX_SQL = _CTE + _corr_sql()

LOAN_AMOUNT_BOX_STATS_SQL = _CTE + """,
q AS (
  SELECT risk_segment, count(*) AS values,
    quantile_cont(current_loan_amount, 0.25) AS q1, quantile_cont(current_loan_amount, 0.5) AS median,
    quantile_cont(current_loan_amount, 0.75) AS q3
  FROM features WHERE current_loan_amount IS NOT NULL GROUP BY risk_segment)
SELECT q.risk_segment, values, q1, median, q3, q3 - q1 AS iqr,
  min(f.current_loan_amount) FILTER (WHERE f.current_loan_amount >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(f.current_loan_amount) FILTER (WHERE f.current_loan_amount <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE f.current_loan_amount < q1 - 1.5 * (q3 - q1)
                      OR f.current_loan_amount > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN features f ON f.risk_segment = q.risk_segment AND f.current_loan_amount IS NOT NULL
GROUP BY q.risk_segment, values, q1, median, q3"""


def _imputation_sql() -> str:
    parts = []
    for c in MODEL_NUMERIC:
        parts.append(
            f"""SELECT '{c}' AS feature, count({c}) AS non_null, median({c}) AS median,
  avg(COALESCE({c}, (SELECT median({c}) FROM features))) AS mean,
  CASE WHEN stddev_pop(COALESCE({c}, (SELECT median({c}) FROM features))) > 0
       THEN stddev_pop(COALESCE({c}, (SELECT median({c}) FROM features))) ELSE 1.0 END AS scale
FROM features HAVING count({c}) > 0"""
        )
    return "\nUNION ALL\n".join(parts)


NUMERIC_IMPUTATION_STATS_SQL = _CTE + "\n" + _imputation_sql()


def _information_value_sql() -> str:
    numeric = [
        f"""SELECT '{c}' AS feature, default_flag, CAST(CASE WHEN {c} IS NOT NULL THEN
  (10 * count({c}) OVER (ORDER BY {c} RANGE UNBOUNDED PRECEDING) + count({c}) OVER () - 1) // count({c}) OVER () END AS VARCHAR) AS bin FROM features"""
        for c in MODEL_NUMERIC
    ]
    text = [f"SELECT '{c}' AS feature, default_flag, CAST({c} AS VARCHAR) AS bin FROM features" for c in MODEL_CATEGORICAL]
    return (
        _CTE
        + f""",
long AS ({" UNION ALL ".join(numeric + text)}),
bins AS (SELECT feature, bin, count(*) FILTER (WHERE default_flag = 1) AS d, count(*) FILTER (WHERE default_flag = 0) AS g FROM long GROUP BY ALL),
shares AS (SELECT feature, (d + 0.5) / nullif(sum(d) OVER (PARTITION BY feature), 0) AS p, (g + 0.5) / nullif(sum(g) OVER (PARTITION BY feature), 0) AS q FROM bins)
SELECT feature, count(*) AS bins, sum((p - q) * ln(p / q)) AS information_value FROM shares GROUP BY feature"""
    )


INFORMATION_VALUE_SQL = _information_value_sql()
