"""How well would the default model have done in earlier years?"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.config import MODEL_CATEGORICAL_NO_LEAK, MODEL_NUMERIC
from creditlens.operators import metrics, model
from creditlens.sources.sinks import saved


def backtest_default_model(features: DataFrame, at_once: int = 4) -> DataFrame:
    """Per issue year but the first: the model fitted on all earlier years, tried on the loans of that year.

    The model leaves out the risk segment, which is derived from the
    label. ``roc_auc`` is null if the earlier years or the year itself have
    only defaults or none. Loans without an issue date take no part.
    ``at_once`` models are fitted at the same time.
    """
    inputs = [*MODEL_NUMERIC, *MODEL_CATEGORICAL_NO_LEAK, model.LABEL]
    rows = features.filter("issue_date is not null").select(F.year("issue_date").alias("issue_year"), *inputs)
    rows = saved(rows, "issue-years")
    counts = rows.groupBy("issue_year").agg(F.count("*").alias("n"), F.sum(model.LABEL).alias("bad")).orderBy("issue_year").collect()

    def tried(at: int) -> tuple:
        year, n, bad = counts[at]
        earlier, earlier_bad = (sum(row[name] for row in counts[:at]) for name in ("n", "bad"))
        auc = None
        if 0 < earlier_bad < earlier and 0 < bad < n:
            fitted = model.fit_default_model(rows.filter(F.col("issue_year") < year), categorical=MODEL_CATEGORICAL_NO_LEAK)
            auc = metrics.roc_auc(model.predict(fitted, rows.filter(F.col("issue_year") == year)), "probability")
        return year, earlier, n, bad, auc

    with ThreadPoolExecutor(at_once) as pool:
        found = list(pool.map(inheritable_thread_target(features.sparkSession)(tried), range(1, len(counts))))
    return features.sparkSession.createDataFrame(found, "test_year int, train_rows long, test_rows long, test_defaults long, roc_auc double")
