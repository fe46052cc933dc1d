"""Scoring stored race predictions against recorded race.

Six methods are scored, each on its own row subset. All of them are tallied in a
single scan: every prediction row is expanded into one (method, prediction, truth)
row per method whose subset holds it, and a grouped count reduces the whole table
to at most (methods x labels x labels) tallies with a map-side partial aggregate.
Every statistic afterwards - label levels, confusion cells, accuracy, kappa, the
no-information rate, one-against-the-rest measures and the symmetry test - is
computed by Spark from those tallies; only the last numeric step of the interval
and tail probabilities runs in an Arrow-batched pandas UDF, on one row per method.

Rows missing either label are not scored. Labels compare exactly. A method is
scored only when it has at least two truth labels and predicts no label outside
them; otherwise it appears in ``label_check`` instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.functions import distributions as dist
from cohortlens.functions.columns import safe_ratio
from cohortlens.session import checkpointed

# Row subsets of the prediction file, by the model that produced rf_pred_race.
SUBSET_ALL = "combined"
SUBSET_FACE = "name and facial"
SUBSET_NAME = "name only"
NAME_ONLY_MODELS = (2, 3, 4)


def subset_predicate(subset: str) -> Column:
    model = F.col("rf_pred_model")
    if subset == SUBSET_ALL:
        return F.lit(True)
    if subset == SUBSET_FACE:
        return F.coalesce(model == 1, F.lit(False))
    if subset == SUBSET_NAME:
        return F.coalesce(model.isin(*NAME_ONLY_MODELS), F.lit(False))
    raise ValueError(f"unknown subset {subset!r}")


@dataclass(frozen=True)
class Method:
    """A prediction method: its column, the rows it is scored on, and the subset
    whose size the report table prints as its count."""
    name: str
    ordinal: int
    column: str
    scored_subset: str
    count_subset: str


# The six methods in report order.
METHODS = (
    Method("Name and Facial", 1, "rf_pred_race", SUBSET_FACE, SUBSET_FACE),
    Method("Facial", 2, "zocdoc", SUBSET_ALL, SUBSET_FACE),
    Method("Name based", 3, "rf_pred_race", SUBSET_NAME, SUBSET_NAME),
    Method("Name Prism", 4, "np_mdppas", SUBSET_ALL, SUBSET_NAME),
    Method("WRU", 5, "wru_mdppas", SUBSET_ALL, SUBSET_NAME),
    Method("Max", 6, "common_pred", SUBSET_ALL, SUBSET_ALL),
)

# Labels of the wide report tables, in column order.
REPORT_LABELS = ("asian", "black", "hispanic", "other", "white")


def clean_vote(c: Column) -> Column:
    """Exactly 'None' becomes 'other', then lower case; null stays null."""
    return F.lower(F.when(c == "None", F.lit("other")).otherwise(c))


def clean_predictions(predictions: DataFrame) -> DataFrame:
    """Clean the majority-vote column ``common_pred``; nothing else changes."""
    return predictions.withColumn("common_pred", clean_vote(F.col("common_pred")))


CLEAN_PREDICTIONS_SQL = """
SELECT npi, true_race, rf_pred_model, rf_pred_race,
       lower(CASE WHEN common_pred = 'None' THEN 'other' ELSE common_pred END) AS common_pred,
       np_mdppas, wru_mdppas, zocdoc
FROM race_predictions
"""


def method_table(spark: SparkSession, methods: Sequence[Method] = METHODS) -> DataFrame:
    """The method list as a small DataFrame (name, ordinal, count subset)."""
    return spark.createDataFrame(
        [(m.name, m.ordinal, m.count_subset) for m in methods],
        "method string, ordinal int, count_subset string")


def method_tallies(predictions: DataFrame, methods: Sequence[Method] = METHODS) -> DataFrame:
    """(method, prediction, truth, n) over each method's subset, nulls kept as values.

    ``predictions`` must already carry a cleaned ``common_pred``.
    """
    slots = [F.struct(F.lit(m.name).alias("method"), F.col(m.column).alias("prediction"),
                      subset_predicate(m.scored_subset).alias("in_subset"))
             for m in methods]
    rows = predictions.select(F.col("true_race").alias("truth"), F.inline(F.array(*slots)))
    return rows.where("in_subset").groupBy("method", "prediction", "truth") \
        .agg(F.count(F.lit(1)).alias("n"))


def _with_levels(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Tallies with ``levels``: the sorted distinct non-null truth labels of the group."""
    w = Window.partitionBy(*keys)
    return tallies.withColumn("levels", F.array_sort(F.collect_set("truth").over(w)))


def label_levels(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct non-null truth labels per group, numbered in code-point order."""
    levels = tallies.where(F.col("truth").isNotNull()) \
        .select(*keys, F.col("truth").alias("label")).distinct()
    order = Window.partitionBy(*keys).orderBy("label")
    return levels.withColumn("ordinal", F.row_number().over(order).cast("int"))


def label_problems(tallies: DataFrame, groups: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups that cannot be scored: unknown predicted labels, fewer than two levels.

    Each tally row carries its group's levels (a window), so unknown labels need no
    join; only the group list is joined, to report groups with no rows at all.
    """
    tagged = _with_levels(tallies, keys)
    unknown = tagged.where(F.col("prediction").isNotNull() &
                           ~F.array_contains("levels", F.col("prediction"))) \
        .groupBy(*keys, F.col("prediction").alias("label")) \
        .agg(F.sum("n").cast("long").alias("n")) \
        .select(*keys, "label", F.lit("unknown label").alias("problem"), "n")
    counts = tagged.groupBy(*keys).agg(F.max(F.size("levels")).alias("__levels"))
    renamed = counts.select(*[F.col(k).alias("__g_" + k) for k in keys], "__levels")
    base = groups.select(*keys)
    cond = None
    for k in keys:
        term = base[k].eqNullSafe(renamed["__g_" + k])
        cond = term if cond is None else cond & term
    few = base.join(renamed, cond, "left") \
        .select(*keys, F.coalesce(F.col("__levels"), F.lit(0)).cast("long").alias("n")) \
        .where(F.col("n") < 2) \
        .select(*keys, F.lit(None).cast("string").alias("label"),
                F.lit("too few labels").alias("problem"), "n")
    return unknown.unionByName(few)


def confusion_cells(tallies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full label grid of every valid group with counts, zero cells included.

    A group is valid with two or more truth labels and no predicted label outside
    them. The grid rows (count 0) are generated from each group's level list - at
    most a few labels - and summed with the scored tallies, without a join.
    """
    tagged = _with_levels(tallies, keys)
    valid = F.size("levels") >= 2
    bad = F.max(F.when(F.col("prediction").isNotNull() &
                       ~F.array_contains("levels", F.col("prediction")), 1)
                .otherwise(0)).over(Window.partitionBy(*keys))
    tagged = tagged.withColumn("__bad", bad).where(valid & (F.col("__bad") == 0))
    grid = tagged.select(*keys, "levels").distinct() \
        .select(*keys, F.explode("levels").alias("prediction"), "levels") \
        .select(*keys, "prediction", F.explode("levels").alias("truth"),
                F.lit(0).cast("long").alias("n"))
    scored = tagged.where(F.col("prediction").isNotNull() & F.col("truth").isNotNull()) \
        .select(*keys, "prediction", "truth", F.col("n").cast("long").alias("n"))
    return grid.unionByName(scored).groupBy(*keys, "prediction", "truth") \
        .agg(F.sum("n").cast("long").alias("n"))


@dataclass
class Evaluation:
    """The tallies and what follows from them, for groups keyed by ``keys``."""
    keys: list[str]
    tallies: DataFrame
    levels: DataFrame
    problems: DataFrame
    cells: DataFrame


def evaluate(tallies: DataFrame, groups: DataFrame, keys: Sequence[str],
             materialize: bool = True) -> Evaluation:
    """Levels, problems and cells from the tallies.

    Every statistic reads the tallies several times, and filters on them are pushed
    below their aggregate, so without a boundary each read would scan the input
    again. The tallies - at most groups x labels x labels rows - are therefore
    checkpointed once (to ``spark.checkpoint.dir``, when the session names one) in a
    single partition, and so are the cells: the input is scanned once, and the
    statistics that follow run as window functions and aggregates on one small
    partition, without shuffles.
    """
    keys = list(keys)
    if materialize:
        # repartition, not coalesce: the tallies' final merge stays spread over the
        # shuffle partitions, and only its result (a few hundred rows) moves to one.
        tallies = checkpointed(tallies.repartition(1))
    cells = confusion_cells(tallies, keys)
    if materialize:
        cells = checkpointed(cells.coalesce(1))
    return Evaluation(keys, tallies, label_levels(tallies, keys),
                      label_problems(tallies, groups, keys), cells)


def evaluate_methods(predictions: DataFrame, methods: Sequence[Method] = METHODS) -> Evaluation:
    """Score the methods on raw predictions (``common_pred`` is cleaned here)."""
    spark = predictions.sparkSession
    tallies = method_tallies(clean_predictions(predictions), methods)
    groups = method_table(spark, methods).select("method")
    return evaluate(tallies, groups, ["method"])


def evaluate_by_model(predictions: DataFrame) -> Evaluation:
    """Score ``rf_pred_race`` separately for each model number; null is its own group."""
    tallies = predictions.groupBy("rf_pred_model", F.col("rf_pred_race").alias("prediction"),
                                  F.col("true_race").alias("truth")) \
        .agg(F.count(F.lit(1)).alias("n"))
    groups = predictions.select("rf_pred_model").distinct()
    return evaluate(tallies, groups, ["rf_pred_model"])


# ---------------------------------------------------------------- statistics


def marginals(cells: DataFrame, keys: Sequence[str] = ("method",)) -> DataFrame:
    """One row per group and label: diagonal tp, predicted total r, true total c and
    the group's total n, from window sums over the (square) cell grid."""
    by_group = Window.partitionBy(*keys)
    with_sums = cells.select(
        *keys, "prediction", "truth", "n",
        F.sum("n").over(Window.partitionBy(*keys, "prediction")).alias("r"),
        F.sum("n").over(Window.partitionBy(*keys, "truth")).alias("c"),
        F.sum("n").over(by_group).alias("total"))
    return with_sums.where(F.col("prediction") == F.col("truth")).select(
        *keys, F.col("truth").alias("label"), F.col("n").alias("tp"), "r", "c", "total")


def accuracy(cells: DataFrame, keys: Sequence[str] = ("method",)) -> DataFrame:
    """n scored, correct, and correct / n (null when n is 0)."""
    return cells.groupBy(*keys).agg(
        F.sum("n").cast("long").alias("n"),
        F.coalesce(F.sum(F.when(F.col("prediction") == F.col("truth"), F.col("n"))),
                   F.lit(0)).cast("long").alias("correct"),
    ).withColumn("accuracy", safe_ratio(F.col("correct"), F.col("n")))


def agreement(cells: DataFrame, keys: Sequence[str] = ("method",)) -> DataFrame:
    """Accuracy, kappa and no-information rate per group, in doubles throughout."""
    out = marginals(cells, keys).groupBy(*keys).agg(
        F.max("total").cast("long").alias("n"),
        F.sum("tp").cast("long").alias("correct"),
        F.sum(F.col("r").cast("double") * F.col("c").cast("double")).alias("rc"),
        F.max("c").alias("c_max"),
        F.count(F.lit(1)).alias("k"))
    n = F.col("n").cast("double")
    acc = safe_ratio(F.col("correct"), F.col("n"))
    pe = F.try_divide(F.col("rc"), n * n)
    kappa = F.when((F.col("n") > 0) & (pe != 1.0), F.try_divide(acc - pe, F.lit(1.0) - pe))
    return out.select(*keys, "n", "correct", acc.alias("accuracy"), kappa.alias("kappa"),
                      safe_ratio(F.col("c_max"), F.col("n")).alias("nir"), "k")


def accuracy_interval(cells: DataFrame, keys: Sequence[str] = ("method",)) -> DataFrame:
    """Exact (Clopper-Pearson) two-sided 95% interval of accuracy; null when n is 0."""
    acc = accuracy(cells, keys)
    return acc.select(*keys,
                      dist.interval_lower_udf(F.col("correct"), F.col("n")).alias("lower"),
                      dist.interval_upper_udf(F.col("correct"), F.col("n")).alias("upper"))


def accuracy_p_value(cells: DataFrame, keys: Sequence[str] = ("method",)) -> DataFrame:
    """P(X >= correct) for X ~ Binomial(n, no-information rate)."""
    a = agreement(cells, keys)
    return a.select(*keys, dist.binomial_upper_tail_udf(
        F.col("correct"), F.col("n"), F.col("nir")).alias("p_value"))


def mcnemar_test(cells: DataFrame, keys: Sequence[str] = ("method",)) -> DataFrame:
    """Bowker's symmetry test over label pairs i < j, with df = k(k - 1) / 2.

    With two labels and unequal off-diagonal cells the continuity-corrected form is
    used. If any pair has no rows at all the statistic is undefined (null).
    """
    p, t = F.col("prediction"), F.col("truth")
    pairs = cells.where(p != t).groupBy(*keys, F.least(p, t).alias("a"),
                                        F.greatest(p, t).alias("b")).agg(
        F.sum(F.when(p < t, F.col("n"))).alias("n_ij"),
        F.sum(F.when(p > t, F.col("n"))).alias("n_ji"))
    diff = (F.col("n_ij") - F.col("n_ji")).cast("double")
    total = (F.col("n_ij") + F.col("n_ji")).cast("double")
    per = pairs.groupBy(*keys).agg(
        F.sum(F.try_divide(diff * diff, total)).alias("plain"),
        F.sum(F.try_divide(F.pow(F.abs(diff) - 1.0, 2), total)).alias("corrected"),
        F.count_if(total == 0).alias("empty_pairs"),
        F.first(diff).alias("only_diff"))
    levels = cells.groupBy(*keys).agg(F.count_distinct("truth").alias("k"))
    out = levels.join(per, list(keys), "left")
    k = F.col("k")
    stat = F.when(F.col("empty_pairs") > 0, F.lit(None).cast("double")) \
        .when((k == 2) & (F.col("only_diff") != 0), F.col("corrected")) \
        .otherwise(F.col("plain"))
    df = (k * (k - 1) / 2).cast("int")
    out = out.select(*keys, F.when(k >= 2, stat).alias("statistic"), df.alias("df"))
    return out.withColumn("p_value", dist.chi2_upper_tail_udf(F.col("statistic"),
                                                              F.col("df").cast("double")))


def class_metrics(cells: DataFrame, keys: Sequence[str] = ("method",)) -> DataFrame:
    """One-against-the-rest measures for every label of every group."""
    m = marginals(cells, keys)
    tp, r, c, total = (F.col(x).cast("double") for x in ("tp", "r", "c", "total"))
    tn = total - r - c + tp
    sens = F.try_divide(tp, c)
    spec = F.try_divide(tn, total - c)
    both = sens.isNotNull() & spec.isNotNull()
    precision = F.try_divide(tp, r)
    return m.select(
        *keys, "label",
        sens.alias("sensitivity"),
        spec.alias("specificity"),
        F.when(both, F.try_divide(tp, r)).alias("ppv"),
        F.when(both, F.try_divide(tn, total - r)).alias("npv"),
        precision.alias("precision"),
        sens.alias("recall"),
        F.try_divide(F.lit(2.0) * precision * sens, precision + sens).alias("f1"),
        F.try_divide(c, total).alias("prevalence"),
        F.try_divide(tp, total).alias("detection_rate"),
        F.try_divide(r, total).alias("detection_prevalence"),
        ((sens + spec) / 2.0).alias("balanced_accuracy"))


# ---------------------------------------------------------------- report tables


def subset_counts(roster: DataFrame, predictions: DataFrame) -> DataFrame:
    """Rows of the roster file, the prediction file and its two model subsets."""
    counts = predictions.agg(
        F.count(F.lit(1)).alias(SUBSET_ALL),
        F.count_if(subset_predicate(SUBSET_FACE)).alias(SUBSET_FACE),
        F.count_if(subset_predicate(SUBSET_NAME)).alias(SUBSET_NAME))
    long = counts.unpivot([], [SUBSET_ALL, SUBSET_FACE, SUBSET_NAME], "dataset", "n")
    return roster.agg(F.lit("roster").alias("dataset"), F.count(F.lit(1)).alias("n")) \
        .unionByName(long)


SUBSET_COUNTS_SQL = """
SELECT 'roster' AS dataset, COUNT(*) AS n FROM race_roster
UNION ALL SELECT 'combined', COUNT(*) FROM race_predictions
UNION ALL SELECT 'name and facial', COUNT(*) FILTER (WHERE rf_pred_model = 1) FROM race_predictions
UNION ALL SELECT 'name only', COUNT(*) FILTER (WHERE rf_pred_model IN (2, 3, 4)) FROM race_predictions
"""


def method_accuracy_table(cells: DataFrame, counts: DataFrame, methods: DataFrame,
                          scored_count: bool = False) -> DataFrame:
    """Method, Count and Accuracy rounded to 3 places (halves to even), report order.

    By default Count is the size of the method's count subset, as the published
    table has it; ``scored_count=True`` reports the number actually scored.
    """
    acc = accuracy(cells)
    table = acc.join(methods, "method")
    if scored_count:
        count = F.col("n")
    else:
        table = table.join(counts.select(F.col("dataset").alias("count_subset"),
                                         F.col("n").alias("subset_n")), "count_subset")
        count = F.col("subset_n")
    return table.orderBy("ordinal").select(
        F.col("method").alias("Method"), count.cast("long").alias("Count"),
        F.bround(F.col("accuracy"), 3).alias("Accuracy"))


def ppv_by_method(metrics: DataFrame, methods: DataFrame,
                  labels: Sequence[str] = REPORT_LABELS) -> DataFrame:
    """PPV per method (rows) and label (columns ``class_<label>``)."""
    wide = metrics.groupBy("method").pivot("label", list(labels)).agg(F.first("ppv"))
    return wide.join(methods.select("method", "ordinal"), "method").orderBy("ordinal").select(
        F.col("method").alias("Method"),
        *[F.col(f"`{lab}`").cast("double").alias(f"class_{lab}") for lab in labels])


def confusion_matrix_wide(cells: DataFrame, method_names: Sequence[str],
                          labels: Sequence[str] = REPORT_LABELS) -> DataFrame:
    """Cells of the named methods with predictions as rows and truth labels as columns."""
    chosen = cells.where(F.col("method").isin(*method_names))
    wide = chosen.groupBy("method", "prediction").pivot("truth", list(labels)).agg(F.first("n"))
    return wide.select("method", "prediction",
                       *[F.col(f"`{lab}`").cast("long").alias(lab) for lab in labels])


def accuracy_by_model(predictions: DataFrame) -> DataFrame:
    """Rows, scored rows, correct and accuracy of rf_pred_race per model number."""
    both = F.col("rf_pred_race").isNotNull() & F.col("true_race").isNotNull()
    return predictions.groupBy("rf_pred_model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(both).alias("n"),
        F.count_if(both & (F.col("rf_pred_race") == F.col("true_race"))).alias("correct"),
    ).withColumn("accuracy", safe_ratio(F.col("correct"), F.col("n")))


ACCURACY_BY_MODEL_SQL = """
SELECT rf_pred_model, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE rf_pred_race IS NOT NULL AND true_race IS NOT NULL) AS n,
       COUNT(*) FILTER (WHERE rf_pred_race = true_race) AS correct,
       CAST(COUNT(*) FILTER (WHERE rf_pred_race = true_race) AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE rf_pred_race IS NOT NULL AND true_race IS NOT NULL), 0) AS accuracy
FROM race_predictions GROUP BY rf_pred_model
"""

# Prediction columns compared pairwise, in order.
AGREEMENT_COLUMNS = ("rf_pred_race", "common_pred", "np_mdppas", "wru_mdppas", "zocdoc")


def method_agreement(predictions: DataFrame,
                     columns: Sequence[str] = AGREEMENT_COLUMNS) -> DataFrame:
    """Share of equal labels and Cohen's kappa for every pair of prediction columns.

    Each row fans out to one row per column pair where both are non-null (a fixed
    fan-out of at most ten), and a grouped count reduces that to label-pair tallies.
    """
    data = clean_predictions(predictions)
    pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    slots = [F.struct(F.lit(a).alias("method_a"), F.lit(b).alias("method_b"),
                      F.col(a).alias("label_a"), F.col(b).alias("label_b")) for a, b in pairs]
    long = data.select(F.inline(F.array(*slots))) \
        .where(F.col("label_a").isNotNull() & F.col("label_b").isNotNull())
    tallies = long.groupBy("method_a", "method_b", "label_a", "label_b") \
        .agg(F.count(F.lit(1)).alias("n"))
    totals = tallies.groupBy("method_a", "method_b").agg(
        F.sum("n").alias("n"),
        F.coalesce(F.sum(F.when(F.col("label_a") == F.col("label_b"), F.col("n"))),
                   F.lit(0)).alias("same"))
    share_a = tallies.groupBy("method_a", "method_b", F.col("label_a").alias("label")) \
        .agg(F.sum("n").alias("na"))
    share_b = tallies.groupBy("method_a", "method_b", F.col("label_b").alias("label")) \
        .agg(F.sum("n").alias("nb"))
    pe = share_a.join(share_b, ["method_a", "method_b", "label"]) \
        .groupBy("method_a", "method_b") \
        .agg(F.sum(F.col("na").cast("double") * F.col("nb").cast("double")).alias("pe_num"))
    spark = predictions.sparkSession
    base = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(pairs)],
                                 "method_a string, method_b string, pair_order int")
    out = base.join(totals, ["method_a", "method_b"], "left") \
        .join(pe, ["method_a", "method_b"], "left")
    n = F.col("n").cast("double")
    po = F.try_divide(F.col("same").cast("double"), n)
    pe_value = F.coalesce(F.try_divide(F.col("pe_num"), n * n), F.lit(0.0))
    kappa = F.when((F.col("n") > 0) & (pe_value != 1.0),
                   F.try_divide(po - pe_value, F.lit(1.0) - pe_value))
    return out.orderBy("pair_order").select(
        "method_a", "method_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        F.when(F.col("n") > 0, po).alias("agreement"), kappa.alias("kappa"))


def classifier_comparison(evaluation: Evaluation, methods: DataFrame) -> DataFrame:
    """One row per valid method: accuracy with its interval, kappa, no-information
    rate, the accuracy p-value and the symmetry-test p-value, in report order."""
    cells = evaluation.cells
    agree = agreement(cells)
    interval = accuracy_interval(cells)
    pval = agree.select("method", dist.binomial_upper_tail_udf(
        F.col("correct"), F.col("n"), F.col("nir")).alias("accuracy_p_value"))
    mcn = mcnemar_test(cells).select("method", F.col("p_value").alias("mcnemar_p_value"))
    out = agree.join(methods.select("method", "ordinal"), "method") \
        .join(interval, "method").join(pval, "method").join(mcn, "method", "left")
    return out.orderBy("ordinal").select(
        "method", "ordinal", "n", "accuracy",
        F.col("lower").alias("accuracy_lower"), F.col("upper").alias("accuracy_upper"),
        "kappa", "nir", "accuracy_p_value", "mcnemar_p_value")


# ---------------------------------------------------------------- DuckDB statements
# The common part: method rows, levels, problems and zero-filled cells.
_EVAL_CTE = """
WITH p AS (
  SELECT *, lower(CASE WHEN common_pred = 'None' THEN 'other' ELSE common_pred END) AS vote
  FROM race_predictions),
method_rows AS (
  SELECT 'Name and Facial' AS method, rf_pred_race AS prediction, true_race AS truth
    FROM p WHERE rf_pred_model = 1
  UNION ALL SELECT 'Facial', zocdoc, true_race FROM p
  UNION ALL SELECT 'Name based', rf_pred_race, true_race FROM p WHERE rf_pred_model IN (2, 3, 4)
  UNION ALL SELECT 'Name Prism', np_mdppas, true_race FROM p
  UNION ALL SELECT 'WRU', wru_mdppas, true_race FROM p
  UNION ALL SELECT 'Max', vote, true_race FROM p),
methods AS (
  SELECT * FROM (VALUES ('Name and Facial', 1, 'name and facial'),
                        ('Facial', 2, 'name and facial'), ('Name based', 3, 'name only'),
                        ('Name Prism', 4, 'name only'), ('WRU', 5, 'name only'),
                        ('Max', 6, 'combined')) m(method, ordinal, count_subset)),
levels AS (
  SELECT method, truth AS label,
         CAST(row_number() OVER (PARTITION BY method ORDER BY truth) AS INTEGER) AS ordinal
  FROM (SELECT DISTINCT method, truth FROM method_rows WHERE truth IS NOT NULL)),
problems AS (
  SELECT r.method, r.prediction AS label, 'unknown label' AS problem, COUNT(*) AS n
  FROM method_rows r
  WHERE r.prediction IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM levels l WHERE l.method = r.method AND l.label = r.prediction)
  GROUP BY r.method, r.prediction
  UNION ALL
  SELECT m.method, CAST(NULL AS VARCHAR), 'too few labels', COUNT(l.label)
  FROM methods m LEFT JOIN levels l ON l.method = m.method
  GROUP BY m.method HAVING COUNT(l.label) < 2),
counts AS (
  SELECT method, prediction, truth, COUNT(*) AS n FROM method_rows
  WHERE prediction IS NOT NULL AND truth IS NOT NULL GROUP BY method, prediction, truth),
cells AS (
  SELECT a.method, a.label AS prediction, b.label AS truth, COALESCE(c.n, 0) AS n
  FROM levels a JOIN levels b ON a.method = b.method
  LEFT JOIN counts c ON c.method = a.method AND c.prediction = a.label AND c.truth = b.label
  WHERE a.method NOT IN (SELECT method FROM problems)),
acc AS (
  SELECT method, CAST(SUM(n) AS BIGINT) AS n,
         CAST(SUM(CASE WHEN prediction = truth THEN n ELSE 0 END) AS BIGINT) AS correct
  FROM cells GROUP BY method),
marg AS (
  SELECT r.method, r.label, r.r, c.c, t.tp FROM
    (SELECT method, prediction AS label, SUM(n) AS r FROM cells GROUP BY ALL) r
    JOIN (SELECT method, truth AS label, SUM(n) AS c FROM cells GROUP BY ALL) c
      ON r.method = c.method AND r.label = c.label
    JOIN (SELECT method, truth AS label, n AS tp FROM cells WHERE prediction = truth) t
      ON r.method = t.method AND r.label = t.label),
agree AS (
  SELECT a.method, a.n, a.correct,
         CAST(a.correct AS DOUBLE) / NULLIF(CAST(a.n AS DOUBLE), 0) AS accuracy,
         m.rc / NULLIF(CAST(a.n AS DOUBLE) * CAST(a.n AS DOUBLE), 0) AS pe,
         CAST(m.c_max AS DOUBLE) / NULLIF(CAST(a.n AS DOUBLE), 0) AS nir
  FROM acc a JOIN (SELECT method, SUM(CAST(r AS DOUBLE) * CAST(c AS DOUBLE)) AS rc,
                          MAX(c) AS c_max FROM marg GROUP BY method) m ON a.method = m.method),
metrics AS (
  SELECT m.method, m.label, CAST(tp AS DOUBLE) AS tp, CAST(r AS DOUBLE) AS r,
         CAST(c AS DOUBLE) AS c, CAST(a.n AS DOUBLE) AS total
  FROM marg m JOIN acc a ON m.method = a.method),
measures AS (
  SELECT method, label,
         tp / NULLIF(c, 0) AS sens,
         (total - r - c + tp) / NULLIF(total - c, 0) AS spec,
         tp / NULLIF(r, 0) AS prec,
         (total - r - c + tp) / NULLIF(total - r, 0) AS npv_raw,
         c / NULLIF(total, 0) AS prevalence, tp / NULLIF(total, 0) AS detection_rate,
         r / NULLIF(total, 0) AS detection_prevalence
  FROM metrics)
"""

LABEL_LEVELS_SQL = _EVAL_CTE + "SELECT method, label, ordinal FROM levels"
LABEL_CHECK_SQL = _EVAL_CTE + "SELECT method, label, problem, n FROM problems"
EVALUATE_METHODS_SQL = _EVAL_CTE + "SELECT method, prediction, truth, n FROM cells"
METHOD_ACCURACY_SQL = _EVAL_CTE + "SELECT method, n, correct, accuracy FROM agree"
METHOD_KAPPA_SQL = _EVAL_CTE + """
SELECT method, CASE WHEN n > 0 AND pe <> 1.0 THEN (accuracy - pe) / (1.0 - pe) END AS kappa
FROM agree"""
NO_INFORMATION_RATE_SQL = _EVAL_CTE + "SELECT method, nir FROM agree"
CLASS_METRICS_SQL = _EVAL_CTE + """
SELECT method, label, sens AS sensitivity, spec AS specificity,
       CASE WHEN sens IS NOT NULL AND spec IS NOT NULL THEN prec END AS ppv,
       CASE WHEN sens IS NOT NULL AND spec IS NOT NULL THEN npv_raw END AS npv,
       prec AS precision, sens AS recall,
       2.0 * prec * sens / NULLIF(prec + sens, 0) AS f1,
       prevalence, detection_rate, detection_prevalence,
       (sens + spec) / 2.0 AS balanced_accuracy
FROM measures"""
PPV_BY_METHOD_SQL = _EVAL_CTE + """
, ppv AS (SELECT method, label,
                 CASE WHEN sens IS NOT NULL AND spec IS NOT NULL THEN prec END AS ppv
          FROM measures)
SELECT m.method AS "Method",
       MAX(CASE WHEN label = 'asian' THEN ppv END) AS class_asian,
       MAX(CASE WHEN label = 'black' THEN ppv END) AS class_black,
       MAX(CASE WHEN label = 'hispanic' THEN ppv END) AS class_hispanic,
       MAX(CASE WHEN label = 'other' THEN ppv END) AS class_other,
       MAX(CASE WHEN label = 'white' THEN ppv END) AS class_white
FROM ppv JOIN methods m ON ppv.method = m.method GROUP BY m.method, m.ordinal
ORDER BY m.ordinal"""
METHOD_ACCURACY_TABLE_SQL = _EVAL_CTE + """
, subsets AS (
  SELECT 'combined' AS dataset, COUNT(*) AS n FROM race_predictions
  UNION ALL SELECT 'name and facial', COUNT(*) FILTER (WHERE rf_pred_model = 1) FROM race_predictions
  UNION ALL SELECT 'name only', COUNT(*) FILTER (WHERE rf_pred_model IN (2, 3, 4)) FROM race_predictions)
SELECT m.method AS "Method", CAST(s.n AS BIGINT) AS "Count", round_even(a.accuracy, 3) AS "Accuracy"
FROM agree a JOIN methods m ON a.method = m.method JOIN subsets s ON s.dataset = m.count_subset
ORDER BY m.ordinal"""
METHOD_ACCURACY_SCORED_SQL = _EVAL_CTE + """
SELECT m.method AS "Method", a.n AS "Count", round_even(a.accuracy, 3) AS "Accuracy"
FROM agree a JOIN methods m ON a.method = m.method ORDER BY m.ordinal"""
CONFUSION_MATRIX_WIDE_SQL = _EVAL_CTE + """
SELECT method, prediction,
       MAX(CASE WHEN truth = 'asian' THEN n END) AS asian,
       MAX(CASE WHEN truth = 'black' THEN n END) AS black,
       MAX(CASE WHEN truth = 'hispanic' THEN n END) AS hispanic,
       MAX(CASE WHEN truth = 'other' THEN n END) AS other,
       MAX(CASE WHEN truth = 'white' THEN n END) AS white
FROM cells WHERE method IN ('Name and Facial', 'Name based') GROUP BY method, prediction"""
MCNEMAR_STATISTIC_SQL = _EVAL_CTE + """
, pairs AS (
  SELECT a.method, CAST(a.n AS DOUBLE) AS nij, CAST(b.n AS DOUBLE) AS nji
  FROM cells a JOIN cells b ON a.method = b.method AND a.prediction = b.truth
   AND a.truth = b.prediction WHERE a.prediction < a.truth),
k AS (SELECT method, COUNT(DISTINCT truth) AS k FROM cells GROUP BY method)
SELECT k.method,
       CASE WHEN SUM(CASE WHEN nij + nji = 0 THEN 1 ELSE 0 END) > 0 THEN NULL
            WHEN k.k = 2 AND MAX(nij - nji) <> 0
              THEN SUM((abs(nij - nji) - 1) * (abs(nij - nji) - 1) / (nij + nji))
            ELSE SUM((nij - nji) * (nij - nji) / NULLIF(nij + nji, 0)) END AS statistic,
       CAST(k.k * (k.k - 1) / 2 AS INTEGER) AS df
FROM k LEFT JOIN pairs p ON p.method = k.method GROUP BY k.method, k.k"""

CONFUSION_BY_MODEL_SQL = """
WITH levels AS (SELECT DISTINCT rf_pred_model, true_race AS label FROM race_predictions
                WHERE true_race IS NOT NULL),
groups AS (SELECT DISTINCT rf_pred_model FROM race_predictions),
bad AS (
  SELECT g.rf_pred_model FROM groups g
  WHERE (SELECT COUNT(*) FROM levels l WHERE l.rf_pred_model IS NOT DISTINCT FROM g.rf_pred_model) < 2
     OR EXISTS (SELECT 1 FROM race_predictions r
                WHERE r.rf_pred_model IS NOT DISTINCT FROM g.rf_pred_model
                  AND r.rf_pred_race IS NOT NULL AND NOT EXISTS (
                    SELECT 1 FROM levels l WHERE l.rf_pred_model IS NOT DISTINCT FROM g.rf_pred_model
                      AND l.label = r.rf_pred_race))),
counts AS (SELECT rf_pred_model, rf_pred_race AS prediction, true_race AS truth, COUNT(*) AS n
           FROM race_predictions WHERE rf_pred_race IS NOT NULL AND true_race IS NOT NULL
           GROUP BY ALL)
SELECT a.rf_pred_model, a.label AS prediction, b.label AS truth, COALESCE(c.n, 0) AS n
FROM levels a JOIN levels b ON a.rf_pred_model IS NOT DISTINCT FROM b.rf_pred_model
LEFT JOIN counts c ON c.rf_pred_model IS NOT DISTINCT FROM a.rf_pred_model
  AND c.prediction = a.label AND c.truth = b.label
WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.rf_pred_model IS NOT DISTINCT FROM a.rf_pred_model)
"""

METHOD_AGREEMENT_SQL = """
WITH p AS (
  SELECT rf_pred_race,
         lower(CASE WHEN common_pred = 'None' THEN 'other' ELSE common_pred END) AS common_pred,
         np_mdppas, wru_mdppas, zocdoc FROM race_predictions),
cols AS (SELECT * FROM (VALUES (0, 'rf_pred_race'), (1, 'common_pred'), (2, 'np_mdppas'),
                               (3, 'wru_mdppas'), (4, 'zocdoc')) c(i, name)),
long AS (SELECT row_number() OVER () AS rid, * FROM p),
vals AS (SELECT rid, name, value FROM long
         UNPIVOT (value FOR name IN (rf_pred_race, common_pred, np_mdppas, wru_mdppas, zocdoc))),
pairs AS (SELECT a.name AS method_a, b.name AS method_b, ca.i AS ia, cb.i AS ib FROM cols ca
          JOIN cols cb ON ca.i < cb.i
          JOIN (SELECT DISTINCT name FROM cols) a ON a.name = ca.name
          JOIN (SELECT DISTINCT name FROM cols) b ON b.name = cb.name),
both_ AS (SELECT pr.method_a, pr.method_b, x.value AS la, y.value AS lb
          FROM pairs pr JOIN vals x ON x.name = pr.method_a
          JOIN vals y ON y.name = pr.method_b AND y.rid = x.rid),
tot AS (SELECT method_a, method_b, COUNT(*) AS n,
               SUM(CASE WHEN la = lb THEN 1 ELSE 0 END) AS same FROM both_ GROUP BY ALL),
sa AS (SELECT method_a, method_b, la AS label, COUNT(*) AS na FROM both_ GROUP BY ALL),
sb AS (SELECT method_a, method_b, lb AS label, COUNT(*) AS nb FROM both_ GROUP BY ALL),
pe AS (SELECT sa.method_a, sa.method_b, SUM(CAST(na AS DOUBLE) * CAST(nb AS DOUBLE)) AS pe_num
       FROM sa JOIN sb USING (method_a, method_b, label) GROUP BY ALL)
SELECT pr.method_a, pr.method_b, COALESCE(t.n, 0) AS n,
       CASE WHEN t.n > 0 THEN CAST(t.same AS DOUBLE) / CAST(t.n AS DOUBLE) END AS agreement,
       CASE WHEN t.n > 0 AND pe.pe_num / (CAST(t.n AS DOUBLE) * CAST(t.n AS DOUBLE)) <> 1.0 THEN
         (CAST(t.same AS DOUBLE) / CAST(t.n AS DOUBLE)
          - pe.pe_num / (CAST(t.n AS DOUBLE) * CAST(t.n AS DOUBLE)))
         / (1.0 - pe.pe_num / (CAST(t.n AS DOUBLE) * CAST(t.n AS DOUBLE))) END AS kappa
FROM pairs pr LEFT JOIN tot t USING (method_a, method_b) LEFT JOIN pe USING (method_a, method_b)
ORDER BY pr.ia, pr.ib
"""

# The one-sided binomial tail as a plain sum of its terms, from log-gamma; an
# independent route to the p-value, which the library takes from the beta function.
ACCURACY_P_VALUE_SQL = _EVAL_CTE + """
, terms AS (
  SELECT method, n, nir, unnest(generate_series(correct, n)) AS k
  FROM agree WHERE n > 0 AND nir < 1.0)
SELECT a.method,
       CASE WHEN a.n = 0 THEN NULL
            WHEN a.nir >= 1.0 THEN 1.0
            ELSE (SELECT SUM(exp(lgamma(t.n + 1) - lgamma(t.k + 1) - lgamma(t.n - t.k + 1)
                                 + t.k * ln(t.nir) + (t.n - t.k) * ln(1.0 - t.nir)))
                  FROM terms t WHERE t.method = a.method) END AS p_value
FROM agree a"""

# The chi-squared upper tail for an even df = 2m as its finite Poisson series,
# exp(-x/2) * sum_{j<m} (x/2)^j / j!; null for odd df, where no such series exists.
MCNEMAR_TEST_EVEN_DF_SQL = """
WITH s AS (""" + MCNEMAR_STATISTIC_SQL + """),
terms AS (
  SELECT method, statistic, unnest(generate_series(0, df // 2 - 1)) AS j
  FROM s WHERE statistic > 0 AND df % 2 = 0),
tail AS (
  SELECT method, SUM(exp(-statistic / 2 + j * ln(statistic / 2) - lgamma(j + 1))) AS p
  FROM terms GROUP BY method)
SELECT s.method, s.statistic, s.df,
       CASE WHEN s.statistic IS NULL OR s.df % 2 <> 0 THEN NULL
            WHEN s.statistic = 0 THEN 1.0 ELSE t.p END AS p_value
FROM s LEFT JOIN tail t ON t.method = s.method"""
