"""Model grids of the study: logistic models of CH and gene mutations on
body size and composition, and Cox models of overall survival.

Each query builds its models' specifications, fits them together (one Spark
pass per Newton step for the whole grid) and returns tidy result rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.operators.regression import (
    Design,
    ModelSpec,
    Term,
    build_model_frame,
    combine_equal_rows,
    fit_cox,
    fit_logistic,
    results_frame,
    tidy_rows,
)
from cohortline.operators.results import adjust_for_tests
from cohortline.operators.survival_checks import compare_with_base, concordance, linear_predictors, proportionality_tests
from cohortline.plans.features import ID, LEVELS, TERTILE_LABELS, Features, tertiles
from cohortline.session import cut_lineage

TEXT_TERMS = set(LEVELS)
GENES = ("DNMT3A", "PPM1D", "TET2")
LOGISTIC_OUTCOMES = ("ch", *GENES)
EXPOSURES = (
    "bmi", "bmi_cat", "smi_sd", "vat_cm2_index_sd", "sat_cm2_index_sd", "imat_cm2_index_sd",
    "muscle_proportion_sd", "vat_proportion_sd", "sat_proportion_sd", "imat_proportion_sd",
)
COVARIATES = ("age_at_diagnosis_num", "sex", "race")
COX_SCREEN = (
    "age_at_diagnosis_num", "sex", "race", "ch_status", "bmi", "bmi_cat", "smi_sd", "sarcopenia",
    "muscle_hu_sd", "myosteatosis", "vat_cm2_index_sd", "sat_cm2_index_sd", "imat_cm2_index_sd",
    "tat_cm2_index_sd", "muscle_proportion_sd", "vat_proportion_sd", "sat_proportion_sd", "imat_proportion_sd",
)
COX_BASE = ("age_at_diagnosis_num", "sex", "ch_status")
COX_ADDED = (
    "bmi", "bmi_cat", "smi_sd", "vat_cm2_index_sd", "sat_cm2_index_sd", "imat_cm2_index_sd",
    "muscle_proportion_sd", "vat_proportion_sd", "sat_proportion_sd", "imat_proportion_sd",
    "tat_cm2_index_sd", "v_s_ratio", "visceral_obesity", "sarcopenia", "myosteatosis",
)
INDEX_TERMS = ("smi_sd", "vat_cm2_index_sd", "sat_cm2_index_sd", "imat_cm2_index_sd")
SHARE_TERMS = ("muscle_proportion_sd", "vat_proportion_sd", "sat_proportion_sd", "imat_proportion_sd")


def term(name: str) -> Term:
    return Term(name, name in TEXT_TERMS)


# --- logistic -----------------------------------------------------------------

def with_gene_outcomes(f: Features) -> DataFrame:
    """Analysis rows plus 0/1 columns for the outcome genes and CH status."""
    calls = f.cohort_calls()
    flags = calls.groupBy("mrn").agg(*[F.max((F.col("gene") == g).cast("int")).alias(f"_g_{g}") for g in GENES])
    a = f.analysis.join(flags, "mrn", "left")
    return a.withColumns(
        {
            **{g: F.coalesce(F.col(f"_g_{g}"), F.lit(0)).cast("double") for g in GENES},
            "ch": F.when(F.col("ch_status") == "CH", F.lit(1.0)).when(F.col("ch_status") == "No CH", F.lit(0.0)),
        }
    )


def logistic_specs(exposures=EXPOSURES, outcomes=LOGISTIC_OUTCOMES, covariates_only: bool = True) -> list[ModelSpec]:
    specs = []
    for o in outcomes:
        for e in exposures:
            specs.append(ModelSpec(f"{o}_{e}_uva", [term(e)], {"outcome": o, "exposure": e, "adjusted": False}))
            specs.append(
                ModelSpec(f"{o}_{e}_mva", [term(e), *map(term, COVARIATES)], {"outcome": o, "exposure": e, "adjusted": True})
            )
    if covariates_only:
        specs.append(ModelSpec("ch_covariates", list(map(term, COVARIATES)), {"outcome": "ch", "exposure": None, "adjusted": True}))
    return specs


def fit_logistic_grid(data: DataFrame, specs: list[ModelSpec]) -> DataFrame:
    """Fit logistic models whose outcome column is named in ``meta``."""
    spark = data.sparkSession
    specs = [replace(s, outcome=s.meta["outcome"]) for s in specs]
    frame, designs, width = build_model_frame(data, specs, {"y": F.lit(None)}, True, ["y"])
    rows = tidy_rows(designs, fit_logistic(frame, designs, width), ci="profile", references=False)
    meta = {s.model_id: s.meta for s in specs}
    out = results_frame(spark, rows)
    mrows = spark.createDataFrame(
        [(m, v["outcome"], v["exposure"], v["adjusted"]) for m, v in meta.items()],
        "model_id string, outcome string, exposure string, adjusted boolean",
    )
    return out.join(F.broadcast(mrows), "model_id").select(
        "model_id", "outcome", "exposure", "adjusted", "term", "level", "beta", "se",
        F.col("ratio").alias("odds_ratio"), "ci_low", "ci_high", "p_value", "n", "n_event", "status",
    )


def logistic_grid(spark: SparkSession, base: str) -> DataFrame:
    """The 81 logistic models of CH status and gene mutations."""
    f = Features(spark, base)
    return fit_logistic_grid(with_gene_outcomes(f), logistic_specs())


def logistic_ch_on_bmi(spark: SparkSession, base: str) -> DataFrame:
    """CH status on BMI, odds ratios with profile-likelihood intervals."""
    f = Features(spark, base)
    spec = ModelSpec("ch_bmi_uva", [term("bmi")], {"outcome": "ch", "exposure": "bmi", "adjusted": False})
    out = fit_logistic_grid(with_gene_outcomes(f), [spec])
    return out.select("term", "beta", "se", "odds_ratio", "ci_low", "ci_high", "p_value", "n", "n_event", "status")


# --- Cox ----------------------------------------------------------------------

def survival_frame(data: DataFrame, specs: list[ModelSpec]) -> tuple[DataFrame, dict[str, Design], int]:
    """Model frame of overall survival."""
    return build_model_frame(data, specs, {"time": F.col("os_months"), "event": F.col("os_event")}, False, ["time", "event"])


def fit_cox_models(data: DataFrame, specs: list[ModelSpec]) -> DataFrame:
    """Fit Cox models of (os_months, os_event); tidy rows with references."""
    spark = data.sparkSession
    frame, designs, width = survival_frame(data, specs)
    res = fit_cox(frame, designs, width)
    out = results_frame(spark, tidy_rows(designs, res, ci="wald", references=True))
    return out.withColumnRenamed("ratio", "hazard_ratio")


def cox_screen_specs() -> list[ModelSpec]:
    return [ModelSpec(v, [term(v)]) for v in COX_SCREEN]


def cox_grid_specs() -> list[ModelSpec]:
    base = list(map(term, COX_BASE))
    specs = [ModelSpec("bmi_cat_only", [term("bmi_cat")]), ModelSpec("base", base)]
    specs += [ModelSpec(f"base_{t}", base + [term(t)]) for t in COX_ADDED]
    specs.append(ModelSpec("base_all_indexes", base + list(map(term, INDEX_TERMS))))
    specs.append(ModelSpec("base_all_shares", base + list(map(term, SHARE_TERMS))))
    return specs


def cox_proportionality_check(spark: SparkSession, base: str) -> DataFrame:
    """Whether the hazard ratios of the adjusted Cox models change with time, per term and overall."""
    data, specs = Features(spark, base).analysis, cox_grid_specs()
    frame, designs, width = survival_frame(data, specs)
    rows = proportionality_tests(frame, designs, width, fit_cox(frame, designs, width))
    return spark.createDataFrame(rows, "model_id string, term string, statistic double, df long, p_value double, status string")


COMPARED_MODELS = ("base", "base_bmi", *(f"base_{t}" for t in INDEX_TERMS), "base_all_indexes")


def compare_cox_models(data: DataFrame, specs: list[ModelSpec], base_model: str) -> DataFrame:
    """Fit all models to the rows complete for every one, and compare them with ``base_model``."""
    needed = dict.fromkeys(["os_months", "os_event", *(t.name for s in specs for t in s.terms)])
    frame, designs, width = survival_frame(data.dropna(subset=list(needed)), specs)
    fits = fit_cox(frame, designs, width)
    schema = (
        "model_id string, n long, n_event long, log_likelihood double, df long, aic double, lr_statistic double, lr_df long, p_value double, status string"
    )
    table = data.sparkSession.createDataFrame(compare_with_base(fits, base_model), schema)
    ordered = concordance(linear_predictors(frame, width, fits))
    return table.join(ordered, "model_id", "left").select(*[c for c in table.columns if c != "status"], "concordance", "status")


def cox_model_comparison(spark: SparkSession, base: str) -> DataFrame:
    """Whether BMI or body composition improves on age, sex and CH status in predicting survival."""
    specs = [s for s in cox_grid_specs() if s.model_id in COMPARED_MODELS]
    return compare_cox_models(Features(spark, base).analysis, specs, "base")


TERTILE_SCREEN = (
    "smi", "vat_cm2_index", "sat_cm2_index", "imat_cm2_index", "v_s_ratio", "tat_cm2",
    "muscle_proportion", "vat_proportion", "sat_proportion", "imat_proportion",
)
TERTILE_SHARES = ("muscle_proportion", "vat_proportion", "sat_proportion", "imat_proportion")


def tertile_term(name: str) -> Term:
    return Term(name, True, TERTILE_LABELS[0], TERTILE_LABELS)


def with_tertiles(f: Features, names: tuple[str, ...] = TERTILE_SCREEN) -> DataFrame:
    """Analysis rows with these features replaced by their thirds over all linked rows."""
    thirds = tertiles(f.body, names).groupBy(ID).pivot("feature", list(names)).agg(F.first("tertile"))
    return with_gene_outcomes(f).drop(*names).join(thirds, ID, "left")


def tertile_models(spark: SparkSession, base: str) -> DataFrame:
    """Survival and CH status by thirds of body-composition features, the lowest third as baseline."""
    data = cut_lineage(with_tertiles(Features(spark, base)))
    cox = [ModelSpec(f"cox_{name}", [tertile_term(name)]) for name in TERTILE_SCREEN]
    cox.append(ModelSpec("cox_v_s_ratio_adjusted", [tertile_term("v_s_ratio"), *map(term, COX_BASE)]))
    logistic = [
        ModelSpec("logistic_v_s_ratio", [tertile_term("v_s_ratio")]),
        ModelSpec("logistic_shares_adjusted", [*map(term, COVARIATES), *map(tertile_term, TERTILE_SHARES)]),
    ]
    frame, designs, width = survival_frame(data, cox)
    rows = tidy_rows(designs, fit_cox(combine_equal_rows(frame), designs, width))
    frame, designs, width = build_model_frame(data, logistic, {"y": F.col("ch")}, True, ["y"])
    rows += tidy_rows(designs, fit_logistic(combine_equal_rows(frame), designs, width), ci="profile")
    return results_frame(spark, rows).drop("level_n", "level_events")


COX_COLUMNS = ["level", "is_reference", "beta", "se", "hazard_ratio", "ci_low", "ci_high", "p_value", "n", "n_event", "status"]


def cox_bmi_class(spark: SparkSession, base: str) -> DataFrame:
    """Cox model of overall survival on three-band BMI class."""
    out = fit_cox_models(Features(spark, base).analysis, [ModelSpec("bmi_cat", [term("bmi_cat")])])
    return out.select(*COX_COLUMNS)


def cox_screen(spark: SparkSession, base: str) -> DataFrame:
    """Eighteen unadjusted Cox models, each on its own complete cases."""
    out = fit_cox_models(Features(spark, base).analysis, cox_screen_specs())
    return out.select("model_id", *COX_COLUMNS)


def cox_grid(spark: SparkSession, base: str) -> DataFrame:
    """Adjusted Cox models: base of age, sex and CH status plus exposures."""
    out = fit_cox_models(Features(spark, base).analysis, cox_grid_specs())
    return out.select("model_id", "term", *COX_COLUMNS)


def level_counts(data: DataFrame, variables: tuple[str, ...]) -> DataFrame:
    """Rows and events per level among each screening model's rows."""
    parts = []
    types = {f.name: f.dataType for f in data.schema.fields}
    for v in variables:
        used = data.where(F.col("os_months").isNotNull() & F.col("os_event").isNotNull() & F.col(v).isNotNull())
        level = F.col(v).cast("string") if isinstance(types[v], T.StringType) else F.lit(None).cast("string")
        parts.append(
            used.groupBy(level.alias("level")).agg(
                F.count("*").alias("n"), F.count_if(F.col("os_event") == 1).alias("n_event")
            ).withColumn("model_id", F.lit(v))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("model_id", "level", F.col("n").cast("long"), F.col("n_event").cast("long"))


def model_level_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and events per level used by each screening Cox model."""
    return level_counts(Features(spark, base).analysis, COX_SCREEN)


def _level_counts_sql() -> str:
    from cohortline.plans.features import ANALYSIS_SQL

    parts = []
    for v in COX_SCREEN:
        col = v[:-3] if v.endswith("_sd") else v  # a scaled feature is null exactly where its feature is
        level = f"CAST({col} AS VARCHAR)" if v in TEXT_TERMS else "CAST(NULL AS VARCHAR)"
        parts.append(
            f"SELECT '{v}' AS model_id, {level} AS level, count(*) AS n, count(*) FILTER (WHERE os_event = 1) AS n_event "
            f"FROM a WHERE os_months IS NOT NULL AND os_event IS NOT NULL AND {col} IS NOT NULL GROUP BY 2"
        )
    return f"WITH a AS ({ANALYSIS_SQL}) " + " UNION ALL ".join(parts)


# The same results stated as SQL (DuckDB dialect, tables as views under their names).
LEVEL_COUNTS_SQL = _level_counts_sql()

MERGED_MODELS = ("base", "base_smi_sd", "base_vat_cm2_index_sd", "base_sat_cm2_index_sd", "base_imat_cm2_index_sd", "base_all_indexes")


def merge_side_by_side(results: DataFrame, models: tuple[str, ...]) -> DataFrame:
    """One row per (term, level); one hazard-ratio column per model."""
    sel = results.where(F.col("model_id").isin(*models))
    hr = F.when(~F.col("is_reference"), F.col("hazard_ratio"))
    return sel.groupBy("term", "level").pivot("model_id", list(models)).agg(F.max(hr)).select("term", "level", *models)


def merged_model_table(spark: SparkSession, base: str) -> DataFrame:
    """Hazard ratios of the body-composition index Cox models side by side."""
    f = Features(spark, base)
    specs = [s for s in cox_grid_specs() if s.model_id in MERGED_MODELS]
    return merge_side_by_side(fit_cox_models(f.analysis, specs), MERGED_MODELS)


def forest_rows(logistic: DataFrame, cox: DataFrame) -> DataFrame:
    """Exposure estimates of both grids at full precision, for forest plots."""
    lg = logistic.where(F.col("term") == F.col("exposure")).select(
        F.lit("logistic").alias("approach"), "model_id", "outcome", F.col("term").alias("exposure"), "level",
        "adjusted", F.col("odds_ratio").alias("estimate"), "ci_low", "ci_high", "p_value", "status",
    )
    cx = cox.where((F.col("model_id") == F.concat(F.lit("base_"), F.col("term"))) & ~F.col("is_reference")).select(
        F.lit("cox").alias("approach"), "model_id", F.lit("os").alias("outcome"), F.col("term").alias("exposure"), "level",
        F.lit(True).alias("adjusted"), F.col("hazard_ratio").alias("estimate"), "ci_low", "ci_high", "p_value", "status",
    )
    return lg.unionByName(cx)


def forest_table(spark: SparkSession, base: str) -> DataFrame:
    """Exposure estimates from the logistic and Cox grids, unrounded."""
    f = Features(spark, base)
    lg = fit_logistic_grid(with_gene_outcomes(f), logistic_specs())
    cx = fit_cox_models(f.analysis, cox_grid_specs())
    return forest_rows(lg, cx)


def multiplicity_adjusted_results(spark: SparkSession, base: str) -> DataFrame:
    """Exposure p-values of both grids, corrected for the number of tests of each approach."""
    adjusted = adjust_for_tests(forest_table(spark, base), "approach")
    return adjusted.select("approach", "model_id", "exposure", "level", "p_value", "q_value", "significant", "significant_adjusted")


def white_subgroup_sensitivity_models(spark: SparkSession, base: str) -> DataFrame:
    """Chosen logistic and Cox models refitted on White patients only.

    Logistic: CH status on BMI and on BMI class, unadjusted and adjusted.
    Cox: BMI class alone and the base model plus BMI or BMI class.
    """
    f = Features(spark, base)
    white = with_gene_outcomes(f).where(F.col("race") == "White")
    lspecs = [s for s in logistic_specs(("bmi", "bmi_cat"), ("ch",), covariates_only=False)]
    lg = fit_logistic_grid(white, lspecs).select(
        F.lit("logistic").alias("approach"), "model_id", "term", "level", F.lit(False).alias("is_reference"),
        "beta", "se", F.col("odds_ratio").alias("ratio"), "ci_low", "ci_high", "p_value", "n", "n_event", "status",
    )
    cspecs = [s for s in cox_grid_specs() if s.model_id in ("bmi_cat_only", "base_bmi", "base_bmi_cat")]
    cx = fit_cox_models(white, cspecs).select(
        F.lit("cox").alias("approach"), "model_id", "term", "level", "is_reference", "beta", "se",
        F.col("hazard_ratio").alias("ratio"), "ci_low", "ci_high", "p_value", "n", "n_event", "status",
    )
    return lg.unionByName(cx)
