"""Checks of fitted Cox models: proportional hazards, concordance and likelihood-ratio comparison."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.functions.distributions import chi2_upper
from cohortline.operators.ordered import global_row_number, running_sums
from cohortline.operators.regression import Design, beta_table, centred, cox_pass, moments

GLOBAL = "GLOBAL"


def _score_statistic(score: np.ndarray, info: np.ndarray) -> float | None:
    """score' info^-1 score; None where the information is singular."""
    scale = np.sqrt(np.diag(info))
    if not len(score) or not np.all(scale > 0):
        return None
    scaled = info / np.outer(scale, scale)
    if np.linalg.cond(scaled) > 1e12:
        return None
    return float(score / scale @ np.linalg.solve(scaled, score / scale))


def proportionality_tests(frame: DataFrame, designs: dict[str, Design], width: int, fits: dict[str, dict]) -> list[tuple]:
    """Score tests that no coefficient changes with time.

    Every estimated column x gets a companion x * t, with t the time at which
    a risk set is compared. Returns rows (model_id, term, statistic, df,
    p_value, status): one per model and term with an estimated column, for its
    companions alone, and one named ``GLOBAL`` for all of them. A failed model
    has the latter only, without figures. A statistic is null where the
    companions can't be told from the fitted columns, as with a single event time.
    """
    fitted = {m: np.nan_to_num(r["beta"]) for m, r in fits.items() if r["status"] == "ok"}
    rows = [(m, GLOBAL, None, None, None, r["status"]) for m, r in fits.items() if r["status"] != "ok"]
    if not fitted:
        return rows
    table = beta_table(frame.sparkSession, "model_id", fitted, width)
    passed = cox_pass(centred(frame, moments(frame, width, "event"), width), table, width, companions=True)
    for m in fitted:
        at = passed[m]
        used = np.array([i for i, aliased in enumerate(fits[m]["aliased"]) if not aliased], int)
        block = np.ix_(used, used)
        # What the fitted columns explain is taken out of the companions' score and information.
        explained = np.linalg.solve(at["info"][block], np.column_stack([at["u"][used], at["companion_cross"][block]])) if len(used) else np.zeros((0, 1))
        score = at["companion_score"][used] - at["companion_cross"][block] @ explained[:, 0]
        info = at["companion_info"][block] - at["companion_cross"][block] @ explained[:, 1:]
        terms = [designs[m].columns[i][0] for i in used]
        for term in [*dict.fromkeys(terms), GLOBAL]:
            tested = np.array([i for i, t in enumerate(terms) if term in (t, GLOBAL)], int)
            statistic = _score_statistic(score[tested], info[np.ix_(tested, tested)])
            p_value = None if statistic is None else chi2_upper(statistic, len(tested))
            rows.append((m, term, statistic, len(tested), p_value, "ok"))
    return rows


def concordance(scores: DataFrame) -> DataFrame:
    """Share of comparable pairs that the score orders rightly: columns model_id, concordance.

    ``scores`` has model_id, time, event and score. A pair is comparable if one
    row has an event and the other a longer time, or the same time without an
    event; it counts if the first has the higher score, and half if both are equal.

    Rows aren't paired. Times are numbered, events before others at the same
    time. Of two different numbers, the smaller has a 0 and the larger a 1 at
    the highest binary digit in which they differ, after equal leading digits.
    So for each digit and leading digits, running counts in order of score
    compare all events that have a 0 there with all rows that have a 1.
    """
    times = global_row_number(scores.select("time").distinct(), [], ["time"], "number")
    digits = F.lit(max((2 * times.count() + 1).bit_length() - 1, 0))
    numbered = scores.join(times, "time").withColumn("code", 2 * F.col("number") + (F.col("event") != 1).cast("long"))
    split = numbered.select("model_id", "score", "event", "code", F.explode(F.sequence(F.lit(0), digits)).alias("digit"))
    later = F.expr("shiftright(code, digit) & 1")
    groups = ["model_id", "digit", "leading"]
    counts = split.groupBy("model_id", "digit", F.expr("shiftright(code, digit + 1)").alias("leading"), "score").agg(
        F.sum((F.col("event") == 1).cast("long") * (1 - later)).alias("events"), F.sum(later).alias("later")
    )
    ranked = running_sums(counts, groups, ["score"], {"up_to": "later"})
    pairs = ranked.groupBy(*groups).agg(
        F.sum(F.col("events") * (F.col("up_to") - F.col("later") / 2)).alias("right"), (F.sum("events") * F.sum("later")).alias("all")
    )
    return pairs.groupBy("model_id").agg(F.try_divide(F.sum("right"), F.sum("all")).alias("concordance"))


def linear_predictors(frame: DataFrame, width: int, fits: dict[str, dict]) -> DataFrame:
    """Rows of the converged models with their score: model_id, time, event, score."""
    fitted = {m: np.nan_to_num(r["beta"]) for m, r in fits.items() if r["status"] == "ok"}
    table = beta_table(frame.sparkSession, "model_id", fitted, width)
    score = sum((F.col(f"x{i}") * F.col(f"b{i}") for i in range(width)), F.lit(0.0))
    return frame.join(F.broadcast(table), "model_id").select("model_id", "time", "event", score.alias("score"))


def compare_with_base(fits: dict[str, dict], base: str) -> list[tuple]:
    """Likelihood-ratio comparison of nested models with ``base``, which were fitted to the same rows.

    Returns rows (model_id, n, n_event, log_likelihood, df, aic, lr_statistic,
    lr_df, p_value, status).
    """

    def size(fit: dict) -> int:
        return sum(not aliased for aliased in fit["aliased"])

    rows = []
    for m, fit in fits.items():
        figures = [None] * 6
        if fit["status"] == "ok":
            figures[:3] = fit["loglik"], size(fit), 2 * size(fit) - 2 * fit["loglik"]
            if m != base and fits[base]["status"] == "ok":
                gain, more = 2 * (fit["loglik"] - fits[base]["loglik"]), size(fit) - size(fits[base])
                figures[3:] = gain, more, chi2_upper(gain, more) if more else None
        rows.append((m, fit["n"], fit["n_event"], *figures, fit["status"]))
    return rows
