"""Batched model fitting: logistic regression and Cox proportional hazards.

Many models are fitted together. The cohort is stored once, one row per
patient with the models that the row is complete for. Every pass expands these
rows to a long *model frame* keyed by ``model_id``, with a padded design vector
``x0 .. x{P-1}``. Every Newton pass is then one Spark job over
the frame for all models: a small table of current coefficients is broadcast
(one row per model or profile task), each row contributes to per-model sums
(score, information, likelihood), and only those p-by-p sums reach the
driver, which solves the small Newton steps. The number of Spark jobs grows
with the number of iterations, not with the number of models or rows.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortline.functions.distributions import two_sided_normal_p
from cohortline.functions.variables import levels_of
from cohortline.operators.ordered import SCAN_PART
from cohortline.session import cut_lineage

Z95 = 1.959963984540054
PROFILE_DEVIANCE_DROP = 3.841458820694124  # chi-square(1) 95% point
ALIAS_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Term:
    """A predictor; the order of its levels, baseline first, is that of the data's column unless given here."""

    name: str
    categorical: bool = False
    baseline: str | None = None
    levels: tuple[str, ...] | None = None


@dataclass
class ModelSpec:
    """A model's terms; ``outcome`` names its response column where models of one frame differ in it."""

    model_id: str
    terms: list[Term]
    meta: dict = field(default_factory=dict)
    outcome: str | None = None


@dataclass
class Design:
    """Columns of one model's design: (term, level or None, is_intercept)."""

    model_id: str
    columns: list[tuple[str, str | None]]
    references: list[tuple[str, str]]  # (term, baseline level) present
    intercept: bool


def _dedupe_terms(terms: list[Term]) -> list[Term]:
    seen, out = set(), []
    for t in terms:
        if t.name not in seen:
            seen.add(t.name)
            out.append(t)
    return out


def _with_levels(term: Term, data: DataFrame) -> Term:
    levels = term.levels or levels_of(data, term.name)
    return replace(term, levels=levels, baseline=term.baseline or (levels[0] if levels else None)) if term.categorical else term


def build_model_frame(
    data: DataFrame,
    specs: list[ModelSpec],
    response: dict[str, Column],
    intercept: bool,
    response_required: list[str],
) -> tuple[DataFrame, dict[str, Design], int]:
    """Each model's complete cases with a padded design vector, from one stored row per row of ``data``.

    ``response`` maps output column names (e.g. ``y`` or ``time``/``event``)
    to expressions over ``data``; a model's row is complete when every
    response column in ``response_required`` and every term is non-null. A
    model with an ``outcome`` has that column as ``y``. Dummy levels are those
    present among the model's complete cases, ordered as the term lists them
    (else alphabetically), baseline first and dropped.

    Rows with a ``time`` are stored in ranges of falling time, which the frame
    names in ``_scan_part``. ``cases`` is the number of rows that a row of the
    frame stands for: 1, until ``combine_equal_rows`` joins some.
    """
    spark = data.sparkSession
    specs = [ModelSpec(s.model_id, [_with_levels(t, data) for t in _dedupe_terms(s.terms)], s.meta, s.outcome) for s in specs]
    names = dict.fromkeys(t.name for s in specs for t in s.terms)
    outcomes = dict.fromkeys(s.outcome for s in specs if s.outcome)
    stored = data.select(
        *[F.col(n).alias(f"t_{n}") for n in names], *[e.cast("double").alias(f"r_{k}") for k, e in response.items()],
        *[F.col(o).cast("double").alias(f"r_{o}") for o in outcomes],
    )

    def source(spec: ModelSpec, name: str) -> str:
        return f"r_{spec.outcome}" if name == "y" and spec.outcome else f"r_{name}"

    def complete(spec: ModelSpec) -> Column:
        needed = dict.fromkeys([*(source(spec, k) for k in response_required), *(f"t_{t.name}" for t in spec.terms)])
        return reduce(and_, (F.col(c).isNotNull() for c in needed), F.lit(True))

    in_models = F.array_compact(F.array(*[F.when(complete(s), F.lit(i)) for i, s in enumerate(specs)]))
    stored = stored.withColumn("models", in_models)
    # Every pass multiplies the rows by their models, so they are spread evenly first.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if "time" in response:
        stored = stored.repartitionByRange(parts, F.desc("r_time")).withColumn(SCAN_PART, F.spark_partition_id())
    else:
        stored = stored.repartition(parts)
    stored = cut_lineage(stored)

    # Levels of the text terms among each model's complete cases: patients are first reduced to their distinct levels.
    text_terms = list(dict.fromkeys(t.name for s in specs for t in s.terms if t.categorical))
    present: dict[tuple[str, str], set[str]] = {}
    if text_terms:
        combined = stored.select("models", *[F.col(f"t_{t}").cast("string").alias(f"t_{t}") for t in text_terms]).distinct()
        levels = combined.select(F.explode("models").alias("model"), *[f"t_{t}" for t in text_terms]).groupBy("model")
        for r in levels.agg(*[F.collect_set(f"t_{t}").alias(t) for t in text_terms]).collect():  # bounded: models x terms x category levels
            for t in text_terms:
                present[specs[r["model"]].model_id, t] = set(r[t])

    designs: dict[str, Design] = {}
    for s in specs:
        cols: list[tuple[str, str | None]] = []
        refs: list[tuple[str, str]] = []
        if intercept:
            cols.append(("(Intercept)", None))
        for t in s.terms:
            if not t.categorical:
                cols.append((t.name, None))
                continue
            levels = present.get((s.model_id, t.name), set())
            order = [lv for lv in (t.levels or ()) if lv in levels] + sorted(levels - set(t.levels or ()))
            if t.baseline is not None and t.baseline in levels:
                refs.append((t.name, t.baseline))
                order = [lv for lv in order if lv != t.baseline]
            elif order:
                refs.append((t.name, order[0]))
                order = order[1:]
            cols.extend((t.name, lv) for lv in order)
        designs[s.model_id] = Design(s.model_id, cols, refs, intercept)
    width = max([len(d.columns) for d in designs.values()] + [1])

    # All columns of all designs, once per patient; a model's row picks its own by their places.
    values: dict[tuple, Column] = {("padding",): F.lit(0.0), ("(Intercept)", None): F.lit(1.0)}
    places = []
    for i, s in enumerate(specs):
        row = []
        for k in response:
            values.setdefault((source(s, k),), F.col(source(s, k)))
            row.append((source(s, k),))
        for term, level in designs[s.model_id].columns:
            number = F.col(f"t_{term}") if level is None else F.col(f"t_{term}").cast("string") == level
            if (term, level) not in values:
                values[term, level] = number.cast("double")
            row.append((term, level))
        row += [("padding",)] * (len(response) + width - len(row))
        places.append((i, s, row))
    place = {key: i for i, key in enumerate(values)}
    columns = [*response, *[f"x{i}" for i in range(width)]]
    table = spark.createDataFrame(
        [(i, s.model_id, *[place[key] for key in row]) for i, s, row in places], ", ".join(["_model int", "model_id string", *[f"_p_{c} int" for c in columns]])
    )
    kept = [SCAN_PART] if "time" in response else []
    rows = stored.select(*kept, F.array(*values.values()).alias("_v"), F.explode("models").alias("_model")).join(F.broadcast(table), "_model")
    # As the output of a generator, the values are looked up once and not in every expression of a pass.
    picked = F.inline(F.array(F.struct(*[F.coalesce(F.get("_v", F.col(f"_p_{c}")), F.lit(0.0)).alias(c) for c in columns])))
    return rows.select("model_id", *kept, F.lit(1.0).alias("cases"), picked), designs, width


def combine_equal_rows(frame: DataFrame) -> DataFrame:
    """The model frame with each model's equal rows stored once, as so many ``cases``.

    Fits don't change by it. It pays where models have few predictors besides
    categories: their passes then read the combinations that occur, however
    many patients share them.
    """
    return cut_lineage(frame.groupBy(*[c for c in frame.columns if c != "cases"]).agg(F.sum("cases").alias("cases")))


def moments(frame: DataFrame, width: int, outcome: str) -> dict[str, dict]:
    """Per model: n, events, sums of x, of x among events, and of x x' (centring and aliasing)."""
    cases = F.col("cases")
    aggs = [F.sum(cases).cast("long").alias("n"), F.sum(cases * F.col(outcome)).cast("long").alias("e")]
    aggs += [F.sum(cases * F.col(f"x{i}")).alias(f"s{i}") for i in range(width)]
    aggs += [F.sum(cases * F.col(f"x{i}") * F.col(outcome)).alias(f"e{i}") for i in range(width)]
    aggs += [F.sum(cases * F.col(f"x{i}") * F.col(f"x{j}")).alias(f"q{i}_{j}") for i in range(width) for j in range(i, width)]
    out = {}
    for r in frame.groupBy("model_id").agg(*aggs).collect():
        n = r["n"]
        s = np.array([r[f"s{i}"] for i in range(width)], dtype=float)
        q = np.zeros((width, width))
        for i in range(width):
            for j in range(i, width):
                q[i, j] = q[j, i] = r[f"q{i}_{j}"]
        out[r["model_id"]] = {"n": n, "e": r["e"] or 0, "sum": s, "event_sum": np.array([r[f"e{i}"] for i in range(width)], dtype=float), "cross": q}
    return out


def _spreads(mom: dict, ncols: int) -> np.ndarray:
    """Standard deviation of each design column; 0 for the intercept.

    A coefficient times its column's spread doesn't depend on the column's unit.
    """
    n = max(mom["n"], 1)
    return np.sqrt(np.clip(np.diag(mom["cross"])[:ncols] / n - (mom["sum"][:ncols] / n) ** 2, 0, None))


def aliased_columns(mom: dict, ncols: int, intercept: bool) -> list[bool]:
    """True for design columns linearly dependent on earlier columns.

    Sequential sweep on the centred cross-product matrix (the intercept, or
    the implicit baseline hazard, absorbs the means).
    """
    n = mom["n"]
    if n == 0:
        return [False] * ncols
    mean = mom["sum"][:ncols] / n
    cov = mom["cross"][:ncols, :ncols] / n - np.outer(mean, mean)
    start = 1 if intercept else 0
    keep: list[int] = []
    out = [False] * ncols
    for j in range(start, ncols):
        v = cov[j, j]
        if keep:
            c = cov[np.ix_(keep, [j])][:, 0]
            C = cov[np.ix_(keep, keep)]
            try:
                v = v - c @ np.linalg.solve(C, c)
            except np.linalg.LinAlgError:
                v = 0.0
        scale = max(abs(cov[j, j]), 1e-300)
        if cov[j, j] <= 1e-12 * mean[j] ** 2 or v <= ALIAS_TOLERANCE * scale:
            out[j] = True
        else:
            keep.append(j)
    return out


def beta_table(spark: SparkSession, key: str, betas: dict[str, np.ndarray], width: int, extra: dict | None = None) -> DataFrame:
    rows = []
    for k, b in betas.items():
        vals = [float(v) for v in np.pad(b, (0, width - len(b)))]
        rows.append((k, *(extra[k] if extra else ()), *vals))
    extra_fields = []
    if extra:
        extra_fields = ["model_id string"]
    schema = ", ".join([f"{key} string", *extra_fields, *[f"b{i} double" for i in range(width)]])
    return spark.createDataFrame(rows, schema)


def _sym_from(r, prefix: str, width: int) -> np.ndarray:
    m = np.zeros((width, width))
    for i in range(width):
        for j in range(i, width):
            m[i, j] = m[j, i] = r[f"{prefix}{i}_{j}"] or 0.0
    return m


# --- logistic -----------------------------------------------------------------

def _logistic_pass(frame: DataFrame, table: DataFrame, key: str, width: int) -> dict[str, dict]:
    """Deviance, score and information per key at the given coefficients.

    One SQL statement over temp views, so each pass is analysed once.
    """
    spark = frame.sparkSession
    fv, tv = _view(frame, "frame"), _view(table, "coef")
    eta = " + ".join(f"f.x{i} * c.b{i}" for i in range(width))
    xs = ", ".join(f"f.x{i}" for i in range(width))
    u = ", ".join(f"sum(cases * x{i} * (y - mu)) AS u{i}" for i in range(width))
    info = ", ".join(f"sum(w * x{i} * x{k}) AS i{i}_{k}" for i in range(width) for k in range(i, width))
    sql = f"""
    WITH j AS (
      SELECT /*+ BROADCAST(c) */ c.{key} AS k, f.y, f.cases, {xs}, {eta} AS eta
      FROM {fv} f JOIN {tv} c ON f.model_id = c.model_id),
    m AS (
      SELECT *, 1.0 / (1.0 + exp(-eta)) AS mu,
             CASE WHEN eta > 0 THEN eta + log1p(exp(-eta)) ELSE log1p(exp(eta)) END AS l1pe
      FROM j),
    p AS (SELECT *, cases * mu * (1.0 - mu) AS w FROM m)
    SELECT k, sum(cases * 2.0 * (l1pe - y * eta)) AS dev, max(abs(eta)) AS max_eta, {u}, {info}
    FROM p GROUP BY k
    """
    try:
        rows = spark.sql(sql).collect()
    finally:
        _drop(spark, fv, tv)
    out = {}
    for r in rows:
        out[r["k"]] = {
            "dev": r["dev"],
            "max_eta": r["max_eta"],
            "u": np.array([r[f"u{i}"] for i in range(width)], dtype=float),
            "info": _sym_from(r, "i", width),
        }
    return out


def _view(df: DataFrame, stem: str) -> str:
    name = f"cohortline_{stem}_{uuid.uuid4().hex}"
    df.createOrReplaceTempView(name)
    return name


def _drop(spark: SparkSession, *names: str) -> None:
    for n in names:
        spark.catalog.dropTempView(n)


def fit_logistic(
    frame: DataFrame,
    designs: dict[str, Design],
    width: int,
    profile: bool = True,
    max_iter: int = 25,
    tol: float = 1e-8,
) -> dict[str, dict]:
    """Maximum-likelihood logistic fits of all models, with profile CIs."""
    spark = frame.sparkSession
    mom = moments(frame, width, "y")
    counts = {m: (v["n"], v["e"]) for m, v in mom.items()}
    res: dict[str, dict] = {}
    active: dict[str, np.ndarray] = {}
    for mid, d in designs.items():
        n, e = counts.get(mid, (0, 0))
        p = len(d.columns)
        ali = aliased_columns(mom[mid], p, True) if mid in mom else [False] * p
        res[mid] = {"n": n, "n_event": e, "aliased": ali, "status": "ok", "beta": np.full(p, np.nan), "se": np.full(p, np.nan),
                    "sums": (mom[mid]["sum"], mom[mid]["event_sum"]) if mid in mom else (np.zeros(p), np.zeros(p))}
        if n == 0 or e == 0 or e == n:
            res[mid]["status"] = "no_events"
            continue
        active[mid] = np.array([i for i in range(p) if not ali[i]])
    betas = {m: np.zeros(width) for m in active}
    dev_old = {m: None for m in active}
    running = set(active)
    for _ in range(max_iter):
        if not running:
            break
        table = beta_table(spark, "model_id", {m: betas[m] for m in running}, width)
        st = _logistic_pass(frame, table, "model_id", width)
        for m in list(running):
            s = st[m]
            a = active[m]
            dev = s["dev"]
            if dev_old[m] is not None and abs(dev - dev_old[m]) / (abs(dev) + 0.1) < tol:
                running.discard(m)
                res[m]["dev"] = dev
                res[m]["info"] = s["info"]
                continue
            dev_old[m] = dev
            try:
                step = np.linalg.solve(s["info"][np.ix_(a, a)], s["u"][a])
            except np.linalg.LinAlgError:
                res[m]["status"] = "not_converged"
                running.discard(m)
                continue
            betas[m][a] += step
            res[m]["dev"] = dev
            res[m]["info"] = s["info"]
    for m in active:
        r = res[m]
        if r["status"] != "ok":
            continue
        if m in running or not np.all(np.isfinite(betas[m])):
            r["status"] = "not_converged"
            continue
        a = active[m]
        # Final information at the converged coefficients.
        info = r["info"][np.ix_(a, a)]
        try:
            cov = np.linalg.inv(info)
        except np.linalg.LinAlgError:
            r["status"] = "not_converged"
            continue
        se = np.sqrt(np.clip(np.diag(cov), 0, None))
        r["spread"] = _spreads(mom[m], width)
        if np.any(se[1:] * r["spread"][a][1:] > 1e6) or np.max(np.abs(betas[m][a]) * r["spread"][a]) > 30:
            # Separation: coefficients drift without bound.
            r["status"] = "not_converged"
            continue
        r["beta"][a] = betas[m][a]
        r["se"][a] = se
        r["cov"] = cov
    if profile:
        _profile_logistic(frame, designs, width, res, active)
    return res


@dataclass
class _Bound:
    """Search for one end of a profile-likelihood interval.

    ``theta`` are the coefficients to try next. The end lies beyond ``inner``,
    where the deviance is still below its target, and before ``outer``, where it is above.
    """

    model: str
    place: int
    side: float
    theta: np.ndarray
    inner: float
    outer: float
    value: float | None = None
    done: bool = False

    def step(self, dev: float, score: np.ndarray, info: np.ndarray, columns: np.ndarray, estimate: float, least: float, farthest: float) -> None:
        """Take the deviance and its slopes at ``theta`` and move on."""
        at = int(np.flatnonzero(columns == self.place)[0])
        others = np.delete(np.arange(len(columns)), at)
        try:
            solved = np.linalg.solve(info[np.ix_(others, others)], np.column_stack([score[others], info[others, at]]))
        except np.linalg.LinAlgError:
            self.done = True
            return
        adjust, along = solved[:, 0], -solved[:, 1]
        gain = float(score[others] @ adjust)
        here = self.theta[self.place]
        if not math.isfinite(dev + gain):
            self.done = True
            return
        if gain > 0.5:
            # The other coefficients are far from their best values at this point: settle them first, by damped steps.
            self.theta[columns[others]] += adjust / (1 + math.sqrt(gain) / 2)
            return
        drop = max(dev - gain - least, 1e-12)
        excess = drop - PROFILE_DEVIANCE_DROP
        narrow = abs(self.outer - self.inner) < 1e-12 * abs(self.outer) if math.isfinite(self.outer) else False
        if gain < 1e-9 and (abs(excess) < 1e-8 or narrow):
            self.value, self.done = float(here), True
            return
        if gain < abs(excess):
            if excess < 0:
                self.inner = here
            else:
                self.outer = here
        # The root of the drop is nearly linear in the coefficient.
        slope = -(score[at] + score[others] @ along) / math.sqrt(drop)
        to = here + (math.sqrt(PROFILE_DEVIANCE_DROP) - math.sqrt(drop)) / slope if slope * self.side > 0 else math.inf * self.side
        if math.isfinite(self.outer):
            if not min(self.inner, self.outer) < to < max(self.inner, self.outer):
                to = (self.inner + self.outer) / 2
        elif not 0 < (to - self.inner) * self.side < 2 * abs(here - estimate):
            to = self.inner + 2 * (self.inner - estimate) if self.inner != estimate else here + (here - estimate)
        if abs(to) > farthest:
            self.done = True
            return
        self.theta[columns[others]] += adjust + along * (to - here)
        self.theta[self.place] = to


def _profile_logistic(frame, designs, width, res, active, max_iter: int = 80):
    """95% profile-likelihood bounds for every estimable coefficient.

    Each bound is searched for between points known to lie on either side of
    it; all bounds advance together, one Spark pass per step. A bound is left
    null only where the deviance never rises that far.
    """
    bounds = {}
    for m, a in active.items():
        r = res[m]
        if r["status"] != "ok":
            continue
        r["ci_low"], r["ci_high"] = np.full(len(r["beta"]), np.nan), np.full(len(r["beta"]), np.nan)
        for jj, j in enumerate(a):
            for side in (-1.0, 1.0):
                theta = np.pad(np.nan_to_num(r["beta"]), (0, width - len(r["beta"])))
                theta[a] += side * Z95 * r["cov"][:, jj] / math.sqrt(r["cov"][jj, jj])
                bounds[f"{m}\u0001{j}\u0001{int(side)}"] = _Bound(m, int(j), side, theta, r["beta"][j], math.inf * side)
    for _ in range(max_iter):
        todo = {t: b for t, b in bounds.items() if not b.done}
        if not todo:
            break
        rows = [(t, b.model, *map(float, b.theta)) for t, b in todo.items()]
        table = frame.sparkSession.createDataFrame(rows, ", ".join(["task string", "model_id string", *[f"b{i} double" for i in range(width)]]))
        passed = _logistic_pass(frame, table, "task", width)
        for t, b in todo.items():
            s, a, r = passed[t], active[b.model], res[b.model]
            # The intercept has no spread of its own; it may lie as far as the other terms' means take it.
            farthest = 1e4 / r["spread"][b.place] if r["spread"][b.place] else math.inf
            b.step(s["dev"], s["u"][a], s["info"][np.ix_(a, a)], a, r["beta"][b.place], r["dev"], farthest)
    for b in bounds.values():
        if b.value is not None:
            res[b.model]["ci_low" if b.side < 0 else "ci_high"][b.place] = b.value


# --- Cox --------------------------------------------------------------------

def cox_pass(frame: DataFrame, table: DataFrame, width: int, companions: bool = False) -> dict[str, dict]:
    """Efron log partial likelihood, score and information per model.

    With ``companions``, also the score of columns x * t, where t is the time
    at which a risk set is compared, and their information with x and among themselves.

    Per (model, time): sums of w, w x and w x x' over all rows and over the
    events, w being a row's relative risk times its cases. Risk sets are running sums from the latest time backwards within
    each range bucket plus the bucket's offset; Efron's correction expands
    each event time into its d tied terms. One SQL statement per pass.
    """
    spark = frame.sparkSession
    fv, tv = _view(frame, "frame"), _view(table, "coef")
    rng = range(width)
    pairs = [(i, k) for i in rng for k in range(i, width)]
    eta = " + ".join(f"f.x{i} * c.b{i}" for i in rng)
    xs = ", ".join(f"f.x{i}" for i in rng)
    s_terms = ["sum(w) AS s0"] + [f"sum(w * x{i}) AS s1_{i}" for i in rng] + [f"sum(w * x{i} * x{k}) AS s2_{i}_{k}" for i, k in pairs]
    e_terms = (
        ["CAST(sum(IF(event = 1, cases, 0.0)) AS BIGINT) AS d", "sum(IF(event = 1, w, 0.0)) AS e0", "sum(IF(event = 1, cases * eta, 0.0)) AS etae"]
        + [f"sum(IF(event = 1, w * x{i}, 0.0)) AS e1_{i}" for i in rng]
        + [f"sum(IF(event = 1, w * x{i} * x{k}, 0.0)) AS e2_{i}_{k}" for i, k in pairs]
        + [f"sum(IF(event = 1, cases * x{i}, 0.0)) AS xe_{i}" for i in rng]
    )
    rnames = ["0"] + [f"1_{i}" for i in rng] + [f"2_{i}_{k}" for i, k in pairs]
    local = ", ".join(f"sum(s{n}) OVER wl AS l{n}" for n in rnames)
    totals = ", ".join(f"sum(s{n}) AS t{n}" for n in rnames)
    offsets = ", ".join(f"coalesce(sum(t{n}) OVER wo, 0.0) AS o{n}" for n in rnames)
    risk = ", ".join(f"l.l{n} + o.o{n} AS r{n}" for n in rnames)
    keep = ", ".join(["l.model_id", "l.time", "l.d", "l.e0"] + [f"l.e1_{i}" for i in rng] + [f"l.e2_{i}_{k}" for i, k in pairs])
    n1 = ", ".join(f"r1_{i} - f * e1_{i} AS n1_{i}" for i in rng)
    a1 = ", ".join(f"sum(n1_{i} / den) AS a1_{i}" for i in rng)
    variance = {(i, k): f"((r2_{i}_{k} - f * e2_{i}_{k}) / den - n1_{i} * n1_{k} / (den * den))" for i, k in pairs}
    inf = ", ".join(f"sum({v}) AS i{i}_{k}" for (i, k), v in variance.items())
    ev = ", ".join(["sum(etae) AS etae"] + [f"sum(xe_{i}) AS xe_{i}" for i in rng])
    if companions:
        a1 += "".join(f", sum(time * n1_{i} / den) AS ta_{i}" for i in rng)
        inf += "".join(f", sum(time * {v}) AS j{i}_{k}, sum(time * time * {v}) AS k{i}_{k}" for (i, k), v in variance.items())
        ev += "".join(f", sum(time * xe_{i}) AS txe_{i}" for i in rng)
    sql = f"""
    WITH j AS (
      SELECT /*+ BROADCAST(c) */ f.model_id, f.time, f.event, f._scan_part, f.cases, {xs}, {eta} AS eta
      FROM {fv} f JOIN {tv} c ON f.model_id = c.model_id),
    jw AS (SELECT *, cases * exp(eta) AS w FROM j),
    pt AS (
      SELECT model_id, time, _scan_part, {", ".join(s_terms)}, {", ".join(e_terms)}
      FROM jw GROUP BY model_id, time, _scan_part),
    loc AS (
      SELECT *, {local} FROM pt
      WINDOW wl AS (PARTITION BY _scan_part, model_id ORDER BY time DESC
                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
    tot AS (SELECT _scan_part, model_id, {totals} FROM pt GROUP BY _scan_part, model_id),
    off AS (
      SELECT _scan_part, model_id, {offsets} FROM tot
      WINDOW wo AS (PARTITION BY model_id ORDER BY _scan_part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    risk AS (
      SELECT /*+ BROADCAST(o) */ {keep}, {risk}
      FROM loc l JOIN off o ON l._scan_part = o._scan_part AND l.model_id = o.model_id
      WHERE l.d > 0),
    tied AS (
      SELECT risk.*, CAST(t.l AS DOUBLE) / d AS f
      FROM risk LATERAL VIEW explode(sequence(0, d - 1)) t AS l),
    terms AS (SELECT *, r0 - f * e0 AS den, {n1} FROM tied),
    pm AS (SELECT model_id, sum(ln(den)) AS logden, {a1}, {inf} FROM terms GROUP BY model_id),
    em AS (SELECT model_id, {ev} FROM pt GROUP BY model_id)
    SELECT * FROM pm JOIN em USING (model_id)
    """
    try:
        rows = spark.sql(sql).collect()
    finally:
        _drop(spark, fv, tv)
    out = {}
    for r in rows:
        u = np.array([r[f"xe_{i}"] - r[f"a1_{i}"] for i in rng], dtype=float)
        out[r["model_id"]] = {"loglik": r["etae"] - r["logden"], "u": u, "info": _sym_from(r, "i", width)}
        if companions:
            score = np.array([r[f"txe_{i}"] - r[f"ta_{i}"] for i in rng], dtype=float)
            out[r["model_id"]] |= {"companion_score": score, "companion_cross": _sym_from(r, "j", width), "companion_info": _sym_from(r, "k", width)}
    return out


def centred(frame: DataFrame, moments: dict[str, dict], width: int) -> DataFrame:
    """The Cox frame with each model's columns less their means; the partial likelihood ignores the shift."""
    rows = [(m, *[float(v) for v in mom["sum"] / max(mom["n"], 1)]) for m, mom in moments.items()]
    table = frame.sparkSession.createDataFrame(rows, ", ".join(["model_id string", *[f"m{i} double" for i in range(width)]]))
    return frame.join(F.broadcast(table), "model_id").select(
        "model_id", "time", "event", SCAN_PART, "cases", *[(F.col(f"x{i}") - F.col(f"m{i}")).alias(f"x{i}") for i in range(width)]
    )


def fit_cox(frame: DataFrame, designs: dict[str, Design], width: int, max_iter: int = 20, eps: float = 1e-9) -> dict[str, dict]:
    """Efron-tie Cox fits of all models by Newton steps with step halving."""
    spark = frame.sparkSession
    mom = moments(frame, width, "event")
    counts = {m: (v["n"], v["e"]) for m, v in mom.items()}
    frame = centred(frame, mom, width)
    res: dict[str, dict] = {}
    active: dict[str, np.ndarray] = {}
    for mid, d in designs.items():
        n, e = counts.get(mid, (0, 0))
        p = len(d.columns)
        ali = aliased_columns(mom[mid], p, False) if mid in mom else [False] * p
        res[mid] = {"n": n, "n_event": e or 0, "aliased": ali, "status": "ok", "beta": np.full(p, np.nan), "se": np.full(p, np.nan),
                    "sums": (mom[mid]["sum"], mom[mid]["event_sum"]) if mid in mom else (np.zeros(p), np.zeros(p))}
        if n == 0 or not e:
            res[mid]["status"] = "no_events"
            continue
        active[mid] = np.array([i for i in range(p) if not ali[i]])
    betas = {m: np.zeros(width) for m in active}
    last = {}
    running = set(active)
    halvings = {m: 0 for m in active}
    for _ in range(max_iter + 1):
        if not running:
            break
        table = beta_table(spark, "model_id", {m: betas[m] for m in running}, width)
        st = cox_pass(frame, table, width)
        for m in list(running):
            s = st.get(m)
            a = active[m]
            if s is None or not math.isfinite(s["loglik"]):
                res[m]["status"] = "not_converged"
                running.discard(m)
                continue
            prev = last.get(m)
            if prev is not None and s["loglik"] < prev["loglik"] - 1e-12 * abs(prev["loglik"]) and halvings[m] < 10:
                # Likelihood fell: halve the step back towards the last point.
                halvings[m] += 1
                betas[m] = (betas[m] + prev["beta"]) / 2.0
                continue
            if prev is not None and abs(1.0 - s["loglik"] / prev["loglik"]) < eps:
                last[m] = {**s, "beta": betas[m].copy()}
                running.discard(m)
                continue
            last[m] = {**s, "beta": betas[m].copy()}
            if len(a) == 0:
                running.discard(m)
                continue
            try:
                step = np.linalg.solve(s["info"][np.ix_(a, a)], s["u"][a])
            except np.linalg.LinAlgError:
                res[m]["status"] = "not_converged"
                running.discard(m)
                continue
            betas[m] = betas[m].copy()
            betas[m][a] += step
    for m in active:
        r = res[m]
        if r["status"] != "ok":
            continue
        if m in running or m not in last:
            r["status"] = "not_converged"
            continue
        a = active[m]
        b = last[m]["beta"]
        if len(a):
            try:
                cov = np.linalg.inv(last[m]["info"][np.ix_(a, a)])
            except np.linalg.LinAlgError:
                r["status"] = "not_converged"
                continue
            se = np.sqrt(np.clip(np.diag(cov), 0, None))
            if not np.all(np.isfinite(b[a])) or np.max(np.abs(b[a]) * _spreads(mom[m], width)[a]) > 30:
                r["status"] = "not_converged"
                continue
            r["beta"][a] = b[a]
            r["se"][a] = se
        r["loglik"] = last[m]["loglik"]
    return res


def wald(beta: float, se: float) -> tuple[float, float, float]:
    """(p-value, low, high) on the coefficient scale."""
    if beta is None or se is None or not np.isfinite(beta) or not np.isfinite(se) or se <= 0:
        return (None, None, None)
    return (two_sided_normal_p(beta / se), beta - Z95 * se, beta + Z95 * se)


def _num(x):
    return None if x is None or not np.isfinite(x) else float(x)


def _ratio(x):
    """exp(x); null where x is missing or the ratio exceeds what a double holds, as in very small units."""
    return None if _num(x) is None or x > 709 else math.exp(x)


def tidy_rows(designs: dict[str, Design], res: dict[str, dict], ci: str = "wald", references: bool = True) -> list[dict]:
    """One dict per model, term and level; reference levels get their own row.

    ``n`` and ``n_event`` count the model's rows, ``level_n`` and
    ``level_events`` those of the row's level, or all for a number.
    """
    out = []
    for mid, d in designs.items():
        r = res[mid]
        whole = {"model_id": mid, "n": r["n"], "n_event": r["n_event"], "level_n": r["n"], "level_events": int(r["n_event"])}
        at_level = [
            {"level_n": round(n), "level_events": round(e)} if level is not None else {} for (_, level), n, e in zip(d.columns, *r["sums"])
        ]

        def reference(term: str, level: str) -> dict:
            others = [c for (t, _), c in zip(d.columns, at_level) if t == term]
            rest = {k: whole[k] - sum(c[k] for c in others) for k in ("level_n", "level_events")}
            empty = dict.fromkeys(("beta", "se", "ratio", "ci_low", "ci_high", "p_value"))
            return whole | rest | empty | {"term": term, "level": level, "is_reference": True, "status": r["status"]}

        waiting = dict(d.references) if references else {}
        for idx, (term, level) in enumerate(d.columns):
            if term in waiting:
                out.append(reference(term, waiting.pop(term)))
            status = r["status"]
            if status == "ok" and r["aliased"][idx]:
                status = "aliased"
            b = r["beta"][idx] if status == "ok" else None
            se = r["se"][idx] if status == "ok" else None
            p, lo, hi = wald(b, se)
            if ci == "profile" and status == "ok":
                lo, hi = (r[end][idx] if end in r else None for end in ("ci_low", "ci_high"))
            out.append(whole | at_level[idx] | {
                "term": term, "level": level, "is_reference": False, "beta": _num(b), "se": _num(se), "ratio": _ratio(b),
                "ci_low": _ratio(lo), "ci_high": _ratio(hi), "p_value": _num(p), "status": status,
            })
        # A term whose only level is the baseline has no column.
        out.extend(reference(term, level) for term, level in waiting.items())
    return out


RESULT_SCHEMA = T.StructType([
    T.StructField("model_id", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("level", T.StringType()),
    T.StructField("is_reference", T.BooleanType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("se", T.DoubleType()),
    T.StructField("ratio", T.DoubleType()),
    T.StructField("ci_low", T.DoubleType()),
    T.StructField("ci_high", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_event", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("level_n", T.LongType()),
    T.StructField("level_events", T.LongType()),
])


def results_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Tidy model results (one row per model term) as a DataFrame."""
    names = [f.name for f in RESULT_SCHEMA.fields]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in rows], RESULT_SCHEMA)
