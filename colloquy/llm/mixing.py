"""Document rates that bring a corpus to target shares of its domains.

A text need not belong to one domain: a naive Bayes classifier, fitted on a
table of labelled texts, gives each document a share in every domain. The rates
at which documents enter the mix then solve a least-squares problem: the tokens
expected in each domain, summed over all documents, should equal the targets, and
no rate may fall below ``least``. Projected gradient steps solve it. As the step of
a document depends only on its domain shares, the steps run over a table of
distinct rounded shares, whose size is bound by the rounding, not by the corpus.

Everything here is DataFrame operations. A null or empty text has no tokens and
the labelled table's shares. Domains that no document can belong to are left out
of the targets.
"""

from __future__ import annotations

from collections.abc import Mapping
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colloquy.session import materialize

# Words the classifier knows, and independent words that a text counts as at most.
WORDS, EVIDENCE = 2000, 30
# Steps by which domain shares are rounded while rates are fitted.
GRAIN = 100
# Gradient steps between checkpoints of the rates.
BLOCK = 20


def _words(text: Column) -> Column:
    return F.split(F.replace(F.lower(F.coalesce(text, F.lit(""))), F.lit("\n"), F.lit(" ")), " ")


def word_weights(labelled: DataFrame, domains: list[str], text_col: str = "text", domain_col: str = "domain") -> tuple[DataFrame, list[float]]:
    """``word`` and its log-likelihood in each domain, for the WORDS most frequent words; the domains' log-priors."""
    rows = labelled.where(F.col(domain_col).isin(domains)).select(F.col(domain_col).alias("domain"), F.explode(_words(F.col(text_col))).alias("word")).where("word <> ''")
    counts = [F.count_if(F.col("domain") == d) for d in domains]
    found = materialize(rows.groupBy("word").agg(F.count("*").alias("n"), F.array(*counts).alias("by_domain")).orderBy(F.col("n").desc(), "word").limit(WORDS))
    total = found.agg(*[F.coalesce(F.sum(F.col("by_domain")[i]), F.lit(0)).alias(f"d{i}") for i in range(len(domains))]).first()
    texts = {r["domain"]: r["n"] for r in labelled.groupBy(F.col(domain_col).alias("domain")).agg(F.count("*").alias("n")).collect()}
    weights = F.array(*[F.log((F.col("by_domain")[i] + 1.0) / (total[i] + WORDS)) for i in range(len(domains))])
    every = sum(texts.get(d, 0) for d in domains) + len(domains)
    return found.select("word", weights.alias("weights")), [log((texts.get(d, 0) + 1) / every) for d in domains]


def domain_shares(df: DataFrame, labelled: DataFrame, domains: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``content`` (a hash of the text), ``n_tokens`` and ``shares`` (one for each domain) of every row."""
    weights, priors = word_weights(labelled, domains)
    rows = df.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), F.xxhash64(text_col).alias("content"), _words(F.col(text_col)).alias("_words"))
    rows = rows.select("_row", "_id", "content", F.explode("_words").alias("word"))
    known = rows.join(F.broadcast(weights), "word", "left")  # at most WORDS rows
    sums = [F.coalesce(F.sum(F.col("weights")[i]), F.lit(0.0)).alias(f"s{i}") for i in range(len(domains))]
    found = known.groupBy("_row").agg(F.first("_id").alias(id_col), F.first("content").alias("content"), F.count_if(F.col("word") != "").alias("n_tokens"), F.count("weights").alias("_known"), *sums)
    scale = F.least(F.lit(1.0), F.lit(float(EVIDENCE)) / F.greatest("_known", F.lit(1)))
    scores = F.array(*[F.col(f"s{i}") * scale + prior for i, prior in enumerate(priors)])
    found = found.withColumn("_scores", scores).withColumn("_odds", F.transform("_scores", lambda s: F.exp(s - F.array_max("_scores"))))
    total = F.aggregate("_odds", F.lit(0.0), lambda a, b: a + b)
    return found.select(id_col, "content", "n_tokens", F.transform("_odds", lambda o: o / total).alias("shares"))


def rate(shares: Column, steps: list[list[float]], least: float, start: Column | None = None) -> Column:
    """The rate after ``steps`` from ``start`` (``least``); each moves against the excess of every domain and back above ``least``."""
    value = F.lit(float(least)) if start is None else start
    if not steps:
        return value
    table = F.array(*[F.array(*[F.lit(float(s)) for s in step]) for step in steps])
    return F.aggregate(table, value, lambda r, step: F.greatest(F.lit(float(least)), r - sum((shares[i] * step[i] for i in range(len(steps[0]))), F.lit(0.0))))


def fit_rates(found: DataFrame, targets: list[float], least: float = 1.0, total: float | None = None, tolerance: float = 1e-3, most_steps: int = 2000) -> list[list[float]]:
    """Projected gradient steps after which expected domain totals are within ``tolerance`` of the targets.

    ``total`` is the number of tokens in the mix; by default the smallest at which
    no domain has to give up documents. Steps also end when they no longer change the totals,
    as where no rates meet the targets; if neither happens in ``most_steps``, fitting fails.
    """
    number = len(targets)
    rounded = F.transform("shares", lambda s: F.round(s * GRAIN).cast("int"))
    mean = [(F.sum(F.col("n_tokens") * F.col("shares")[i]) / F.sum("n_tokens")).alias(f"m{i}") for i in range(number)]
    cells = found.where("n_tokens > 0").groupBy(rounded.alias("cell")).agg(F.sum("n_tokens").alias("tokens"), *mean)
    cells = materialize(cells.select("tokens", F.array(*[f"m{i}" for i in range(number)]).alias("shares"), F.lit(float(least)).alias("rate")))

    def totals(steps: list[list[float]]) -> list[float]:
        """Domain totals after ``steps`` from the rates in ``cells``."""
        rated = cells.select("tokens", "shares", rate(F.col("shares"), steps, least, F.col("rate")).alias("rate"))
        sums = [F.coalesce(F.sum(F.col("tokens") * F.col("shares")[i] * F.col("rate")), F.lit(0.0)) for i in range(number)]
        return list(rated.agg(*[s.alias(f"t{i}") for i, s in enumerate(sums)]).first())

    now = totals([])
    held = [t / least if least else t for t in now] if least else list(cells.agg(*[F.coalesce(F.sum(F.col("tokens") * F.col("shares")[i]), F.lit(0.0)).alias(f"t{i}") for i in range(number)]).first())
    present = [h > 1e-6 * (sum(held) or 1.0) and t > 0 for h, t in zip(held, targets, strict=True)]
    weight = sum(t for t, p in zip(targets, present, strict=True) if p) or 1.0
    goal = [t / weight if p else 0.0 for t, p in zip(targets, present, strict=True)]
    size = total if total is not None else max([(least or 1.0) * h / g for h, g in zip(held, goal, strict=True) if g], default=0.0)
    steps: list[list[float]] = []
    while any(p and abs(t - size * g) > tolerance * size * g for t, g, p in zip(now, goal, present, strict=True)):
        if len(steps) == most_steps:
            raise RuntimeError(f"domain totals still change and miss their targets after {most_steps} steps: {now}")
        if steps and len(steps) % BLOCK == 0:
            cells = materialize(cells.withColumn("rate", rate(F.col("shares"), steps[-BLOCK:], least, F.col("rate"))))
        # Scaled by what a domain holds, full steps never overshoot (the scaled problem has curvature 1 at most).
        steps.append([(t - size * g) / h if p else 0.0 for t, g, h, p in zip(now, goal, held, present, strict=True)])
        before, now = now, totals(steps[(len(steps) - 1) // BLOCK * BLOCK :])
        if all(abs(a - b) <= 1e-6 * (size or 1.0) for a, b in zip(before, now, strict=True)):
            break
    return steps


def mixing_rates(df: DataFrame, labelled: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text", least: float = 1.0, total: float | None = None) -> DataFrame:
    """``id_col``, content, n_tokens, shares (domain to share), rate and copies of every row.

    ``copies`` is the rate rounded up or down by a hash of id and text, so that its
    expectation is the rate. With ``least`` at 1 every document stays and rare
    domains are repeated; with 0, frequent ones lose documents instead.
    """
    domains = sorted(targets)
    found = materialize(domain_shares(df, labelled, domains, id_col, text_col))
    steps = fit_rates(found, [targets[d] for d in domains], least, total)
    found = found.withColumn("rate", rate(F.col("shares"), steps, least))
    chance = F.pmod(F.xxhash64(id_col, "content"), F.lit(1 << 20)) / float(1 << 20)
    names = F.array(*[F.lit(d) for d in domains])
    return found.select(id_col, "content", "n_tokens", F.map_from_arrays(names, "shares").alias("shares"), "rate", F.floor(F.col("rate") + chance).cast("int").alias("copies"))


def mix(df: DataFrame, labelled: DataFrame, targets: Mapping[str, float], id_col: str = "doc_id", text_col: str = "text", least: float = 1.0, total: float | None = None) -> DataFrame:
    """The rows of ``df``, each as often as its copies say."""
    rates = mixing_rates(df, labelled, targets, id_col, text_col, least, total)
    rates = rates.groupBy(F.col(id_col).alias("_id"), F.col("content").alias("_content")).agg(F.min("copies").alias("_copies"))
    same = df[id_col].eqNullSafe(rates["_id"]) & (F.xxhash64(df[text_col]) == rates["_content"])
    return df.join(rates, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.greatest("_copies", F.lit(1))))).where("_copies > 0").select(*df.columns)
