"""Hierarchical empirical Bayes priors for a document's score, based on the rest of its site.

The model nests documents within paths and paths within hosts, which vary around the corpus mean.
The three variance components are estimated from the corpus by the method of moments. They control
the amount of shrinkage: a host or path with few documents is shrunk towards its parent level.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldtally.operators.joins import lookup_join
from fieldtally.workspace import materialize

_MIN_DOCUMENT_VARIANCE = 1e-3


@dataclass(frozen=True)
class VarianceComponents:
    """The corpus mean and the variance contributed by each level of the hierarchy."""

    mean: float = 0.5
    host: float = 0.0
    path: float = 0.0
    document: float = _MIN_DOCUMENT_VARIANCE

    def evidence(self, count: Column, total: Column) -> tuple[Column, Column]:
        """Return a path's precision as an estimate of its host mean, and its weighted residual."""
        variance = count * self.path + self.document
        return count / variance, (total - count * self.mean) / variance


def with_site_priors(df: DataFrame) -> DataFrame:
    """Add ``global_prior``, ``host_prior`` and ``path_prior``: posterior means of ``text_score``.

    The host and path priors are leave-one-out, to avoid double-counting a row's own score.
    Null scores are ignored. ``df`` is read more than once.
    """
    score = F.col("text_score")
    path_stats = materialize(
        df.groupBy("host", "path").agg(
            F.count(score).cast("double").alias("n"),
            F.sum(F.zeroifnull(score)).alias("total"),
            F.sum(F.zeroifnull(score * score)).alias("squares"),
        )
    )
    components = estimate_variance_components(path_stats)
    precision, residual = components.evidence(F.col("n"), F.col("total"))
    host_stats = path_stats.groupBy("host").agg(
        F.sum(precision).alias("host_precision"), F.sum(residual).alias("host_excess")
    )
    site_stats = materialize(
        lookup_join(path_stats.drop("squares"), host_stats, ["host"])
    )

    loo_precision, loo_residual = components.evidence(
        F.col("n") - score.isNotNull().cast("int"), F.col("total") - F.zeroifnull(score)
    )
    host_precision = F.col("host_precision") - precision + loo_precision
    host_residual = F.col("host_excess") - residual + loo_residual
    host_effect = (
        components.host * host_residual / (1 + components.host * host_precision)
    )
    path_effect = components.path * (loo_residual - loo_precision * host_effect)
    return lookup_join(df, site_stats, ["host", "path"]).select(
        *df.columns,
        F.lit(components.mean).alias("global_prior"),
        (components.mean + host_effect).alias("host_prior"),
        (components.mean + host_effect + path_effect).alias("path_prior"),
    )


def estimate_variance_components(path_stats: DataFrame) -> VarianceComponents:
    """Fit a nested ANOVA from the per-path score statistics ``n``, ``total`` and ``squares``."""
    host_stats = path_stats.filter("n > 0").groupBy("host")
    host_stats = host_stats.agg(
        F.expr("count(*) AS paths"),
        F.expr("sum(n) AS docs"),
        F.expr("sum(total) AS scores"),
        F.expr("sum(squares) AS by_doc"),
        F.expr("sum(total * total / n) AS by_path"),
        F.expr("sum(n * n) AS path_pairs"),
    )
    sums = host_stats.agg(
        *(F.sum(name).alias(name) for name in host_stats.columns[1:]),
        F.expr("count(*) AS hosts"),
        F.expr("sum(scores * scores / docs) AS by_host"),
        F.expr("sum(docs * docs) AS host_pairs"),
        F.expr("sum(path_pairs / docs) AS path_sizes"),
    ).first()
    if not sums.hosts:
        return VarianceComponents()

    def estimate_variance(residual_ss: float, dof: float) -> float:
        return max(residual_ss, 0.0) / dof if dof > 0.5 else 0.0

    # If no path has multiple documents, document variance can only be estimated at a higher level.
    levels = ((sums.by_path, sums.paths), (sums.by_host, sums.hosts))
    grand_mean_ss = sums.scores**2 / sums.docs
    explained_ss, num_groups = next(
        (level for level in levels if level[1] < sums.docs), (grand_mean_ss, 1)
    )
    doc_var = estimate_variance(sums.by_doc - explained_ss, sums.docs - num_groups)
    path_var = estimate_variance(
        sums.by_path - sums.by_host - (sums.paths - sums.hosts) * doc_var,
        sums.docs - sums.path_sizes,
    )
    path_contribution = (sums.path_sizes - sums.path_pairs / sums.docs) * path_var
    host_var = estimate_variance(
        sums.by_host - grand_mean_ss - (sums.hosts - 1) * doc_var - path_contribution,
        sums.docs - sums.host_pairs / sums.docs,
    )
    return VarianceComponents(
        sums.scores / sums.docs,
        host_var,
        path_var,
        max(doc_var, _MIN_DOCUMENT_VARIANCE),
    )
