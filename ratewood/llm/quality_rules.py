"""Quality rules with cutoffs calibrated to guarantee a bound on the false rejection rate.

Calibration follows "Learn then Test" (Angelopoulos et al., 2021). One third of the labelled
documents is used to propose a cutoff for each rule, and looser and stricter variants of these form
a sequence of strictness levels (the ``rung`` column). The good documents in the other two thirds,
the holdout, are used to test each stratum's levels with an exact binomial bound. Levels within a
stratum use fixed-sequence testing from the loosest, with a Bonferroni correction across strata.

Spark aggregates all labelled documents into histograms, so no sampling is needed at any scale.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewood.llm.documents import (
    get_column_ddl,
    wrap_rows,
    repartition_if_few_row_groups,
    deterministic_uniform,
    text_or_empty,
)
from ratewood.llm.labels import prefilter_labelled, with_labels
from ratewood.llm.text_statistics import text_counts
from ratewood.operators.joins import look_up
from ratewood.workspace import stage, staging

# Each rule is a SQL expression over the text counts giving a ratio in [0, 1]. High values fail.
RULES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "punctuation": "try_divide(n_punctuation, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "digits": "try_divide(n_digits, word_chars)",
    "short_words": "try_divide(n_words, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}
BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# Level 0 rejects nothing, and levels above PROPOSED_STRICTNESS tighten the proposed cutoffs.
N_STRICTNESS_LEVELS = 75
PROPOSED_STRICTNESS = 25

_PROPOSAL_SHARE = 1 / 3
_N_BINS = 200

# When proposing cutoffs, the cost of rejecting a good document relative to accepting a bad one.
_FALSE_REJECTION_COST = 20


@dataclass(frozen=True)
class CalibratedRules:
    """Rules and their calibrated cutoffs, evaluated row by row without a shuffle.

    Null and empty texts have no words and fail the base check. A value equal to its cutoff passes,
    and duplicate rows get the same result.

    Attributes:
        proposed: The cutoff of each rule at `PROPOSED_STRICTNESS`.
        rungs: The strictness level (``rung``) of each ``stratum`` that has its own guarantee.
        pooled_rung: The fallback strictness level for all other strata.
    """

    rules: Mapping[str, str]
    stratum: str
    proposed: Mapping[str, float]
    rungs: DataFrame
    pooled_rung: int

    def verdicts(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc``, text counts, ``base_failed``, ``failed_rules`` and ``kept``."""
        return self._judge(docs).drop("row", "rung")

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the base check and every rule, unchanged."""
        return self._judge(docs).filter("kept").select("row.*")

    def report(self) -> DataFrame:
        """Return ``cutoffs`` and holdout ``n_good`` and ``n_rejected`` per guaranteed stratum."""
        cutoffs = F.struct(*(self._cutoff(name).alias(name) for name in self.rules))
        columns = "stratum.*", "rung", cutoffs.alias("cutoffs"), "n_good", "n_rejected"
        return self.rungs.select(*columns)

    def _cutoff(self, name: str) -> Column:
        return _cutoff(self.proposed[name], F.coalesce("rung", F.lit(self.pooled_rung)))

    def _judge(self, docs: DataFrame) -> DataFrame:
        ratios = _build_rule_ratios(self.rules)
        failed_rules = (
            F.when(ratio > self._cutoff(name), name) for name, ratio in ratios.items()
        )
        return (
            look_up(
                _with_text_counts(docs, self.stratum),
                self.rungs.select("stratum", "rung"),
                ["stratum"],
            )
            .withColumn("failed_rules", F.array_compact(F.array(*failed_rules)))
            .withColumn("kept", F.expr("NOT base_failed AND size(failed_rules) = 0"))
        )


def calibrate_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
    pool_small_strata: bool = True,
    rules: Mapping[str, str] = RULES,
) -> CalibratedRules:
    """Calibrate the rule cutoffs for each stratum from the labelled documents.

    With probability ``1 - error_level``, the rules together reject at most ``max_false_rejection``
    of the good documents that pass the base check, simultaneously in all reported strata.

    Duplicate rows count once, and a null stratum is treated as its own stratum. If there are too
    few labels for any guarantee, no rule rejects anything. Other columns are ignored.

    Args:
        labels: ``doc_id`` and ``quality``, which is 1 for good and 0 for bad documents.
        pool_small_strata: How to handle strata with too few labels for their own guarantee. If
            true, they use the cutoffs guaranteed for all strata pooled together; otherwise no rule
            applies to them.
    """
    counts = _with_text_counts(prefilter_labelled(docs, labels), stratum).drop("row")
    ratios = _build_rule_ratios(rules)
    with staging(docs.sparkSession) as stage_temp:
        labelled = stage_temp(
            with_labels(counts.filter("NOT base_failed"), labels).distinct()
        )
        # Split on the text hash so that duplicate texts cannot leak into the holdout.
        in_proposal_split = deterministic_uniform("doc.text_hash") < _PROPOSAL_SHARE
        proposed = _propose_cutoffs(labelled.filter(in_proposal_split), ratios)
        first_rejecting = _first_rejecting_strictness(ratios, proposed).alias(
            "first_rung"
        )
        holdout = stage_temp(
            labelled.filter(~in_proposal_split)
            .groupBy("stratum", "good", first_rejecting)
            .count()
        )
        stratum_strictness, pooled_strictness = _calibrate_strictness(
            holdout, max_false_rejection, error_level
        )
    return CalibratedRules(
        rules,
        stratum,
        proposed,
        stratum_strictness,
        pooled_strictness if pool_small_strata else 0,
    )


def max_tolerated_rejections(n_good: int, rate: float, level: float) -> int:
    """Return the most rejections out of ``n_good`` that certify a true rate below ``rate``, or -1.

    This is the largest k with P(Binomial(n_good, rate) <= k) <= level, so the one-sided
    Clopper-Pearson bound for k is at most ``rate``.
    """
    k = np.arange(min(math.ceil(n_good * rate), n_good))
    log_ratios = np.log((n_good - k) / (k + 1) * rate / (1 - rate))
    log_pmf = n_good * math.log1p(-rate) + np.r_[0.0, np.cumsum(log_ratios)]
    return int(np.sum(np.logaddexp.accumulate(log_pmf) <= math.log(level))) - 1


def _with_text_counts(docs: DataFrame, stratum: str) -> DataFrame:
    """Apply `wrap_rows` and add ``stratum``, the text counts and ``base_failed``."""
    rows = wrap_rows(docs).select(
        "*", F.struct(F.col("row")[stratum].alias(stratum)).alias("stratum")
    )
    with_counts = repartition_if_few_row_groups(rows).withColumn(
        "counts", text_counts(text_or_empty("row.text"))
    )
    return with_counts.select(*rows.columns, "counts.*").withColumn(
        "base_failed", F.expr(BASE_FAILURE_CONDITION)
    )


def _build_rule_ratios(rules: Mapping[str, str]) -> dict[str, Column]:
    return {name: F.coalesce(F.expr(rule), F.lit(0.0)) for name, rule in rules.items()}


def _cutoff(proposed: float, strictness: Column) -> Column:
    """Return the cutoff, which decays geometrically from 1 at level 0 through the proposed value."""
    return proposed ** (strictness / PROPOSED_STRICTNESS)


def _propose_cutoffs(
    labelled: DataFrame, ratios: Mapping[str, Column]
) -> dict[str, float]:
    """Return each rule's highest-gain cutoff (the median on ties), or 1 if no gain is positive."""
    bins = F.array(
        *(F.ceil(F.least(ratio, F.lit(1.0)) * _N_BINS) for ratio in ratios.values())
    )
    gain = F.when(F.col("good"), -_FALSE_REJECTION_COST).otherwise(1)
    binned = labelled.select(
        F.posexplode(bins).alias("rule_no", "bin"), gain.alias("gain")
    )
    gains = np.zeros((len(ratios), _N_BINS + 1))
    for rule_no, bin_no, bin_gain in (
        binned.groupBy("rule_no", "bin").sum("gain").collect()
    ):
        gains[rule_no, 1 : max(bin_no, 0)] += bin_gain
    best_bins = [
        np.flatnonzero(row == row.max()) if row.max() > 0 else [_N_BINS]
        for row in gains
    ]
    return {
        name: float(tied[len(tied) // 2] / _N_BINS)
        for name, tied in zip(ratios, best_bins)
    }


def _first_rejecting_strictness(
    ratios: Mapping[str, Column], proposed: Mapping[str, float]
) -> Column:
    """Return the lowest strictness level that rejects a document.

    The levels are nested, so this equals the number of levels the document passes.
    """

    def passes_all_rules(strictness: Column) -> Column:
        checks = (
            ratio <= _cutoff(proposed[name], strictness)
            for name, ratio in ratios.items()
        )
        return F.array_min(F.array(F.lit(True), *checks))

    return F.size(
        F.filter(F.sequence(F.lit(0), F.lit(N_STRICTNESS_LEVELS)), passes_all_rules)
    )


def _calibrate_strictness(
    holdout: DataFrame, rate: float, error_level: float
) -> tuple[DataFrame, int]:
    """Return the strictness level of each stratum with enough labels, and the pooled level."""
    sizes = (
        holdout.filter("good").groupBy("stratum").agg(F.sum("count").alias("n_good"))
    )
    # Skip strata too small to pass the test even with zero rejections.
    testable = sizes.filter(
        F.col("n_good") >= math.log(error_level) / math.log1p(-rate)
    )
    choose_strictness = partial(
        _choose_strictness, rate=rate, level=error_level / (testable.count() + 1)
    )

    def calibrate_stratum(histogram: pa.Table) -> pa.Table:
        result = {name: [value] for name, value in choose_strictness(histogram).items()}
        return pa.table({"stratum": histogram["stratum"][:1], **result})

    schema = (
        f"{get_column_ddl(holdout, 'stratum')}, rung long, n_good long, n_rejected long"
    )
    by_stratum = holdout.join(testable, "stratum", "left_semi").groupBy("stratum")
    stratum_strictness = stage(
        by_stratum.applyInArrow(calibrate_stratum, schema).filter("rung >= 0")
    )
    pooled = holdout.groupBy("good", "first_rung").agg(F.sum("count").alias("count"))
    return stratum_strictness, max(choose_strictness(pooled.toArrow())["rung"], 0)


def _choose_strictness(
    histogram: pa.Table, rate: float, level: float
) -> dict[str, int]:
    """Choose the certified strictness with the fewest errors (the median on ties), or -1 if none."""
    is_good, first_rejecting, n_docs = (
        histogram[n].to_numpy() for n in ("good", "first_rung", "count")
    )
    true_rejections, false_rejections = (
        np.cumsum(
            np.bincount(first_rejecting[mask], n_docs[mask], N_STRICTNESS_LEVELS + 2)
        ).astype(np.int64)
        for mask in (~is_good, is_good)
    )
    n_good = int(false_rejections[-1])
    n_certified = np.sum(
        false_rejections[:-1] <= max_tolerated_rejections(n_good, rate, level)
    )
    if not n_certified:
        return {"rung": -1, "n_good": n_good, "n_rejected": 0}
    gains = (true_rejections - false_rejections)[:n_certified]
    best_levels = np.flatnonzero(gains == gains.max())
    strictness = int(best_levels[len(best_levels) // 2])
    return {
        "rung": strictness,
        "n_good": n_good,
        "n_rejected": int(false_rejections[strictness]),
    }
