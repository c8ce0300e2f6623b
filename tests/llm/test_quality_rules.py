"""Tests for rule-based quality filtering. The low-quality text is synthetic."""

import random
from fractions import Fraction
from math import comb

import pytest

from ratewood.llm import queries
from ratewood.llm.quality_rules import calibrate_rules, max_tolerated_rejections
from ratewood.operators import joins
from ratewood.workspace import create_local_df
from tests.llm import brute_force
from tests.llm.support import (
    LABEL_SCHEMA,
    collect_by_id,
    documents,
    generate_text,
    count_shuffles_with_column,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def collect_verdicts(rules, docs):
    return collect_by_id(rules.verdicts(docs).select("doc.doc_id", "*"))


@pytest.mark.parametrize("n", [0, 1, 58, 59, 200, 1000])
def test_max_tolerated_rejections_matches_exact_binomial_bound(n):
    rate, cdf, expected = Fraction(1, 20), 0, -1
    for k in range(n + 1):
        cdf += comb(n, k) * rate**k * (1 - rate) ** (n - k)
        if cdf > Fraction(1, 20):
            break
        expected = k
    assert max_tolerated_rejections(n, 0.05, 0.05) == expected


def test_text_stats_and_base_check_work_without_labels(spark):
    half_repeated = (
        f"{generate_text(1, 20)} {generate_text(2, 40)} {generate_text(1, 20)}"
    )
    texts = [
        None,
        "",
        "a\n\n \n \na\na\r\na",
        "é\xa0語 \x0b<#>\x1c",
        "a b c d a b c",
        "x x x x",
    ]
    texts += [
        generate_text(0, 49),
        generate_text(0, 50),
        half_repeated,
        half_repeated.replace(" ", "", 30),
    ]
    texts += [
        f"{generate_text(1, 20)} {generate_text(2, 39)} {generate_text(1, 20)}",
        generate_text(3, 100_000),
    ]
    docs = documents(spark, texts)
    verdicts = collect_verdicts(
        calibrate_rules(docs, create_local_df(spark, [], LABEL_SCHEMA)), docs
    )
    for doc_id, text in enumerate(texts):
        assert tuple(
            verdicts[doc_id][name] for name in COUNT_COLUMNS
        ) == brute_force.compute_text_stats(text)
    assert [doc_id for doc_id in sorted(verdicts) if verdicts[doc_id].kept] == [
        7,
        8,
        9,
        11,
    ]


def test_false_rejection_bound_holds_per_stratum_on_unlabelled_documents(spark):
    """Good code has as many symbols as some bad prose, so each stratum needs its own cutoff."""
    rng = random.Random(0)
    texts = []
    langs = []
    good_flags = []
    for i in range(9000):
        langs.append(rng.choices(["prose", None, "tiny"], [80, 19, 1])[0])
        good_flags.append(rng.random() < (0.25 if langs[-1] is None else 0.2))
        low, high = (
            ((0, 60) if langs[-1] is None else (0, 5)) if good_flags[-1] else (20, 90)
        )
        texts.append(f"{generate_text(i, 50)} {'#' * rng.randint(low, high)}")
    docs = documents(spark, texts, lang=langs)
    labels = create_local_df(
        spark, [(i, int(good_flags[i])) for i in range(6000)], LABEL_SCHEMA
    )

    rules = calibrate_rules(docs, labels, max_false_rejection=0.1)

    verdicts = collect_verdicts(rules, docs)
    strata = collect_by_id(rules.report(), "lang")

    def rejection_rate(lang, is_good):
        doc_ids = [
            i for i in range(6000, 9000) if (langs[i], good_flags[i]) == (lang, is_good)
        ]
        return sum(not verdicts[doc_id].kept for doc_id in doc_ids) / len(doc_ids)

    assert strata.keys() == {"prose", None}
    assert strata["prose"].cutoffs.symbols < strata[None].cutoffs.symbols
    assert rejection_rate("prose", True) <= 0.1 and rejection_rate(None, True) <= 0.1
    assert (
        rejection_rate("prose", False)
        > rejection_rate(None, False)
        > 0.2
        < rejection_rate("tiny", False)
    )
    assert collect_by_id(rules.filter(docs)).keys() == {
        doc_id for doc_id in verdicts if verdicts[doc_id].kept
    }
    assert count_shuffles_with_column(rules.filter(docs), "row") == 0
    unpooled_df = calibrate_rules(docs, labels, pool_small_strata=False).verdicts(docs)
    assert unpooled_df.filter("stratum.lang = 'tiny' AND NOT kept").isEmpty()


def test_verdicts_are_unchanged_without_broadcast_joins(spark, corpus, monkeypatch):
    expected = collect_by_id(queries.rule_verdicts(spark, corpus))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    assert collect_by_id(queries.rule_verdicts(spark, corpus)) == expected


def test_query_rejects_low_quality_text_and_keeps_clean_text(
    spark, corpus, corpus_rows, corpus_labels
):
    verdicts = collect_by_id(queries.rule_verdicts(spark, corpus))
    for doc_id, row in corpus_rows.items():
        n_words, *_, n_repeats = counts = brute_force.compute_text_stats(row["text"])
        assert verdicts[doc_id][1:7] == (
            *counts,
            n_words < 50 or 100 * n_repeats > 50 * n_words,
        )
        assert not (verdicts[doc_id].base_failed and verdicts[doc_id].kept)
    eligible_ids = [
        doc_id for doc_id in corpus_labels if not verdicts[doc_id].base_failed
    ]
    assert sum(
        verdicts[doc_id].kept == corpus_labels[doc_id] for doc_id in eligible_ids
    ) >= 0.99 * len(eligible_ids)
