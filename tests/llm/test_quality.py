"""Tests for text metrics against naive counts, and for cascade ordering and short-circuiting."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from paykiln.llm import queries, queries_sql
from paykiln.llm.quality import (
    RULES,
    QualityRule,
    apply_cascade,
    first_rejections,
    order_rules,
    plan_cascade,
)
from paykiln.llm.text_measures import METRIC_NAMES, Measures
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    edge_case_text,
    documents,
    build_edge_case_rows,
    generate_text,
)

repetitive_text = st.lists(
    st.sampled_from(["a b c ", "a ", "b\n", "\n \n", "#"]), max_size=40
)


def expected_counts(text: str) -> dict[str, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "n_distinct_words": len(set(words)),
        "n_letters": sum(map(str.isalpha, text)),
        "n_capitals": sum(map(str.isupper, text)),
    }


@given(st.lists(edge_case_text | repetitive_text.map("".join), min_size=1, max_size=6))
def test_metrics_match_reference_counts(texts):
    metrics = Measures(pa.array(texts))
    for name in METRIC_NAMES:
        assert getattr(metrics, name).tolist() == [
            expected_counts(text)[name] for text in texts
        ]


def test_each_rule_rejects_its_low_quality_example():
    words = [
        word + letter
        for word in ("tere", "onan", "inhe")
        for letter in "abcdefghijklmnop"
    ]
    clean_text = " ".join(words)
    # Synthetic texts with deliberate defects, keyed by the rule expected to reject them.
    texts = {
        None: clean_text,
        "too_short": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:9]),
        "many_symbols": clean_text + " #*$%&",
        "repeated_lines": clean_text + "\nhome\nhome\nhome\nhome",
        "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
        "long_words": " ".join(word * 3 for word in words),
        "few_letters": " ".join(map(str, range(100, 140))),
        "mostly_capitals": clean_text.upper(),
        "few_different_words": " ".join(random.Random(1).choices(words[:9], k=100)),
    }
    metrics = Measures(pa.array([*texts.values(), " ".join(words[:20])]))
    assert first_rejections(metrics, RULES).to_pylist() == [*texts, None]


def test_later_rules_skip_already_rejected_texts():
    input_counts = []

    def make_min_words_rule(min_words: int) -> QualityRule:
        return QualityRule(
            f"below {min_words}",
            lambda m: input_counts.append(len(m)) or m.n_words < min_words,
        )

    metrics = Measures(pa.array(["a", "a b c", "a b", "a"]))
    reasons = first_rejections(
        metrics,
        [
            make_min_words_rule(2),
            make_min_words_rule(3),
            make_min_words_rule(9),
            make_min_words_rule(10),
        ],
    )
    assert reasons.to_pylist() == ["below 2", "below 9", "below 3", "below 2"]
    assert input_counts == [4, 2, 1]


def test_orders_rules_by_marginal_rejections_per_cost():
    rules = [QualityRule(name, None) for name in ("dear", "cheap", "covered", "idle")]
    rejection_mask_counts = {0b0001: 50, 0b0110: 20, 0b0010: 10, 0: 20}
    steps = order_rules(rules, [10.0, 1.0, 1.0, 0.1], rejection_mask_counts)
    assert [step.rule.name for step in steps] == ["cheap", "dear", "idle", "covered"]
    assert [step.selectivity for step in steps] == pytest.approx([0.3, 50 / 70, 0, 0])


def test_sampled_plan_runs_cheap_selective_rule_first(spark):
    rng = random.Random(10)
    docs_df = documents(
        spark, [(n, generate_text(rng, 400 if n % 2 else 5)) for n in range(1000)]
    )
    costly_rule = QualityRule(
        "costly", lambda m: (m.n_repeat_words + m.n_letters + m.n_dup_lines) % 4 == 0
    )
    cheap_rule = QualityRule("cheap", lambda m: m.word_chars < 99)
    steps = plan_cascade(docs_df, [costly_rule, cheap_rule], sample_rows=400)
    assert steps[0].rule.name == "cheap" and 0 < steps[0].cost < steps[1].cost
    assert steps[0].selectivity == pytest.approx(0.5, abs=0.1)


def test_edge_case_results_are_independent_of_rule_order(spark):
    rows = build_edge_case_rows()
    docs_df, expected = documents(spark, rows), []
    for doc_id, text in rows:
        doc_metrics = Measures(pa.array([text or ""]))
        passes_all_rules = not any(rule.rejects(doc_metrics)[0] for rule in RULES)
        expected.append(
            (doc_id, *expected_counts(text or "").values(), passes_all_rules, "extra")
        )
    steps = plan_cascade(docs_df)
    for ordered_steps in (steps, steps[::-1]):
        result_df = apply_cascade(docs_df, ordered_steps, METRIC_NAMES)
        assert_rows_equal(
            result_df.select("doc_id", *METRIC_NAMES, "kept", "score"), expected
        )


def test_empty_table_preserves_rule_order(spark):
    steps = plan_cascade(documents(spark, []))
    assert tuple(step.rule for step in steps) == RULES
    assert apply_cascade(documents(spark, []), steps).collect() == []


def test_quality_counts_match_sql(spark, small_dir):
    result_df = queries.quality_filter_results(spark, small_dir)
    assert_matches_sql(result_df.drop("kept"), queries_sql.QUALITY_COUNTS, small_dir)


def test_filter_results_agree_with_quality_labels(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    labels_df = queries.read_table(spark, data_dir, "labels")
    result_pdf = (
        queries.quality_filter_results(spark, data_dir)
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert not result_pdf[result_pdf.base_failed].kept.any()
    base_passed_pdf = result_pdf[~result_pdf.base_failed]
    assert (base_passed_pdf.kept == (base_passed_pdf.quality == 1)).mean() > 0.98
