"""Tests for quality rules, checked against a pure-Python reference. Low-quality texts are synthetic."""

import random

import pytest

from roadflow.llm.quality import Rule, drop_low_quality, evaluate_quality
from tests.compare import assert_same_rows, collect_rows
from tests.llm import brute_force
from tests.llm.samples import (
    assert_extra_columns_preserved,
    make_documents_df,
    make_edge_case_rows,
    generate_prose,
)


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "# "], [9, 3, 2, 1], k=n))
        for n in range(90)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate(repetitive_texts),
        (1, generate_prose(4, 20_000) * 2),
    ]
    for row in evaluate_quality(make_documents_df(spark, rows)).toArrow().to_pylist():
        assert row.items() >= brute_force.quality_counts(row["text"]).items()


def test_low_quality_texts_fail_expected_rule_and_prose_passes(spark):
    words = generate_prose(5, 60).split()
    failing_text_by_rule = {
        "too_short": " ".join(words[:19]),
        "repeated_words": " ".join(words + words[:12]),
        "word_length": " ".join(word if len(word) < 5 else word * 5 for word in words),
        "symbols": " | ".join(words),
        "stop_words": " ".join(f"{word}x" for word in words),
        "echoes": " ".join(f"{word} {word}" for word in words),
        "exclamations": " wow! ".join(words),
        "repeated_lines": " ".join(words) + "\nmenu\nhome" * 3,
        "bullet_lines": "- " + " ".join(words),
        "ellipsis_lines": " ".join(words) + "...",
    }
    docs = make_documents_df(
        spark,
        enumerate(
            [
                *failing_text_by_rule.values(),
                " ".join(words[:20]),
                generate_prose(6, 5_000),
                None,
            ]
        ),
    )
    results = sorted(
        collect_rows(evaluate_quality(docs).select("doc_id", "failed_rules", "kept"))
    )
    assert [failed_rules for _, failed_rules, _ in results] == [
        *([name] for name in failing_text_by_rule),
        [],
        [],
        ["too_short"],
    ]
    expected_ids = [(doc_id,) for doc_id, _, is_kept in results if is_kept]
    assert_same_rows(
        collect_rows(drop_low_quality(docs).select("doc_id")), expected_ids
    )


def test_ratio_threshold_is_inclusive(spark):
    texts = [
        " ".join(map(str, [*range(15), *range(100, 100 + n), *range(15)]))
        for n in (70, 69)
    ]
    rules = [Rule("repeats", "n_repeat_words", per="n_words", at_most=0.3)]
    assert collect_rows(
        drop_low_quality(make_documents_df(spark, enumerate(texts)), rules)
    ) == [(0, texts[0])]
    with pytest.raises(ValueError, match="unknown counts"):
        Rule("typo", "n_wrods")


def test_preserves_columns_handles_empty_input_and_avoids_shuffles_and_udfs(
    spark, tiny_dir
):
    evaluated = evaluate_quality(
        make_documents_df(spark, [(1, "a")], "counts", "a.b", "kept")
    )
    assert_extra_columns_preserved(evaluated, "counts", "a.b")
    assert evaluated.first().kept is False
    assert evaluate_quality(make_documents_df(spark, [])).isEmpty()
    plan = evaluate_quality(
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
    )._jdf.queryExecution()
    assert not any(
        node in plan.executedPlan().toString() for node in ("Exchange", "Python")
    )
