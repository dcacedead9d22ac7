import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quaywatch.llm.quality import measures
from quaywatch.llm.quality.rules import (
    RULES,
    Rule,
    RuleProfile,
    order_rules_by_efficiency,
    drop_rejected,
    passes_rules,
    profile_rules,
    quality_report,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    split_on_ascii_whitespace,
    create_documents_df,
    generate_text,
)
from tests.support import collect_by_key, get_physical_plan


def brute_force(text: str | None) -> tuple:
    words = split_on_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if split_on_ascii_whitespace(line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_metrics_match_brute_force_without_python_udfs_or_shuffle(spark):
    rng = random.Random(3)
    fragments = ["a ", "a ", "a ", "b\n", "\n", " \n", "a\r\n", "#é|\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(120)),
        "a " * 8,
        "a " * 9,
    ]
    texts.append(
        " ".join(
            [
                generate_text(1, 30_000),
                generate_text(2, 50),
                generate_text(3, 30_000),
                generate_text(2, 50),
            ]
        )
    )
    report_df = quality_report(create_documents_df(spark, texts))
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    assert collect_by_key(report_df, "doc_id", *columns) == dict(
        enumerate(map(brute_force, texts))
    )
    assert report_df.where("base_failed AND kept").isEmpty()
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(report_df))


def test_rules_reject_violations_and_accept_boundary_values(spark):
    unique_words = [f"word{i}" for i in range(100)]
    valid_texts = [
        generate_text(1, 200),
        " ".join(unique_words[:20]),
        " ".join(unique_words[:85] + unique_words[:15]),
    ]
    invalid_texts = [
        " ".join(unique_words[:19]),
        " ".join(unique_words[:84] + unique_words[:15]),
        " | ".join(unique_words),
        generate_text(2, 200).upper(),
        " ".join(sorted(unique_words * 2)),
        "\nhome\n".join(unique_words),
        " ".join(word * 9 for word in unique_words),
    ]
    docs_df = create_documents_df(spark, valid_texts + invalid_texts)
    assert collect_by_key(quality_report(docs_df), "doc_id", "kept") == dict(
        enumerate([True] * 3 + [False] * 7)
    )
    assert collect_by_key(drop_rejected(docs_df), "doc_id", "text") == dict(
        enumerate(valid_texts)
    )
    assert [profile.rejected for profile in profile_rules(docs_df, RULES)] == [1] * 7
    assert docs_df.where(passes_rules(RULES[::-1])).count() == 3


def test_rules_are_ordered_by_rejections_per_second():
    rule_stats = [(50, 10.0), (10, 0.1), (0, 1.0), (0, 0.5), (30, 0.2)]
    profiles = [RuleProfile(rule, *stats) for rule, stats in zip(RULES, rule_stats)]
    assert [RULES.index(rule) for rule in order_rules_by_efficiency(profiles)] == [
        4,
        1,
        0,
        3,
        2,
    ]


def test_rule_evaluation_short_circuits_after_first_rejection(spark):
    raising_rule = Rule(
        "tripwire",
        lambda text, words: F.raise_error(text).cast("int"),
        lambda value, _: value > 0,
    )
    min_words_rule = Rule("short", measures.n_words, lambda count, _: count < 3)
    assert (
        create_documents_df(spark, ["one", None])
        .repartition(2)
        .where(passes_rules([min_words_rule, raising_rule]))
        .count()
        == 0
    )
