"""Quality rules as a short-circuit cascade, in DataFrame functions only.

A document is kept if no rule rejects it. Rules are tried in turn until one does, so their order decides the work but
never the verdict. The order comes from a sample: most rejections per second first.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions.text import evaluate_once
from quaywatch.llm.columns import sanitize_text
from quaywatch.llm.quality import measures
from quaywatch.llm.sampling import bounded_sample
from quaywatch.sources.workspace import cached

Measure = Callable[[Column, Column], Column]

_LOG = logging.getLogger(__name__)

# Differences in time below this are noise.
_MIN_TIMING_SECONDS = 0.005
_MAX_SAMPLED_BYTES = 256 * 1024


@dataclass(frozen=True)
class Rule:
    """``measure`` maps a text and its words to a number; ``rejects`` judges that number, given the count of words."""

    name: str
    measure: Measure
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class RuleProfile:
    """How many documents of a sample a rule rejected on its own, and how long that took."""

    rule: Rule
    rejected: int
    seconds: float


BASE_RULES = (
    Rule("too_few_words", measures.n_words, lambda count, _: count < 20),
    Rule(
        "repeated_passages",
        measures.n_repeat_words,
        lambda count, words: 100 * count > 30 * words,
    ),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", measures.n_symbols, lambda count, words: 100 * count > 25 * words),
    Rule(
        "shouting",
        measures.n_shouted_words,
        lambda count, words: 100 * count > 40 * words,
    ),
    Rule(
        "stuttering", measures.n_stutters, lambda count, words: 100 * count > 40 * words
    ),
    Rule(
        "repeated_short_lines",
        measures.n_dup_lines,
        lambda count, words: 100 * count > 15 * words,
    ),
    Rule(
        "odd_word_length",
        measures.word_chars,
        lambda count, words: ~count.between(2 * words, 20 * words),
    ),
)
REPORTED_MEASURES = (
    measures.n_words,
    measures.word_chars,
    measures.n_symbols,
    measures.n_dup_lines,
    measures.n_repeat_words,
)


def _any_rule_rejects(
    rules: Sequence[Rule], words: Column, measured: Mapping[Measure, Column]
) -> Column:
    """Nested CASE expressions, which compute a rule's measure only if all earlier rules have passed."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        value = (
            measured[rule.measure]
            if rule.measure in measured
            else rule.measure(sanitize_text(), words)
        )
        verdict = F.when(
            rule.rejects(value.cast("double"), F.size(words).cast("long")), True
        ).otherwise(verdict)
    return verdict


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Whether the column ``text`` passes the rules, tried in the given order."""
    return evaluate_once(
        measures.extract_words(sanitize_text()),
        lambda words: ~_any_rule_rejects(rules, words, {}),
    )


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_size: int = 500
) -> list[RuleProfile]:
    """Run each rule alone on at most ``sample_size`` documents. Splitting words, which all share, is not counted.

    Huge documents are left out of the sample, since one of them would decide all the timings.
    """
    drawn = bounded_sample(docs.select("doc_id", "text"), sample_size)
    with cached(
        drawn.filter(F.octet_length(sanitize_text()) <= _MAX_SAMPLED_BYTES)
    ) as sample:

        def trial(*tried: Rule) -> tuple[int, float]:
            rejections = sample.select(F.count_if(~passes_rules(tried)))
            started = time.perf_counter()
            return rejections.first()[0], time.perf_counter() - started

        # The first of these also fills the cache.
        shared_seconds = min(trial()[1] for _ in range(2))
        trials = {rule: trial(rule) for rule in rules}
    return [
        RuleProfile(rule, rejected, max(seconds - shared_seconds, _MIN_TIMING_SECONDS))
        for rule, (rejected, seconds) in trials.items()
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Rules by rejections per second. Each is credited half a rejection, so those without any go cheapest first."""
    ordered = sorted(
        profiles, key=lambda profile: -(profile.rejected + 0.5) / profile.seconds
    )
    for profile in ordered:
        _LOG.info(
            "%s rejects %d sampled documents in %.3f s",
            profile.rule.name,
            profile.rejected,
            profile.seconds,
        )
    return [profile.rule for profile in ordered]


def quality_report(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 500
) -> DataFrame:
    """Per document: ``doc_id``, the ``REPORTED`` measures, ``base_failed`` (by ``BASE_RULES``) and ``kept``.

    Null, empty and blank texts have no words, measure 0 throughout and fail the base rules; long ones are measured
    whole. A value exactly at a rule's limit passes. Every row is judged on its own, whatever its id, and no rows give
    no rows. Other columns are ignored.
    """
    cascade = order_rules_by_efficiency(profile_rules(docs, rules, sample_size))

    def report(words: Column) -> Column:
        def with_verdicts(counts: Column) -> Column:
            measured = {
                measure: counts[measure.__name__] for measure in REPORTED_MEASURES
            }
            return F.struct(
                *(count.alias(measure.__name__) for measure, count in measured.items()),
                _any_rule_rejects(BASE_RULES, words, measured).alias("base_failed"),
                (~_any_rule_rejects(cascade, words, measured)).alias("kept"),
            )

        counts = (
            measure(sanitize_text(), words).cast("long").alias(measure.__name__)
            for measure in REPORTED_MEASURES
        )
        return evaluate_once(F.struct(*counts), with_verdicts)

    # A generator keeps later filters from computing the report a second time.
    return docs.select(
        "doc_id",
        F.inline(F.transform(F.array(measures.extract_words(sanitize_text())), report)),
    )


def drop_rejected(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 500
) -> DataFrame:
    """The rows that :func:`quality_report` marks as kept, with all their columns unchanged. Nothing is shuffled."""
    return docs.filter(
        passes_rules(order_rules_by_efficiency(profile_rules(docs, rules, sample_size)))
    )
