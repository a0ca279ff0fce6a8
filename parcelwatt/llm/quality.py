"""Rule-based quality filtering: compute text metrics once and reapply policies as they change.

The audit table has one row per document with its metrics and a ``failures`` bitmask, one bit per
rule. A policy is a mask of the rules it enforces. Filter decisions and ablations read only the bitmask.

Words are delimited by ASCII whitespace. Null text is treated as empty and fails ``too_few_words``.
Rows are evaluated independently, so null ids and duplicate rows need no special handling.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from parcelwatt.llm.arrays import expand_counts, run_start_mask
from parcelwatt.llm.hashing import GOLDEN_GAMMA, hash_ngrams
from parcelwatt.llm.tables import text_bytes
from parcelwatt.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    as_bytes,
    byte_class,
    text_slices,
)

REPEAT_WINDOW = 8

# Metrics that count the bytes in a class. Each code point has exactly one non-continuation byte.
BYTE_CLASSES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_digits": byte_class(rb"[0-9]"),
    "n_upper": byte_class(rb"[A-Z]"),
    "n_letters": byte_class(rb"[A-Za-z\xC0-\xFF]"),
}
# n_echoes counts words that are identical to the preceding word.
METRIC_COLUMNS = (
    "n_words",
    *BYTE_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
    "n_insults",
)

# Default blocklist of common English insults.
INSULTS = (
    "asshole bastard bitch cretin disgusting dumb dumbass idiot idiots imbecile jerk loser losers "
    "moron morons pathetic scum scumbag stupid worthless"
).split()


@dataclass(frozen=True)
class Rule:
    """A SQL predicate on the metrics. Stored audit tables depend on ``bit``, so never reuse it for another rule."""

    bit: int
    name: str
    fails_if: str


RULES = (
    Rule(0, "too_few_words", "n_words < 20"),
    Rule(1, "repeated_phrases", "100 * n_repeat_words > 30 * n_words"),
    Rule(2, "odd_word_length", "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words"),
    Rule(3, "many_symbols", "100 * n_symbols > 25 * n_words"),
    Rule(4, "many_digits", "100 * n_digits > 40 * word_chars"),
    Rule(5, "few_letters", "100 * n_letters < 50 * word_chars"),
    Rule(6, "shouting", "100 * n_upper > 50 * n_letters"),
    Rule(7, "repeated_lines", "100 * n_dup_lines > 50 * n_lines"),
    Rule(8, "stuttering", "100 * n_echoes > 25 * n_words"),
    Rule(9, "abusive", "n_insults >= 2 AND 1000 * n_insults > 5 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """The rules a document must pass. Published versions are immutable; add a new version instead."""

    version: int
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def keeps(self, failures_col: str = "failures") -> Column:
        return col(failures_col).bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, RULES[:2])
FORM_POLICY = Policy(2, RULES[:9])
CURRENT_POLICY = Policy(3, RULES[:10])


def build_audit_table(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return ``doc_id``, ``METRIC_COLUMNS`` and ``failures`` for each row, in one pass without a shuffle.

    ``insults`` are single words, matched regardless of ASCII case or adjacent punctuation.
    """
    return _evaluate_rules(docs, col("doc_id"), rules, insults)


def apply_policy(audit_df: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it to the audit table."""
    return audit_df.withColumns(
        {"kept": policy.keeps(), "policy_version": lit(policy.version)}
    )


def filter_by_policy(
    docs: DataFrame, policy: Policy = CURRENT_POLICY, insults: Sequence[str] = INSULTS
) -> DataFrame:
    """Return the rows that pass ``policy``, unchanged. Rules are evaluated inline, so no text is shuffled."""
    return (
        _evaluate_rules(docs, struct("*").alias("row"), policy.rules, insults)
        .filter(policy.keeps())
        .select("row.*")
    )


def compute_ablations(
    audit_df: DataFrame,
    policy: Policy = CURRENT_POLICY,
    rules: tuple[Rule, ...] = RULES,
) -> DataFrame:
    """Compute each rule's impact on the corpus from a single count of the distinct failure bitmasks.

    ``n_failed`` counts documents that fail the rule. ``n_kept_with`` and ``n_kept_without`` count those
    that pass the rest of ``policy`` with and without the rule. An empty audit table yields zeros.
    """

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    def build_rule_stats(rule: Rule) -> Column:
        passes = Policy(policy.version, (rule,)).keeps()
        passes_others = Policy(
            policy.version, tuple(r for r in policy.rules if r != rule)
        ).keeps()
        return struct(
            lit(rule.name).alias("rule"),
            lit(rule in policy.rules).alias("enforced"),
            count_where(~passes).alias("n_failed"),
            count_where(passes_others & passes).alias("n_kept_with"),
            count_where(passes_others).alias("n_kept_without"),
        )

    bitmask_counts = audit_df.groupBy("failures").count()
    return bitmask_counts.agg(
        array(*map(build_rule_stats, rules)).alias("effects")
    ).select(inline("effects"))


def _evaluate_rules(
    docs: DataFrame,
    passthrough_col: Column,
    rules: tuple[Rule, ...],
    insults: Sequence[str],
) -> DataFrame:
    insult_hashes = (
        Texts.of([word.encode() for word in insults]).lower().words().hashes()
    )
    metrics_udf = arrow_udf(
        lambda texts: _compute_metrics(texts, insult_hashes),
        ", ".join(f"{name} bigint" for name in METRIC_COLUMNS),
    )
    metrics_df = docs.select(
        passthrough_col, metrics_udf(text_bytes()).alias("measured")
    )
    failure_bits = (
        shiftleft(expr(rule.fails_if).cast("bigint"), rule.bit) for rule in rules
    )
    failures = reduce(
        lambda acc, bit: acc.bitwiseOR(bit), failure_bits, lit(0).cast("bigint")
    )
    return metrics_df.select(metrics_df.columns[0], "measured.*").withColumn(
        "failures", failures
    )


def _compute_metrics(texts: pa.Array, insults: np.ndarray) -> pa.Array:
    results = []
    for row_slice in text_slices(texts):
        chunk = as_bytes(texts[row_slice])
        metrics = (
            _count_bytes(chunk)
            | _count_lines(chunk)
            | _count_words(Texts.of(chunk), insults)
        )
        results.append(
            pa.StructArray.from_arrays(
                [metrics[name] for name in METRIC_COLUMNS], METRIC_COLUMNS
            )
        )
    return pa.concat_arrays(results)


def _count_bytes(texts: list[bytes]) -> dict[str, np.ndarray]:
    histograms = np.stack(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    return {
        name: histograms @ np.frombuffer(table, np.uint8)
        for name, table in BYTE_CLASSES.items()
    }


def _count_lines(texts: list[bytes]) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    lines_by_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in texts
    )
    n_lines, n_distinct = np.array(
        [(len(lines), len(set(lines))) for lines in lines_by_text], np.int64
    ).T
    return {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}


def _count_words(texts: Texts, insults: np.ndarray) -> dict[str, np.ndarray]:
    words = texts.words()
    normalized_words = texts.lower().words(ALPHANUMERIC)
    hashes = words.hashes()
    repeats_previous = ~run_start_mask(hashes, expand_counts(words.counts)[0])
    return {
        "n_words": words.counts,
        "n_repeat_words": _count_repeats(words, hashes),
        "n_echoes": _count_marked(words, repeats_previous),
        "n_insults": _count_marked(
            normalized_words, np.isin(normalized_words.hashes(), insults)
        ),
    }


def _count_repeats(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Count the words covered by an n-gram of ``REPEAT_WINDOW`` words that repeats within the same text."""
    text_idx, ngram_idx = expand_counts(np.maximum(words.counts - REPEAT_WINDOW + 1, 0))
    starts = words.offsets[text_idx] + ngram_idx
    ngram_hashes = (
        hash_ngrams(hashes, REPEAT_WINDOW)[starts]
        + text_idx.view(np.uint64) * GOLDEN_GAMMA
    )
    _, inverse, occurrences = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = occurrences[inverse] > 1
    newly_covered = np.minimum(
        np.diff(starts[is_repeated], prepend=-REPEAT_WINDOW), REPEAT_WINDOW
    )
    return np.bincount(text_idx[is_repeated], newly_covered, len(words.counts)).astype(
        np.int64
    )


def _count_marked(words: Words, mask: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.offsets))
