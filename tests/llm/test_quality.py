import re
from collections import Counter

from parcelwatt.llm import quality
from tests.llm.corpus import edge_case_rows, documents, generate_text
from tests.support import assert_same_rows, make_df, tuples

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_WORDS = [f"{a}{b}ing" for a in "bcdfghjk" for b in "aeiou"]


def reference_quality_metrics(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    repeated_positions = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(8)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_reference(spark):
    phrase = generate_text(1, 8)
    texts = [
        phrase,
        phrase,
        f"{phrase} x {phrase}",
        "a " * 8,
        "a " * 9,
        "a\n\n \n \na\na \n<b>#",
    ]
    rows = [
        *enumerate(
            texts + [generate_text(seed, 400, vocabulary=3) for seed in range(20)]
        ),
        *edge_case_rows(),
    ]
    audit_df = quality.build_audit_table(documents(spark, rows))
    assert_same_rows(
        tuples(audit_df, "doc_id", *METRIC_COLUMNS),
        [(doc_id, *reference_quality_metrics(text)) for doc_id, text in rows],
    )


def test_each_rule_sets_its_own_bit(spark):
    # Synthetic low-quality and abusive texts written for this test.
    examples = {
        "too_few_words": " ".join(CLEAN_WORDS[:19]),
        "repeated_phrases": " ".join(CLEAN_WORDS + CLEAN_WORDS[:8]),
        "odd_word_length": " ".join(word * 4 for word in CLEAN_WORDS),
        "many_symbols": "# ".join(CLEAN_WORDS),
        "many_digits": "1234 ".join(CLEAN_WORDS),
        "few_letters": "------ ".join(CLEAN_WORDS),
        "shouting": " ".join(CLEAN_WORDS).upper(),
        "repeated_lines": " ".join(CLEAN_WORDS) + "\nmore" * 5,
        "stuttering": " ".join(sorted(CLEAN_WORDS * 2)),
        "abusive": " ".join(CLEAN_WORDS) + " Stupid idiot!",
    }
    rows = [
        (0, " ".join(CLEAN_WORDS[:20])),
        *((1 << rule.bit, examples[rule.name]) for rule in quality.RULES),
    ]
    audit_df = quality.build_audit_table(documents(spark, rows))
    assert all(
        doc_id == failures
        for doc_id, failures in tuples(audit_df, "doc_id", "failures")
    )
    assert tuples(
        quality.apply_policy(audit_df).filter("kept"), "doc_id", "policy_version"
    ) == [(0, 3)]
    assert tuples(
        quality.apply_policy(audit_df, quality.FORM_POLICY).filter("kept"), "doc_id"
    ) == [(0,), (512,)]


def test_accepts_custom_insult_list(spark):
    audit_df = quality.build_audit_table(
        documents(spark, [(1, "Tölpel! tölpelhaft, (TölPEL) idiot")]),
        insults=["Tölpel"],
    )
    assert tuples(audit_df, "n_insults") == [(2,)]


def test_ablations_require_only_the_failure_bitmask(spark):
    audit_df = make_df(
        spark, "failures bigint", [(0,), (0,), (1,), (1,), (2,), (3,), (4,), (5,)]
    )
    assert tuples(
        quality.compute_ablations(audit_df, quality.BASE_POLICY, quality.RULES[:3])
    ) == [
        ("odd_word_length", False, 2, 2, 3),
        ("repeated_phrases", True, 2, 3, 4),
        ("too_few_words", True, 4, 3, 6),
    ]


def test_filter_matches_audit_table_and_preserves_schema(spark):
    clean_text = " ".join(CLEAN_WORDS)
    docs = documents(
        spark, [(1, clean_text), (1, clean_text), (None, clean_text), *edge_case_rows()]
    )
    filtered_df = quality.filter_by_policy(docs)
    assert filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
    assert tuples(filtered_df, "doc_id") == tuples(
        quality.apply_policy(quality.build_audit_table(docs)).filter("kept"), "doc_id"
    )
    assert filtered_df.filter(filtered_df.text == clean_text).count() == 3


def test_empty_input(spark):
    audit_df = quality.build_audit_table(documents(spark, []))
    assert audit_df.count() == 0
    assert set(
        tuples(quality.compute_ablations(audit_df), "n_failed", "n_kept_with")
    ) == {(0, 0)}
