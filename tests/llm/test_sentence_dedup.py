import itertools
import random
from collections import Counter

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    row_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    random_sentence,
)
from thresher.llm.sentence_dedup import SpanRule, remove_repeated_sentences


def brute_force_dedup(docs: list[list[str]], rule: SpanRule) -> list[str]:
    def tokenize(span: list[str]) -> tuple[str, ...]:
        return tuple("".join(span).lower().split())

    def is_candidate(span: list[str]) -> bool:
        if len(span) < rule.sentences:
            return len(tokenize(span)) >= (
                rule.long_words if len(span) == 1 else rule.min_words
            )
        return len(span) == rule.sentences

    seen, texts = set(), []
    for sentences in docs:
        removed = set()
        for start, end in itertools.combinations(range(len(sentences) + 1), 2):
            if is_candidate(span := sentences[start:end]):
                removed |= set(range(start, end)) if tokenize(span) in seen else set()
                seen.add(tokenize(span))
        texts.append(
            "".join(text for i, text in enumerate(sentences) if i not in removed)
        )
    return texts


def dedup_texts(spark, texts, rule: SpanRule = SpanRule()) -> list[str]:
    deduped_df = remove_repeated_sentences(
        make_documents(spark, reversed(list(enumerate(texts)))), rule
    )
    return [row.text for row in deduped_df.orderBy("doc_id").collect()]


def test_random_documents_match_brute_force(spark):
    rng = random.Random(6)
    rule = SpanRule(sentences=3, min_words=7, long_words=14)
    sentence_pool = [
        random_sentence(rng, length) for length in (1, 1, 2, 2, 3, 5, 8, 15)
    ]
    separators = [" ", "  ", "\n", "\n\n"]
    docs = [
        [
            rng.choice(sentence_pool) + rng.choice(separators)
            for _ in range(rng.randint(0, 12))
        ]
        for _ in range(120)
    ]
    assert dedup_texts(spark, map("".join, docs), rule) == brute_force_dedup(docs, rule)


def test_keeps_only_first_occurrence_of_duplicate_passage(spark):
    rng = random.Random(7)
    unique_prefixes = [random_text(rng, 1) + "\n" for _ in range(9)]
    passages = [
        random_text(rng, 2),
        random_sentence(rng, 55),
        "\n".join(random_sentence(rng, 2) for _ in range(30)),
    ]
    texts = [unique_prefixes[i] + passages[i % 3] for i in range(9)]
    assert dedup_texts(spark, texts) == texts[:3] + unique_prefixes[3:]


def test_removes_duplicate_spans_of_three_sentences_or_two_totaling_twenty_words_in_any_context(
    spark,
):
    rng = random.Random(19)
    spans = [
        "".join(f"{random_sentence(rng, n_words)} " for n_words in word_counts)
        for word_counts in [(2, 3, 2), (10, 10), (10, 9)]
    ]
    parts = [
        (f"{random_text(rng, 1)} ", span, random_text(rng, 1)) for span in spans * 2
    ]
    texts = list(map("".join, parts))
    assert dedup_texts(spark, texts) == [
        *texts[:3],
        *(prefix + suffix for prefix, _, suffix in parts[3:5]),
        texts[5],
    ]


def test_removes_short_duplicate_spans_and_splits_cjk_sentences(spark):
    cjk_text = "春眠不觉晓处处闻。啼鸟夜来风雨声花！落知多少白日依山？"
    texts = [
        "Yes. No. Maybe 3.5 times.",
        "Yes. No. Maybe 3.5 times.",
        cjk_text,
        f"黄河。{cjk_text}入海",
    ]
    assert dedup_texts(spark, texts) == [texts[0], "", cjk_text, "黄河。入海"]


def test_edge_case_rows_are_unchanged_and_null_ids_sort_last(spark):
    rng = random.Random(8)
    rows = edge_case_rows(rng)
    duplicate_text = random_text(rng)
    actual = remove_repeated_sentences(
        make_documents(spark, [*rows, (None, duplicate_text), (2**62, duplicate_text)])
    ).collect()
    assert row_multiset(actual, "doc_id", "text") == Counter(
        [*(row[:2] for row in rows), (None, ""), (2**62, duplicate_text)]
    )
    n_bytes = len(duplicate_text.encode())
    assert [(row.removed, row.n_removed) for row in actual if row.n_removed] == [
        ([(0, n_bytes)], n_bytes)
    ]
    assert_extra_columns_preserved(actual)


def test_empty_input_returns_no_rows(spark):
    assert dedup_texts(spark, []) == []
