"""Tests that prefix token counts match the result of encoding each prefix separately."""

import pyarrow as pa
import pytest
from hypothesis import Phase, example, given, settings
from hypothesis import strategies as st

from skerry.llm import queries
from skerry.llm.token_counts import count_tokens, prefix_counts
from skerry.llm.vocabularies import read_tokenizer, vocabulary_path
from tests.helpers import as_dict, table_rows
from tests.llm.corpora import edge_case_texts, doc_table, generate_text

PATH = vocabulary_path(queries.COUNTING_TOKENIZER)
TOKENIZER = read_tokenizer(PATH)


def n_tokens(text: str) -> int:
    return len(TOKENIZER.encode(text, add_special_tokens=False))


def by_encoding(text: str) -> list[int]:
    return [n_tokens(text[:end]) for end in range(len(text) + 1)]


@settings(
    max_examples=25,
    deadline=None,
    database=None,
    phases=[Phase.explicit, Phase.generate],
)
@given(texts=st.lists(edge_case_texts | st.text(), min_size=20, max_size=30))
@example(
    texts=["we're  \n\n here\xa0　x", "a <|endoftext|><|endoftext|>'ll", "", "=" * 300]
)
@example(texts=[""])
def test_prefix_counts_match_tokenizer(texts):
    actual = [
        counts
        for batch in prefix_counts(TOKENIZER, [pa.array(texts)])
        for counts in batch
    ]
    assert [counts.tolist() for counts in actual] == list(map(by_encoding, texts))


def test_finds_longest_prefix_within_token_budget(spark):
    text = "an unquestionably international affair"
    counts = by_encoding(text)
    assert counts != sorted(counts)
    budgets = [0, 1, 2, 3, 4, 99]
    row = count_tokens(
        doc_table(spark, [(1, text)]), PATH, budgets, keep_prefixes=True
    ).first()
    assert row.prefix_tokens == counts
    assert row.fitting_chars == [
        max(end for end, count in enumerate(counts) if count <= budget)
        for budget in budgets
    ]


def test_handles_edge_case_rows(spark):
    docs = [(1, None), (2, ""), (None, "é"), (3, "twice"), (3, "twice")]
    docs += [
        (4, generate_text(170_000, 0)),
        (5, "ab" * 20_000),
        (6, "after the long ones"),
    ]
    assert [
        row[:3] for row in count_tokens(doc_table(spark, docs), PATH).collect()
    ] == [
        (doc_id, len((text or "").encode()), n_tokens(text or ""))
        for doc_id, text in docs
    ]
    assert count_tokens(doc_table(spark, []), PATH).count() == 0


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    docs_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert count_tokens(docs_df, PATH).first().n_tokens == n_tokens("a�")


def test_rejects_unsupported_tokenizer_and_negative_budget(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(doc_table(spark, []), vocabulary_path(queries.PACKING_TOKENIZER))
    with pytest.raises(ValueError, match="negative"):
        count_tokens(doc_table(spark, []), PATH, [-1])


def test_query_counts_match_tokenizer_on_corpus(spark, small_crawl):
    actual = as_dict(queries.document_token_counts(spark, small_crawl))
    for doc_id, text in table_rows(small_crawl, "documents", "doc_id", "text"):
        *stats, prefix_length = actual.pop(doc_id)
        assert stats == [len(text.encode()), n_tokens(text), n_tokens(text) > 512]
        assert n_tokens(text[:prefix_length]) == min(512, n_tokens(text))
    assert not actual
