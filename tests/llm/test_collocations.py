"""Tests for collocation mining. The texts defined here are synthetic."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_table, create_dataframe, rows_of, run_sql
from tests.llm.helpers import EDGE_CASE_TEXTS, with_conflicting_columns
from tillstar.llm import phrase_counts, queries
from tillstar.llm.collocations import (
    CollocationConfig,
    get_top_collocations,
    score_split,
    mine_collocations,
)
from tillstar.llm.multikey_quicksort import find_frequent_prefixes
from tillstar.llm.phrase_counts import PartitioningConfig, find_frequent_phrases
from tillstar.specs import SqlSpecs

DOCS_SCHEMA = "lang string, text string"


def corpus(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    parts = [
        "the",
        "The",
        "of",
        "of the",
        "new york",
        "New York City",
        "é",
        "É",
        "ｚ",
        "🙂",
        "la la la",
        *"abcdefgh",
    ]

    def generate_text(length: int) -> str:
        separators = rng.choices(
            [" ", "\t", "  ", ". ", ",", "\n", "\v", "\xa0"],
            [40, 2, 2, 3, 1, 1, 1, 1],
            k=length,
        )
        return "".join(rng.choice(parts) + separator for separator in separators)

    rows = [
        (rng.choice(["en", "de", "und", None, ""]), generate_text(rng.randint(0, 80)))
        for _ in range(300)
    ]
    return [
        *rows,
        *rows[:5],
        ("en", generate_text(30_000)),
        *(("xx", text) for text in EDGE_CASE_TEXTS * 4),
    ]


def count_ngrams(rows: list[tuple], max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for start in range(len(words)):
                for stop in range(start, min(start + max_words, len(words)) + 1):
                    counts[
                        "und" if lang is None else lang, tuple(words[start:stop])
                    ] += 1
    return counts


def expected_collocations(rows: list[tuple], config: CollocationConfig) -> list[tuple]:
    counts = count_ngrams(rows, config.max_words)
    results = []
    candidates = {
        key: n
        for key, n in counts.items()
        if len(key[1]) >= config.min_words and n >= config.min_count
    }
    padded_candidates = [
        (lang, f" {' '.join(words)} ", n) for (lang, words), n in candidates.items()
    ]
    for (lang, words), n in candidates.items():
        phrase = f" {' '.join(words)} "
        superphrase_counts = (
            m
            for other_lang, other, m in padded_candidates
            if other_lang == lang and phrase in other and phrase != other
        )
        if not any(100 * m >= config.fragment_percent * n for m in superphrase_counts):
            splits = [
                (k, counts[lang, words[:k]], counts[lang, words[k:]])
                for k in range(1, len(words))
            ]
            score, split_index, left, right = min(
                (10**6 * n * n // (left * right), k, left, right)
                for k, left, right in splits
            )
            results.append(
                (
                    lang,
                    " ".join(words),
                    n,
                    left,
                    right,
                    counts[lang, ()],
                    score,
                    split_index,
                )
            )
    return sorted(results)


def test_quicksort_returns_exact_frequent_prefix_counts():
    rng = np.random.default_rng(1)
    for size in (0, 1, 7, 5000):
        keys = rng.zipf(1.6, (4, size)) % 40
        weights = rng.integers(1, 4, size)
        min_counts = [1, 5, 5, 9]
        for depth, (indices, counts) in enumerate(
            find_frequent_prefixes(keys, weights, min_counts), 1
        ):
            prefix_counts = Counter(
                map(tuple, np.repeat(keys[:depth].T, weights, axis=0).tolist())
            )
            expected = [
                (key, n)
                for key, n in prefix_counts.items()
                if n >= min_counts[depth - 1] and 0 not in key
            ]
            assert sorted(
                zip(map(tuple, keys[:depth, indices].T.tolist()), counts.tolist())
            ) == sorted(expected)


@pytest.mark.parametrize(
    "routing",
    [
        PartitioningConfig(),
        PartitioningConfig(2000, 1.0),
        PartitioningConfig(20_000, 0.3),
    ],
    ids=str,
)
def test_counts_are_independent_of_partitioning(spark, routing):
    rows = corpus(2)
    expected = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in count_ngrams(rows, 3).items()
        if n >= 4
    ]
    assert rows_of(
        find_frequent_phrases(
            create_dataframe(spark, rows, DOCS_SCHEMA).repartition(3), 3, 4, routing
        )
    ) == sorted(expected)


@pytest.mark.parametrize(
    "mining",
    [
        CollocationConfig(),
        CollocationConfig(2, 5, 4, 30, PartitioningConfig(5000, 1.0)),
    ],
    ids=["defaults", "five words"],
)
def test_collocations_and_ranks_match_brute_force(spark, mining):
    rows = corpus(3)
    docs = with_conflicting_columns(
        create_dataframe(spark, rows, DOCS_SCHEMA), "phrase", "count", "key", "a"
    ).repartition(3)
    result_df = mine_collocations(docs, mining)
    expected = expected_collocations(rows, mining)
    assert rows_of(result_df) == expected

    expected_top = []
    for lang in sorted({row[0] for row in expected}):
        ranked_rows = sorted(
            (row for row in expected if row[0] == lang),
            key=lambda row: (-row[6], -row[2], row[1].encode()),
        )
        expected_top += [
            (lang, rank, *row[1:]) for rank, row in enumerate(ranked_rows[:25], 1)
        ]
    assert rows_of(get_top_collocations(result_df, 25)) == expected_top


def test_skewed_bigram_prefix_is_balanced_across_buckets(spark):
    rows = [
        ("en", " ".join(f"of the w{row}x{position}" for position in range(200)))
        for row in range(100)
    ]
    skewed_prefixes = phrase_counts._find_skewed_prefixes(
        create_dataframe(spark, rows, DOCS_SCHEMA), 3, bucket_bytes=10_000, fraction=0.2
    )
    batch = pa.record_batch(list(zip(*rows)), ["lang", "text"])
    (partitioned,) = phrase_counts._partition_suffixes(
        [batch], 3, 32, spark.sparkContext.broadcast(skewed_prefixes)
    )
    bucket_sizes = np.bincount(
        partitioned["bucket"], [len(weights) for weights in partitioned["weights"]]
    )
    assert bucket_sizes.max() < 1.3 * bucket_sizes.mean()


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [
        (10**15 + 7, 3 * 10**15 + 1, 10**15 + 8),
        (10**13, 10**13, 10**13),
        (10**13, 10**13, 10**13 + 1),
    ]
    scores_df = create_dataframe(spark, counts, "a bigint, l bigint, r bigint").select(
        score_split("a", "l", "r")
    )
    assert rows_of(scores_df) == sorted(
        (10**6 * n * n // (left * right),) for n, left, right in counts
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", " .")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_collocations(spark, rows):
    assert (
        rows_of(
            get_top_collocations(
                mine_collocations(create_dataframe(spark, rows, DOCS_SCHEMA)), 5
            )
        )
        == []
    )


def test_sample_corpus_matches_reference_sql(spark, sample_root):
    sf_dir = sample_root / "sf0.1"
    expected = run_sql(SqlSpecs()["top_collocations"], sf_dir)
    assert_same_table(queries.top_collocations(spark, sf_dir).toArrow(), expected)
