"""Collocation mining: find phrases whose parts occur together far more often than apart, at every split point."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc,
    explode,
    expr,
    isnull,
    lit,
    pmod,
    sequence,
    split,
    struct,
    xxhash64,
)

from tillstar.llm.phrase_counts import PartitioningConfig, find_frequent_phrases
from tillstar.operators.lookups import lookup
from tillstar.operators.ranking import top_n_per_key
from tillstar.sources.scratch import materialize

SCORE_SCALE = 1_000_000

#: Each language's phrases are first ranked within this many hash buckets, so that no single task gets them all.
_RANKING_PARTITIONS = 256


@dataclass(frozen=True)
class CollocationConfig:
    min_words: int = 2
    max_words: int = 3
    min_count: int = 10
    #: A phrase is dropped as subsumed if a longer candidate containing it has at least this percentage of its count.
    fragment_percent: int = 50
    routing: PartitioningConfig = PartitioningConfig()

    def __post_init__(self):
        if not 2 <= self.min_words <= self.max_words or self.min_count < 1:
            raise ValueError(
                f"{self} needs phrases of two words or more, and a positive count"
            )


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Score every frequent phrase in (lang, text) rows that is not subsumed by a longer phrase.

    ``a`` is the phrase count and ``n`` the total word count within ``lang``. Splitting the phrase in two gives left
    and right counts ``l`` and ``r``, and the ``score`` floor(1,000,000 * a^2 / (l * r)), which is exact at any scale.
    The lowest-scoring split is returned, with ties going to the first. ``cut`` is the number of words before it.

    Phrases come from ``find_frequent_phrases``: a null lang becomes ``und``, null text is treated as empty, text is
    never truncated, duplicate rows are counted, and other columns are ignored. Empty input produces empty output.
    """
    counts = materialize(
        find_frequent_phrases(docs, config.max_words, config.min_count, config.routing)
    )
    counts = counts.withColumns(
        {"key": _phrase_join_key(col("phrase")), "words": split("phrase", " ")}
    )
    candidates = counts.filter(col("length") >= config.min_words).withColumnRenamed(
        "count", "a"
    )

    def with_count(
        df: DataFrame, phrase: Column, output_col: str, condition: Column
    ) -> DataFrame:
        lookup_df = counts.filter(condition).select(
            "key", col("count").alias(output_col)
        )
        return lookup(
            df.withColumn("key", _phrase_join_key(phrase)),
            lookup_df,
            "key",
            row_id="phrase",
        )

    splits = materialize(
        _drop_subsumed_phrases(candidates, config).select(
            "lang", "phrase", "length", "a"
        )
    )
    splits = splits.withColumn("cut", explode(sequence(lit(1), col("length") - 1)))
    is_subphrase = col("length").between(1, config.max_words - 1)
    splits = materialize(
        with_count(
            splits, expr("substring_index(phrase, ' ', cut)"), "l", is_subphrase
        ).drop("key")
    )
    splits = with_count(
        splits, expr("substring_index(phrase, ' ', cut - length)"), "r", is_subphrase
    )

    min_split = F.min(
        struct(score_split("a", "l", "r").alias("score"), "cut", "l", "r")
    ).alias("weakest")
    scored = materialize(
        splits.groupBy("lang", "phrase", "a")
        .agg(min_split)
        .select("lang", "phrase", "a", "weakest.*")
    )
    scored = with_count(scored, lit(""), "n", col("length") == 0)
    return scored.select("lang", "phrase", "a", "l", "r", "n", "score", "cut")


def get_top_collocations(collocations: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` per language with their ``rank``, by descending score and count, then phrase byte order."""
    order_by = [desc("score"), desc("a"), "phrase"]
    top_per_bucket = top_n_per_key(
        collocations,
        ["lang", pmod(xxhash64("phrase"), _RANKING_PARTITIONS)],
        order_by,
        n,
    )
    ranked = top_n_per_key(top_per_bucket.drop("position"), ["lang"], order_by, n)
    return ranked.select(
        "lang",
        col("position").cast("bigint").alias("rank"),
        *collocations.drop("lang").columns,
    )


def score_split(joint: str, left: str, right: str) -> Column:
    """Score a phrase split from its joint, left and right count columns, using decimals to avoid 64-bit overflow."""
    joint, left, right = (
        f"CAST(`{name}` AS DECIMAL(19, 0))" for name in (joint, left, right)
    )
    return expr(f"({SCORE_SCALE} * {joint} * {joint}) div ({left} * {right})")


def _drop_subsumed_phrases(
    candidates: DataFrame, config: CollocationConfig
) -> DataFrame:
    subphrases = expr(f"""flatten(transform(
            sequence({config.min_words}, length - 1),
            width -> transform(sequence(1, length - width + 1), start -> array_join(slice(words, start, width), ' '))
        ))""")
    exploded = candidates.filter(col("length") > config.min_words).select(
        "lang", "a", explode(subphrases).alias("inner")
    )
    superphrase_counts = exploded.groupBy(
        _phrase_join_key(col("inner")).alias("key")
    ).agg(F.max("a").alias("longer"))
    below_threshold = 100 * col("longer") < config.fragment_percent * col("a")
    return candidates.join(superphrase_counts, "key", "left").filter(
        isnull("longer") | below_threshold
    )


def _phrase_join_key(phrase: Column) -> Column:
    """Build a join key from a phrase and its language. Newline is a safe delimiter because no phrase contains one."""
    return concat_ws("\n", phrase, "lang")
