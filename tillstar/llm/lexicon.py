"""Learn a lexicon of abusive terms from labelled texts, and scan texts for those terms and their misspellings."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    arrays_zip,
    arrow_udf,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from tillstar.llm.automaton import WORD_PATTERN, LexiconAutomaton
from tillstar.llm.tasks import lengths_to_offsets, ship_package, slice_batches_by_size
from tillstar.sources.scratch import materialize

#: Features of a term's context window, each from 0 to 1: whether the term is quoted, and its proximity to a preceding
#: reported-speech cue, to such a cue in the first person, and to a second-person pronoun.
CONTEXT_FEATURES = ("quoted", "reported", "own_speech", "aimed")

_HIT_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "term": pa.string(),
        "edits": pa.int32(),
        "weight": pa.float64(),
        **dict.fromkeys(CONTEXT_FEATURES, pa.float64()),
    }
)
_SCAN_RESULT_TYPE = pa.struct({"words": pa.int64(), "hits": pa.list_(_HIT_TYPE)})
_SLICE_BYTES = 2**20

#: Number of context characters on each side of a term. The window never crosses a line break.
_CONTEXT_WINDOW_CHARS = 120
_QUOTE_MARKS = '"“”„«»'
_QUOTATION_PATTERN = (
    f'(?<![^\\s(:])["“„«][^{_QUOTE_MARKS}\\n]{{1,{2 * _CONTEXT_WINDOW_CHARS}}}["”“»]'
)
#: Pattern pairs for double and single quotes: an unclosed opening quote before a term, and a closing quote after it.
_ENCLOSING_QUOTE_PATTERNS = (
    (
        re.compile(f'(?<![^\\s(:])["“„«][^{_QUOTE_MARKS}]*$'),
        re.compile(f'[^{_QUOTE_MARKS}]*["”“»]'),
    ),
    (
        re.compile(r"(?<![^\s(:])['‘](?:[^'‘’]|\b['’]\b)*$"),
        re.compile(r"(?:[^'‘’]|['’]\b)*['’](?!\w)"),
    ),
)
#: Cue words indicating that a later term is being reported or discussed, followed by first- and second-person pronouns.
_REPORTED_SPEECH_WORDS = {
    "called",
    "calling",
    "calls",
    "said",
    "says",
    "wrote",
    "quoted",
    "word",
    "term",
    "slur",
}
_FIRST_PERSON = {"i", "we", "my"}
_SECOND_PERSON = {"you", "your", "yourself", "u"}
#: A cue's score decays linearly to zero over this many words within its sentence.
_MAX_CUE_DISTANCE = 8

#: Minimum ratio of a term's frequency in toxic texts to that in clean texts, and the significance threshold for it.
_MIN_LIFT, _MIN_LOG_LIKELIHOOD_RATIO = 10, 6
#: Minimum mean ratio of a term's support to that of the strongest candidate in the same text. Filters out words that
#: merely co-occur with abusive terms.
_MIN_STRENGTH = 0.15


@dataclass(frozen=True)
class Lexicon:
    """Lowercase terms with weights from 0 to 1, and an allowlist of harmless words that would fuzzy-match them."""

    weights: Mapping[str, float]
    look_alikes: frozenset[str] = frozenset()
    #: Length thresholds. A term is allowed one edit for each threshold it meets.
    edit_lengths: tuple[int, ...] = (5, 10)

    def allowed_edits(self) -> tuple[tuple[str, int], ...]:
        return tuple(
            (term, sum(len(term) >= length for length in self.edit_lengths))
            for term in sorted(self.weights)
        )


def scan_for_terms(
    spark: SparkSession, text_col: Column | str, lexicon: Lexicon
) -> Column:
    """Return a struct of each text's word count (``words``) and its exact or fuzzy lexicon matches (``hits``).

    Each hit has ``start``, ``end``, ``term``, ``edits``, ``weight`` and the ``CONTEXT_FEATURES``. An elongated spelling
    of a term counts as one edit. Ties between terms go to the first in sort order, and among overlapping hits the one
    with the fewest edits is kept.
    """
    ship_package(spark)
    broadcast_lexicon = spark.sparkContext.broadcast(lexicon)

    @arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        batches = slice_batches_by_size(
            [pa.record_batch({"text": texts.fill_null("")})], "text", _SLICE_BYTES
        )
        chunks = [
            pa.array(
                _scan(batch["text"].to_pylist(), broadcast_lexicon.value),
                _SCAN_RESULT_TYPE,
            )
            for batch in batches
        ]
        return pa.chunked_array(chunks, _SCAN_RESULT_TYPE).combine_chunks()

    # Mark the UDF nondeterministic, or the optimizer may copy it into a filter and scan every text twice.
    return scan.asNondeterministic()(text_col)


def learn_lexicon(examples_df: DataFrame, known_terms: Iterable[str] = ()) -> Lexicon:
    """Learn the words that indicate toxicity from (doc_id, text, toxic) examples, and add ``known_terms`` at weight 1.

    A word's *support* is its number of distinct contexts in toxic texts, so duplicate texts count once. Its weight is
    the smoothed fraction of its uses that are toxic. Quoted uses in clean texts are ignored. Every word that passes
    the thresholds is kept, and every word in a clean text that would match as a misspelling is allowlisted.
    """
    toxic_doc_count, clean_doc_count = examples_df.agg(
        count_if("toxic"), count_if(~col("toxic"))
    ).first()
    unquoted_words = array_distinct(
        _words(regexp_replace("text", _QUOTATION_PATTERN, " "))
    )
    clean_words_df = examples_df.where("NOT toxic").select(
        explode(unquoted_words).alias("word")
    )
    clean_counts_df = materialize(
        clean_words_df.groupBy("word").agg(count("*").alias("clean"))
    )

    terms_df = _find_discriminative_words(
        examples_df.where("toxic"),
        clean_counts_df,
        (toxic_doc_count + 1) / (toxic_doc_count + clean_doc_count + 2),
    )
    lexicon = Lexicon(
        dict(terms_df.collect()) | dict.fromkeys(map(str.lower, known_terms), 1.0)
    )

    scanned_df = clean_counts_df.withColumn(
        "scan", scan_for_terms(examples_df.sparkSession, "word", lexicon)
    )
    false_positives_df = scanned_df.select("word", inline("scan.hits")).where(
        "edits > 0"
    )
    return replace(
        lexicon,
        look_alikes=frozenset(
            false_positives_df.select("word").toArrow()["word"].to_pylist()
        ),
    )


def _words(text_col: Column) -> Column:
    return regexp_extract_all(lower(text_col), lit(WORD_PATTERN), 0)


def _find_discriminative_words(
    toxic_df: DataFrame, clean_counts_df: DataFrame, toxic_prior: float
) -> DataFrame:
    """Return ``word`` and ``weight`` for each word that meets the lift, significance and strength thresholds."""
    with_neighbours = arrays_zip(
        array_prepend("words", "").alias("before"),
        col("words").alias("word"),
        F.slice("words", 2, size("words")).alias("after"),
    )
    occurrences_df = materialize(
        toxic_df.select("doc_id", _words(col("text")).alias("words"))
        .select("doc_id", inline(with_neighbours))
        .where("word IS NOT NULL")
        .groupBy("doc_id", "word")
        .agg(F.min(F.hash("before", "after")).alias("surroundings"))
    )
    support_df = (
        occurrences_df.groupBy("word")
        .agg(count_distinct("surroundings").alias("support"))
        .where("support > 1")
    )

    support = col("support")
    clean_count = zeroifnull("clean")
    toxic_rate = support / (support + clean_count)
    log_likelihood_ratio = support * log(toxic_rate / toxic_prior) + zeroifnull(
        clean_count * log((1 - toxic_rate) / (1 - toxic_prior))
    )
    meets_min_lift = support / toxic_prior >= _MIN_LIFT * clean_count / (
        1 - toxic_prior
    )
    candidates_df = (
        support_df.join(clean_counts_df, "word", "left")
        .where(meets_min_lift & (log_likelihood_ratio >= _MIN_LOG_LIKELIHOOD_RATIO))
        .select(
            "word", "support", (support / (support + clean_count + 2)).alias("weight")
        )
    )
    return (
        occurrences_df.join(candidates_df, "word")
        .withColumn(
            "strength", support / F.max(support).over(Window.partitionBy("doc_id"))
        )
        .groupBy("word", "weight")
        .agg(avg("strength").alias("strength"))
        .where(col("strength") >= _MIN_STRENGTH)
        .select("word", "weight")
    )


_get_automaton = lru_cache(maxsize=1)(LexiconAutomaton)


def _scan(texts: list[str], lexicon: Lexicon) -> Iterator[tuple[int, list[tuple]]]:
    terms = lexicon.allowed_edits()
    joined_text = "\n".join(texts)
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    word_starts, matches = _get_automaton(terms).search(joined_text)
    word_counts = np.diff(np.searchsorted(word_starts, offsets)).tolist()
    matches_by_text = np.split(matches, np.searchsorted(matches[:, 0], offsets[1:-1]))
    for offset, word_count, text_matches in zip(
        offsets.tolist(), word_counts, matches_by_text
    ):
        hits = []
        for start, end, term_idx, edits in text_matches.tolist():
            word = joined_text[start:end].lower()
            term = terms[term_idx][0]
            edits = max(edits, int(len(word) > len(term)))
            overlaps = bool(hits) and start - offset < hits[-1][1]
            if not (
                edits
                and word in lexicon.look_alikes
                or overlaps
                and edits >= hits[-1][3]
            ):
                hit = (
                    start - offset,
                    end - offset,
                    term,
                    edits,
                    lexicon.weights[term],
                    *extract_context_features(joined_text, start, end),
                )
                hits[len(hits) - overlaps :] = [hit]
        yield word_count, hits


def extract_context_features(text: str, start: int, end: int) -> tuple[float, ...]:
    """Compute the ``CONTEXT_FEATURES`` for the term at ``text[start:end]``."""
    before = (
        text[max(0, start - _CONTEXT_WINDOW_CHARS) : start].rpartition("\n")[2].lower()
    )
    after = text[end : end + _CONTEXT_WINDOW_CHARS].partition("\n")[0].lower()
    in_quote_marks = any(
        closing.match(after) and opening.search(before)
        for opening, closing in _ENCLOSING_QUOTE_PATTERNS
    )
    is_quoted = in_quote_marks or before.startswith("> ")

    words_before = re.findall(r"\w+", re.split("[.!?]", before)[-1])[::-1]
    words_after = re.findall(r"\w+", re.split("[.!?]", after)[0])
    reported_gaps = [
        gap for gap, word in enumerate(words_before) if word in _REPORTED_SPEECH_WORDS
    ]
    first_person_gaps = [
        gap
        for gap in reported_gaps
        if _FIRST_PERSON.intersection(words_before[gap + 1 : gap + 2])
    ]
    second_person_gaps = [
        gap
        for words in (words_before, words_after)
        for gap, word in enumerate(words)
        if word in _SECOND_PERSON
    ]
    return float(is_quoted), *(
        1 - min([*gaps, _MAX_CUE_DISTANCE]) / _MAX_CUE_DISTANCE
        for gaps in (reported_gaps, first_person_gaps, second_person_gaps)
    )
