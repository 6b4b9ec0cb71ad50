"""Persisted search index for security findings: corpus, postings and term dictionary."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillstar.functions.text import has_words
from tillstar.operators.layout import by_id_range, by_range, repartition_if_few_splits
from tillstar.operators.text_search import SearchIndex, term_counts
from tillstar.operators.topics import TopicModel, fit_topics, fold_in
from tillstar.session import map_concurrently
from tillstar.sources.scratch import materialize
from tillstar.sources.tables import Lake, Table

KEY, TEXT = "finding_id", "risk_description"
#: Columns available as search filters.
ATTRIBUTES = ("scanner_name", "severity", "state", "suggested_action")
#: Retrain the topic model once the corpus grows by this factor, keeping the amortised cost per finding constant.
RETRAIN_GROWTH_FACTOR = 2


class FindingsIndex:
    """Search index over security findings. Each update publishes all its tables atomically."""

    def __init__(self, lake: Lake, name: str = "findings_index"):
        self.lake, self.name = lake, name
        self.corpus = lake.table(f"{name}/corpus", [KEY], by_id_range(KEY))
        # Range-partition by term so searches skip unrelated files. The key spreads very common terms across files.
        self.postings = lake.table(f"{name}/postings", layout=by_range("term", KEY))
        #: Partial term statistics from each append, aggregated on read to form the dictionary.
        self.term_totals = lake.table(f"{name}/dictionary")
        self.term_vectors = lake.table(f"{name}/topics/terms")
        self.document_vectors = lake.table(f"{name}/topics/documents")

    @property
    def tables(self) -> list[Table]:
        return [
            self.corpus,
            self.postings,
            self.term_totals,
            self.term_vectors,
            self.document_vectors,
        ]

    def exists(self) -> bool:
        return self.term_totals.exists()

    def read(self) -> SearchIndex:
        return SearchIndex(
            KEY,
            self.corpus.read(),
            self.postings.read(),
            _merge_term_stats(self.term_totals.read()),
        )

    def topics(self) -> TopicModel:
        """Return the stored topic model, retraining only after a rebuild or once the corpus exceeds the growth limit."""
        if not self.document_vectors.exists():
            model = fit_topics(self.read())
            with self._changing() as pending_index:
                pending_index.term_vectors.replace(model.terms)
                training_size = (
                    pending_index.document_vectors.replace(model.documents)
                    .read()
                    .count()
                )
                pending_index.document_vectors.set_note(
                    "learnt_from", str(training_size)
                )
        return TopicModel(self.term_vectors.read(), self.document_vectors.read())

    def rebuild(self, findings: DataFrame) -> SearchIndex:
        """Rebuild the index from all ``findings``, regardless of their state."""
        with self._changing() as pending_index:
            pending_index._forget_topics()
            writes = [
                (pending_index.corpus, _corpus(findings)),
                (pending_index.postings, _build_postings(findings)),
            ]
            map_concurrently(
                self.lake.spark, lambda write: Table.replace(*write), writes
            )
            pending_index.term_totals.replace(
                _merge_term_stats(_entries(pending_index.postings.read()))
            )
        return self.read()

    def add(self, findings: DataFrame) -> None:
        """Index findings not yet in the corpus and fold them into the topic model, without rewriting existing files."""
        findings = materialize(findings)
        if not self.exists():
            self.rebuild(findings)
            return
        new_findings = materialize(
            findings.join(self.corpus.matching(findings), KEY, "left_anti")
        )
        if not new_findings.isEmpty():
            postings = materialize(_build_postings(new_findings))
            with self._changing() as pending_index:
                writes = [
                    (pending_index.corpus, _corpus(new_findings)),
                    (pending_index.postings, postings),
                    (pending_index.term_totals, _merge_term_stats(_entries(postings))),
                    *pending_index._topic_additions(new_findings, postings),
                ]
                map_concurrently(
                    self.lake.spark, lambda write: Table.append(*write), writes
                )

    def _topic_additions(
        self, new_findings: DataFrame, postings: DataFrame
    ) -> list[tuple[Table, DataFrame]]:
        training_size = int(self.document_vectors.note("learnt_from") or 0)
        if (
            not training_size
            or self.document_vectors.read().count() + new_findings.count()
            > RETRAIN_GROWTH_FACTOR * training_size
        ):
            self._forget_topics()
            return []
        new_vectors = fold_in(self.term_vectors.read(), postings, KEY, training_size)
        return [
            (self.term_vectors, new_vectors.terms),
            (self.document_vectors, new_vectors.documents),
        ]

    def _forget_topics(self) -> None:
        self.lake.publication.withdraw(f"{self.name}/topics")

    @contextmanager
    def _changing(self) -> Iterator["FindingsIndex"]:
        with self.lake.all_or_nothing() as lake:
            yield FindingsIndex(lake, self.name)


def _corpus(findings: DataFrame) -> DataFrame:
    return findings.select(
        KEY, *ATTRIBUTES, TEXT, "created_on", has_words(TEXT).alias("has_terms")
    )


def _build_postings(findings: DataFrame) -> DataFrame:
    return term_counts(
        repartition_if_few_splits(findings, KEY), KEY, TEXT, keep=["created_on"]
    )


def _entries(postings: DataFrame) -> DataFrame:
    """Convert each posting to a single-document dictionary entry."""
    return postings.select(
        "term",
        lit(1).alias("doc_freq"),
        col("term_count").alias("total_count"),
        col("created_on").alias("last_seen_on"),
    )


def _merge_term_stats(term_stats: DataFrame) -> DataFrame:
    return term_stats.groupBy("term").agg(
        F.sum("doc_freq").alias("doc_freq"),
        F.sum("total_count").alias("total_count"),
        F.max("last_seen_on").alias("last_seen_on"),
    )
