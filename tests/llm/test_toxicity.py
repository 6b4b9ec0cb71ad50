"""The insults, misspellings and surrounding sentences in these tests are synthetic."""

import math
import random
import re
from collections import Counter
from functools import cache
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.helpers import create_dataframe, rows_of
from tests.llm.helpers import (
    make_edge_case_documents,
    documents,
    generate_random_text,
    read_sample_rows,
    write_tables,
)
from tillstar.llm import automaton, queries
from tillstar.llm.automaton import LexiconAutomaton
from tillstar.llm.lexicon import (
    CONTEXT_FEATURES,
    Lexicon,
    extract_context_features,
    learn_lexicon,
    scan_for_terms,
)
from tillstar.llm.toxicity import ToxicityModel, drop_toxic, fit_toxicity, with_toxicity

LABELS_SCHEMA = "doc_id bigint, toxic int"
UNTRAINED_MODEL = ToxicityModel(
    Lexicon({"idiot": 1.0, "scum": 1.0, "disgusting": 1.0}, frozenset({"idiom"}))
)


@cache
def edit_distance(word: str, term: str) -> int:
    """Return the edit distance, where an adjacent transposition costs 1 and repeating the term's last letter costs 0."""
    if not word or not term:
        return len(word + term)
    mismatch = word[-1] != term[-1]
    costs = [
        edit_distance(word[:-1], term[:-1]) + mismatch,
        edit_distance(word[:-1], term) + mismatch,
    ]
    if len(word) > 1 and word[-2:] == term[-2:][::-1]:
        costs.append(edit_distance(word[:-2], term[:-2]) + 1)
    return min(*costs, edit_distance(word, term[:-1]) + 1)


def brute_force_score(text: str, model: ToxicityModel) -> float:
    """Compute a reference toxicity score by comparing every word to every term, without the automaton or Spark."""

    def logistic(values: dict, coefficients) -> float:
        return 1 / (
            1
            + math.exp(
                -coefficients["bias"]
                - sum(coefficients[name] * x for name, x in values.items())
            )
        )

    words = list(re.finditer(r"\w+", text))
    evidence = Counter()
    for word in words:
        normalized = word[0].lower()
        distances = (
            (edit_distance(normalized, term), term, max_edits)
            for term, max_edits in model.lexicon.allowed_edits()
        )
        candidates = [
            (edits, term) for edits, term, max_edits in distances if edits <= max_edits
        ]
        if candidates and normalized not in model.lexicon.look_alikes:
            term, context_features = min(candidates)[1], dict(
                zip(CONTEXT_FEATURES, extract_context_features(text, *word.span()))
            )
            weight = model.lexicon.weights[term] * logistic(
                context_features, model.context
            )
            evidence.update(
                {
                    "plain" if normalized == term else "misspelled": weight,
                    "aimed": weight * context_features["aimed"],
                }
            )
    features = {
        name: math.log1p(value)
        for name, value in (dict(evidence) | {"length": len(words) / 100}).items()
    }
    return logistic(features, model.coefficients)


def predict_toxic(spark, model: ToxicityModel, *texts: str) -> list[bool]:
    scored_df = with_toxicity(documents(spark, list(enumerate(texts))), model)
    return [score >= 0.5 for _, score in rows_of(scored_df, "doc_id", "toxicity")]


def make_labelled_corpus() -> list[tuple]:
    """Build 500 rows (20% toxic, another 20% quoting an insult), plus 60 near-duplicates of one toxic text."""
    rng, rows = random.Random(11), []
    for doc_id in range(500):
        insult = rng.choice(["numbskull", "dummkopf"])
        middle_word = [insult, f'"{insult}"', "numbskill", "plain", "plain"][doc_id % 5]
        rows.append(
            (
                doc_id,
                f"{generate_random_text(rng, 12)} {middle_word} {generate_random_text(rng, 12)}",
                int(doc_id % 5 == 0),
            )
        )
    return rows + [
        (doc_id, f"bystander words numbskull {doc_id}", 1) for doc_id in range(500, 560)
    ]


def test_automaton_matches_exactly_the_words_within_max_edit_distance(monkeypatch):
    monkeypatch.setattr(automaton, "_MAX_TRANSITIONS", 500)
    rng = random.Random(12)
    terms = [("abc", 0), ("abca", 1), ("abcéb", 2), ("bé", 1), ("ccabab", 2), ("a", 0)]
    matcher = LexiconAutomaton(terms)
    for _ in range(3):
        words = [
            "".join(rng.choices("abcéxAÉ", k=rng.randint(1, 8))) for _ in range(2000)
        ]
        starts = np.cumsum([0, *(len(word) + 2 for word in words)]).tolist()[:-1]
        expected = []
        for start, word in zip(starts, words, strict=True):
            distances = [
                (edit_distance(word.lower(), term), term_index)
                for term_index, (term, _) in enumerate(terms)
            ]
            if candidates := [
                (edits, term_index)
                for edits, term_index in distances
                if edits <= terms[term_index][1]
            ]:
                expected.append([start, start + len(word), *min(candidates)[::-1]])
        assert [result.tolist() for result in matcher.search("🙂 ".join(words))] == [
            starts,
            expected,
        ]


def test_hits_include_span_edit_distance_and_context(spark):
    docs_df = documents(
        spark, [(1, 'he said "'), (2, 'Scum" 🙂 you id1ot!')], partitions=1
    )
    first, second = (
        row[1]
        for row in rows_of(
            docs_df.select(
                "doc_id", scan_for_terms(spark, "text", UNTRAINED_MODEL.lexicon)
            )
        )
    )
    assert (first, second["words"]) == ({"words": 2, "hits": []}, 3)
    expected_hits = [
        (0, 4, "scum", 0, 1.0, 0, 0, 0, 1),
        (12, 17, "idiot", 1, 1.0, 0, 0, 0, 1),
    ]
    assert [tuple(hit.values()) for hit in second["hits"]] == expected_hits


def test_flags_misspelled_insults_but_not_quoted_ones(spark):
    toxic_texts = [
        "What an IDIOT.",
        "you idi0t",
        "such an idot",
        "disgustng and disgustinnng",
        '"Fine", scum, "go"',
    ]
    non_toxic_texts = [
        'She wrote "you idiot" on it.',
        "> you scum\nPlease stop.",
        "He called me an idiot.",
        "An idiom.",
        "scam",
    ]
    assert predict_toxic(spark, UNTRAINED_MODEL, *toxic_texts, *non_toxic_texts) == [
        True
    ] * len(toxic_texts) + [False] * len(non_toxic_texts)


def test_flags_obfuscated_insults_and_first_person_reported_speech(spark):
    toxic_texts = [
        "I said you are an idiot",
        "My word, you idiot",
        "you id!ot",
        "you idi*t",
        "you idoit",
        "you scuum",
    ]
    toxic_texts += ["idiot!go", "it's an idiot, isn't it", "you idiooooot"]
    non_toxic_texts = [
        "'idiot' is a rude thing to say",
        "he says ‘you're an idiot’",
        "The word idiot is rude",
        "you sum it",
    ]
    assert predict_toxic(spark, UNTRAINED_MODEL, *toxic_texts, *non_toxic_texts) == [
        True
    ] * len(toxic_texts) + [False] * len(non_toxic_texts)
    hits_col = scan_for_terms(spark, "text", UNTRAINED_MODEL.lexicon)["hits"]
    ((hits,),) = rows_of(
        documents(spark, [(1, "a*disgusting idiot!!")]).select(hits_col)
    )
    assert [(hit["start"], hit["end"], hit["edits"]) for hit in hits] == [
        (2, 12, 0),
        (13, 18, 0),
    ]


def test_lexicon_retains_all_predictive_terms_and_look_alikes(spark):
    rng = random.Random(15)
    insults = "buffoon cretin dimwit dunce halfwit imbecile jackass lowlife nitwit numbskull scumbag vermin".split()
    toxic_texts = [
        " ".join(f"{generate_random_text(rng, 2)} {insult}" for insult in insults)
        for _ in range(40)
    ]
    look_alikes = [
        f"vermin{chr(code_point)}" for code_point in range(0x4E00, 0x4E00 + 1500)
    ]
    non_toxic_texts = [
        f"{generate_random_text(rng, 24)} {' '.join(look_alikes[start::150])}"
        for start in range(150)
    ]
    rows = [
        (doc_id, text, doc_id < len(toxic_texts))
        for doc_id, text in enumerate(toxic_texts + non_toxic_texts)
    ]
    lexicon = learn_lexicon(
        create_dataframe(spark, rows, "doc_id bigint, text string, toxic boolean")
    )
    assert (sorted(lexicon.weights), lexicon.look_alikes) == (insults, set(look_alikes))


def test_learns_context_weights_and_query_matches_brute_force(spark, tmp_path):
    rng, labels, docs = random.Random(16), [], []
    # Contrary to the model's prior, this corpus labels quoted insults as toxic. Reported speech is still non-toxic.
    phrase_labels = {
        "numbskull": 1,
        "you numbskull": 1,
        '"numbskull"': 1,
        "nubmskul": 1,
        "plain": 0,
        "word": 0,
    }
    for doc_id in range(600):
        phrase = (
            "he said numbskull"
            if doc_id % 25 == 0
            else rng.choices(list(phrase_labels), [3, 3, 6, 1, 20, 20])[0]
        )
        docs.append(
            {
                "doc_id": doc_id,
                "text": f"{generate_random_text(rng, rng.randint(1, 30))} {phrase} {generate_random_text(rng, 3)}",
            }
        )
        labels.append((doc_id, 1, phrase_labels.get(phrase, 0)))
    folder = write_tables(tmp_path, documents=docs, labels=labels)

    models, original_fit = [], queries.fit_toxicity
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            queries,
            "fit_toxicity",
            lambda *args: models.append(original_fit(*args)) or models[0],
        )
        scored = rows_of(queries.toxicity_scores(spark, folder))
    assert [row[2] for row in scored] == pytest.approx(
        [brute_force_score(doc["text"], models[0]) for doc in docs]
    )
    assert [row[3] for row in scored] == [toxic for *_, toxic in labels]
    assert (
        models[0].context["quoted"]
        > UNTRAINED_MODEL.context["quoted"] + 2
        > models[0].context["reported"]
    )


def test_training_is_robust_to_duplicates_quotations_and_look_alikes(spark):
    rows = make_labelled_corpus()
    labels_df = create_dataframe(
        spark,
        [*((doc_id, toxic) for doc_id, _, toxic in rows), (0, 0), (1, None), (None, 1)],
        LABELS_SCHEMA,
    )
    model = fit_toxicity(
        documents(
            spark, [*(row[:2] for row in rows), (3, None)], "toxic", "scan", "word"
        ),
        labels_df,
    )
    assert (set(model.lexicon.weights), model.lexicon.look_alikes) == (
        {"numbskull", "dummkopf"},
        {"numbskill"},
    )
    texts = [
        "a dummkopf here",
        "you dumkopf",
        'a "dummkopf" here',
        "a numbskill",
        "bystander words",
    ]
    assert predict_toxic(spark, model, *texts) == [True, True, False, False, False]


def test_scores_edge_case_rows_without_truncation_and_drops_only_toxic_ones(spark):
    rows = make_edge_case_documents()
    trailing_insult_row = (
        900,
        f"{generate_random_text(random.Random(13), 400_000)} you idiot",
    )
    docs_df = documents(spark, [*rows, trailing_insult_row], "toxicity", "row")
    assert (
        with_toxicity(docs_df, UNTRAINED_MODEL)
        .filter(col("toxicity").between(0, 1))
        .count()
        == len(rows) + 1
    )
    assert rows_of(drop_toxic(docs_df, UNTRAINED_MODEL)) == rows_of(
        documents(spark, rows, "toxicity", "row")
    )


def test_model_without_labels_flags_only_known_terms(spark):
    model = fit_toxicity(
        documents(spark, []),
        create_dataframe(spark, [], LABELS_SCHEMA),
        known_terms=["Idiot"],
    )
    assert predict_toxic(spark, model, "idiot", "fine", "") == [True, False, False]
    assert predict_toxic(spark, model) == []


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, scores = make_labelled_corpus(), []
    for flip in (0, 1):
        (folder := tmp_path / str(flip)).mkdir()
        labels = [
            (n, 1, toxic ^ (flip and crc32(str(n).encode()) % 5 == 0))
            for n, _, toxic in rows
        ]
        write_tables(
            folder,
            documents=[{"doc_id": n, "text": text} for n, text, _ in rows],
            labels=labels,
        )
        scores.append(
            [
                score
                for _, score in rows_of(
                    queries.toxicity_scores(spark, folder), "doc_id", "score"
                )
            ]
        )
    assert scores[0] == pytest.approx(scores[1], rel=1e-6)


def test_held_out_accuracy_on_sample_corpus(spark, sample_root):
    true_labels = dict(
        read_sample_rows(sample_root / "sf0.1", "labels", "doc_id", "toxic")
    )
    scored = rows_of(queries.toxicity_scores(spark, sample_root / "sf0.1"))
    assert all(
        held_out == (crc32(str(n).encode()) % 5 == 0) and label == (score >= 0.5)
        for n, held_out, score, label in scored
    )
    actual, predicted = np.array(
        [
            (true_labels[n], label)
            for n, held_out, _, label in scored
            if held_out and n in true_labels
        ]
    ).T
    assert (
        actual[predicted == 1].mean() >= 0.95 and predicted[actual == 1].mean() >= 0.9
    )
    assert (actual == predicted).mean() >= 0.991
