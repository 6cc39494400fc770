import math
import random
import string
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64

from pricelens.llm.language_id import (
    identify_languages,
    extract_language_signals,
    train_text_model,
)
from pricelens.llm.queries import identified_languages, read_table
from tests.llm.corpus import sort_rows

EVIDENCE_SCHEMA = "doc_id long, text string, host string, declared string"
# Both samples have the same number of letters, so their shared word favours neither language.
ENGLISH = "the weather would be with them "
GERMAN = "und ich schreibe nicht so gern "
EITHER = "taxi "


@pytest.fixture(scope="module")
def model(table):
    rows = [
        ((ENGLISH + EITHER) * 50, "en"),
        ((GERMAN + EITHER) * 50, "de"),
        (None, "fr"),
        ("unlabelled", None),
    ]
    return train_text_model(table(rows, "text string, lang string"))


@pytest.fixture
def identify(table, model):
    def predict(rows):
        predictions_df = identify_languages(
            table(rows, EVIDENCE_SCHEMA),
            model,
            host_column="host",
            declared_column="declared",
        )
        return predictions_df.select("doc_id", "language", "accepted").collect()

    return predict


def test_each_signal_breaks_ties_without_overriding_unambiguous_text(identify):
    context_rows = [
        (0, GERMAN, "a.one.com", None),
        (0, ENGLISH, "a.two.com", None),
    ] * 40
    context_rows += [
        (0, ENGLISH, "b.one.com", None),
        (0, GERMAN, "b.two.com", None),
    ] * 2
    context_rows += [(0, GERMAN, f"site{n}.info", None) for n in range(30)]
    context_rows += [(0, ENGLISH, f"site{n}.org", None) for n in range(30)]
    cases = {
        (EITHER, "x.net", "DE-at"): "de",
        (EITHER, "y.biz", "en"): "en",
        (EITHER, "shop.de", None): "de",
        (EITHER, "shop.co.uk", "xx"): "en",
        (EITHER, "a.one.com", None): "de",
        (EITHER, "new.one.com", None): "de",
        (EITHER, "new.two.com", None): "en",
        (EITHER, "new.info", None): "de",
        (EITHER, "new.org", None): "en",
        (ENGLISH, "other.at", "de"): "en",
        (GERMAN, "other.us", "en"): "de",
    }
    predictions = identify(
        context_rows + [(doc_id, *case) for doc_id, case in enumerate(cases, 1)]
    )
    assert sorted(row for row in predictions if row.doc_id) == [
        (n, lang, True) for n, lang in enumerate(cases.values(), 1)
    ]


def test_rejects_tie_without_other_signals(identify):
    assert identify([(1, EITHER, None, None)]) == [(1, "de", False)]


def test_edge_case_rows_and_skewed_host(identify):
    undetermined_rows = [
        (1, None, None, None),
        (2, "", "", ""),
        (3, "12 34 !!", "a.de", "de"),
        (4, "天気がいいですね", "a.de", "de"),
    ]
    english_rows = [
        (None, ENGLISH.upper(), None, None),
        (5, ENGLISH * 200_000, "...", None),
    ]
    english_rows += [(6, ENGLISH, "hot", None)] * 1500
    assert sort_rows(identify(undetermined_rows + english_rows)) == sort_rows(
        [(row[0], "und", False) for row in undetermined_rows]
        + [(row[0], "en", True) for row in english_rows]
    )


def test_rejects_mislabelled_texts_seen_in_training(table):
    gibberish = "".join(random.Random(1).choices(string.ascii_lowercase + " ", k=2000))
    english_texts = [ENGLISH * 100_000, "jazz", f"{ENGLISH * 5}{gibberish[:40]}"]
    texts = [*english_texts, gibberish, "今日は天気がいいですね、散歩に行きましょう"]
    labelled_df = table(list(enumerate(texts))).withColumn("lang", lit("en"))
    predictions = sorted(
        identify_languages(labelled_df, train_text_model(labelled_df)).collect()
    )
    assert [(row.language, row.accepted) for row in predictions] == [
        ("en", True)
    ] * 3 + [("und", False)] * 2


def test_empty_tables(table, identify):
    assert identify([]) == []
    model = train_text_model(table([], "text string, lang string"))
    assert identify_languages(table([(1, ENGLISH)]), model).collect() == [
        (1, "und", 0.0, False)
    ]


def test_extracts_language_signals_from_pages(table):
    html = "<!-- <html lang=fr> --><HTML data-lang=es LANG='de-CH'><script>var a</script><p>Guten&nbsp;Tag<style>p"
    rows = [(1, "https://me@Shop.example.ch:8080/a", html), (2, None, None)]
    pages_df = table(rows, "page_id long, url string, html string")
    first, second = sorted(extract_language_signals(pages_df).collect())
    assert (first.text.split(), first.declared, first.host) == (
        ["Guten", "Tag"],
        "de",
        "Shop.example.ch",
    )
    assert second == (2, None, None, None)


def test_accuracy_on_held_out_documents(spark, corpus_folder):
    documents_df = read_table(spark, corpus_folder, "documents")
    is_held_out = xxhash64("text") % 3 == 0
    model = train_text_model(documents_df.where(~is_held_out))
    predictions = identify_languages(
        documents_df.where(is_held_out), model, ["lang"], host_column="source"
    ).collect()
    assert (
        np.mean([row.accepted and row.language == row.lang for row in predictions])
        > 0.97
    )


def test_corpus_query_classifies_every_document_and_page(spark, corpus_folder, corpus):
    predictions = identified_languages(spark, corpus_folder).collect()
    assert sorted(row.doc_id for row in predictions if row.page_id is None) == sorted(
        doc_id for doc_id, _ in corpus
    )
    html_by_page = dict(
        read_table(spark, corpus_folder, "pages").select("page_id", "html").collect()
    )
    matches_declared = [
        f'lang="{row.language}"' in html_by_page[row.page_id]
        for row in predictions
        if row.doc_id is None
    ]
    assert (
        len(matches_declared) == len(html_by_page) and np.mean(matches_declared) > 0.9
    )


def compute_reference_posteriors(rows):
    """Yield the posterior probability of German per (id, text, host, declared) row. Hosts must have three labels."""

    def extract_trigrams(text):
        return [
            f" {word} "[i : i + 3] for word in text.split() for i in range(len(word))
        ]

    counts = [
        Counter(extract_trigrams((text + EITHER) * 50)) for text in (GERMAN, ENGLISH)
    ]
    vocabulary, all_probs = counts[0] | counts[1], []
    for _, text, host, declared in rows:
        known_trigrams = [
            trigram for trigram in extract_trigrams(text) if trigram in vocabulary
        ]
        scores = np.cbrt(
            [
                math.prod(
                    (n[t] + 0.5) / (n.total() + len(vocabulary) / 2)
                    for t in known_trigrams
                )
                for n in counts
            ]
        )
        scores *= [
            20 ** (declared == "de") * 10 ** host.endswith(".de"),
            20 ** (declared == "en"),
        ]
        all_probs.append(scores / scores.sum())
    for doc_probs, (_, _, host, _) in zip(all_probs, rows):
        smoothed_counts = sum(all_probs) + 1
        for n_labels in (1, 2, 3):
            suffix = host.split(".")[-n_labels:]
            suffix_counts = sum(
                probs
                for probs, row in zip(all_probs, rows)
                if row[2].split(".")[-n_labels:] == suffix
            )
            smoothed_counts = (
                suffix_counts
                + 10
                * (smoothed_counts - suffix_counts)
                / (smoothed_counts - suffix_counts).sum()
            )
        posterior = doc_probs * (smoothed_counts - doc_probs)
        yield posterior[0] / posterior.sum()


def test_posteriors_match_reference(table, model):
    rng = random.Random(6)
    words = ["taxi", "taxi", "so", "be", "the", "und"]
    hosts = [
        f"{site}.{domain}.{suffix}"
        for site in "ab"
        for domain in ("one", "two")
        for suffix in ("de", "info")
    ]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 3))) for _ in range(80)]
    rows = [
        (n, text, rng.choice(hosts), rng.choice([None, None, "de", "en"]))
        for n, text in enumerate(texts)
    ]
    predictions = identify_languages(
        table(rows, EVIDENCE_SCHEMA),
        model,
        host_column="host",
        declared_column="declared",
    ).collect()
    german_posteriors = [
        row.confidence if row.language == "de" else 1 - row.confidence
        for row in sorted(predictions)
    ]
    assert german_posteriors == pytest.approx(
        list(compute_reference_posteriors(rows)), abs=1e-5
    )
