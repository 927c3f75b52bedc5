import random

from custometry.llm.corpus import read_corpus
from custometry.llm.queries import repeated_span_removal
from custometry.llm.span_dedup import remove_repeated_spans, iter_sentence_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    collect_by_doc_id,
    documents,
    normalize_rows,
    prose,
)


def make_sentence(seed: int, n_words: int = 12) -> str:
    return prose(seed, sentences=1, words=n_words) + " "


def get_span_texts(text: str) -> list[str]:
    return [text[span.start : span.end] for span in iter_sentence_spans(text, 2, 20)]


def test_span_extends_over_short_sentences_or_covers_one_long_sentence():
    a = make_sentence(1)
    b = make_sentence(2, 7)
    c = make_sentence(3, 1)
    long = make_sentence(4, 40)
    assert get_span_texts(a + b) == []
    assert get_span_texts(a + b + c) == [a + b + c]
    assert get_span_texts(make_sentence(4, 39)) == []
    assert get_span_texts(a + long) == [a + long, long]


def test_result_matches_sequential_deduplication(spark):
    rng = random.Random(0)
    sentence_pool = [make_sentence(seed, 7) for seed in range(7)]
    corpus = [rng.choices(sentence_pool, k=rng.randint(0, 14)) for _ in range(80)]
    result = collect_by_doc_id(
        remove_repeated_spans(documents(spark, map("".join, corpus)), min_sentences=3)
    )
    seen = set()
    for doc_id, sentences in enumerate(corpus):
        removed = set()
        for start in range(len(sentences) - 2):
            if (span := tuple(sentences[start : start + 3])) in seen:
                removed |= {start, start + 1, start + 2}
            seen.add(span)
        row = result[doc_id]
        assert row.text == "".join(
            text for i, text in enumerate(sentences) if i not in removed
        )
        assert (row.has_repeats, row.removed_chars) == (
            bool(removed),
            sum(len(sentences[i]) for i in removed),
        )
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


def test_keeps_only_first_occurrence_of_passage_ignoring_whitespace(spark):
    passage = prose(0, sentences=5)
    respaced = passage.replace(". ", ".\n").replace(" ", "  ")
    texts = [
        f"{prose(i + 1)} {respaced if i % 2 else passage} {prose(i + 500)}"
        for i in range(200)
    ]
    result = collect_by_doc_id(
        remove_repeated_spans(
            documents(spark, [*texts, "Yes. No. Yes.", "Yes. No. Yes."])
        )
    )
    assert result[0].text == texts[0] and not result[201].has_repeats
    assert all(
        result[i].text == f"{prose(i + 1)} {prose(i + 500)}" for i in range(1, 200)
    )


def test_detects_duplicate_passage_without_sentence_boundaries(spark):
    def make_words(prefix: str, n_words: int) -> str:
        return " ".join(f"{prefix}w{i}" for i in range(n_words))

    texts = [
        f"{make_words(f'a{i}', i)} {make_words('shared', 51)} {make_words(f'z{i}', 3 * i)}"
        for i in range(30)
    ]
    result = collect_by_doc_id(
        remove_repeated_spans(documents(spark, [*texts, "Intro. " + "buy " * 5_000]))
    )
    assert result[0].text == texts[0]
    for i in range(1, 30):
        removed_words = set(texts[i].split()) - set(result[i].text.split())
        assert len(removed_words) >= 31 and all(
            word.startswith("shared") for word in removed_words
        )
    assert result[30].text.startswith("Intro. buy") and len(result[30].text) < 200


def test_sample_flags_documents_with_long_repeats_without_false_positives(
    spark, sample
):
    result = collect_by_doc_id(repeated_span_removal(spark, sample))
    seen = set()
    ids_with_repeats = {20: set(), 51: set()}
    for doc in read_corpus(spark, sample).orderBy("doc_id").collect():
        words = doc.text.split()
        for ngram_size, doc_ids in ids_with_repeats.items():
            ngram_hashes = [
                hash(tuple(words[i : i + ngram_size]))
                for i in range(len(words) - ngram_size + 1)
            ]
            if len(set(ngram_hashes) - seen) < len(ngram_hashes):
                doc_ids.add(doc.doc_id)
            seen.update(ngram_hashes)
    flagged_ids = {doc_id for doc_id, row in result.items() if row.has_repeats}
    assert (
        flagged_ids <= ids_with_repeats[20]
        and len(flagged_ids & ids_with_repeats[51])
        >= 0.98 * len(ids_with_repeats[51])
        > 0
    )


def test_keeps_identical_rows_and_empties_duplicates_with_higher_or_null_id(odd_docs):
    duplicates = {(3, prose(1)), (None, prose(2))}
    expected = [
        (doc_id, "" if (doc_id, text) in duplicates else text or "")
        for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert normalize_rows(
        remove_repeated_spans(odd_docs).select("doc_id", "text").collect()
    ) == normalize_rows(expected)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_spans(no_docs).collect() == []
