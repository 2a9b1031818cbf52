import pytest
from hypothesis import given
from hypothesis import strategies as st

from termcast.llm import jobs
from termcast.llm.sketches import (
    sketch_to_hex,
    collection_sketch,
    containment,
    containment_in,
    merge_sketches,
    estimate_jaccard,
    scaled_sketch,
)
from termcast.llm.words import Words
from termcast.sources.scratch import create_small_df
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_rows, split_words


def make_numbered_words(start: int, end: int) -> str:
    return " ".join(f"word{i}" for i in range(start, end))


def build_sketches(spark, **texts):
    texts_df = create_small_df(
        spark, [texts.values()], ", ".join(f"{name} string" for name in texts)
    )
    return texts_df.withColumns({name: scaled_sketch(name) for name in texts})


@given(
    st.lists(
        st.text("ab\0é \t\r", max_size=40).map(str.encode) | st.binary(max_size=40)
    )
)
def test_word_hashes_match_iff_words_are_equal(texts):
    actual = Words.of(texts)
    words = [word for text in texts for word in text.split()]
    assert actual.counts.tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words))
        == len(set(actual.hashes))
        == len(set(zip(words, actual.hashes)))
    )


def test_sketch_keeps_shingle_hashes_below_threshold(spark):
    actual = (
        make_documents_df(spark, EDGE_CASE_ROWS)
        .select("text", scaled_sketch(fraction=1), scaled_sketch())
        .collect()
    )
    for text, all_hashes, sketch in actual:
        words = split_words(text)
        shingles = (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else ()
        )
        assert len(all_hashes) == len(shingles) and all_hashes == sorted(all_hashes)
        assert sketch == (
            [value for value in all_hashes if value < 2**60] or all_hashes[:1]
        )
    assert len({(text, tuple(sketch)) for text, _, sketch in actual}) == len(
        {row[1] for row in EDGE_CASE_ROWS}
    )


def test_containment_detects_excerpt_despite_low_jaccard_similarity(spark):
    sketches_df = build_sketches(
        spark,
        book=make_numbered_words(0, 100_000),
        page=make_numbered_words(500, 900),
        half=make_numbered_words(99_000, 101_000),
    )
    full_containment, jaccard, partial_containment = sketches_df.select(
        containment("page", "book"),
        estimate_jaccard("page", "book"),
        containment("half", "book"),
    ).first()
    assert (
        full_containment == 1
        and jaccard < 0.01
        and partial_containment == pytest.approx(0.5, abs=0.1)
    )


def test_merged_sketches_equal_sketch_of_shingle_union(spark):
    sketches_df = build_sketches(
        spark,
        a=make_numbered_words(0, 504),
        b=make_numbered_words(500, 900),
        both=make_numbered_words(0, 900),
        blank=None,
    )
    assert (
        sketches_df.select(
            merge_sketches("a", "b"), merge_sketches("both", "blank")
        ).first()
        == (sketches_df.first().both,) * 2
    )
    small_sketches_df = build_sketches(
        spark,
        a=make_numbered_words(0, 5),
        b=make_numbered_words(1, 6),
        both=make_numbered_words(0, 6),
    )
    assert (
        small_sketches_df.select(merge_sketches("a", "b")).first()[0]
        == small_sketches_df.first().both
    )


def test_collection_sketch_is_union_of_document_sketches(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    doc_sketches = docs_df.select("source", scaled_sketch()).collect()
    expected = {
        (source, value)
        for source, sketch in doc_sketches
        for value in sketch
        if value < 2**60
    }
    actual = collection_sketch(docs_df, ["source"]).collect()
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_collection_containment_is_exact_without_sampling(spark, like_large_data):
    books_df = make_documents_df(
        spark,
        [
            (1, make_numbered_words(0, 104)),
            (2, make_numbered_words(100, 204)),
            (3, None),
        ],
    )
    rows = [
        (1, make_numbered_words(50, 154)),
        *[(2, make_numbered_words(150, 254))] * 2,
        (3, "unrelated"),
        (4, None),
        (None, make_numbered_words(0, 5)),
    ]
    actual = containment_in(
        make_documents_df(spark, rows),
        collection_sketch(books_df, fraction=1),
        fraction=1,
    ).collect()
    expected = [
        (1, 100, 1.0),
        (2, 100, 0.5),
        (2, 100, 0.5),
        (3, 1, 0.0),
        (4, 0, None),
        (None, 1, 1.0),
    ]
    assert sorted(map(tuple, actual), key=str) == expected


def test_containment_in_large_or_empty_collection(spark):
    books_df = make_documents_df(
        spark,
        [
            (start, make_numbered_words(start, start + 10_004))
            for start in range(0, 100_000, 10_000)
        ],
    )
    page_df = make_documents_df(spark, [(1, make_numbered_words(99_000, 101_000))])
    empty_df = make_documents_df(spark, [])
    assert containment_in(
        page_df, collection_sketch(books_df)
    ).first().containment == pytest.approx(0.5, abs=0.1)
    assert containment_in(page_df, collection_sketch(empty_df)).first().containment == 0
    assert containment_in(empty_df, collection_sketch(books_df)).isEmpty()


def test_null_and_blank_texts_are_similar_only_to_each_other(spark):
    sketches_df = build_sketches(
        spark, none=None, blank=" ", word="Hello", same="hello\n"
    )
    similarities = [
        estimate_jaccard("none", "blank"),
        estimate_jaccard("none", "word"),
        estimate_jaccard("word", "same"),
    ]
    assert sketches_df.select(
        *similarities, containment("none", "word"), sketch_to_hex("none")
    ).first() == (1, 0, 1, None, "")
    assert (
        sketches_df.select(sketch_to_hex("word")).first()[0]
        == f"{sketches_df.first().word[0]:016x}"
    )


def test_job_returns_one_sketch_per_row(spark, odd_corpus):
    assert len(collect_rows(jobs.document_sketches(spark, odd_corpus))) == len(
        read_rows(odd_corpus)
    )
