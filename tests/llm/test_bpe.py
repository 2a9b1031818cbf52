import hashlib
import json
import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termcast.llm import bpe, jobs
from termcast.sources.scratch import create_small_df
from tests.compare import collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, read_rows

TOKENIZER_PATH = Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)
REFERENCE_TOKENIZER = Tokenizer.from_file(str(TOKENIZER_PATH))


@pytest.fixture(scope="module")
def codec():
    return bpe.Codec(
        **bpe._build_codec_tables(
            json.loads(TOKENIZER_PATH.read_text(encoding="utf-8"))
        )
    )


def reference_token_ids(text: str | None) -> list[int]:
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_matches_reference(codec, texts):
    encoded = codec.encode(pa.array([text.encode() for text in texts], pa.binary()))
    for text, ids, decoded in zip(
        texts, encoded.to_pylist(), codec.decode(encoded).to_pylist(), strict=True
    ):
        assert (ids, decoded) == (
            reference_token_ids(text),
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False),
        ), ascii(text)


def test_job_matches_reference_tokenizer(spark, odd_corpus):
    expected = Counter()
    for doc_id, text, *_ in read_rows(odd_corpus):
        ids = reference_token_ids(text)
        outputs = " ".join(map(str, ids)), REFERENCE_TOKENIZER.decode(
            ids, skip_special_tokens=False
        )
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
        ] += 1
    assert Counter(collect_rows(jobs.bpe_round_trip(spark, odd_corpus))) == expected


def test_latin_and_whitespace_characters_match_reference(codec):
    characters = map(chr, [*range(0x400), *range(0x2000, 0x2070), 0x3000, 0xFEFF])
    assert_matches_reference(
        codec,
        [
            f"{char} a{char}b 1{char}2 !{char}? '{char}s {char}{char}"
            for char in characters
        ],
    )


def test_shared_prefixes_and_repeated_characters_match_reference(codec):
    rng = random.Random(5)
    tokens = [
        token.removesuffix("</w>") for token in sorted(REFERENCE_TOKENIZER.get_vocab())
    ]
    words = ["".join(rng.choices(tokens, k=3)) for _ in range(2000)]
    runs = [
        unit * length
        for unit in ("a", "ha", "!", ".", "😂", "o")
        for length in range(1, 40)
    ]
    assert_matches_reference(
        codec,
        [*(word[:end] for word in words for end in range(1, len(word) + 1)), *runs],
    )


TEXT_FRAGMENTS = st.sampled_from(
    [
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "'ll",
        "'S",
        " ",
        "Σ",
        "\u0301",
    ]
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(TEXT_FRAGMENTS | st.text(max_size=6)).map("".join), max_size=4)
)
def test_arbitrary_text_matches_reference(codec, texts):
    assert_matches_reference(codec, texts)


def test_word_cache_eviction_does_not_change_output(codec, monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 0)
    for _ in range(2):
        assert_matches_reference(codec, ["Hello there, hello again"])


def test_encoding_and_decoding_as_separate_steps(spark):
    tokenizer = jobs.load_tokenizer(spark)
    encoded_df = make_documents_df(spark, EDGE_CASE_ROWS).withColumn(
        "ids", tokenizer.encode()
    )
    for text, ids, decoded in encoded_df.select(
        "text", "ids", tokenizer.decode("ids")
    ).collect():
        assert (ids, decoded) == (
            reference_token_ids(text),
            REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False),
        )
    invalid_ids_df = create_small_df(
        spark, [(None,), ([320, None, -1, 10**6, 321],)], "ids array<int>"
    )
    assert collect_rows(invalid_ids_df.select(tokenizer.decode("ids"))) == [
        ("",),
        ("a</w> b</w>",),
    ]


def test_rejects_unsupported_tokenizer_config(spark):
    with pytest.raises(ValueError, match="supported"):
        bpe.BpeTokenizer(spark, str(TOKENIZER_PATH.with_name("byte_bpe_50k.json")))
