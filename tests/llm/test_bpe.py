import json
from itertools import pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creaseline.llm.bpe import decode_documents, encode_documents
from creaseline.llm.bpe_codec import Codec
from creaseline.llm.chunks import Chunking
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support.rows import assert_same_rows, collect_rows

EDGE_CASE_FRAGMENTS = [*" \n\t\r\x1c\x85  　́가aeΣİ1.'<😀", "'ll", "<|endoftext|>"]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def vocabulary(request, tokenizer_folder):
    path = f"{tokenizer_folder}/{request.param}"
    return path, Tokenizer.from_file(path), Codec(Path(path).read_text())


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=9), max_size=40),
    st.data(),
)
def test_joined_chunks_match_full_text_encoding_for_any_split(
    vocabulary, fragments, data
):
    _, tokenizer, codec = vocabulary
    text = "".join(fragments)
    split_points = sorted(data.draw(st.sets(st.integers(0, len(text)), max_size=12)))
    spans = list(pairwise([0, *split_points, len(text)]))
    chunks = codec.encode([text[start:end] for start, end in spans])
    ids = codec.join(text, [(*span, chunk) for span, chunk in zip(spans, chunks)])
    assert ids.tolist() == whole(tokenizer, text)
    assert codec.decode(ids) == tokenizer.decode(
        ids.tolist(), skip_special_tokens=False
    )


def test_chunks_cover_text_and_are_stable_after_insertion():
    text, chunking = random_text(5000, 1), Chunking()

    def split_chunks(content):
        return [content[start:end] for start, end in chunking.spans(content)]

    assert "".join(split_chunks(text)) == text and not split_chunks("")
    assert max(map(len, split_chunks("a" * 10_000))) <= chunking.longest
    assert (
        len(set(split_chunks(text)) - set(split_chunks("A new opening. " + text)))
        <= 2
        < len(split_chunks(text))
    )


def test_encoding_matches_reference_tokenizer_and_reuses_shared_passages(
    spark, vocabulary
):
    path, tokenizer, _ = vocabulary
    passage = random_text(400, "shared")
    rows = [
        *((i, text, "web") for i, text in enumerate(EDGE_CASE_TEXTS, 10)),
        (1, f"{random_text(50, 1)} {passage}", None),
        (2, f"{passage}{random_text(70, 2)}", None),
        (3, random_text(200, 3), None),
        *[(4, "y" * 3000 + " twice " + random_text(60, 4), None)] * 2,
        (4, "the same id with another text", None),
        (None, passage, None),
    ]
    docs_df = with_clashing_columns(documents(spark, *rows))
    encoded_df = encode_documents(docs_df, path, Chunking(16, 48, 200), decode=True)
    expected = [
        {"doc_id": doc_id, "ids": whole(tokenizer, text)} for doc_id, text, _ in rows
    ]
    for row in expected:
        row["decoded"] = tokenizer.decode(row["ids"], skip_special_tokens=False)

    assert_same_rows(encoded_df.drop("reused_chars"), expected)
    assert_same_rows(decode_documents(encoded_df, path), expected)
    reused_chars = {
        row["doc_id"]: row["reused_chars"] for row in collect_rows(encoded_df)
    }
    assert (
        min(reused_chars[1], reused_chars[2]) > 0.85 * len(passage)
        and reused_chars[3] == 0
    )


def test_decoding_skips_null_and_unknown_ids(spark, vocabulary):
    path, tokenizer, _ = vocabulary
    rows = [(1, None), (2, [None, 9, -1, 10**6])]
    invalid_ids_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    assert sorted(decode_documents(invalid_ids_df, path).collect()) == [
        (1, ""),
        (2, tokenizer.decode([9])),
    ]


def test_rejects_context_dependent_tokenizer(tokenizer_folder):
    config = json.loads(Path(tokenizer_folder, "byte_bpe_50k.json").read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError, match="alone and in a text"):
        Codec(json.dumps(config))
