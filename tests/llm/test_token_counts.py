from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from creaseline.llm import unigram
from creaseline.llm.queries import SENTENCEPIECE_FILE
from creaseline.llm.token_counts import count_tokens
from creaseline.llm.unigram import PreTokenTrie, UnigramModel
from tests.llm.made_up import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support.rows import assert_same_rows, read_rows

SCORES = {
    "▁": -2,
    "a": -3,
    "b": -3,
    "▁a": -4,
    "ab": -6,
    "ba": -5,
    "abab": -13,
    "▁bbb": -8,
}


def count_by_brute_force(word):
    """Count tokens by trying every segmentation. The two-byte é is out of vocabulary."""
    text, candidates = "▁" + word, []
    for n_splits in range(len(text)):
        for splits in combinations(range(1, len(text)), n_splits):
            pieces = [
                text[start:end] for start, end in pairwise([0, *splits, len(text)])
            ]
            if all(piece in SCORES or piece == "é" for piece in pieces):
                score = sum(SCORES.get(piece, 0) for piece in pieces)
                candidates.append((-score, len(pieces) + pieces.count("é")))
    return min(candidates)[1]


@settings(deadline=None)
@given(st.lists(st.text("abé", min_size=1, max_size=8), max_size=10))
def test_token_counts_match_best_segmentation(words):
    trie = PreTokenTrie(UnigramModel(SCORES))
    assert list(map(trie.insert, words)) == list(map(count_by_brute_force, words))


def test_trie_reuses_shared_prefixes_and_bounds_its_size(monkeypatch):
    trie = PreTokenTrie(UnigramModel(SCORES))
    for word in ("abab", "abba", "ab", "abab"):
        trie.insert(word)
    assert trie.n_nodes == 6
    monkeypatch.setattr(unigram, "_MAX_NODES", 5)
    assert trie.insert("ba" * 5000) == 5001 and trie.n_nodes == 256


@pytest.mark.parametrize("max_common", [0, 100_000])
def test_document_token_counts_match_reference_unigram_tokenizer(
    spark, tiny_season, tokenizer_folder, max_common
):
    model = UnigramModel.from_sentencepiece(f"{tokenizer_folder}/{SENTENCEPIECE_FILE}")
    min_score = min(model.scores.values())
    fallback = [
        (piece, min_score)
        for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    reference = Unigram([*fallback, *model.scores.items()], 0, True)

    texts = [
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in read_rows(tiny_season, "documents")[:60]),
    ]
    rows = [
        *((i, text, None) for i, text in enumerate(texts)),
        *[(None, "said twice", None)] * 2,
    ]
    expected = []
    for doc_id, text, _ in rows:
        words = [word.decode() for word in (text or "").encode().split()]
        n_tokens = sum(len(reference.tokenize("▁" + word)) for word in words)
        expected.append(
            {"doc_id": doc_id, "n_pre_tokens": len(words), "n_tokens": n_tokens}
        )
    docs = with_clashing_columns(documents(spark, *rows))
    assert_same_rows(count_tokens(docs, model, max_common), expected)
