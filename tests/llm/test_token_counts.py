"""Test token counts against a full unigram tokenizer with the same vocabulary."""

import os
import random
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from gridtide.llm.queries import DEFAULT_TOKENIZER, read_documents, token_count_report
from gridtide.llm.token_counts import UnigramCounter, count_tokens
from tests.llm.corpus import ARTICLE, make_documents


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)


@pytest.fixture(scope="module")
def tokenize(model_path):
    model = SentencePieceProcessor(model_file=model_path)
    pieces = [
        (model.id_to_piece(n), model.get_score(n))
        for n in range(model.get_piece_size())
    ]
    unigram = Unigram(pieces, model.unk_id(), True)
    return lambda text: unigram.tokenize(model.normalize(text or ""))


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=3), st.integers(-3, -1), min_size=1
    ),
    st.text("ab▁é😀", max_size=20),
    st.booleans(),
)
def test_counts_match_tokenizer_for_ties_and_unknown_characters(
    scores, text, byte_fallback
):
    special_tokens = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256))]
    unigram = Unigram(
        [*((piece, 0.0) for piece in special_tokens), *scores.items()], 0, byte_fallback
    )
    counter = UnigramCounter(scores, byte_fallback)
    assert sum(map(counter.count, counter.words(text))) == len(unigram.tokenize(text))


def test_tie_break_prefers_longest_last_piece_over_fewer_pieces():
    scores = {"a": -1, "b": -1, "cde": -1, "abcd": -2, "e": -1, "▁": -1}
    assert UnigramCounter(scores, byte_fallback=False).count("abcde") == 3


def test_counts_tokens_in_edge_case_documents(spark, model_path, tokenize):
    model = SentencePieceProcessor(model_file=model_path)
    for row in count_tokens(make_documents(spark), model_path, checked=True).collect():
        assert row.n_tokens == len(tokenize(row.text))
        assert row.n_model_tokens == len(model.encode(row.text or ""))


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_unigram_model_counts_match_sentencepiece(spark, tmp_path, byte_fallback):
    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(token: str, score: float, piece_type: int) -> bytes:
        score_and_type = b"\x15" + struct.pack("<f", score) + bytes([0x18, piece_type])
        return encode_field(1, encode_field(1, token.encode()) + score_and_type)

    # Serialize a synthetic vocabulary with many tied scores as a protobuf model file.
    rng = random.Random(0)
    sample = ARTICLE.replace(" ", "▁")
    vocab = {sample[i : i + rng.randint(1, 5)] for i in range(1500)}
    pieces = [
        encode_piece("<unk>", 0, 2),
        *(encode_piece(s, -rng.randint(1, 4), 1) for s in sorted(vocab)),
    ]
    pieces += [
        encode_piece(f"<0x{byte:02X}>", 0, 6) for byte in range(256) if byte_fallback
    ]
    trainer_spec = encode_field(2, bytes([0x18, 1, 0x98, 2, byte_fallback]))
    (tmp_path / "unigram.model").write_bytes(b"".join(pieces) + trainer_spec)
    result = count_tokens(
        make_documents(spark), tmp_path / "unigram.model", checked=True
    ).collect()
    assert [row.n_tokens for row in result] == [row.n_model_tokens for row in result]


def test_report_counts_tokens_for_every_document(spark, small_data, tokenize):
    docs = read_documents(spark, small_data).collect()
    counts = token_count_report(spark, small_data).select("doc_id", "n_tokens")
    assert dict(counts.collect()) == {
        row.doc_id: len(tokenize(row.text)) for row in docs
    }
