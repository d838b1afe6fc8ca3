"""Token ids and counts against the tokenizer libraries themselves."""

import base64
import os

import numpy as np
import sentencepiece
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cellwise.llm import byte_bpe, token_counts
from cellwise.llm.jobs import BPE_RANKS, PIECE_MODEL, tokenizer_file

RANKS = tokenizer_file(BPE_RANKS)
VOCABULARY = byte_bpe.Vocabulary(RANKS)
REFERENCE = tiktoken.Encoding(
    "own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={},
    mergeable_ranks={base64.b64decode(a): int(b) for a, b in map(bytes.split, RANKS.splitlines())},
)
TEXT = st.text(alphabet=st.one_of(st.sampled_from("aabcdeinorst '.,\n  lL0"), st.characters(exclude_categories=["Cs"])), max_size=60)


def test_documents_match_the_library_and_decode(docs, texts):
    rows = byte_bpe.decoded(byte_bpe.encoded(docs, RANKS), RANKS).collect()
    expected = {i: REFERENCE.encode_ordinary(t or "") for i, t in texts}
    for row in rows:
        assert np.frombuffer(row.token_ids, "<u4").tolist() == expected[row.doc_id]
        assert row.n_tokens == len(expected[row.doc_id])
        assert bytes(row.decoded).decode() == (row.text or "")


def test_long_texts_are_encoded_whole(spark):
    text = " ".join(f"word{i}  it's\n {i * 7}," for i in range(6000))
    assert len(text) > byte_bpe.LONG_TEXT
    row = byte_bpe.encoded(spark.createDataFrame([(1, text)], "doc_id long, text string"), RANKS).first()
    assert np.frombuffer(row.token_ids, "<u4").tolist() == REFERENCE.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(TEXT, TEXT, TEXT, st.data())
def test_appends_and_edits_equal_a_fresh_encoding(text, more, other, data):
    encoded = byte_bpe.EncodedText(VOCABULARY, text)
    assert encoded.ids() == REFERENCE.encode_ordinary(text)
    encoded.append(more)
    assert encoded.ids() == REFERENCE.encode_ordinary(text + more)
    start = data.draw(st.integers(0, len(text + more)))
    stop = data.draw(st.integers(start, len(text + more)))
    encoded.replace(start, stop, other)
    assert encoded.text == (text + more)[:start] + other + (text + more)[stop:]
    assert encoded.ids() == REFERENCE.encode_ordinary(encoded.text)


def test_counts_match_the_library_for_short_and_long_texts(spark, texts):
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    long_text = " ".join(f"word{i} and <s> more  blanks\n" for i in range(9000))
    rows = [*texts, (99, long_text)]
    found = token_counts.token_counts(spark.createDataFrame(rows, "doc_id long, text string"), tokenizer_file(PIECE_MODEL)).collect()
    expected = {i: (len((t or "").encode()), len(pieces.encode(t or ""))) for i, t in rows}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in found} == expected
    assert all(r.over_limit == (r.n_tokens > 4096) for r in found)
