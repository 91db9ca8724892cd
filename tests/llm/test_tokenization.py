import hashlib
import os
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    make_documents_df,
    make_edge_case_rows,
    prose,
    collect_records,
    read_table_rows,
    with_conflicting_columns,
)
from tickscale.llm import queries
from tickscale.llm.byte_bpe import ByteBpe
from tickscale.llm.tokenization import CorpusTokenizer
from tickscale.llm.transducer import Transducer, compile_transducer

FRAGMENTS = [
    *" \n\t'strevmld1!é\xa0 \x85\x1c😀²",
    "  ",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


def reference_token_ids(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def build_transducer(tmp_path, ids_by_word) -> Transducer:
    (tmp_path / "lexicon").write_bytes(compile_transducer(ids_by_word))
    return Transducer(str(tmp_path / "lexicon"))


@settings(max_examples=400, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), min_size=1, max_size=5))
def test_encode_matches_reference_and_round_trips(bpe, library_tokenizer, texts):
    ids = bpe.encode(pa.array(texts))
    assert ids.to_pylist() == [
        reference_token_ids(library_tokenizer, text) for text in texts
    ]
    assert bpe.decode(ids) == texts


def test_encode_matches_reference_for_long_words(bpe, library_tokenizer):
    texts = [
        "a" * 64,
        "a" * 65,
        "=" * 5001,
        " " * 300,
        prose(1, 4000).replace(" ", ""),
        "漢" * 99,
    ]
    expected = [reference_token_ids(library_tokenizer, text) for text in texts]
    assert bpe.encode(pa.array(texts)).to_pylist() == expected


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=8))
def test_decode_matches_reference_for_arbitrary_ids(bpe, library_tokenizer, ids):
    expected = library_tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe.decode(pa.array([ids], pa.list_(pa.int32()))) == [expected]


def test_transducer_lookup_returns_only_exact_matches(tmp_path):
    ids_by_word = {
        b"a": [1],
        b"ab": [1, 2],
        b"abc": [7],
        b"b\x00\xff": [3, 4, 5],
        b"bd": [3, 9],
    }
    lookup_words = [b"abc", b"", b"b", b"a", b"abcd", b"bd", b"z", b"ab", b"b\x00\xff"]
    matched_indices, ids = build_transducer(tmp_path, ids_by_word).look_up(
        pa.array(lookup_words)
    )
    assert (
        dict(zip((lookup_words[index] for index in matched_indices), ids.to_pylist()))
        == ids_by_word
    )


def test_transducer_deduplicates_shared_suffixes(tmp_path):
    suffix_ids = {b"ing": 100, b"ed": 101}
    ids_by_word = {
        bytes([prefix]) + suffix: [prefix, id_]
        for prefix in b"abcdefgh"
        for suffix, id_ in suffix_ids.items()
    }
    n_prefix_bytes = 8
    n_suffix_bytes = 5
    n_end_markers = 1
    assert (
        len(build_transducer(tmp_path, ids_by_word))
        == n_prefix_bytes + n_suffix_bytes + n_end_markers
    )


def test_lexicon_takes_precedence_over_bpe_merges(bpe, library_tokenizer, tmp_path):
    ids = bpe.encode(
        pa.array(["some word"]), build_transducer(tmp_path, {b" word": [5, 6]})
    )
    assert ids.to_pylist() == [[*reference_token_ids(library_tokenizer, "some"), 5, 6]]


def test_token_digests_query_matches_reference(spark, corpus_dir, library_tokenizer):
    actual = {
        row.pop("doc_id"): row
        for row in collect_records(queries.token_digests(spark, corpus_dir))
    }
    for doc in read_table_rows(corpus_dir):
        ids = reference_token_ids(library_tokenizer, doc["text"])
        assert actual.pop(doc["doc_id"]) == {
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(doc["text"].encode()).hexdigest(),
        }
    assert not actual


def test_edge_case_rows_round_trip(spark, bpe):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    tokenizer = CorpusTokenizer.compile(docs_df, bpe, words=50)
    decoded_counts = Counter(
        map(tuple, tokenizer.decode(tokenizer.encode(docs_df)).collect())
    )
    assert decoded_counts == Counter(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )
    invalid_df = spark.createDataFrame(
        [(1, None), (2, [None, -1, 64])], "doc_id long, ids array<int>"
    )
    assert sorted(map(tuple, tokenizer.decode(invalid_df).collect())) == [
        (1, ""),
        (2, "a"),
    ]


def test_tokenizer_compiled_from_empty_table_can_encode(spark, bpe):
    tokenizer = CorpusTokenizer.compile(make_documents_df(spark, []), bpe)
    assert tokenizer.encode(make_documents_df(spark, [])).isEmpty()
    assert tokenizer.encode(make_documents_df(spark, [(1, "a")])).first().ids == [64]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
