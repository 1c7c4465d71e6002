import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from tokenizers import Tokenizer

from foliolake.llm import queries, token_counts
from foliolake.llm.pieces import PieceCodec
from foliolake.llm.token_counts import (
    compile_tokenizer,
    compose_prefixes,
    count_batch_tokens,
    token_count,
)
from tests.llm.builders import EDGE_CASE_TEXTS, create_df, sort_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    *"'''sstrevlmd  \n\t.!-0179aeAÉİΣß̸́▁ ​　ﬁ①ｶﾞ가\x00\x1c😀語",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "<s>",
        "<unk>",
        "<0x41>",
        "the",
        "ing",
        "aaaa",
    ),
]
TEXTS = st.lists(
    st.one_of(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        st.text(),
    ),
    min_size=1,
)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def with_normalizer(model, normalizer_spec):
    """Append a normaliser spec to a serialised SentencePiece model to override its settings."""
    length, varint_prefix = len(normalizer_spec), b""
    while length >= 0x80:
        length, varint_prefix = length >> 7, varint_prefix + bytes(
            [length & 0x7F | 0x80]
        )
    return model + b"\x1a" + varint_prefix + bytes([length]) + normalizer_spec


@pytest.fixture(
    scope="module", params=["as given", "character map", "trimmed spaces", "no prefix"]
)
def codecs(request, tokenizer_dir, tmp_path_factory):
    """Return a PieceCodec and a reference SentencePiece processor for each normaliser variant of the model."""
    with open(f"{tokenizer_dir}/{queries.PIECE_MODEL}", "rb") as file:
        model = file.read()
    base_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    variant_flags = {
        "character map": b"\x18\x01\x20\x00",
        "trimmed spaces": b"\x18\x01\x20\x01",
        "no prefix": b"\x18\x00\x20\x00",
    }
    if request.param in variant_flags:
        model = with_normalizer(
            model, base_spec + variant_flags[request.param] + b"\x28\x01"
        )
    path = tmp_path_factory.mktemp("model") / "variant.model"
    path.write_bytes(model)
    return PieceCodec(str(path)), SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def counters(tokenizer_dir):
    path = f"{tokenizer_dir}/{queries.WORD_TOKENIZER}"
    reference = Tokenizer.from_file(path)
    tables = compile_tokenizer(path)
    return (
        lambda texts, chunk_size: list(count_batch_tokens(tables, texts, chunk_size)),
        lambda text: len(reference.encode(text or "", add_special_tokens=False)),
    )


@examples(deadline=None, max_examples=200)
@given(texts=TEXTS)
def test_ids_offsets_and_decoded_texts_match_sentencepiece(codecs, texts):
    codec, reference = codecs
    fields = codec.encode_batch(pa.array(texts))
    assert fields["ids"].to_pylist() == reference.encode(texts)
    assert codec.decode_batch(fields["ids"]).to_pylist() == [
        reference.decode(ids) for ids in reference.encode(texts)
    ]
    for text, starts, ends in zip(
        texts, fields["starts"].to_pylist(), fields["ends"].to_pylist()
    ):
        mapping = reference.encode(
            text, return_type="offset_mapping", return_bytes=True
        )
        assert list(zip(starts, ends)) == mapping["offsets"]


@examples(deadline=None)
@given(
    rows=st.lists(
        st.lists(
            st.one_of(st.integers(0, 300), st.just(28705), st.integers(0, 31_999))
        ),
        min_size=1,
    )
)
def test_decoding_arbitrary_ids_matches_sentencepiece(codecs, rows):
    codec, reference = codecs
    assert codec.decode_batch(pa.array(rows, pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids) for ids in rows
    ]


def test_edge_cases_round_trip_through_spark_columns(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/{queries.PIECE_MODEL}"
    codec = PieceCodec(path)
    reference = SentencePieceProcessor(model_file=path)
    docs_df = create_df(
        spark,
        [
            (None, text)
            for text in [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 300_000)]
        ],
    )
    encoded_df = docs_df.select("text", codec.encode("text").alias("pieces")).select(
        "text", "pieces.*"
    )
    for row in encoded_df.withColumn("back", codec.decode("ids")).collect():
        original = (row.text or "").encode()
        assert row.ids == reference.encode(row.text or "")
        assert row.back == reference.decode(row.ids)
        assert (
            b"".join(original[start:end] for start, end in zip(row.starts, row.ends))
            == original
        )
    ids_df = spark.createDataFrame([(None,), ([None, 272],)], "ids array<long>")
    assert [row[0] for row in ids_df.select(codec.decode("ids")).collect()] == [
        "",
        "the",
    ]
    assert create_df(spark, []).select(codec.encode("text")).collect() == []
    with pytest.raises(ValueError, match="outside"):
        codec.decode_batch(pa.array([[32_000]]))


def test_piece_round_trip_query_matches_sentencepiece(
    spark, corpus_dir, corpus, tokenizer_dir
):
    reference = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{queries.PIECE_MODEL}"
    )
    encoded = [(doc_id, reference.encode(text or "")) for doc_id, text in corpus]
    expected = [
        (n, len(ids), digest(",".join(map(str, ids))), digest(reference.decode(ids)))
        for n, ids in encoded
    ]
    assert sort_rows(
        queries.piece_round_trip(spark, corpus_dir).collect()
    ) == sort_rows(expected)


@examples(deadline=None, max_examples=400)
@given(texts=TEXTS, chunk=st.sampled_from([1, 2, 7, 64]))
def test_token_counts_match_reference_across_chunk_sizes(counters, texts, chunk):
    count_tokens, count_reference_tokens = counters
    assert count_tokens(texts, chunk) == [
        count_reference_tokens(text) for text in texts
    ]


def test_token_counts_are_correct_after_transition_cache_eviction(
    counters, monkeypatch
):
    count_tokens, count_reference_tokens = counters
    monkeypatch.setattr(token_counts, "KEPT_TRANSITIONS", 5)
    texts = [
        generate_text(1, 300).replace(" ", ""),
        "ha" * 500,
        "!" * 999,
        "internationalisations",
    ]
    assert count_tokens(texts, 16) == [count_reference_tokens(text) for text in texts]


def test_prefix_scan_composes_transitions_in_order():
    transitions = np.random.default_rng(0).permuted(
        np.tile(np.arange(6), (37, 1)), axis=1
    )
    state, expected = np.arange(6), []
    for transition in transitions:
        state = transition[state]
        expected.append(state)
    assert (compose_prefixes(transitions) == expected).all()


def test_token_count_handles_edge_cases(spark, tokenizer_dir, counters):
    count_col = token_count(spark, "text", f"{tokenizer_dir}/{queries.WORD_TOKENIZER}")
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_text(1, 100_000)]
    actual = (
        create_df(spark, [(1, text) for text in texts])
        .select("text", count_col)
        .collect()
    )
    assert sort_rows(actual) == sort_rows((text, counters[1](text)) for text in texts)
    assert create_df(spark, []).select(count_col).collect() == []


def test_rejects_unsupported_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="word ends"):
        compile_tokenizer(f"{tokenizer_dir}/byte_bpe_50k.json")


def test_token_counts_query_matches_reference(spark, corpus_dir, corpus, counters):
    counts = [
        (doc_id, len((text or "").encode()), counters[1](text))
        for doc_id, text in corpus
    ]
    assert sort_rows(queries.token_counts(spark, corpus_dir).collect()) == sort_rows(
        (*r, r[2] > 2048) for r in counts
    )
