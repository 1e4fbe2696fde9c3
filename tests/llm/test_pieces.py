"""Test that token IDs, decoded text and byte offsets match the sentencepiece library."""

import hashlib
import os
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelfit.llm import pieces, queries
from funnelfit.llm.piece_model import PieceModel
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    get_physical_plan,
    generate_prose,
    read_table_rows,
)
from tests.support import collect_by_key

MODEL_PATH = Path(os.environ["TOKENIZER_DIR"]) / pieces.DEFAULT_MODEL
REFERENCE_TOKENIZER = sentencepiece.SentencePieceProcessor(model_file=str(MODEL_PATH))


def field(field_number, payload):
    """Encode a length-delimited protobuf field."""
    size, varint_bytes = len(payload), []
    while size >= 0x80:
        size, low_bits = divmod(size, 0x80)
        varint_bytes.append(low_bits | 0x80)
    return bytes([field_number << 3 | 2, *varint_bytes, size]) + payload


def make_model_variant(rule_name=None, trims=False, adds=True, extra=b""):
    """Return a PieceModel and reference tokenizer for the public model with normalizer overrides."""
    package_data_dir = Path(sentencepiece.__file__).parent / "package_data"
    charsmap = (
        (package_data_dir / f"{rule_name}.bin").read_bytes() if rule_name else b""
    )
    normalizer_spec = field(2, charsmap) + bytes([3 << 3, adds, 4 << 3, trims])
    model_proto = MODEL_PATH.read_bytes() + field(3, normalizer_spec) + extra
    return PieceModel(model_proto), sentencepiece.SentencePieceProcessor(
        model_proto=model_proto
    )


VARIANTS = {
    "identity": make_model_variant(),
    "trimming": make_model_variant(trims=True),
    "no added space": make_model_variant(adds=False),
    "nfkc": make_model_variant("nfkc"),
    "folding and trimming": make_model_variant("nmt_nfkc_cf", trims=True),
    "user symbol": make_model_variant(
        "nfkc_cf", extra=field(1, field(1, b"aB") + bytes([3 << 3, 4]))
    ),
    "space as suffix": make_model_variant(
        "nmt_nfkc", trims=True, extra=field(2, bytes([0xC0, 1, 1]))
    ),
}
EDGE_CASE_CHARS = (
    "aeAB\x01 \t\n\x00\u2581\u0301\u3000\u00a0ﬁ½㍿ｶﾞΩé😀𝔘\u1100\u1161\u11a8¨"
)


@pytest.mark.parametrize("name", VARIANTS)
@settings(max_examples=400, deadline=None, derandomize=True)
@given(text=st.text(EDGE_CASE_CHARS, max_size=14))
def test_ids_and_offsets_match_sentencepiece(name, text):
    model, reference = VARIANTS[name]
    ids, offsets = model.encode(text.encode())
    expected = reference.encode_as_offset_mapping(text.encode())
    assert ids.tolist() == expected["ids"]
    assert list(zip(offsets, offsets[1:])) == expected["offsets"]


@pytest.mark.parametrize("name", VARIANTS)
@settings(max_examples=300, deadline=None, derandomize=True)
@given(text=st.text(max_size=30))
def test_ids_match_sentencepiece_for_arbitrary_text(name, text):
    model, reference = VARIANTS[name]
    assert model.encode(text.encode())[0].tolist() == reference.encode(text)


def test_normalized_token_offsets_map_to_source_text():
    model, reference = VARIANTS["folding and trimming"]
    source = "  THE   ﬁrst ".encode()
    ids, offsets = model.encode(source)
    assert reference.id_to_piece(ids.tolist()) == ["▁the", "▁first"]
    assert [source[start:end].decode() for start, end in zip(offsets, offsets[1:])] == [
        "THE",
        "   ﬁrst",
    ]


def test_consecutive_unknown_characters_share_one_token_span():
    unknown_piece = field(1, field(1, b"<unk>") + bytes([3 << 3, 2]))
    vocab_pieces = (field(1, field(1, piece.encode())) for piece in ("▁", "a", "a▁a"))
    ids, offsets = PieceModel(b"".join([unknown_piece, *vocab_pieces])).encode(
        "aé😀za a".encode()
    )
    assert (ids.tolist(), offsets.tolist()) == ([1, 2, 0, 3], [0, 0, 1, 8, 11])


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 300_000)]
    model = pieces.load_model(spark, MODEL_PATH.as_uri())
    encoded_df = pieces.encode(
        make_documents_df(spark, texts), model, add_start=True, decoded=True
    )
    encoded_rows = collect_by_key(encoded_df, "doc_id")
    decoded_rows = collect_by_key(pieces.decode(encoded_df, model), "doc_id")
    for doc_id, text in enumerate(texts):
        row = encoded_rows[doc_id]
        assert row.ids == reference_token_ids(text, add_bos=True)
        assert (
            row.decoded
            == decoded_rows[doc_id].text
            == (text or "").replace("\u2581", " ")
        )
        assert (
            row.offsets == sorted(row.offsets) and len(row.offsets) == len(row.ids) + 1
        )
        assert (row.offsets[0], row.offsets[-1]) == (0, len((text or "").encode()))
    assert "Exchange" not in get_physical_plan(encoded_df)


def test_null_and_empty_ids_decode_to_empty_string(spark):
    rows = [(1, None), (2, []), (3, [None, *REFERENCE_TOKENIZER.encode("hi")])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<bigint>")
    decoded_df = pieces.decode(encoded_df, pieces.load_model(spark))
    assert sorted(map(tuple, decoded_df.collect())) == [(1, ""), (2, ""), (3, "hi")]


def reference_token_ids(text, **options):
    return REFERENCE_TOKENIZER.encode(text or "", add_eos=True, **options)


def test_report_digests_match_sentencepiece(spark, data_dir):
    report = collect_by_key(queries.piece_round_trip(spark, data_dir), "doc_id")
    for doc in read_table_rows(data_dir, "documents"):
        ids = reference_token_ids(doc["text"])
        digest_inputs = (" ".join(map(str, ids)), REFERENCE_TOKENIZER.decode(ids))
        expected = (
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in digest_inputs),
        )
        assert report[doc["doc_id"]][1:4] == expected
