from __future__ import annotations

import random
import struct

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from loanlake.llm import jobs
from loanlake.llm import piece_model as kinds
from loanlake.llm.piece_model import PieceModel
from loanlake.llm.tokenization import PieceTokenizer
from loanlake.session import create_local_df
from tests.llm.samples import (
    edge_case_documents,
    read_rows,
    table,
    collect_sorted,
    with_conflicting_columns,
    write_tables,
)

FRAGMENTS = [
    " ",
    " ",
    "  ",
    " " * 15,
    "▁",
    "\n",
    "\t",
    "a",
    "ab",
    "abc",
    "the",
    "ll",
    "Á",
]
FRAGMENTS += [
    "ﬁ",
    "Ａ",
    "😀",
    "漢",
    "<s>",
    "<unk>",
    "<0x41>",
    "<tag>",
    "12",
    "....",
    "\x00",
    "\u00a0",
]


def make_edge_case_texts(count):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]
    return texts + [
        f"{affix}{' ' * n}{affix}" for n in range(70) for affix in ("", "a", "1")
    ]


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + encode_varint(number >> 7)
    )


def encode_field(number, value):
    if isinstance(value, bytes):
        return encode_varint(number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(number << 3) + encode_varint(value)


def build_synthetic_model(algorithm, byte_fallback, normaliser):
    """Serialize a SentencePiece model with a synthetic vocabulary, field by field."""
    rng = random.Random(2)
    vocab = [
        *"▁abcehlt<>sunk0x41fiA",
        "▁a",
        "ab",
        "bc",
        "abc",
        "▁ab",
        "th",
        "▁th",
        "▁the",
        "ll",
    ]
    pieces = [("<unk>", 0.0, kinds.UNKNOWN), ("<s>", 0.0, kinds.CONTROL)]
    pieces += [("</s>", 0.0, kinds.CONTROL), ("<tag>", 0.0, kinds.USER_DEFINED)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, kinds.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -rng.uniform(1, 9), kinds.NORMAL) for text in vocab]
    entries = (
        encode_field(1, t.encode()) + encode_field(2, score) + encode_field(3, kind)
        for t, score, kind in pieces
    )
    trainer_spec = encode_field(
        2, encode_field(3, algorithm) + encode_field(35, byte_fallback)
    )
    return (
        b"".join(encode_field(1, entry) for entry in entries)
        + trainer_spec
        + normaliser
    )


def test_token_ids_match_sentencepiece_and_round_trip(spark, sample_dir, tmp_path):
    docs = read_rows(sample_dir, "documents") + edge_case_documents()
    docs += list(enumerate(make_edge_case_texts(3000), 10_000))
    reference = SentencePieceProcessor(
        model_proto=PieceTokenizer.from_file().serialized_model
    )
    encoded = [
        (doc_id, reference.encode(text or ""), text or "") for doc_id, text in docs
    ]
    result = jobs.piece_tokens(spark, write_tables(tmp_path, documents=docs))
    assert collect_sorted(result) == collect_sorted(
        (doc_id, ids, len(ids), True, "▁" not in text) for doc_id, ids, text in encoded
    )


@pytest.mark.parametrize(
    ("algorithm", "byte_fallback", "normaliser"),
    [
        (kinds.UNIGRAM, True, "keep spaces"),
        (kinds.UNIGRAM, False, "squeeze spaces"),
        (kinds.UNIGRAM, True, "compatibility forms"),
        (kinds.BPE, False, "no prefix"),
        (kinds.BPE, True, "squeeze spaces"),
    ],
)
def test_model_variants_match_sentencepiece(
    spark, algorithm, byte_fallback, normaliser
):
    options = ["add_dummy_prefix", "escape_whitespaces", "remove_extra_whitespaces"]
    nfkc = SentencePieceNormalizer(rule_name="nmt_nfkc", **dict.fromkeys(options, True))
    specs = {
        "keep spaces": encode_field(3, encode_field(4, 0)),
        "squeeze spaces": encode_field(3, encode_field(4, 1)),
        "no prefix": encode_field(3, encode_field(3, 0) + encode_field(4, 0)),
        "compatibility forms": nfkc.serialized_model_proto(),
    }
    model = build_synthetic_model(algorithm, byte_fallback, specs[normaliser])
    reference = SentencePieceProcessor(model_proto=model)
    tokenizer = PieceTokenizer(model)
    texts = make_edge_case_texts(1500)
    encoded = tokenizer.encode(table(spark, "documents", enumerate(texts)).coalesce(1))
    for row in tokenizer.decode(encoded).collect():
        assert row.token_ids == reference.encode(texts[row.doc_id]), texts[row.doc_id]
        assert row.text == reference.decode(row.token_ids), texts[row.doc_id]


def test_verify_flags_parity_mismatches(spark):
    # On tied merge scores, SentencePiece picks the leftmost; the converted model uses a fixed order.
    tied_pieces = b"".join(
        encode_field(1, encode_field(1, piece) + encode_field(2, -0.5))
        for piece in (b"ec", b"he")
    )
    tokenizer = PieceTokenizer(
        build_synthetic_model(kinds.BPE, True, b"") + tied_pieces
    )
    docs = table(
        spark, "documents", enumerate(["a hec a", "", "a he ec", "hec"])
    ).coalesce(1)
    flags = tokenizer.encode(docs, verify=True).select("doc_id", "parity")
    assert collect_sorted(flags) == [(0, False), (1, True), (2, True), (3, False)]


def test_decode_handles_null_control_and_invalid_ids(spark):
    tokenizer = PieceTokenizer.from_file()
    hello_id = PieceModel.parse(tokenizer.serialized_model).pieces.index("▁Hello")
    cases = [
        (None, ""),
        ([], ""),
        ([1, 2], ""),
        ([1, hello_id, None, hello_id, 2], "Hello Hello"),
        ([hello_id, 3 + 0xC3], "Hello\ufffd"),
        ([hello_id, -1, 10**6], "Hello ⁇  ⁇ "),
    ]
    input_df = create_local_df(
        spark, cases, "token_ids array<int>, expected string"
    ).coalesce(1)
    rows = tokenizer.decode(with_conflicting_columns(input_df, "text")).collect()
    assert [row.text for row in rows] == [row.expected for row in rows]


def test_overwrites_only_output_columns(spark):
    docs = with_conflicting_columns(
        table(spark, "documents", [(1, "Hello")]), "n_tokens", "parity"
    )
    row = PieceTokenizer.from_file().encode(docs).first()
    assert (row.text, row.n_tokens, row.parity, row["_record"]) == (
        "Hello",
        1,
        "mine",
        "mine",
    )


def test_converted_tokenizer_round_trips_standalone():
    tokenizer = PieceModel.parse(
        PieceTokenizer.from_file().serialized_model
    ).tokenizer()
    text = "  Hello <s>,\n 漢😀 "
    assert tokenizer.decode(tokenizer.encode(text).ids) == text


@pytest.mark.parametrize(
    "content", [b"", b"\x0a\x7f", b"{not a model}", build_synthetic_model(3, 0, b"")]
)
def test_rejects_invalid_or_unsupported_models(content):
    with pytest.raises(ValueError):
        PieceTokenizer(content)
