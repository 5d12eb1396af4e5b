import os
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starloom.llm.pieces import DEFAULT_MODEL, PieceCodec, PieceTokenizer
from tests.llm.texts import documents, generate_text, with_conflicting_columns

MODEL = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
NORMALIZATION_RULES_DIR = Path(sentencepiece.__file__).parent / "package_data"
EDGE_CASE_STRINGS = [
    *"ab É\t\n\0▁😀字ﬁ㍿Ａ¨ ́​　\x01",
    "é",
    "각",
    "ｶﾞ",
    "  ",
    "<s>",
    "<Ａ>",
    "the",
]


def encode_proto_field(field_number, payload):
    size = len(payload)
    prefix = bytearray([field_number << 3 | 2])
    while size > 127:
        prefix.append(size & 127 | 128)
        size >>= 7
    return bytes([*prefix, size]) + payload


# Model overrides that apply different normalization settings to the same vocabulary.
VARIANTS = {
    "as_given": b"",
    "nfkc": encode_proto_field(
        3, encode_proto_field(2, (NORMALIZATION_RULES_DIR / "nfkc.bin").read_bytes())
    ),
    "folded_and_squeezed": encode_proto_field(
        3,
        encode_proto_field(
            2, (NORMALIZATION_RULES_DIR / "nmt_nfkc_cf.bin").read_bytes()
        )
        + b"\x20\x01",
    ),
    "protected_symbol": encode_proto_field(
        3,
        encode_proto_field(2, (NORMALIZATION_RULES_DIR / "nmt_nfkc.bin").read_bytes())
        + b"\x18\x00",
    )
    + encode_proto_field(1, encode_proto_field(1, "<Ａ>".encode()) + b"\x18\x04"),
    "space_as_suffix": encode_proto_field(2, b"\xc0\x01\x01")
    + encode_proto_field(3, b"\x20\x01"),
}


@pytest.fixture(scope="module", params=VARIANTS)
def both(request):
    model = MODEL + VARIANTS[request.param]
    return PieceCodec(model), sentencepiece.SentencePieceProcessor(model_proto=model)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    text=st.lists(
        st.sampled_from(EDGE_CASE_STRINGS) | st.characters(codec="utf-8"), max_size=12
    ).map("".join)
)
@example(text="")
@example(text="   ")
def test_ids_and_offsets_match_sentencepiece(both, text):
    codec, reference = both
    ids, offsets = codec.encode(text.encode())
    expected = reference.encode_as_offset_mapping(text.encode())
    assert ids.tolist() == reference.encode(text)
    assert list(zip(offsets[:-1], offsets[1:], strict=True)) == list(
        map(tuple, expected["offsets"])
    )


def test_round_trips_edge_case_rows_and_long_text(spark):
    texts = [
        None,
        "",
        " two  spaces ",
        "same",
        "same",
        generate_text(100_000, 1) + "😀",
    ]
    tokenizer = PieceTokenizer()
    reference = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    encoded_df = tokenizer.encode(
        with_conflicting_columns(
            documents(spark, texts, doc_id=[None, 1, 2, 3, 3, 4]), "ids"
        ),
        decode=True,
    )
    rows = (
        encoded_df.withColumn("again", tokenizer.decode(F.col("ids")))
        .orderBy("doc_id")
        .collect()
    )
    for text, row in zip(texts, rows, strict=True):
        assert row.text == text and row.decoded == row.again == (text or "")
        assert row.ids == reference.encode(text or "") and row.offsets[-1] == len(
            (text or "").encode()
        )
    assert tokenizer.encode(documents(spark, [])).collect() == []


def test_decodes_null_and_unknown_ids(spark):
    ids_df = spark.createDataFrame(
        [(None,), ([None],), ([-5],), ([2**40],), ([0],)], "ids array<bigint>"
    )
    texts = [
        row[0] for row in ids_df.select(PieceTokenizer().decode(F.col("ids"))).collect()
    ]
    assert texts == ["", *[texts[-1]] * 4]
