import hashlib
import os

import pytest
import tiktoken

from opsbeam.llm.byte_pairs import decode_ids, encode, encode_texts, encoding, pieces, token_digests

# invented texts with odd spacing, contractions, several scripts and long runs
TEXTS = [None, "", " ", "It's  a\n\n test,   they'll see. ", "été 漢字 ١٢٣ 🙂🙂 x" * 40, "a" * 5000, " \n \t " * 300, "\x1c!\x1c a",
         "<|endoftext|> ordinary", "tail  \n"]


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def bpe(rank_file) -> tiktoken.Encoding:
    with open(rank_file, "rb") as file:
        return encoding(file.read())


def test_pieces_encode_like_the_whole(bpe):
    for text in TEXTS[1:]:
        for size in (1, 7, 100):
            assert "".join(pieces(text, size)) == text
            assert encode(text, bpe, size).tolist() == bpe.encode_ordinary(text)


def test_very_long_white_space(bpe):
    for space in ("\n", " ", "\t "):
        text = f"a{space * 1_200_000}b c"
        ids = encode(text, bpe)
        assert bpe.decode_bytes(ids.tolist()) == text.encode()
        assert ids[-2:].tolist() == bpe.encode_ordinary(f"a{space * 9}b c")[-2:]


def test_round_trip_and_digests(spark, rank_file, bpe):
    df = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(TEXTS)] + [(1, "", 5, "x")],
                               "doc_id long, text string, ids int, bytes string")
    tokens = encode_texts(df, rank_file)
    assert tokens.columns == ["doc_id", "bytes", "ids"]
    back = decode_ids(tokens, rank_file).collect()
    assert sorted((r.doc_id, bytes(r.bytes)) for r in back) == sorted(
        [(i, (t or "").encode()) for i, t in enumerate(TEXTS)] + [(1, b"")])
    for r in token_digests(df, rank_file).collect():
        text = TEXTS[r.doc_id] or ""
        ids = bpe.encode_ordinary(text)
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (
            len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest())
    assert encode_texts(df.limit(0), rank_file).count() == 0
