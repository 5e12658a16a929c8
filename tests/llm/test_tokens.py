"""Both encoders and the token files against the tokenizers library itself."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from noctua.llm.pair_encoding import decoded_text, pair_encoder, token_ids
from noctua.llm.token_files import id_encoder, read_token_files, write_token_files
from plain_text import odd_texts

TRICKY = ["a  b   c", " \n x", "\n\n a", "a b 　 q", "<|endoftext|> x<|endoftext|>", "it's 12.5% off!!  ", "\x00\x1c \x1cz",
          "a" * 40, " ", "x ", "中文字 日本 語", "ti.\nTh a.\n\nB c,\n", "é" * 50]


@pytest.fixture(scope="module")
def library(vocabulary_file):
    return Tokenizer.from_file(vocabulary_file)


def test_encoders_equal_the_library(vocabulary_file, library):
    rng = random.Random(2)
    texts = TRICKY + ["".join(rng.choices("abeinot hrs  \n'.,12éü中<|>\t", k=rng.randint(1, 60))) for _ in range(3000)]
    pairs, (encode, kind) = pair_encoder(vocabulary_file), id_encoder(vocabulary_file)
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        assert pairs.encode(text).tolist() == ids, text
        assert np.frombuffer(encode(text), kind).tolist() == ids, text
        assert pairs.decode(np.array(ids)) == library.decode(ids, skip_special_tokens=False)


def test_many_lines_without_a_space(vocabulary_file, library):
    text = "\n".join(f"word{i}," if i % 3 else "中文" for i in range(5000))
    ids = library.encode(text, add_special_tokens=False).ids
    encode, kind = id_encoder(vocabulary_file)
    assert pair_encoder(vocabulary_file).encode(text).tolist() == ids
    assert np.frombuffer(encode(text), kind).tolist() == ids


def test_columns_round_trip(text_table, vocabulary_file):
    texts = odd_texts() + TRICKY
    df = text_table(texts).withColumn("ids", token_ids("text", vocabulary_file))
    rows = df.withColumn("back", decoded_text("ids", vocabulary_file)).collect()
    assert all(r.back == (r.text or "") for r in rows)


def test_files_hold_the_documents_in_order(spark, text_table, vocabulary_file, library, tmp_path):
    texts = odd_texts()
    write_token_files(text_table(texts).orderBy("text"), str(tmp_path / "out"), vocabulary_file)
    rows = read_token_files(spark, str(tmp_path / "out"), with_ids=True).orderBy("key").collect()
    start = 0
    for i, (r, text) in enumerate(zip(rows, texts, strict=True)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (r.key, r.start, r.n_tokens, r.ids) == (i, start, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    write_token_files(text_table([]), str(tmp_path / "none"), vocabulary_file)
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
