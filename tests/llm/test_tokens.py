"""Tokenizers against their own libraries, over texts made up to be awkward."""

import random

import pytest

from temblor.llm import sentencepiece_fst, token_counts

SIGNS = [" ", " ", "  ", "\n", "\t", "a", "the", "ing", "'s", "1", "234", "é", ".", "!!", "<s>",
         "<|endoftext|>", "\x1c", "\x85", "日本", "🎉", "ﷺ", "​", "on", "er", "tion"]


def texts():
    draw = random.Random(3)
    made = ["".join(draw.choice(SIGNS) for _ in range(draw.randint(0, 30))) for _ in range(3000)]
    return [None, "", " ", "a" * 5000, "word " * 20000, *made]


def test_token_counts_equal_the_library(spark, vocabulary):
    tokenizers = pytest.importorskip("tokenizers")
    path = vocabulary("byte_bpe_50k.json")
    known = tokenizers.Tokenizer.from_file(path)
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "id int, text string, n_tokens string")
    got = {r.id: r.n_tokens for r in token_counts.count_tokens(df, path).collect()}
    encoded = known.encode_batch([t or "" for _, t, _ in rows], add_special_tokens=False)
    assert got == {i: len(e.ids) for i, e in enumerate(encoded)}


def test_pieces_equal_the_library_and_decode_to_the_text(spark, vocabulary):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = vocabulary("piece_bpe_32k.model")
    known = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [(i, t, "clash") for i, t in enumerate(texts())]
    df = spark.createDataFrame(rows, "id int, text string, piece_ids string")
    model = sentencepiece_fst.read_model(path)
    done = sentencepiece_fst.decode_pieces(sentencepiece_fst.encode_texts(df, model), model)
    for row in done.collect():
        text = rows[row.id][1]
        assert row.piece_ids == (None if text is None else known.encode(text))
        assert row.decoded == text


@pytest.mark.parametrize("text", ["abab c", "cab", "aé b", "", "bbbb"])
def test_unigram_models_take_the_lightest_path(text):
    sentencepiece = pytest.importorskip("sentencepiece")
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto()
    pieces = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), ("▁", -2, 1), ("a", -3, 1),
              ("b", -3.5, 1), ("ab", -4, 1), ("ba", -4.2, 1), ("▁a", -4.5, 1), ("▁c", -5, 1),
              ("bab", -6.1, 1), ("c", -3.2, 1)]
    for piece, score, kind in pieces:
        proto.pieces.add(piece=piece, score=score, type=kind)
    proto.trainer_spec.model_type = 1
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = False
    model = proto.SerializeToString()
    known = sentencepiece.SentencePieceProcessor(model_proto=model)
    assert sentencepiece_fst.Transducer(model).encode(text).tolist() == known.encode(text)


def test_empty_tables(spark, vocabulary):
    empty = spark.createDataFrame([], "text string")
    assert token_counts.count_tokens(empty, vocabulary("byte_bpe_50k.json")).count() == 0
    model = sentencepiece_fst.read_model(vocabulary("piece_bpe_32k.model"))
    assert sentencepiece_fst.encode_texts(empty, model).count() == 0
