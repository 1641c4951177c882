"""Token counts against the tokenizer run on whole texts."""

import os

import pytest

from turnstile.llm import tokens

TEXTS = [None, "", " ", "Hello  there,\n\n world's end \t", "don't <|endoftext|>stop <|startoftext|>", "x" * 5000, "\u00e9e\u0301 \u4e2d\u6587 \U0001f600",
         "many words here " * 3000, "  lead", "trail  ", "a\u00a0b\u2003c\x1cd\x85e", "12345 !!??"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_split_texts_count_like_whole_ones(spark, name):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")
    found = {r["id"]: (r["n_bytes"], r["n_tokens"]) for r in tokens.token_counts(docs, path).collect()}
    assert found == {i: (len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False).ids))
                     for i, t in enumerate(TEXTS)}
    assert tokens.token_counts(docs.where("false"), path).count() == 0


def test_sentence_piece_model(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    whole = SentencePieceProcessor(model_file=path)
    docs = spark.createDataFrame([(None, t) for t in TEXTS], "doc_id long, text string")
    assert sorted(r["n_tokens"] for r in tokens.token_counts(docs, path).collect()) == sorted(
        len(whole.encode(t or "")) for t in TEXTS)


def test_batches_end_by_bytes():
    assert list(tokens.by_bytes([b"aa", b"bbbb", b"c", b"d"], 4)) == [[b"aa", b"bbbb"], [b"c", b"d"]]
    assert list(tokens.by_bytes([], 4)) == []
