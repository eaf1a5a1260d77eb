import json
import os
import pickle
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import read_distinct_posts
from tests.helpers import assert_rows, table
from tests.odd_tables import TEXTS
from tonemill.models.tokenizer import SPECIAL_TOKENS, TokenIds, Tokenizer
from tonemill.queries import examples
from tonemill.queries.inputs import BLOCK_TOKEN_IDS

EDGE_CASE_TEXT = st.text(
    " \t\n\r\x0b\x00\x1c\x85\xa0\u2028\u3000\u200b'stldaiSé1½.<>😀\u0301", max_size=12
)


def encode(tokenizer, *texts, max_len=None):
    return tokenizer.encode(pa.array(texts, pa.string()), max_len).to_pylist()


def make_tiny_tokenizer(tokens, merges):
    vocab = {
        token: token_id for token_id, token in enumerate([*SPECIAL_TOKENS, *tokens])
    }
    return Tokenizer.from_json(
        json.dumps({"model": {"vocab": vocab, "merges": merges}, "added_tokens": []})
    )


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT, max_size=5), st.sampled_from([None, 2, 3, 6]))
def test_token_ids_match_reference_bpe(tokenizer, slow_model, texts, max_len):
    assert encode(tokenizer, *texts, max_len=max_len) == [
        slow_model.ids(text, max_len) for text in texts
    ]


def test_special_ids_come_from_the_vocabulary(tokenizer):
    assert tokenizer.ids == BLOCK_TOKEN_IDS
    with pytest.raises(ValueError, match="special tokens"):
        Tokenizer(tokenizer.vocabulary.slice(1))


def test_special_tokens_in_input_are_encoded_as_plain_text(tokenizer):
    [ids] = encode(tokenizer, " ".join(SPECIAL_TOKENS))
    assert not set(ids[1:-1]) & set(tokenizer.ids.special)


def test_long_whitespace_run_is_encoded_without_truncation(tokenizer):
    assert encode(tokenizer, "\x0b" * 1_500_000 + "a") == [
        [0, *[4 + 0x0B] * 1_500_000, 4 + ord("a"), 2]
    ]


def test_only_listed_pairs_merge():
    # "bc" merges first, and the only merge rule for "abc" requires "ab" and "c".
    tokenizer = make_tiny_tokenizer(
        ["a", "b", "c", "bc", "ab", "abc"], ["b c", "a b", "ab c"]
    )
    assert encode(tokenizer, "abc") == [[0, 5, 8, 2]]


def test_merge_order_may_differ_from_token_id_order():
    tokenizer = make_tiny_tokenizer(["a", "b", "c", "ab", "bc"], ["b c", "a b"])
    assert encode(tokenizer, "abc", "ab") == [[0, 5, 9, 2], [0, 8, 2]]


def test_tokenizer_is_picklable_after_use(tokenizer):
    expected = encode(tokenizer, *TEXTS)
    assert encode(pickle.loads(pickle.dumps(tokenizer)), *TEXTS) == expected


def test_pretrained_tokenizer_ids_match_hugging_face():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_json(Path(path).read_bytes())
    reference = tokenizers.Tokenizer.from_file(path)
    reference.encode_special_tokens = True
    texts = ["Hello world", "<|endoftext|>", *TEXTS[1:]]
    assert tokenizer.ids == TokenIds(
        start=50257, pad=50258, end=50259, unknown=50260, mask=50261, size=50262
    )
    assert encode(tokenizer, "Hello world") == [[50257, 15496, 995, 50259]]
    assert [ids[1:-1] for ids in encode(tokenizer, *texts)] == [
        reference.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tokenize_corpus(spark, request, folder, slow_model):
    data_dir = request.getfixturevalue(folder)
    encoded = {
        post["row_id"]: slow_model.ids(post["text"])
        for post in table(data_dir, "posts")
    }
    expected = [(key, ids, [1] * len(ids), len(ids)) for key, ids in encoded.items()]
    assert_rows(examples.tokenize_corpus(spark, data_dir), expected)


def test_tokenize_lowercased(spark, odd_dir, slow_model):
    expected = []
    for post in read_distinct_posts(odd_dir):
        ids = slow_model.ids((post["text"] or "").lower())
        expected.append(
            (post["post_id"], ids, len(ids), len(slow_model.ids(post["text"])))
        )
    assert_rows(examples.tokenize_lowercased(spark, odd_dir), expected)


def test_lowercasing_uses_full_unicode_case_mapping(tokenizer):
    lowercase_tokenizer = Tokenizer(tokenizer.vocabulary, lowercase=True)
    assert encode(lowercase_tokenizer, "ΟΔΟΣ İ") == encode(tokenizer, "οδος i\u0307")


def test_pad_truncate(spark, odd_dir, slow_model):
    expected = []
    for document in table(odd_dir, "documents"):
        ids = slow_model.ids(document["text"], 256)
        n_padding, n_truncated = 256 - len(ids), len(
            slow_model.ids(document["text"])
        ) - len(ids)
        expected.append(
            (
                document["doc_id"],
                ids + [1] * n_padding,
                [1] * len(ids) + [0] * n_padding,
                n_truncated,
            )
        )
    assert {n_truncated > 0 for *_, n_truncated in expected} == {True, False}
    assert_rows(examples.pad_truncate(spark, odd_dir), expected)


def test_tokenizer_engine_is_cached_across_deserializations(tokenizer):
    serialized = pickle.dumps(tokenizer)
    assert pickle.loads(serialized)._engine is pickle.loads(serialized)._engine
    shifted_vocab = [
        row | {"token_code": row["token_code"] + 1}
        for row in tokenizer.vocabulary.to_pylist()
    ]
    texts = pa.array(["a day"])
    shifted_tokenizer = Tokenizer(pa.Table.from_pylist(shifted_vocab))
    assert (
        shifted_tokenizer.encode(texts).flatten().to_numpy()
        == tokenizer.encode(texts).flatten().to_numpy() + 1
    ).all()
