import random
import unicodedata
from hashlib import sha256

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from appgauge.llm import plans
from appgauge.llm.byte_bpe import (
    BpeVocabulary,
    TreeEncoder,
    decode_tokens,
    encode_documents,
)
from tests.llm.corpora import make_edge_case_rows, documents, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows


def make_tiktoken_encoder(vocabulary):
    encoding_kwargs = {
        "pat_str": vocabulary.pattern,
        "mergeable_ranks": vocabulary.ranks,
    }
    return tiktoken.Encoding(
        "test", **encoding_kwargs, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return BpeVocabulary.load(plans.tokenizer_path(plans.BPE_FILE))


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return make_tiktoken_encoder(vocabulary)


def encode_texts(vocabulary, texts):
    return TreeEncoder(vocabulary).encode_all(pa.array(texts, pa.string())).to_pylist()


def test_plan_matches_tiktoken(spark, sample_dir, expected_ids):
    expected = []
    for doc_id, text in collect_rows(
        plans.read_table(spark, sample_dir).select("doc_id", "text")
    ):
        ids = expected_ids(text)
        digests = [
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        ]
        expected.append((doc_id, len(ids), *digests))
    result = plans.bpe_round_trip(spark, sample_dir)
    assert result.columns == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
    assert_same_rows(collect_rows(result), expected)


@settings(deadline=None, derandomize=True)
@given(texts=st.lists(st.text() | st.text("ab '\n1!="), max_size=20))
def test_arbitrary_text_matches_tiktoken(vocabulary, expected_ids, texts):
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_unicode_pretokenization_matches_tiktoken(vocabulary, expected_ids):
    characters = map(chr, [*range(0x3100), *range(0x3100, 0x20000, 7)])
    assigned_chars = [
        c for c in characters if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [f"a{c} {c}{c}1 's{c}  {c}" for c in assigned_chars]
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_recent_unicode_pretokenization_matches_tiktoken(vocabulary, expected_ids):
    letters_and_numbers = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(0x110000)))
    )
    recent_chars = [c for c in letters_and_numbers if unicodedata.category(c) == "Cn"]
    texts = [
        text for c in recent_chars for text in (f"a{c}'s {c}1{c}'re", "it's plain")
    ]
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


def test_windows_expand_for_long_character_runs(vocabulary, expected_ids):
    texts = [
        "b" + "a" * 5001,
        " " * 3000 + "x",
        "!" + "." * 4097,
        "ha" * 2001,
        "<|endoftext|>",
    ]
    assert encode_texts(vocabulary, texts) == [expected_ids(text) for text in texts]


@pytest.mark.parametrize("seed", range(10))
def test_merges_match_tiktoken_for_any_rank_order(seed):
    rng = random.Random(seed)
    multibyte = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(80)
    )
    tokens = [*(bytes([byte]) for byte in range(256)), *multibyte]
    vocabulary = BpeVocabulary({token: rank for rank, token in enumerate(tokens)})
    texts = ["".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(300)]
    assert encode_texts(vocabulary, texts) == list(
        map(make_tiktoken_encoder(vocabulary), texts)
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = make_edge_case_rows()
    encoded = encode_documents(
        with_conflicting_columns(documents(spark, rows)), vocabulary
    )
    decoded = encoded.select(
        "doc_id", decode_tokens("token_ids", vocabulary).cast("string")
    )
    assert_same_rows(
        collect_rows(decoded), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_handles_null_token_ids_and_empty_input(spark, vocabulary):
    null_ids = spark.sql("SELECT CAST(NULL AS ARRAY<INT>) AS ids")
    assert collect_rows(null_ids.select(decode_tokens("ids", vocabulary))) == [(None,)]
    assert encode_documents(documents(spark, []), vocabulary).collect() == []
