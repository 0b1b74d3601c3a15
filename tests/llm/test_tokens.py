import json
from functools import cache
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    make_text_batch,
    requires_tokenizers,
    generate_text,
    token_ids,
)
from tillhouse.llm import tokens
from tillhouse.llm.tokens import Vocabulary, get_tokenizer_path

pytestmark = requires_tokenizers

TEXT_FRAGMENTS = [
    *"   \n\n\t\r.,'!-aZé×ß1Σ漢🙂\u00a0\u2003\u3000\u0085\u0301\x1c\x00",
    "'s",
    "'ll",
    "the",
]
TEXTS = st.lists(st.sampled_from([*TEXT_FRAGMENTS, "<|endoftext|>"]), max_size=30).map(
    "".join
)

load_vocabulary = cache(Vocabulary)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(max_examples=400)
@given(texts=st.lists(TEXTS | st.text() | st.none(), max_size=6))
def test_per_word_encoding_matches_full_text_encoding(spark, name, texts):
    encoded = load_vocabulary(spark, get_tokenizer_path(name)).encode(
        make_text_batch(texts), end_id=7
    )
    assert [ids.tolist() for ids in encoded] == [
        [*token_ids(name, text), 7] for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMORY_BYTES", 500)
    for seed in (1, 2, 1):
        encoded = load_vocabulary(
            spark, get_tokenizer_path("byte_bpe_50k.json")
        ).encode(make_text_batch([generate_text(seed)]))
        assert encoded.values.tolist() == token_ids(
            "byte_bpe_50k.json", generate_text(seed)
        )


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding(
    spark, tmp_path
):
    config = json.loads(
        Path(get_tokenizer_path("byte_bpe_50k.json")).read_text("utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    texts = ["one, two\nthree.", "", "four"]
    tokenizer = Tokenizer.from_file(str(path))
    encoded = Vocabulary(spark, str(path)).encode(make_text_batch(texts))
    assert [ids.tolist() for ids in encoded] == [
        tokenizer.encode(text).ids for text in texts
    ]
