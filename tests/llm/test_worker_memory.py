"""Test that worker memory usage is bounded and caching does not affect results."""

import gc
import weakref
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from waferline.llm.bpe import Codec
from waferline.llm.pieces import PieceCache, tokenizer_path
from waferline.llm.queries import WORD_TOKENIZER
from waferline.llm.tasks import broadcast_object


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(tokenizer_path(WORD_TOKENIZER)).read_text()


def test_undersized_cache_does_not_change_token_ids(tokenizer_json):
    texts = ["One word after another, and one more.", "", "another word, naïvely " * 3]
    codec = Codec(tokenizer_json, cache_slots=3)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    for _ in range(2):
        assert codec.encode(pa.array(texts)).to_pylist() == expected


def test_cache_rejects_zero_slots():
    with pytest.raises(ValueError, match="at least one slot"):
        PieceCache(list, slots=0)


def test_stale_codec_is_freed_before_broadcast_is_deserialized(spark, tokenizer_json):
    load_broadcast = broadcast_object(spark, "next")
    gc.disable()
    try:
        stale_codec_ref = weakref.ref(Codec(tokenizer_json))
        assert load_broadcast() == "next"
        assert stale_codec_ref() is None
    finally:
        gc.enable()
