"""Test the streaming BPE encoder and decoder against the tokenizers library. All text is synthetic."""

import random
from itertools import count, islice
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.corpora import (
    canonicalize_rows,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from waferline.llm.bpe import Codec, decode_ids, encode_texts
from waferline.llm.pieces import tokenizer_path
from waferline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from waferline.llm.token_files import LibraryEncoder
from waferline.llm.transducer import MergeTransducer, compute_lookahead

FRAGMENTS = [
    *" \n\t\r\xa0 　\x85\x1c.,'",
    *"the 's 'LL 12 Σ İ é 🙂 漢 <|endoftext|>".split(),
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, BYTE_TOKENIZER])
def coders(request):
    spec = Path(tokenizer_path(request.param)).read_text()
    return Codec(spec), LibraryEncoder(spec), Tokenizer.from_str(spec)


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(TEXT_STRATEGY, min_size=1, max_size=4))
def test_encode_and_decode_match_reference_tokenizer(coders, texts):
    codec, cached_encoder, reference = coders
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = codec.encode(pa.array(texts))
    assert (
        encoded.to_pylist()
        == cached_encoder.encode(pa.array(texts)).to_pylist()
        == expected
    )
    assert codec.decode(encoded).to_pylist() == reference.decode_batch(expected, False)


def test_encodes_words_longer_than_lookahead_with_small_cache(coders):
    reference = coders[2]
    codec = Codec(reference.to_str(), cache_slots=5)
    long_word = generate_text(1, 1000).replace(" ", "").replace(".", "")
    for text in (
        long_word,
        "ha" * 2001,
        "-" * 3001,
        "🙂" * 500,
        *(generate_text(n % 3, 30) for n in range(9)),
    ):
        assert codec.encode(pa.array([text])).to_pylist() == [
            reference.encode(text).ids
        ]


def test_incremental_decode_matches_reference_on_invalid_sequences(coders):
    codec, _, reference = coders
    rng, decoder = random.Random(0), codec.decoder()
    for _ in range(300):
        ids = rng.choices([*range(90, 256), 10**6], k=12)
        text = "".join(decoder.feed([id_]) for id_ in ids) + decoder.finish()
        assert text == reference.decode(ids, skip_special_tokens=False)


def test_emits_tokens_with_bounded_delay_on_unbounded_input(coders):
    transducer = coders[0].transducer
    read_counter = count()
    tokens = list(islice(transducer.transduce("qz"[i % 2] for i in read_counter), 2000))
    emitted_chars = sum(len(coders[2].id_to_token(token)) for token in tokens)
    assert (
        transducer.lookahead
        <= next(read_counter) - emitted_chars
        <= transducer.capacity
    )


@pytest.mark.parametrize("seed", range(20))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = list("abc")
    merges = []
    while len(merges) < 3 + seed:
        left, right = rng.choices(tokens[:8], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    word = rng.choices("abc", k=2000)
    expected = " " + "  ".join(word) + " "
    for left, right in merges:
        expected = expected.replace(f" {left}  {right} ", f" {left}{right} ")
    transducer = MergeTransducer(
        {token: id_ for id_, token in enumerate(tokens)}, merges
    )
    assert [tokens[id_] for id_ in transducer.transduce(word)] == expected.split()


def test_lookahead_grows_only_for_merge_chains_with_decreasing_priority():
    assert compute_lookahead(["de", "cd", "bc", "ab"]) == 4
    assert compute_lookahead(["ab", "bc", "cd", "de"]) == 1
    with pytest.raises(ValueError, match="before it is made"):
        compute_lookahead([("ab", "c"), ("a", "b")])


def test_non_streamable_tokenizer_is_rejected_or_delegated_to_library():
    reference = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    reference.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    with pytest.raises(ValueError, match="supported"):
        Codec(reference.to_str())
    encoded = LibraryEncoder(reference.to_str()).encode(pa.array(["one,\ntwo", None]))
    assert encoded.to_pylist() == [reference.encode("one,\ntwo").ids, []]


def test_edge_case_corpus_round_trips(table):
    path = tokenizer_path(BYTE_TOKENIZER)
    encoded_df = encode_texts(
        add_conflicting_columns(table(make_edge_case_rows()), "ids", "coded"), path
    )
    decoded_df = decode_ids(encoded_df.selectExpr("*", "1 as decoded"), path).select(
        "doc_id", "decoded"
    )
    assert canonicalize_rows(decoded_df.collect()) == canonicalize_rows(
        (doc_id, text or "") for doc_id, text in make_edge_case_rows()
    )
    assert encode_texts(table([]), path).collect() == []
    invalid_df = table([(None,), ([None, -5, 64, 10**9],)], "ids array<int>")
    assert [row.decoded for row in decode_ids(invalid_df, path).collect()] == ["", "a"]
