import os
import random
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import pytest
from tokenizers import Tokenizer, decoders, models, normalizers, pre_tokenizers

from tests.building import make_df
from tests.comparing import assert_rows, physical_plan
from tests.llm.corpora import make_edge_case_documents, read_rows, make_texts_df
from vitrine.llm import bpe, plans
from vitrine.llm.bpe_vocabulary import Vocabulary, sufficient_lookahead

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"

FRAGMENTS = [
    *"the ing ation er a a a I 's 're ' 'l !!! ... - 12 3 Σ İ é e ́ ̣ ᄀ ᅡ ᆨ 語 🙂".split(),
    *[
        " ",
        "  ",
        "\n",
        "\t",
        " ",
        "\x1c",
        "\x85",
        "\0",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
    ],
]


@pytest.fixture(scope="module", params=[plans.TOKENIZER_FILE, BYTE_LEVEL_TOKENIZER])
def tokenizers(request):
    return Vocabulary(TOKENIZER_DIR / request.param), Tokenizer.from_file(
        str(TOKENIZER_DIR / request.param)
    )


def feed_random_chunks(transducer, sequence, rng, max_chunk_size=9):
    """Feed the sequence to the transducer in randomly sized chunks and return the concatenated output."""
    offsets = [0]
    while offsets[-1] < len(sequence):
        offsets.append(offsets[-1] + rng.randint(0, max_chunk_size))
    outputs = [transducer.feed(sequence[start:end]) for start, end in pairwise(offsets)]
    return [
        item
        for chunk in (*outputs, transducer.feed(sequence[:0], is_last=True))
        for item in chunk
    ]


def test_chunked_encoding_and_decoding_match_reference(tokenizers):
    (vocabulary, reference), rng = tokenizers, random.Random(0)
    encoder = bpe.Encoder(vocabulary)
    decoder = bpe.Decoder(vocabulary)
    for _ in range(400):
        parts = rng.choices(FRAGMENTS, k=rng.randrange(30))
        text = "".join(part * rng.choice([1, 1, 1, 12]) for part in parts)
        ids = reference.encode(text, add_special_tokens=False).ids
        assert (
            feed_random_chunks(encoder, text, rng)
            == ids
            == encoder.feed(text, is_last=True).tolist()
        ), text
        rng.shuffle(ids)
        assert "".join(feed_random_chunks(decoder, ids, rng, 2)) == reference.decode(
            ids, skip_special_tokens=False
        )


def test_pre_tokenization_matches_reference_for_first_two_unicode_planes(tokenizers):
    vocabulary, reference = tokenizers
    for code_point in (*range(0xD800), *range(0xE000, 0x20000)):
        text = f"a{chr(code_point)}1{chr(code_point)}!"
        normalized = (
            reference.normalizer.normalize_str(text)
            if reference.normalizer is not None
            else text
        )
        expected = [
            normalized[start:end]
            for _, (start, end) in reference.pre_tokenizer.pre_tokenize_str(normalized)
        ]
        assert vocabulary.words(vocabulary.normalize(text)) == expected, hex(code_point)


@pytest.mark.parametrize("parts", [["a"], ["="], "th e ing er a tion re st ó".split()])
def test_long_word_is_encoded_in_constant_memory(tokenizers, parts):
    vocabulary, reference = tokenizers
    word = "".join(random.Random(0).choices(parts, k=20_000))
    encoder = bpe.Encoder(vocabulary)
    ids = []
    for start in range(0, len(word), 500):
        ids += encoder.feed(word[start : start + 500]).tolist()
        assert encoder.held_back <= 2 * vocabulary.lookahead + 30
    assert (
        ids + encoder.feed("", is_last=True).tolist()
        == reference.encode(word, add_special_tokens=False).ids
    )


def make_tokenizer(merges):
    tokens = dict.fromkeys(
        [*sorted(pre_tokenizers.ByteLevel.alphabet()), *map("".join, merges)]
    )
    tokenizer = Tokenizer(
        models.BPE({token: token_id for token_id, token in enumerate(tokens)}, merges)
    )
    tokenizer.pre_tokenizer, tokenizer.decoder = (
        pre_tokenizers.ByteLevel(add_prefix_space=False),
        decoders.ByteLevel(),
    )
    return tokenizer


def test_lookahead_covers_full_merge_chain():
    chain = list(pairwise("abcdefgh"))
    assert sufficient_lookahead(chain) == 2
    assert sufficient_lookahead(chain[::-1]) == 8
    with pytest.raises(ValueError, match="before it makes it"):
        sufficient_lookahead([("ab", "c"), ("a", "b")])


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_is_sufficient_for_random_merge_lists(tmp_path, seed):
    rng = random.Random(seed)
    tokens = ["a", "b", "c"]
    merges = []
    for _ in range(rng.randint(1, 12)):
        merges.append(
            rng.choice(
                [
                    pair
                    for pair in product(tokens, tokens)
                    if "".join(pair) not in tokens
                ]
            )
        )
        tokens.append("".join(merges[-1]))
    reference = make_tokenizer(merges)
    reference.save(str(tmp_path / "merges.json"))
    word = "".join(rng.choices(tokens, k=2000))
    assert (
        feed_random_chunks(bpe.Encoder(Vocabulary(tmp_path / "merges.json")), word, rng)
        == reference.encode(word).ids
    )


def test_rejects_unsupported_tokenizer(tmp_path):
    tokenizer = make_tokenizer([("a", "b")])
    tokenizer.normalizer = normalizers.NFKD()
    tokenizer.save(str(tmp_path / "other.json"))
    with pytest.raises(ValueError, match="normalizer is not supported"):
        Vocabulary(tmp_path / "other.json")


def test_token_digests_match_reference(spark, odd_dir, sample_dir):
    reference = Tokenizer.from_file(str(TOKENIZER_DIR / plans.TOKENIZER_FILE))
    for folder in odd_dir, sample_dir:
        expected = []
        for doc_id, text in read_rows(folder, "documents", "doc_id", "text"):
            ids = reference.encode(text or "", add_special_tokens=False).ids
            hash_inputs = " ".join(map(str, ids)), reference.decode(
                ids, skip_special_tokens=False
            )
            expected.append(
                (
                    doc_id,
                    len(ids),
                    *(sha256(part.encode()).hexdigest() for part in hash_inputs),
                )
            )
        assert_rows(plans.token_digests(spark, folder), expected)


def test_byte_level_vocabulary_round_trips_without_shuffle(spark):
    vocabulary = Vocabulary(TOKENIZER_DIR / BYTE_LEVEL_TOKENIZER)
    docs = [doc[:2] for doc in make_edge_case_documents()]
    decoded_df = bpe.decode(
        bpe.encode(make_texts_df(spark, docs), vocabulary), vocabulary
    )
    assert "Exchange" not in physical_plan(decoded_df)
    assert_rows(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in docs],
    )
    edge_case_ids_df = make_df(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "ids array<int>"
    )
    assert_rows(
        bpe.decode(edge_case_ids_df, vocabulary).select("decoded"),
        [("",), ("",), ("ab",)],
    )
