"""Load a byte-level BPE vocabulary from a file in the JSON format of the ``tokenizers`` library.

Supports NFC and lowercase normalization, regex or standard byte-level pre-tokenization, special tokens that are
matched verbatim, an end-of-word suffix, and either the byte-level decoder or no decoder.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Sequence
from itertools import pairwise
from pathlib import Path

import regex
from tokenizers import Tokenizer

# Default split pattern for byte-level tokenizers, used unless the tokenizer file specifies another.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}

Merges = Sequence[Sequence[str]]


def _byte_alphabet() -> list[str]:
    """Map each byte to a character: itself if visible, otherwise the next unused code point starting at U+0100."""
    unused_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != 32 else next(unused_chars)
        for byte in range(256)
    ]


def _validate_merge_order(merges: Merges) -> None:
    used_tokens = set()
    for left, right in merges:
        if left + right in used_tokens:
            raise ValueError(f"the merge list uses {left + right!r} before it makes it")
        used_tokens.update((left, right))


def sufficient_lookahead(merges: Merges) -> int:
    """Return how many bytes of a word must follow a token to guarantee that more input cannot change it.

    Merges are applied in list order. At first, more input can only affect whether the last token of the known prefix
    merges to the right. An unstable token ``a`` can affect its left neighbor only through a later merge whose right
    side starts with ``a``, and so on. The lookahead is the maximum length of such a chain, plus one for the last byte,
    which may turn out to end the word. This requires every token to be created before any merge uses it.
    """
    _validate_merge_order(merges)
    max_chain_lengths: dict[str, int] = {}
    for left, right in reversed(merges):
        chain_length = len(left) + max_chain_lengths.get(left, 0)
        for size in range(1, len(right) + 1):
            max_chain_lengths[right[:size]] = max(
                chain_length, max_chain_lengths.get(right[:size], 0)
            )
    return max(max_chain_lengths.values(), default=0) + 1


def _component_steps(component: dict | None, steps_key: str) -> list[dict]:
    return component.get(steps_key, [component]) if component else []


def _split_pattern(spec: dict) -> str:
    match _component_steps(spec["pre_tokenizer"], "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_SPLIT
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError("the tokenizer's pre_tokenizer is not supported")


def _validate_tokenizer_spec(spec: dict, drops_space: bool) -> None:
    normalizers = [{"type": "NFC"}, {"type": "Lowercase"}] + [
        _COLLAPSE_WHITESPACE
    ] * drops_space
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    supported = {
        "model": spec["model"]["type"] == "BPE"
        and not any(map(spec["model"].get, model_options)),
        "normalizer": all(
            step in normalizers
            for step in _component_steps(spec["normalizer"], "normalizers")
        ),
        "added_tokens": not any(
            token[option] for token in spec["added_tokens"] for option in token_options
        ),
        "decoder": spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel",
    }
    for component, is_supported in supported.items():
        if not is_supported:
            raise ValueError(f"the tokenizer's {component} is not supported")


def _is_fast_path_text(text: str) -> bool:
    """Check that the text is NFC and contains only characters known to Python, on which all Unicode tables agree."""
    is_printable = (
        text.replace("\n", " ").replace("\r", " ").replace("\t", " ").isprintable()
    )
    return is_printable and unicodedata.is_normalized("NFC", text)


class Vocabulary:
    """A tokenizer's lookup tables and its normalization and pre-tokenization rules.

    Ordinary text is normalized and split on a fast path. Other text falls back to the library's slower normalizer and
    pre-tokenizer, because their Unicode version defines what counts as a letter. Merging never uses the library.
    """

    def __init__(self, path: str | Path) -> None:
        spec_json = Path(path).read_text(encoding="utf-8")
        spec = json.loads(spec_json)
        tokenizer = Tokenizer.from_str(spec_json)
        self._pattern = regex.compile(_split_pattern(spec))
        _validate_tokenizer_spec(
            spec, drops_space=self._pattern.findall(" a \n") == ["a"]
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._lower_case = {"type": "Lowercase"} in _component_steps(
            spec["normalizer"], "normalizers"
        )

        ids = spec["model"]["vocab"]
        alphabet = _byte_alphabet()
        suffix = spec["model"].get("end_of_word_suffix") or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        ]
        self._byte_ids = [ids[c] for c in alphabet]
        self._last_byte_ids = [ids[c + suffix] for c in alphabet]
        self._ranks_after: list[dict[int, int]] = [
            {} for _ in range(max(ids.values()) + 1)
        ]
        for rank, (left, right) in enumerate(merges):
            self._ranks_after[ids[left]][ids[right]] = rank
        self._merged = [ids[left + right] for left, right in merges]
        self.lookahead = sufficient_lookahead(merges)
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.spellings = {
            token_id: token for token, token_id in (ids | self.special_ids).items()
        }
        self._byte_of = (
            {c: byte for byte, c in enumerate(alphabet)} if spec["decoder"] else {}
        )
        self.separator = b"" if spec["decoder"] else b" "

    def normalize(self, text: str) -> str:
        if self._normalizer is not None and not _is_fast_path_text(text):
            return self._normalizer.normalize_str(text)
        # The tokenizer lowercases each character independently, so it does not apply the final sigma rule.
        return text.replace("Σ", "σ").lower() if self._lower_case else text

    def word_spans(self, normalized: str) -> list[tuple[int, int]]:
        if _is_fast_path_text(normalized):
            return [
                match.span()
                for match in self._pattern.finditer(normalized, concurrent=False)
            ]
        return [span for _, span in self._splitter.pre_tokenize_str(normalized)]

    def words(self, normalized: str) -> list[str]:
        if _is_fast_path_text(normalized):
            return self._pattern.findall(normalized, concurrent=False)
        return [normalized[start:end] for start, end in self.word_spans(normalized)]

    def merge(self, word: bytes, is_whole: bool) -> list[int]:
        """Tokenize a word's bytes by merging the lowest-ranked pair, leftmost first, until no merge applies."""
        tokens = [self._byte_ids[byte] for byte in word]
        if is_whole:
            tokens[-1] = self._last_byte_ids[word[-1]]
        pair_ranks = self._ranks_after
        merged_ids = self._merged
        no_merge_rank = len(self._merged)
        ranks = [
            pair_ranks[left].get(right, no_merge_rank)
            for left, right in pairwise(tokens)
        ] + [no_merge_rank]
        while (rank := min(ranks)) != no_merge_rank:
            index = ranks.index(rank)
            del tokens[index], ranks[index]
            tokens[index] = token = merged_ids[rank]
            if index:
                ranks[index - 1] = pair_ranks[tokens[index - 1]].get(
                    token, no_merge_rank
                )
            if index + 1 < len(tokens):
                ranks[index] = pair_ranks[token].get(tokens[index + 1], no_merge_rank)
        return tokens

    def token_bytes(self) -> dict[int, bytes]:
        """Map each token id to its decoded bytes, or to its UTF-8 token string if the tokenizer has no decoder."""
        return {
            token_id: (
                bytes(map(self._byte_of.get, token))
                if self._byte_of.keys() >= set(token)
                else token.encode()
            )
            for token_id, token in self.spellings.items()
        }
