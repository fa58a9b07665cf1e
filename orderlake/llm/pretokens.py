"""Split texts into the pre-tokens of a byte-level BPE tokenizer file.

A single blank between two words starts a pre-token whatever surrounds it.  Most
texts therefore fall apart at their blanks, which is far cheaper than matching
the tokenizer's pattern everywhere; the pattern is then matched once per
distinct part.
"""

from __future__ import annotations

import json
import os
import re

import regex
from tokenizers import Tokenizer

#: How byte-level tokenizers split a text: contractions, words, numbers, other signs, white space.
PATTERN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Characters outside these long-settled blocks may be letters in one Unicode
#: version and unassigned in another, so the tokenizer's own splitter has to decide.
_UNSETTLED = re.compile("[^\x00-ԯ‐-⁤　-ヿ一-鿯가-힣]")

#: White space next to a blank, where the blank may belong to either side.
_UNCLEAR = re.compile(r"\s\x20|\x20\s")

#: Distinct parts whose result a task remembers at most.
REMEMBERED = 400_000


def tokenizer_file(path: str | None) -> str:
    """Content of the tokenizer file, by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.

    It is read once, where the job is defined, so tasks need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    spec = json.loads(content)
    splitter = spec["pre_tokenizer"] or {}
    if (spec["model"]["type"] != "BPE" or spec["normalizer"] or splitter.get("type") != "ByteLevel"
            or not splitter["use_regex"] or splitter["add_prefix_space"]
            or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"])):
        raise ValueError("only plain byte-level BPE tokenizer files are supported")
    return content


class Splitter:
    """Splits texts as the tokenizer does; the strings of added tokens stay whole."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._added = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._marks = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self._added else None

    def parts(self, text: str) -> list[str]:
        """Parts that are tokenized independently; all but the first stand behind a blank.

        The blanks are left out.  A text that can't be cut at its blanks is one part.
        """
        if _UNCLEAR.search(text) or any(mark in text for mark in self._added):
            return [text]
        return text.split(" ")

    def words(self, text: str) -> list[str]:
        """The pre-tokens of a text and its added tokens."""
        if not any(mark in text for mark in self._added):
            return self._pretokens(text)
        return [w for part in self._marks.split(text)
                for w in ([part] if part in self._added else self._pretokens(part))]

    def _pretokens(self, text: str) -> list[str]:
        if _UNSETTLED.search(text) is None:
            return PATTERN.findall(text)
        return [text[a:b] for _, (a, b) in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]
