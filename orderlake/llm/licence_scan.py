"""Find licence statements in texts.

Lines, blocks of lines without a blank line between them, and the whole text are
normalised and compared with licence templates by the Dice coefficient of their word
bigrams.  Two sets can't be more alike than their sizes allow.  A passage is therefore
only compared with templates of a similar length, and most passages with none.

A statement can also stand inside a sentence, or a licence of several paragraphs inside a
longer text.  Windows of each template's length therefore slide over all words of the text.
Only windows with enough of the template's bigrams to reach the threshold are compared.

Some licences differ from others by a word or a version number only.  A match therefore has
to name the template's version, and the same of the words that tell such licences apart.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.licence_texts import TELLING_WORDS, TEMPLATES

_WORD = re.compile(r"[^\W_]+")
_VERSION = re.compile(r"v?([1-9])")
#: Sign or word, years and holder.  A licence statement may follow on the same line.
_NOTICE = re.compile(r"^\W*(?:copyright\b|©|\(c\))[^.\n]*", re.IGNORECASE | re.MULTILINE)


def bigrams(text: str) -> frozenset[tuple[str, str]]:
    """Pairs of neighbouring words of a normalised text: no case, signs or copyright notices."""
    words = _WORD.findall(_NOTICE.sub(" ", text).lower())
    return frozenset(zip(words, words[1:]))


def agree(template: frozenset, passage: frozenset) -> bool:
    """Whether a passage names the template's version and kind.  Both are sets of bigrams."""
    wanted, given = ({word for pair in pairs for word in pair} for pairs in (template, passage))
    versions, given_versions = ({m[1] for m in map(_VERSION.fullmatch, words) if m} for words in (wanted, given))
    return versions <= given_versions and wanted & TELLING_WORDS == given & TELLING_WORDS


def dice(one: frozenset, other: frozenset) -> float:
    return 2 * len(one & other) / (len(one) + len(other))


class Matcher:
    """Compares passages with all templates whose size permits a match."""

    def __init__(self, templates: Mapping[str, Sequence[str]], threshold: float):
        sets = [(bigrams(text), name) for name, texts in templates.items() for text in texts]
        self._templates = sorted(((s, name) for s, name in sets if s), key=lambda t: len(t[0]))
        self._sizes = [len(s) for s, _ in self._templates]
        self._threshold = threshold
        # 2 * min / (a + b) >= threshold bounds the size b for a given size a.
        self._ratio = (2 - threshold) / threshold
        self._shortest = self._sizes[0] / self._ratio
        # A bigram takes at least four characters, two of them single-letter words.
        self._least_characters = 2 * self._shortest
        # Per template: its bigrams, name, words, and the fewest places of its bigrams in a match.
        self._windows = [(bigrams(text), name, len(_WORD.findall(text)), ceil(len(bigrams(text)) / self._ratio - 1e-9))
                         for name, texts in templates.items() for text in texts if bigrams(text)]
        self._having = defaultdict(list)
        for number, (own, *_) in enumerate(self._windows):
            for pair in own:
                self._having[pair].append(number)

    def best(self, passage: str) -> tuple[float, str] | None:
        if len(passage) < self._least_characters:
            return None
        # Words can't outnumber the gaps between them, which are quick to count.
        if passage.count(" ") + passage.count("\n") > 4 * self._ratio * self._sizes[-1] + 100:
            return None
        own = bigrams(passage)
        first = bisect_left(self._sizes, len(own) / self._ratio - 1e-9)
        last = bisect_right(self._sizes, len(own) * self._ratio + 1e-9)
        found = [(score, name) for other, name in self._templates[first:last]
                 if (score := dice(own, other)) >= self._threshold and agree(other, own)]
        return max(found, default=None)

    def inside(self, text: str) -> Iterator[tuple[float, str]]:
        """Matches among all windows of each template's length; of overlapping ones only the closest."""
        words = _WORD.findall(text.lower())
        having = self._having
        places = defaultdict(list)
        for at, pair in enumerate(zip(words, words[1:])):
            if pair in having:
                for number in having[pair]:
                    places[number].append(at)
        found = []
        for number, at in places.items():
            own, name, length, least = self._windows[number]
            # A window that starts at one of the bigrams has no fewer of them than one before it.
            for first, enough in zip(at, at[least - 1:]):
                if enough - first < length - 1:
                    window = words[first:first + length]
                    pairs = frozenset(zip(window, window[1:]))
                    score = dice(own, pairs)
                    if score >= self._threshold and agree(own, pairs):
                        last = at[bisect_left(at, first + length - 1) - 1] + 1
                        found.append((score, length, name, first, last))
        taken = []
        for score, _, name, first, last in sorted(found, reverse=True):
            k = bisect_left(taken, (first, last))
            if (k == 0 or taken[k - 1][1] < first) and (k == len(taken) or taken[k][0] > last):
                taken.insert(k, (first, last))
                yield score, name


def passages(text: str):
    """The lines of a text, its blocks of several lines, and the whole."""
    lines = text.split("\n")
    yield from dict.fromkeys(lines)
    if len(lines) > 1:
        blocks = re.split(r"\n\s*\n", text)
        yield from (block for block in blocks if "\n" in block)
        if len(blocks) > 1:
            yield text


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  templates: Mapping[str, Sequence[str]] = TEMPLATES, threshold: float = 0.8) -> DataFrame:
    """Return (id, licence, similarity, licences) for every row.

    ``licences`` lists the names of all licences found, in alphabetical order;
    ``licence`` and ``similarity`` are those of the closest match, the last name
    among equals.  They are null, and the list is empty, for texts without a match and
    for null or empty texts.  Repeated rows give repeated results, other columns are
    ignored, and an empty table gives an empty result.
    """
    templates = {name: tuple(texts) for name, texts in templates.items()}

    def run(batches):
        matcher = Matcher(templates, threshold)
        for batch in batches:
            names, scores, lists = [], [], []
            for text in batch.column(1).to_pylist():
                found = [m for m in map(matcher.best, passages(text or "")) if m]
                found.extend(matcher.inside(text or ""))
                score, name = max(found, default=(None, None))
                names.append(name)
                scores.append(score)
                lists.append(sorted({name for _, name in found}))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()),
                 pa.array(lists, pa.list_(pa.string()))], ["id", "licence", "similarity", "licences"])

    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, licence string, similarity double, licences array<string>") \
        .withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of all documents."""
    return scan_licences(spark.read.parquet(f"{root}/documents.parquet"))
