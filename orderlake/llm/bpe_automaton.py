"""Byte-pair encoding and decoding with a deterministic automaton.

The automaton reads tokens.  It accepts exactly those token sequences that the
merge rules produce, so a word has a single accepted path, its encoding.

*Construction.*  It starts with one state and an arc for each byte.  The merge
rules are then applied in order.  The gadget of a rule ``a b -> c`` removes the
arc ``b`` behind arcs ``a``, and adds an arc ``c`` wherever ``a`` followed by ``b``
led.  What can follow ``c`` is what could follow ``b`` at that moment, and ``c``
can follow whatever ``a`` could follow.  A new state or arc therefore keeps only a
link to the one that it copies and the rule's number.  Building takes one
step per rule.

*Encoding.*  The automaton runs over a word from left to right, takes the longest arc
each time and steps back where it gets stuck.  Transitions are looked up in a table
that fills as arcs are first used.

*Decoding.*  Every arc is labelled with its bytes; a path emits its labels.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import pretokens

_NEVER = 1 << 60
#: Texts that are held as Python objects at once.
_TEXTS = 1_000
#: Bytes of encoded parts that a task remembers, and those that each takes besides its characters.
_REMEMBERED_BYTES, _PART_BYTES = 64 << 20, 200


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level tokenizer files."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class MergeAutomaton:
    """Automaton over the tokens of a merge list; see the module's description."""

    def __init__(self, vocabulary: dict[str, int], merges: Sequence[Sequence[str]]):
        letters = _byte_letters()
        self.labels: dict[int, bytes] = {}
        for token, number in vocabulary.items():
            if all(c in letters for c in token):
                self.labels[number] = bytes(letters[c] for c in token)
        self._removed: dict[tuple[int, int], int] = {}  # arc b behind a -> the rule that removed it
        self._copied: dict[int, tuple[int, int, int]] = {}  # c -> its parts a and b, and its rule
        for rule, (a, b) in enumerate(merges):
            self._add_gadget(rule, vocabulary[a], vocabulary[b], vocabulary[a + b])
        # Tokens that no rule makes are not on any path.
        self._arcs = {label: number for number, label in self.labels.items()
                      if len(label) == 1 or number in self._copied}
        self._lengths = {number: len(label) for label, number in self._arcs.items()}
        self._shorter = {number: next((self._arcs[label[:n]] for n in range(len(label) - 1, 0, -1)
                                       if label[:n] in self._arcs), None) for label, number in self._arcs.items()}
        self._reader = ahocorasick.Automaton()  # finds the longest arc at each step
        for label, number in self._arcs.items():
            self._reader.add_word(label.decode("latin-1"), number)
        self._reader.make_automaton()
        self._longest = max(map(len, self._arcs))
        self._table: dict[tuple[int, int], bool] = {}

    def _add_gadget(self, rule: int, a: int, b: int, c: int) -> None:
        if self._find_arc(a, b):  # else earlier rules leave no ``a b`` to merge
            self._removed[a, b] = rule
            self._copied.setdefault(c, (a, b, rule))

    def can_follow(self, last: int, token: int) -> bool:
        """Whether the state behind ``last`` has an arc ``token``."""
        known = self._table.get((last, token))
        if known is None:
            if len(self._table) > 500_000:
                self._table.clear()
            known = self._table[last, token] = self._find_arc(last, token)
        return known

    def _find_arc(self, last: int, token: int) -> bool:
        # The state behind ``last`` was copied from that behind its right part, without
        # what later rules removed there; arcs were copied from their left part likewise.
        state, state_until = last, _NEVER
        while True:
            arc, arc_until = token, _NEVER
            while True:
                removed = self._removed.get((state, arc), _NEVER)
                if removed < state_until and removed <= arc_until and removed != _NEVER:
                    return False
                if arc not in self._copied:
                    break
                arc, _, arc_until = self._copied[arc]
            if state not in self._copied:
                return True
            _, state, state_until = self._copied[state]

    def encode(self, word: bytes) -> list[int]:
        """Token ids of a pre-token."""
        text = word.decode("latin-1")
        path = [token for _, token in self._reader.iter_long(text)]
        for i in range(len(path) - 1):
            if not self.can_follow(path[i], path[i + 1]):
                return self._search(text, path[:i + 1], path[i + 1])
        return path  # only one path is accepted

    def _search(self, text: str, path: list[int], token: int | None) -> list[int]:
        """The accepted path, from where taking the longest arc gets stuck at ``token``.

        Longer arcs come first.  A position from which no arc leads on is closed for
        good, as only one path leads to it.
        """
        lengths, closed = self._lengths, set()
        at = sum(lengths[t] for t in path)
        while True:
            while token is not None and (at + lengths[token] in closed
                                         or path and not self.can_follow(path[-1], token)):
                token = self._shorter[token]
            if token is None:
                closed.add(at)
                token = path.pop()
                at -= lengths[token]
            else:
                path.append(token)
                at += lengths[token]
                if at == len(text):
                    return path
                token = next(self._reader.iter_long(text[at:at + self._longest]))[1]


@lru_cache(maxsize=2)
def _compiled(spec: str) -> tuple[Tokenizer, MergeAutomaton, dict[str, int], dict[str, bytes]]:
    """Tokenizer, automaton, added tokens and encoded parts, kept between the tasks of a worker."""
    parsed = json.loads(spec)
    merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
    automaton = MergeAutomaton(parsed["model"]["vocab"], merges)
    added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
    automaton.labels.update({number: content.encode() for content, number in added.items()})
    return Tokenizer.from_str(spec), automaton, added, {}


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_path: str | None = None) -> DataFrame:
    """Return (id, ids): the token ids of every text as the ``tokenizers`` library gives them.

    No start or end tokens are added, and the strings of special tokens become
    those tokens.  A null or empty text has no tokens.  Repeated rows give
    repeated results, other columns are ignored, and an empty table gives an
    empty result.
    """
    spec = docs.sparkSession.sparkContext.broadcast(pretokens.tokenizer_file(tokenizer_path))

    def run(batches):
        tokenizer, automaton, added, known = _compiled(spec.value)
        splitter, remembered = pretokens.Splitter(tokenizer), sum(_PART_BYTES + 5 * len(part) for part in known)

        def encode(text: str) -> bytes:
            ids = [[added[word]] if word in added else automaton.encode(word.encode())
                   for word in splitter.words(text)]
            return array("i", chain.from_iterable(ids)).tobytes()

        for batch in (b.slice(i, _TEXTS) for b in batches for i in range(0, len(b), _TEXTS)):
            encoded = []
            for text in batch.column(1).to_pylist():
                first, *parts = splitter.parts(text)
                own = list(map(known.get, parts))
                if None in own:
                    for part in parts:
                        if part not in known:
                            known[part] = encode(" " + part)
                            remembered += _PART_BYTES + 5 * len(part)
                    own = map(known.__getitem__, parts)
                encoded.append(encode(first) + b"".join(own))
                if remembered > _REMEMBERED_BYTES:
                    known.clear()
                    remembered = 0
            offsets = np.cumsum([0, *map(len, encoded)]) // 4
            ids = np.frombuffer(b"".join(encoded), np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))],
                ["id", "ids"])

    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {id_type}, ids array<int>").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``text`` to rows with token ``ids``: the bytes that the tokens stand for.

    Bytes that aren't valid UTF-8 become replacement characters.  Special tokens
    are written out.  Null ids give an empty text; an unknown id is an error.  An existing
    column ``text`` is replaced.
    """
    encoded = encoded.drop("text")
    spec = encoded.sparkSession.sparkContext.broadcast(pretokens.tokenizer_file(tokenizer_path))

    def run(batches):
        _, automaton, *_ = _compiled(spec.value)
        label = automaton.labels.__getitem__
        for batch in (b.slice(i, _TEXTS) for b in batches for i in range(0, len(b), _TEXTS)):
            ids = batch.column("ids")
            labels = list(map(label, ids.flatten().to_numpy().tolist()))
            ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy()).tolist()
            texts = [b"".join(labels[start:end]).decode("utf-8", "replace") for start, end in zip([0, *ends], ends)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "text"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, text string")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode all documents; digests stand for the ids and the decoded texts.

    Returns (doc_id, n_tokens, ids_sha256, decoded_sha256).  The first digest is
    over the decimal ids joined by commas.
    """
    encoded = encode_texts(spark.read.parquet(f"{root}/documents.parquet"))
    return decode_texts(encoded).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
