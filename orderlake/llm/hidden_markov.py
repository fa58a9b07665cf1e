"""A hidden Markov language model trained and applied over a whole corpus.

A text is a sequence of words and one end mark.  Each token is emitted by a
latent state, and states follow each other with learned probabilities.

* *Counts.*  Word counts of all training texts are a distributed table.  Every
  word with at least ``LEAST_COUNT`` counts has emission probabilities of its
  own per state.  Those of the ``vocabulary`` most frequent words travel to
  every task.  Those of all further words stay in a distributed table, and a
  join brings each text the expected counts of its own words by state, which take
  less space in a shuffle than probabilities.  Rarer words share one symbol per state, times the word's own share among them, which is looked up with a
  join.  That share doesn't depend on the state, so the likelihood stays exact.
* *Training.*  Starting values come from a bounded sample of training texts.
  Every Baum-Welch round then runs over all training texts: each task adds up
  expected counts for its texts, and Spark sums them by word.  The driver only
  turns the rows of the most frequent words into new probabilities.
* *Scoring.*  The scaled forward recursion gives the exact probability of a
  text, summed over all state sequences.

Texts of similar length advance together, so one numpy step serves many texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.words import hashed_words
from orderlake.session import checkpoint_root, shuffles_removed

#: Tokens that are worked on at once; bounds a task's memory.
CHUNK_TOKENS = 400_000
#: Rarer words tell too little about a state to have emission probabilities of their own.
LEAST_COUNT = 5
#: Weight, in tokens, of the corpus-wide word shares in each state's emissions.
PRIOR_TOKENS = 50.0


class Vocabulary(NamedTuple):
    """The most frequent words by ascending hash, their counts, and totals of the training texts.

    ``joined_tokens`` and ``joined_types`` belong to the words whose emissions are joined to the texts.
    """

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int
    texts: int
    joined_tokens: int
    joined_types: int

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Position of each word; words outside the table get the position after the last."""
        if not len(self.words):
            return np.zeros(len(hashes), np.int64)
        at = np.searchsorted(self.words, hashes)
        at[at == len(self.words)] = 0
        return np.where(self.words[at] == hashes, at, len(self.words))

    @property
    def other(self) -> int:
        return len(self.words)

    @property
    def end(self) -> int:
        return len(self.words) + 1

    @property
    def rest(self) -> int:
        """Tokens of the words that share a symbol."""
        return self.tokens - self.texts - int(self.counts.sum()) - self.joined_tokens

    @property
    def weight(self) -> int:
        """Sum of all counts, each raised by one."""
        return self.tokens + len(self.counts) + 2 + self.joined_types

    def shares(self) -> np.ndarray:
        return (np.concatenate([self.counts, [self.rest, self.texts]]).astype(float) + 1) / self.weight


#: Longer texts don't take part in finding the starting values, which happens on the driver.
SAMPLE_CHARACTERS = 50_000
#: Expected counts are rounded to such parts.  Most words then have zeros for most states, so
#: the counts of all words take little space in a shuffle.  Totals are over the rounded counts.
COUNT_PARTS = 256


class Model(NamedTuple):
    start: np.ndarray
    follow: np.ndarray
    emit: np.ndarray  # a row per symbol, a column per state
    #: Times a joined word's expected counts by state and a one, this gives the word's emissions.
    joined: np.ndarray | None = None


def _chunks(symbols: np.ndarray, offsets: np.ndarray, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Texts of similar length: their numbers, the symbols by position, and texts left at each position."""
    lengths = np.diff(offsets) + 1
    order = np.argsort(-lengths, kind="stable")
    totals = np.cumsum(lengths[order])
    first = 0
    while first < len(order):
        before = totals[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(totals, before + CHUNK_TOKENS, side="right")))
        texts = order[first:last]
        own = lengths[texts]
        active = len(own) - np.cumsum(np.bincount(own, minlength=own[0] + 1))[:-1]
        step = np.concatenate([[0], np.cumsum(active)])
        row = np.repeat(np.arange(len(own)), own)
        position = np.arange(len(row)) - np.repeat(np.cumsum(own) - own, own)
        source = offsets[texts][row] + position
        is_end = position == own[row] - 1
        by_step = np.empty(len(row), np.int64)
        by_step[step[position] + row] = np.where(
            is_end, end, symbols[np.minimum(source, len(symbols) - 1)] if len(symbols) else end)
        yield texts, by_step, step
        first = last


def _forward(model: Model, emitted: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Scaled forward recursion, in place: state shares after each token; returns the scales."""
    scales = np.empty(len(emitted))
    state = None
    for t in range(len(step) - 1):
        now = emitted[step[t]:step[t + 1]]
        now *= model.start if state is None else state[:len(now)] @ model.follow
        scale = scales[step[t]:step[t + 1]]
        np.sum(now, axis=1, out=scale)
        now /= scale[:, None]
        state = now
    return scales


def log10_likelihoods(model: Model, symbols: np.ndarray, offsets: np.ndarray, end: int) -> np.ndarray:
    """Exact log10 probability of each text under the model."""
    out = np.zeros(len(offsets) - 1)
    for texts, by_step, step in _chunks(symbols, offsets, end):
        logs = np.log10(_forward(model, model.emit[by_step], step))
        rows = np.arange(len(by_step)) - np.repeat(step[:-1], np.diff(step))
        out[texts] = np.bincount(rows, weights=logs, minlength=len(texts))
    return out


def expected_counts(model: Model, symbols: np.ndarray, offsets: np.ndarray,
                    end: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of some texts: first states, state pairs, and symbol by state."""
    states = len(model.start)
    first, pairs = np.zeros(states), np.zeros((states, states))
    emitted_by = np.zeros_like(model.emit)
    for _, by_step, step in _chunks(symbols, offsets, end):
        share = model.emit[by_step]
        emitted = share.copy()
        scales = _forward(model, share, step)
        emitted /= scales[:, None]
        ahead = None  # emission times backward value of the next position
        for t in range(len(step) - 2, -1, -1):
            now = share[step[t]:step[t + 1]]
            ahead_here = emitted[step[t]:step[t + 1]]
            if ahead is not None:
                pairs += now[:len(ahead)].T @ ahead
                back = ahead @ model.follow.T
                now[:len(ahead)] *= back
                ahead_here[:len(ahead)] *= back
            ahead = ahead_here
        first += share[:step[1]].sum(axis=0)
        for k in range(states):
            emitted_by[:, k] += np.bincount(by_step, weights=share[:, k], minlength=len(emitted_by))
    return first, pairs * model.follow, emitted_by


def _maximise(vocabulary: Vocabulary, first: np.ndarray, pairs: np.ndarray, emitted_by: np.ndarray,
              tokens: np.ndarray) -> Model:
    """New probabilities; ``tokens`` counts all tokens of each state, those of joined words too."""
    emit = emitted_by + PRIOR_TOKENS * vocabulary.shares()[:, None]
    return Model((first + 1) / (first + 1).sum(), (pairs + 1) / (pairs + 1).sum(axis=1, keepdims=True),
                 emit / (tokens + PRIOR_TOKENS))


def _first_guess(vocabulary: Vocabulary, texts: pa.Array, states: int, rounds: int, seed: int) -> Model:
    """Baum-Welch on a bounded sample, from texts dealt to states at random.

    Here joined words still share the symbol of the rarer ones.
    """
    vocabulary = vocabulary._replace(joined_tokens=0, joined_types=0)
    rng = np.random.default_rng(seed)
    hashes, offsets = hashed_words(texts)
    symbols = vocabulary.symbols(hashes)
    chance = rng.integers(states, size=len(texts))
    emitted_by = np.zeros((len(vocabulary.words) + 2, states))
    np.add.at(emitted_by, (symbols, np.repeat(chance, np.diff(offsets))), 1)
    model = _maximise(vocabulary, np.ones(states), np.eye(states) * 50 * states, emitted_by,
                      emitted_by.sum(axis=0))
    for _ in range(rounds if len(texts) else 0):
        first, pairs, emitted_by = expected_counts(model, symbols, offsets, vocabulary.end)
        model = _maximise(vocabulary, first, pairs, emitted_by, emitted_by.sum(axis=0))
    return model


def _count_words(batches):
    for batch in batches:
        hashes, _ = hashed_words(batch.column(0))
        words, counts = np.unique(hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _split(counts: DataFrame, n_texts: int, vocabulary: int) -> tuple[Vocabulary, DataFrame]:
    """The most frequent words, and the table (word, n) of all further words with LEAST_COUNT counts."""
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    joined = counts.where(F.col("n") >= LEAST_COUNT)
    top = joined.orderBy(F.desc("n"), "word").limit(vocabulary).toArrow()
    if len(top):
        n, word = top.column("n")[-1].as_py(), top.column("word")[-1].as_py()
        joined = joined.where((F.col("n") < n) | (F.col("n") == n) & (F.col("word") > word))
    further = joined.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("v")).first()
    words = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(words[order], top.column("n").to_numpy()[order], total["n"] + n_texts,
                      total["v"] + (n_texts > 0), n_texts, further["n"], further["v"]), joined


def _outside(docs: DataFrame, counts: DataFrame, known: Vocabulary) -> DataFrame:
    """What each text has besides the most frequent words, as far as it has such words.

    ``joined`` lists its distinct words with joined emissions.  ``logs`` sums log10(n + 1) over
    all its tokens outside the vocabulary, ``rare_logs`` over the ``rare`` ones that share a
    symbol; ``unknown`` counts tokens that the training texts don't have.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def find(batches):
        known = shared.value
        for batch in batches:
            hashes, offsets = hashed_words(batch.column(1))
            outside = known.symbols(hashes) == known.other
            before = np.concatenate([[0], np.cumsum(outside)])[offsets]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(
                    pa.array(before, pa.int32()), pa.array(hashes[outside].view(np.int64)))], ["id", "words"])

    id_type = docs.schema["id"].dataType.simpleString()
    words = docs.select("id", "text").mapInArrow(find, f"id {id_type}, words array<bigint>")
    n = F.coalesce("n", F.lit(0))
    rare = n < LEAST_COUNT
    return words.select("id", F.explode("words").alias("word")).join(counts, "word", "left").groupBy("id").agg(
        F.collect_set(F.when(~rare, F.col("word"))).alias("joined"),
        F.sum(F.when(n == 0, 1).otherwise(0)).alias("unknown"),
        F.sum(F.log10(n + 1)).alias("logs"),
        F.sum(F.when(rare, F.log10(n + 1)).otherwise(0)).alias("rare_logs"),
        F.sum(F.when(rare, 1).otherwise(0)).alias("rare")).checkpoint()


def _with_counts(texts: DataFrame, outside: DataFrame, by_state: DataFrame | None) -> DataFrame:
    """Add ``own``: the rows of ``by_state`` (word, s0, s1, ...) for the joined words of each text.

    Without ``by_state`` the rows only have the words.
    """
    if by_state is None:
        own = F.transform("joined", lambda word: F.struct(word.alias("word"))).alias("own")
        return texts.join(outside.select("id", own), "id", "left")
    own = outside.select("id", F.explode("joined").alias("word")).join(by_state, "word") \
        .groupBy("id").agg(F.collect_list(F.struct(*by_state.columns)).alias("own"))
    return texts.join(own, "id", "left")


def _widened(known: Vocabulary, model: Model, hashes: np.ndarray,
             own: pa.Array) -> tuple[np.ndarray, Model, np.ndarray]:
    """Symbols of a batch's words, the model with further rows for its joined words, and those words.

    Joined words without counts are as likely in each state as the shared symbol, up to a
    factor that expected counts don't depend on.
    """
    words, *counts = [column.to_numpy(zero_copy_only=False) for column in own.flatten().flatten()]
    words, at = np.unique(words.view(np.uint64), return_index=True)
    symbols = known.symbols(hashes)
    if len(words):
        outside = np.flatnonzero(symbols == known.other)
        place = np.minimum(np.searchsorted(words, hashes[outside]), len(words) - 1)
        found = words[place] == hashes[outside]
        symbols[outside[found]] = known.end + 1 + place[found]
        further = np.column_stack([*[c[at] for c in counts], np.ones(len(words))]) @ model.joined if counts \
            else np.tile(model.emit[known.other], (len(words), 1))
        model = model._replace(emit=np.vstack([model.emit, further]))
    return symbols, model, words


def fit(texts: DataFrame, known: Vocabulary, joined: DataFrame, outside: DataFrame, states: int = 8,
        rounds: int = 2, sample: int = 400, seed: int = 1) -> tuple[Model, DataFrame]:
    """Train on all rows of ``texts`` (id, text); returns the model and the joined words' counts by state.

    ``sample`` is the number of texts, the first by hashed id that have at most
    SAMPLE_CHARACTERS, that give the starting values; ``rounds`` Baum-Welch rounds over all texts follow.
    """
    some = texts.where(F.length("text") <= SAMPLE_CHARACTERS).orderBy(F.xxhash64("id"), "id").limit(sample).select("text").toArrow()
    model = _first_guess(known, some.column(0).combine_chunks(), states, 20, seed)
    names = [f"s{k}" for k in range(states)]

    # Until now one symbol stood for joined and rarer words; each gets its part of it.
    together = known.rest + 1 + known.joined_tokens + known.joined_types
    share = model.emit[known.other] / together  # times a joined word's count and one
    by_state = joined.select("word", *[(F.lit(0) if k else F.col("n")).cast("float").alias(name)
                                       for k, name in enumerate(names)])
    model = model._replace(joined=np.vstack([share, np.zeros((states - 1, states)), share]))
    model.emit[known.other] *= (known.rest + 1) / together

    for turn in range(rounds if known.texts else 0):
        current = texts.sparkSession.sparkContext.broadcast((known, model))

        def count(batches, current=current):
            known, model = current.value

            def rows(is_joined, keys, values):
                return pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), is_joined)), pa.array(keys),
                     *[pa.array(values[:, k]) for k in range(values.shape[1])]], ["joined", "key", *names])

            sums = None
            for batch in batches:
                hashes, offsets = hashed_words(batch.column(0))
                symbols, wide, words = _widened(known, model, hashes, batch.column(1))
                first, pairs, emitted_by = expected_counts(wide, symbols, offsets, known.end)
                emitted_by = np.round(emitted_by * COUNT_PARTS) / COUNT_PARTS
                yield rows(True, words.view(np.int64), emitted_by[len(model.emit):])
                # State counts go in rows of their own, numbered below the symbols.
                new = np.vstack([first, emitted_by.sum(axis=0), pairs, emitted_by[:len(model.emit)]])
                sums = new if sums is None else sums + new
            if sums is not None:
                used = np.flatnonzero(sums.sum(axis=1))
                yield rows(False, used, sums[used])

        schema = "joined boolean, key bigint, " + ", ".join(f"{name} double" for name in names)
        with_own = _with_counts(texts, outside, by_state if turn else None)
        sums = with_own.select("text", "own").mapInArrow(count, schema) \
            .groupBy("joined", "key").agg(*[F.sum(name).alias(name) for name in names]).checkpoint()
        top = sums.where(~F.col("joined")).toArrow()
        rows = np.zeros((2 + states + len(model.emit), states))
        rows[top.column("key").to_numpy()] = np.column_stack([top.column(name).to_numpy() for name in names])
        first, tokens, pairs, emitted_by = rows[0], rows[1], rows[2:2 + states], rows[2 + states:]
        model = _maximise(known, first, pairs, emitted_by, tokens)
        # The state shares of a token add up to one, so those of a word add up to its count.
        prior = PRIOR_TOKENS / known.weight
        model = model._replace(joined=np.vstack([np.eye(states) + prior, np.full(states, prior)]) / (tokens + PRIOR_TOKENS))
        by_state = sums.where("joined").select(F.col("key").alias("word"), *[F.col(name).cast("float").alias(name) for name in names])
        current.unpersist()
    return model, by_state


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                vocabulary: int = 100_000, **settings) -> DataFrame:
    """Score every text with a model trained on the rows where ``held_out`` is false.

    Returns (id, held_out, n_tokens, n_known, train_tokens, base_score, score).
    ``score`` is the log10 probability of the text under the hidden Markov
    model, ``base_score`` the same under add-one word shares.  ``n_known``
    counts tokens that occur in the training texts.  A null text is empty: its
    only token is the end mark.  Ids must be unique and non-null; other columns
    are ignored, an empty input gives an empty result, and without training
    texts every word is unknown.  ``vocabulary`` is the number of words whose
    emissions travel to every task instead of being joined; it changes the
    starting values, not which words have emissions.  ``settings`` go to :func:`fit`.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       held_out.alias("held_out"))
    training = docs.where(~F.col("held_out")).select("id", "text")
    with shuffles_removed(spark):
        counts = training.select("text").mapInArrow(_count_words, "word bigint, n bigint") \
            .groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
        known, joined = _split(counts, training.count(), vocabulary)
        outside = _outside(docs, counts, known)
        model, by_state = fit(training, known, joined, outside, **settings)
    shared = spark.sparkContext.broadcast((known, model))

    def score(batches):
        known, model = shared.value
        logs = np.log10(np.concatenate([known.counts, [0, known.texts]]) + 1.0)
        for batch in batches:
            hashes, offsets = hashed_words(batch.column(1))
            base = np.concatenate([[0], np.cumsum(logs[known.symbols(hashes)])])
            symbols, wide, _ = _widened(known, model, hashes, batch.column(3))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(2), pa.array(np.diff(offsets) + 1),
                pa.array(base[offsets[1:]] - base[offsets[:-1]] + logs[known.end]),
                pa.array(log10_likelihoods(wide, symbols, offsets, known.end))],
                ["id", "held_out", "n_tokens", "base", "score"])

    id_type = docs.schema["id"].dataType.simpleString()
    scored = _with_counts(docs, outside, by_state).select("id", "text", "held_out", "own").mapInArrow(
        score, f"id {id_type}, held_out boolean, n_tokens bigint, base double, score double")

    # Words that share a symbol: their counts come from the distributed table.
    rest_types = known.types - len(known.words) - known.joined_types - (known.texts > 0)
    nothing = F.lit(0)
    end_known = 1 if known.texts else 0
    return scored.join(outside.drop("joined"), "id", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_tokens") - (1 - end_known) - F.coalesce("unknown", nothing)).alias("n_known"),
        F.lit(known.tokens).cast("bigint").alias("train_tokens"),
        (F.col("base") + F.coalesce("logs", nothing)
         - F.col("n_tokens") * float(np.log10(known.tokens + known.types + 1))).alias("base_score"),
        (F.col("score") + F.coalesce("rare_logs", nothing)
         - F.coalesce("rare", nothing) * float(np.log10(known.rest + rest_types + 1))).alias("score"))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents; about a seventh, chosen by hashed id, are kept out of the training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return score_texts(docs, F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2)
