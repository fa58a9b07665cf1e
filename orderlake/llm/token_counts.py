"""Count the tokens of texts without producing token ids.

A text's token count is the sum over its pre-tokens, and few distinct pre-tokens
make up most of a corpus.  Each task counts the pieces of a distinct pre-token
(with the signs attached to it) once and joins these counts to the frequencies
in each text.  Nothing is shuffled.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlake.llm import pretokens

#: Texts whose pre-token frequencies are held at once.
_TEXTS = 256
#: Characters of the pre-tokens whose counts a task remembers at most.
_CHARACTERS = 16_000_000


def _frequencies(text: str, splitter: pretokens.Splitter) -> dict[str, int]:
    """How often each pre-token occurs in a text."""
    first, *others = splitter.parts(text)
    if not others:  # one word, or white space that may belong to either side
        return Counter(splitter.words(text))
    own = {" " + word: n for word, n in Counter(others).items()}
    own[first] = own.get(first, 0) + 1
    return own


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer_path: str | None = None, limit: int = 1024) -> DataFrame:
    """Return (id, n_bytes, n_tokens, over_limit) for every row.

    Counts equal those of the ``tokenizers`` library without added start or end
    tokens; the strings of special tokens count as the one token they name.
    ``over_limit`` tells whether a text has more than ``limit`` tokens.  A null
    text is empty and has no tokens.  Repeated rows give repeated results, other
    columns are ignored, and an empty table gives an empty result.
    """
    spec = docs.sparkSession.sparkContext.broadcast(pretokens.tokenizer_file(tokenizer_path))

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        tokenizer = Tokenizer.from_str(spec.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        splitter, pieces, characters = pretokens.Splitter(tokenizer), {}, 0

        for batch in batches:
            counts = []
            for start in range(0, len(batch), _TEXTS):
                texts = [_frequencies(text, splitter) for text in batch.column(1).slice(start, _TEXTS).to_pylist()]
                new = list({word for own in texts for word in own if word not in pieces})
                pieces.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
                counts += [sum([n * pieces[word] for word, n in own.items()]) for own in texts]
                characters += sum(map(len, new))
                if len(pieces) > pretokens.REMEMBERED or characters > _CHARACTERS:
                    pieces.clear()
                    characters = 0
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             ["id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.select(F.col(id_col).alias("id"), text.alias("text"),
                       F.octet_length(text).cast("bigint").alias("n_bytes"))
    id_type = docs.schema["id"].dataType.simpleString()
    counted = docs.mapInArrow(run, f"id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, marking those beyond a context of 1,024 tokens."""
    return count_tokens(spark.read.parquet(f"{root}/documents.parquet"))
