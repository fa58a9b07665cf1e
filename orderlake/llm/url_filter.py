"""Filter web addresses by domain rules and a weighted vocabulary.

Domain rules come first: the longest rule that fits decides.  Addresses
without a rule are judged by the words they contain.  An Aho-Corasick automaton
finds all vocabulary terms in one pass over the address.  A hit counts only if
the term isn't part of a longer word.  Every term has a weight.  A strict term reaches
the limit alone; soft terms block an address when several distinct ones reach it together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: (host, path, verdict).  A rule covers the host, its subdomains and all longer paths.
DOMAIN_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)

#: Weight from which an address is blocked.
LIMIT = 4

#: Words and their weights.
TERMS = {
    # Strict: hardly found in addresses worth keeping.
    **dict.fromkeys((
        "casino", "casinos", "hentai", "malware", "phishing", "pills", "porn", "porno", "spam", "viagra", "warez",
        "xxx",
    ), LIMIT),
    # Typical of unwanted addresses, but found in others too.
    **dict.fromkeys((
        "ads", "adult", "bets", "betting", "cams", "escort", "gambling", "jackpot", "keygen", "lottery", "naked",
        "nude", "poker", "popup", "replica", "sex", "sexy", "slots", "torrent",
    ), 3),
    # Everyday words that count only beside others.
    **dict.fromkeys((
        "banner", "bonus", "cheap", "clicks", "coupon", "crack", "dating", "free", "hot", "loans", "lucky", "pharmacy",
        "prize", "track", "tracker", "win", "winner",
    ), 1),
}

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_terms(table: DataFrame, most: int = 1_000_000) -> dict[str, int]:
    """Terms and weights of a table with columns ``term`` and ``weight``.

    Every task holds the vocabulary, so a table of more than ``most`` terms is an error.
    Terms are lower-cased; null and empty ones are left out, and of repeated ones the largest weight counts.
    """
    terms = table.where(F.col("weight").isNotNull() & (F.col("term") != "")) \
        .groupBy(F.lower("term").alias("term")).agg(F.max("weight").alias("weight")).limit(most + 1).collect()
    if len(terms) > most:
        raise ValueError(f"a vocabulary of more than {most} terms doesn't fit in every task")
    return {r.term: r.weight for r in terms}


def _hit_counter(terms: Mapping[str, int], limit: int):
    @F.pandas_udf("strict_hits int, soft_hits int, weight long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term in terms:
            automaton.add_word(term, term)
        if terms:
            automaton.make_automaton()
        for urls in batches:
            rows = []
            for url in urls:
                url, found = unquote(url or "").lower(), set()
                for end, term in automaton.iter(url) if terms else ():
                    start = end - len(term)
                    if not (start >= 0 and url[start].isalnum() or end + 1 < len(url) and url[end + 1].isalnum()):
                        found.add(term)
                weights = [terms[term] for term in found]
                n_strict = sum(weight >= limit for weight in weights)
                rows.append((n_strict, len(found) - n_strict, sum(weights)))
            yield pd.DataFrame(rows, columns=["strict_hits", "soft_hits", "weight"])
    return count


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
               rules: Sequence[tuple[str, str, str]] = DOMAIN_RULES, terms: Mapping[str, int] = TERMS,
               limit: int = LIMIT) -> DataFrame:
    """Return (id, host, path, rule, verdict, strict_hits, soft_hits, weight) for every row.

    ``rule`` is the longest rule that fits, written as host and path, else null.
    ``verdict`` is ``allow`` or ``block``: the rule's, else ``block`` if the distinct
    lower-case ``terms`` found weigh ``limit`` or more.  Terms that do so alone count as
    ``strict_hits``, others as ``soft_hits``.  The whole address is
    searched, with its query string and fragment, after ``%20`` and the like are
    decoded.  An address without ``://`` has an empty host and path and fits no
    rule, but is searched too.  A null address is allowed.
    Rules are tested one by one, so this suits a list of hundreds, not millions.
    Repeated rows give repeated results, other columns are ignored, and an empty
    table gives an empty result.
    """
    rest = F.regexp_extract(F.col(url_col), r"(?s)^.*?://([^?#]*)", 1)
    parts = pages.select(F.col(id_col).alias("_id"), F.coalesce(rest, F.lit("")).alias("_rest"),
                         F.col(url_col).alias("_url"))
    host = F.substring_index("_rest", "/", 1)
    parts = parts.select("_id", F.translate(host, _UPPER, _LOWER).alias("host"),
                         F.substr("_rest", F.length(host) + 1).alias("path"), "_url")

    def fits(rule):
        own = F.col("host") == rule[0]
        return (own | F.col("host").endswith("." + rule[0])) & F.col("path").startswith(rule[1])

    longest_first = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    rule = F.coalesce(*[F.when(fits(r), F.lit(r[0] + r[1])) for r in longest_first], F.lit(None).cast("string"))
    decided = F.coalesce(*[F.when(fits(r), F.lit(r[2])) for r in longest_first], F.lit(None).cast("string"))
    hits = _hit_counter(dict(terms), limit)(F.col("_url"))
    judged = parts.select("_id", "host", "path", rule.alias("rule"), decided.alias("_decided"), hits.alias("_hits"))
    unwanted = F.col("_hits.weight") >= limit
    return judged.select(
        F.col("_id").alias(id_col), "host", "path", "rule",
        F.coalesce("_decided", F.when(unwanted, "block").otherwise("allow")).alias("verdict"),
        "_hits.*")


def page_url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Judge the address of every crawled page."""
    return judge_urls(spark.read.parquet(f"{root}/pages.parquet"))
