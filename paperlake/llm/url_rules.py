"""A filter for web addresses: rules for hosts and paths first, then a weighted vocabulary.

The vocabulary has strict terms, one of which is enough to reject an address, and soft terms, several different ones of which
are needed. An Aho-Corasick automaton finds all terms in one pass; a term counts only where it stands as a word of its
own, with no letter on either side.
"""

from __future__ import annotations

import csv
import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The terms that come with this module. A strict one names a site for adults or pirated copies on its own; soft ones are shared with harmless sites.
TERMS_FILE = os.path.join(os.path.dirname(os.path.abspath(__file__)), "url_terms.csv")
SOFT_LIMIT = 2

# action, host and path; a rule holds for its host and all hosts below it.
HOST_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


def read_terms(path: str = TERMS_FILE) -> dict[str, tuple[str, ...]]:
    """The strict and soft terms of a CSV file with the columns term and kind, in lower case."""
    with open(path, encoding="utf-8", newline="") as file:
        rows = [(row["term"].lower(), row["kind"]) for row in csv.DictReader(file)]
    return {kind: tuple(sorted({term for term, own in rows if own == kind})) for kind in ("strict", "soft")}


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A-Z only), and the path up to a query or fragment; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, upper, upper.lower()), path


def matching_rule(host: Column, path: Column, rules: tuple = HOST_RULES) -> Column:
    """The longest rule that fits, as a struct of rule and action, or null; equal ones give way to the first."""
    fits = [
        F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start), F.struct(F.lit(name + start).alias("rule"), F.lit(action).alias("action")))
        for action, name, start in sorted(rules, key=lambda r: -len(r[1] + r[2]))
    ]
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule: string, action: string>")


def term_hits(url: Column, strict: tuple, soft: tuple) -> Column:
    """How many different strict and soft terms stand in an address as words of their own; a null address has none."""

    @F.arrow_udf("struct<strict: int, soft: int>")
    def count(urls: pa.Array) -> pa.Array:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for term in {*strict, *soft}:
            automaton.add_word(term, term)
        automaton.make_automaton()
        strict_terms, hits = set(strict), []
        for url in urls.to_pylist():
            text = (url or "").lower()
            found = set()
            for last, term in automaton.iter(text) if automaton else ():
                first = last - len(term) + 1
                if not (first and text[first - 1].isalpha()) and not text[last + 1:last + 2].isalpha():
                    found.add(term)
            hits.append((len(found & strict_terms), len(found - strict_terms)))
        return pa.StructArray.from_arrays([pa.array([h[i] for h in hits], pa.int32()) for i in (0, 1)], ["strict", "soft"])

    return count(url)


def judge_urls(pages: DataFrame, rules: tuple = HOST_RULES, strict: tuple | None = None, soft: tuple | None = None, soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """page_id, host, path, rule, verdict, strict_hits and soft_hits for every row of ``pages`` (page_id, url).

    The longest fitting rule decides. Without one, an address is blocked for one strict term or ``soft_limit`` different soft
    ones; without terms of your own, those of ``TERMS_FILE`` count. A null address or one without ``://`` has an empty host and path and fits no rule.
    """
    terms = read_terms()
    strict, soft = terms["strict"] if strict is None else strict, terms["soft"] if soft is None else soft
    host, path = host_and_path(F.coalesce(F.col("url"), F.lit("")))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"), term_hits(F.col("url"), strict, soft).alias("hits"))
    judged = judged.withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
    own = F.when((F.col("hits.strict") >= 1) | (F.col("hits.soft") >= soft_limit), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"), F.coalesce("fit.action", own).alias("verdict"),
        F.col("hits.strict").alias("strict_hits"), F.col("hits.soft").alias("soft_hits"),
    )
