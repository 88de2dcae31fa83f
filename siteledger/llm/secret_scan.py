"""Finds credentials in texts with an inverted index of trigrams.

Each rule's expression yields a Boolean trigram query.  The index holds, for the trigrams that the
queries name, the texts in which they occur; intersecting its postings leaves few texts to search
with the expression itself.  A rule without mandatory trigrams searches every text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteledger.llm.trigrams import trigram_query


class Rule(NamedTuple):
    """A match of ``pattern`` counts when its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int
    least: int


#: Assigned passwords and tokens, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: A private key from its header through its END line.  Where that line is missing, the key ends with
#: its base64 block: long runs, and a last one that is padded or ends its line.  Possessive
#: quantifiers keep the search linear and off the stack in texts of any size.
PRIVATE_KEY = (
    r"(?m)-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:[^-]*+(?:-{1,4}[^-]++)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"""|(?:[\s\\"'>#*,;]*(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]+)*+"""
    r"""(?:(?:[\s\\"'>#*,;]*[A-Za-z0-9+/]{20,}+=*+)++"""
    r"""(?:[\s\\"'>#*,;]*[A-Za-z0-9+/]++(?:=+|["',;\x20]*$))?)?)"""
)
#: Published formats: access tokens of a code host, and private key files.
FORMAT_RULES = (
    Rule("hosted", r"ghp_[A-Za-z0-9]+", 0, 40),
    Rule("pem", PRIVATE_KEY, 0, 1),
)
SPAN = "array<struct<start:int,kind:int,end:int>>"


def candidates(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """text_key and the numbers of the rules whose trigram query the text fulfils."""
    queries = [(i, j, lists) for i, rule in enumerate(rules) for j, lists in enumerate(trigram_query(rule.pattern) or [])]
    trigrams = sorted({t for _, _, lists in queries for t in lists})
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains(F.col("lowered"), t))
    postings = texts.select("text_key", F.lower("text").alias("lowered")).select("text_key", F.explode(held).alias("trigram"))
    # A text fulfils a list when the bits of all its trigrams come together.
    terms = [(t, i, j, 1 << k, (1 << len(lists)) - 1) for i, j, lists in queries for k, t in enumerate(lists)]
    terms = texts.sparkSession.createDataFrame(terms, "trigram string, rule int, list int, bit long, full long")
    return (
        postings.join(F.broadcast(terms), "trigram")
        .groupBy("text_key", "rule", "list", "full")
        .agg(F.bit_or("bit").alias("bits"))
        .where("bits = full")
        .groupBy("text_key")
        .agg(F.collect_set("rule").alias("rules"))
    )


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Code-point spans of the rule's matches.  What lies between matches and the matches themselves
    alternate, so running lengths give the positions."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(found, F.length).alias("match"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("size"),
    )

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["gap"]
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind"), (start + piece["match"]).alias("end")))
        kept = F.when(piece["size"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((start + F.coalesce(piece["match"], F.lit(0))).alias("at"), kept.alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pieces, first, add, lambda s: s["spans"])).otherwise(F.array().cast(SPAN))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """``document`` (a struct of all columns), its text and spans: an array of (start, kind, end) in
    order, where kind is the rule's number and positions are code points, end exclusive.

    Each rule's matches don't overlap, those of different rules may.  A null text counts as empty and
    has no spans; repeated rows stay.
    """
    texts = docs.select(F.struct("*").alias("document"), F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    # Texts with the same key share their postings; one more searched in vain does no harm.
    marked = texts.join(candidates(texts, rules), "text_key", "left")
    spans = []
    for i, rule in enumerate(rules):
        found = _spans(F.col("text"), i, rule)
        if trigram_query(rule.pattern):
            found = F.when(F.array_contains("rules", i), found).otherwise(F.array().cast(SPAN))
        spans.append(found)
    return marked.select("document", "text", F.array_sort(F.concat(*spans)).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document the number of spans of each base kind, the SHA-256 of the base spans and all
    spans, both written kind:start:end and joined by commas."""
    names = F.array(*[F.lit(r.kind) for r in BASE_RULES + FORMAT_RULES])

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("spans", lambda s: s["kind"] < len(BASE_RULES))
    return find_secrets(docs.select("doc_id", "text")).select(
        "document.doc_id",
        *[count(i).alias(f"n_{r.kind}") for i, r in enumerate(BASE_RULES)],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with every found span replaced by ``mark``; overlapping spans share one.  All
    other columns stay, and a null text stays null."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        new = F.when(span["start"] >= state["at"], F.concat(state["out"], between, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), new.alias("out"))

    clean = F.aggregate("spans", start, cut, lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("document.text"))
    return find_secrets(docs).select(*[clean.alias(c) if c == "text" else F.col("document")[c].alias(c) for c in docs.columns])
