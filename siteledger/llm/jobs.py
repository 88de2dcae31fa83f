"""Jobs over a folder of tables: each takes ``(spark, tables_dir)`` and applies one operator, with
production parameters, to the whole of its table.  Tokenizer files come from ``TOKENIZER_DIR``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteledger.llm import (
    decontamination,
    near_duplicates,
    neighbours,
    packing,
    phrases,
    ranked_search,
    repeated_passages,
    secret_scan,
    shared_lines,
    token_lengths,
    token_store,
    toxicity,
    url_filter,
)
from siteledger.llm.encoding import default_tokenizer
from siteledger.llm.tables import read

#: Parts of the web that a crawl for the corpus takes or leaves.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def write_token_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents to a binary token store and lists them as read back from it."""
    stored = token_store.token_store(read(spark, tables_dir, "documents"), default_tokenizer("byte_bpe_50k.json"))
    return stored.select("doc_id", "start", "n_tokens", "ids_crc32", "shard", "place")


def token_length_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals, truncated totals and quantiles of token counts for every context limit."""
    return token_lengths.length_table(token_lengths.encoded_lengths(read(spark, tables_dir, "documents"), default_tokenizer("byte_bpe_50k.json")))


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses and keeps when passages that occur more than once are removed."""
    return repeated_passages.cut_repeated(read(spark, tables_dir, "documents")).drop("kept")


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 4096 ids."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), default_tokenizer("word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.find_leaks(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to."""
    return near_duplicates.near_duplicates(read(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl takes each page."""
    listed = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(read(spark, tables_dir, "pages"), listed)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    return toxicity.toxicity_report(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return neighbours.nearest_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold credentials."""
    return secret_scan.secret_report(read(spark, tables_dir, "documents"))


def drop_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses and keeps when lines that many documents share are removed."""
    return shared_lines.drop_shared_lines(read(spark, tables_dir, "documents")).drop("kept")


def characteristic_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read(spark, tables_dir, "documents"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents closest to each benchmark item in their words."""
    return ranked_search.rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
