"""Exact token counts for every context limit from one histogram of document lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from siteledger.llm.encoding import tokenizer_json, word_encoder


def encoded_lengths(docs: DataFrame, tokenizer: str, end_id: int = 0) -> DataFrame:
    """One row per document with its number of ids, the end id included."""
    spec = tokenizer_json(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec, spaces=True)
        for batch in batches:
            n = [len(x) // encoder.dtype.itemsize for x in encoder.encode(batch["text"].to_pylist(), end_id)]
            yield pa.RecordBatch.from_arrays([pa.array(n, pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(count, "n_tokens long")


def length_table(lengths: DataFrame) -> DataFrame:
    """Aggregates documents by ``n_tokens`` and answers, for each occurring length taken as the
    context limit, from running sums over the histogram:

    - documents: documents of exactly this length; tokens: their ids;
    - documents_within, tokens_within: those of this length or shorter;
    - documents_longer: those that the limit cuts;
    - tokens_truncated: ids left when every document is cut at the limit;
    - quantile: the share of documents within the limit.

    A limit between two rows keeps the documents of the row below, and loses one id per longer
    document for each id of difference.  The histogram has a row per distinct length, which the
    longest document bounds, so the ordered window over it stays small.  No rows give no rows.
    """
    histogram = lengths.groupBy(F.col("n_tokens").alias("context_limit")).agg(F.count("*").alias("documents"))
    histogram = histogram.withColumn("tokens", F.col("context_limit") * F.col("documents"))
    up_to = Window.orderBy("context_limit")
    longer = Window.orderBy(F.desc("context_limit"))
    sums = histogram.withColumns({
        "documents_within": F.sum("documents").over(up_to),
        "tokens_within": F.sum("tokens").over(up_to),
        "documents_longer": F.sum("documents").over(longer) - F.col("documents"),
    })
    return sums.withColumns({
        "tokens_truncated": F.col("tokens_within") + F.col("context_limit") * F.col("documents_longer"),
        "quantile": F.col("documents_within") / (F.col("documents_within") + F.col("documents_longer")),
    })
