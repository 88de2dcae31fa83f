"""Generic keyed joins used across the jobs: foreign-key resolution, best-match lookups over
alternative keys, as-of joins, and lookups with hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resolve_foreign_keys(df: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], id_col: str,
                         out_col: str | None = None) -> DataFrame:
    """Fills ``out_col`` (default ``id_col``) with the dimension id found through equality on
    ``on`` (pairs of fact column, dimension column); rows without a match keep their old value.
    The dimension is de-duplicated on its key first, so a match never multiplies fact rows."""
    out_col = out_col or id_col
    keys = [d for _, d in on]
    d = dim.select(*[F.col(c).alias(f"_k{i}") for i, c in enumerate(keys)], F.col(id_col).alias("_found")).dropDuplicates(
        [f"_k{i}" for i in range(len(keys))]
    )
    cond = [df[f] == d[f"_k{i}"] for i, (f, _) in enumerate(on)]
    joined = df.join(d, cond, "left")
    old = F.col(out_col) if out_col in df.columns else F.lit(None)
    return joined.withColumn(out_col, F.coalesce(F.col("_found"), old)).drop("_found", *[f"_k{i}" for i in range(len(keys))])


def best_match_join(left: DataFrame, right: DataFrame, left_key: str, key_sets: Sequence[Sequence[tuple[str, str]]],
                    order: Sequence[Column], value_cols: Sequence[str]) -> DataFrame:
    """Top-1 lookup over alternative keys: each key set is tried as an equi-join, the candidates
    are unioned with the rank of their key set, and per left row the best candidate wins by
    (key-set rank, ``order``).  ``left_key`` identifies left rows; no non-equi join is built."""
    cands = None
    for rank, pairs in enumerate(key_sets):
        cond = [left[lc] == right[rc] for lc, rc in pairs]
        c = left.select(left_key, *[lc for lc, _ in pairs]).join(right, cond).select(
            F.col(left_key), F.lit(rank).alias("_rank"), *[o.alias(f"_o{i}") for i, o in enumerate(order)],
            *[F.col(v) for v in value_cols],
        )
        cands = c if cands is None else cands.unionByName(c)
    best = cands.groupBy(left_key).agg(
        F.min_by(F.struct(*[F.col(v) for v in value_cols]),
                 F.struct(F.col("_rank"), *[F.col(f"_o{i}") for i in range(len(order))])).alias("_best")
    ).select(left_key, "_best.*")
    return left.join(best, left_key, "left")


def asof_join(left: DataFrame, right: DataFrame, by: Sequence[str], left_on: str, right_on: str,
              value_cols: Sequence[str], left_key: Sequence[str]) -> DataFrame:
    """For every left row (identified by ``left_key``), the values of the latest right row with
    ``right_on <= left_on`` in the same ``by`` group (null before the first).  Both sides are
    unioned per group and the latest right row is carried forward with a running ``last``; a
    group's window holds only its own rows."""
    by, left_key = list(by), list(left_key)
    v_type = right.select(F.struct(*value_cols)).schema[0].dataType
    extra = [k for k in left_key if k not in by]
    l_part = left.select(*by, *extra, F.col(left_on).alias("_t"), F.lit(1).alias("_side"), F.lit(None).cast(v_type).alias("_v"))
    r_part = right.select(*by, *[F.lit(None).cast(left.schema[k].dataType).alias(k) for k in extra],
                          F.col(right_on).alias("_t"), F.lit(0).alias("_side"), F.struct(*value_cols).alias("_v"))
    w = Window.partitionBy(*by).orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    carried = l_part.unionByName(r_part).select(*by, *extra, "_side", F.last("_v", ignorenulls=True).over(w).alias("_v"))
    found = carried.where(F.col("_side") == 1).select(*left_key, "_v.*").dropDuplicates(left_key)
    return left.join(found, left_key, "left")


def lookup(rows: DataFrame, table: DataFrame, keys: Sequence[str], spread: Sequence[str], parts: int = 8) -> DataFrame:
    """Adds the columns of ``table``, which has one row per ``keys``, to ``rows``; null keys match
    nothing.  Rows of one key are dealt over ``parts`` tasks by their ``spread`` columns and the
    table's rows are repeated for each, so that one key may hold a large share of all rows."""
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(*spread), F.lit(parts)).cast("int"))
    repeated = table.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [*keys, "_part"], "left").drop("_part")
