"""Equipment stock: ledger replay with rejections, positions, moving average cost, serial
tracing, turnover, stock curves, order summaries and product search.

The replay is an ordered fold: whether an exit is accepted depends on the balance left by every
earlier accepted movement, which no window expression can state.  Movements are hash-partitioned
by (company, product, lot) -- a transfer moves one lot between two locations, so no fold crosses
that key -- and sorted by time inside each partition.  ``mapInPandas`` then streams the sorted
batches and keeps only the balances of the key being replayed, so memory stays bounded by the
batch size even for a product that holds a third of all movements.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siteledger.functions.text import upper_trim
from siteledger.operators.intervals import lit_date
from siteledger.session import cut_lineage

INBOUND = ("ENTRADA", "DEVOLUCAO")
OUTBOUND = ("SAIDA", "VENDA")
TRANSFER = "TRANSFERENCIA"
ADJUST = "AJUSTE"

REPLAY_FIELDS = "status string, from_after long, to_after long"


def movement_legs(moves: DataFrame) -> DataFrame:
    """Adds the legs of each movement and its validity.

    ``out_loc``/``out_qty``: the location and quantity leaving (exits, transfers, negative
    adjustments); ``in_loc``/``in_qty``: those arriving.  ``valid`` is false for unknown kinds,
    non-positive quantities outside adjustments and missing locations.
    """
    kind, q = upper_trim("kind"), F.col("quantity")
    out_loc = (
        F.when(kind.isin(*OUTBOUND) | (kind == TRANSFER), F.col("from_location"))
        .when((kind == ADJUST) & (q < 0), F.col("from_location"))
    )
    in_loc = (
        F.when(kind.isin(*INBOUND) | (kind == TRANSFER), F.col("to_location"))
        .when((kind == ADJUST) & (q > 0), F.col("to_location"))
    )
    out_qty = F.when(out_loc.isNotNull(), F.abs(q))
    in_qty = F.when(in_loc.isNotNull(), F.abs(q))
    known = kind.isin(*INBOUND, *OUTBOUND, TRANSFER, ADJUST)
    needs_out = kind.isin(*OUTBOUND) | (kind == TRANSFER) | ((kind == ADJUST) & (q < 0))
    needs_in = kind.isin(*INBOUND) | (kind == TRANSFER) | ((kind == ADJUST) & (q > 0))
    positive = F.when(kind == ADJUST, q != 0).otherwise(q > 0)
    valid = (
        known & q.isNotNull() & positive
        & (~needs_out | F.col("from_location").isNotNull())
        & (~needs_in | F.col("to_location").isNotNull())
    )
    return moves.select(
        "*",
        kind.alias("kind_norm"),
        F.coalesce(valid, F.lit(False)).alias("valid"),
        out_loc.alias("out_loc"),
        in_loc.alias("in_loc"),
        out_qty.cast("long").alias("out_qty"),
        in_qty.cast("long").alias("in_qty"),
    )


def _replay_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replays sorted movements; state holds the balances of the current (company, product,
    lot) key only."""
    current_key = None
    balances: dict = {}
    for pdf in batches:
        n = len(pdf)
        status = [None] * n
        from_after = [None] * n
        to_after = [None] * n
        comp = pdf["company_id"].to_numpy()
        prod = pdf["product_id"].to_numpy()
        lots = pdf["lot"].to_numpy()
        valid = pdf["valid"].to_numpy()
        out_loc = pdf["out_loc"].to_numpy()
        in_loc = pdf["in_loc"].to_numpy()
        out_qty = pdf["out_qty"].to_numpy()
        in_qty = pdf["in_qty"].to_numpy()
        for i in range(n):
            key = (comp[i], prod[i], lots[i])
            if key != current_key:
                current_key = key
                balances = {}
            if not valid[i]:
                status[i] = "INVALID"
                continue
            src = out_loc[i] if isinstance(out_loc[i], str) else None
            dst = in_loc[i] if isinstance(in_loc[i], str) else None
            if src is not None:
                have = balances.get(src, 0)
                if int(out_qty[i]) > have:
                    status[i] = "REJECTED"
                    continue
                balances[src] = have - int(out_qty[i])
            if dst is not None:
                balances[dst] = balances.get(dst, 0) + int(in_qty[i])
            status[i] = "ACCEPTED"
            if src is not None:
                from_after[i] = balances[src]
            if dst is not None:
                to_after[i] = balances[dst]
        yield pdf.assign(
            status=status,
            from_after=pd.array(from_after, dtype="Int64"),
            to_after=pd.array(to_after, dtype="Int64"),
        )


def replay(moves: DataFrame) -> DataFrame:
    """Every movement with its replay status (``ACCEPTED``, ``REJECTED``, ``INVALID``), the
    balances after it at its from and to locations, and its legs; joined back to the movement's
    own columns."""
    legs = movement_legs(moves)
    n = legs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ordered = legs.repartition(int(n), "company_id", "product_id", "lot").sortWithinPartitions(
        "company_id", "product_id", "lot", "moved_at", "movement_id"
    )
    schema = legs.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    return ordered.mapInPandas(_replay_batches, f"{schema}, {REPLAY_FIELDS}")


def stock_ledger(moves: DataFrame) -> DataFrame:
    return replay(moves).select("movement_id", "status", "from_after", "to_after")


def accepted_legs(replayed: DataFrame) -> DataFrame:
    """Signed quantity changes of accepted movements: one row per leg."""
    acc = replayed.where(F.col("status") == "ACCEPTED")
    outs = acc.where(F.col("out_loc").isNotNull()).select(
        "movement_id", "company_id", "product_id", "lot", "moved_at", "kind_norm",
        F.col("out_loc").alias("location"), (-F.col("out_qty")).alias("delta"),
    )
    ins = acc.where(F.col("in_loc").isNotNull()).select(
        "movement_id", "company_id", "product_id", "lot", "moved_at", "kind_norm",
        F.col("in_loc").alias("location"), F.col("in_qty").alias("delta"),
    )
    return outs.unionByName(ins)


def stock_position(moves: DataFrame) -> DataFrame:
    """Positive balances per company, product and location, with the product's total of
    positive balances within the company."""
    legs = accepted_legs(replay(moves))
    bal = legs.groupBy("company_id", "product_id", "location").agg(F.sum("delta").alias("balance")).where(
        F.col("balance") > 0
    )
    w = Window.partitionBy("company_id", "product_id")
    return bal.select("company_id", "product_id", "location", F.col("balance").cast("long"),
                      F.sum("balance").over(w).cast("long").alias("product_total"))


def _average_cost_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    six = Decimal("0.000001")
    current_key = None
    avg: Decimal | None = None
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            key = (row.company_id, row.product_id)
            if key != current_key:
                current_key, avg = key, None
            q = Decimal(int(row.q_before))
            qn = Decimal(int(row.quantity))
            cn = Decimal(str(row.unit_cost))
            if q <= 0 or avg is None or avg <= 0 or q + qn == 0:
                avg = cn.quantize(six, rounding=ROUND_HALF_UP)
            else:
                avg = ((q * avg + qn * cn) / (q + qn)).quantize(six, rounding=ROUND_HALF_UP)
            out.append((int(row.movement_id), int(row.company_id), int(row.product_id), row.moved_at, avg))
        yield pd.DataFrame(out, columns=["movement_id", "company_id", "product_id", "moved_at", "avg_cost"])


def moving_average_cost(moves: DataFrame) -> DataFrame:
    """Moving average unit cost per company and product after each priced receipt.

    The quantity on hand before each receipt is a running sum of accepted legs (a window); the
    average itself is a fold (each value depends on the previous one, half-up at every step),
    streamed per (company, product) over time-sorted partitions.
    """
    return average_costs(replay(moves)).drop("moved_at")


def average_costs(rep: DataFrame) -> DataFrame:
    """``moving_average_cost`` over replayed movements, with the time of each receipt."""
    legs = accepted_legs(rep)
    per_move = legs.groupBy("movement_id", "company_id", "product_id", "moved_at").agg(F.sum("delta").alias("d"))
    w = Window.partitionBy("company_id", "product_id").orderBy("moved_at", "movement_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    before = per_move.select("movement_id", F.coalesce(F.sum("d").over(w), F.lit(0)).alias("q_before"))
    receipts = rep.where(
        (F.col("status") == "ACCEPTED") & (F.col("kind_norm") == "ENTRADA") & F.col("unit_cost").isNotNull()
    ).select("movement_id", "company_id", "product_id", "moved_at", "quantity", "unit_cost").join(before, "movement_id")
    n = int(rep.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = receipts.repartition(n, "company_id", "product_id").sortWithinPartitions(
        "company_id", "product_id", "moved_at", "movement_id"
    )
    return ordered.mapInPandas(
        _average_cost_batches,
        f"movement_id long, company_id long, product_id long, moved_at {rep.schema['moved_at'].dataType.simpleString()}, avg_cost decimal(18,6)",
    )


#: Days before it leaves that sold stock is set aside.
RESERVED_DAYS = 7


def purchase_stock(moves: DataFrame, as_of) -> DataFrame:
    """Stock as a buyer sees it at the moment ``as_of``, per company and product with an accepted
    movement at any time.

    A receipt is ordered ``lead_days`` before it arrives and a sale is set aside
    ``RESERVED_DAYS`` before it leaves.  So each of them changes the figures twice: ordering
    adds to ``pending`` only, and arrival moves the quantity on to ``physical``; setting aside
    adds to ``reserved``, and leaving takes it from there and from ``physical``.  ``balance`` is
    what is neither gone nor set aside and may be negative.  ``avg_cost`` is the moving average after
    the last priced receipt.
    """
    accepted = cut_lineage(replay(moves).where(F.col("status") == "ACCEPTED"), "accepted_moves")
    now = F.to_timestamp_ntz(F.lit(str(as_of)))
    moved = F.col("moved_at") <= now

    def begun(days: Column) -> Column:
        return F.col("moved_at") - F.make_dt_interval(days) <= now

    def total(quantity: Column, when: Column) -> Column:
        return F.sum(F.when(when, quantity).otherwise(0)).cast("long")

    ordered = begun(F.coalesce("lead_days", F.lit(0)))
    stock = accepted.groupBy("company_id", "product_id").agg(
        total(F.coalesce("in_qty", F.lit(0)) - F.coalesce("out_qty", F.lit(0)), moved).alias("physical"),
        total(F.col("quantity"), (F.col("kind_norm") == "ENTRADA") & ordered & ~moved).alias("pending"),
        total(F.col("quantity"), (F.col("kind_norm") == "VENDA") & begun(F.lit(RESERVED_DAYS)) & ~moved).alias("reserved"),
    )
    cost = average_costs(accepted).where(moved).groupBy(F.col("company_id").alias("_company"), F.col("product_id").alias("_product")).agg(
        F.max_by("avg_cost", F.struct("moved_at", "movement_id")).alias("avg_cost")
    )
    same = F.col("company_id").eqNullSafe(F.col("_company")) & F.col("product_id").eqNullSafe(F.col("_product"))
    return stock.join(cost, same, "left").select(
        "company_id", "product_id", "physical", "pending", "reserved", (F.col("physical") - F.col("reserved")).alias("balance"), "avg_cost"
    )


def trace_serials(moves: DataFrame) -> DataFrame:
    """Current place, last movement, first sighting and move count of every serial number, with
    the available serials of each product ranked oldest first."""
    rep = replay(moves).where((F.col("status") == "ACCEPTED") & F.col("serial").isNotNull())
    rows = rep.select("product_id", upper_trim("serial").alias("serial"), "moved_at", "movement_id", "to_location")
    per = rows.groupBy("product_id", "serial").agg(
        F.max_by(F.struct("movement_id", "to_location"), F.struct("moved_at", "movement_id")).alias("_last"),
        F.min("moved_at").alias("first_seen"),
        F.count(F.lit(1)).alias("n_moves"),
    ).select(
        "product_id", "serial", F.col("_last.to_location").alias("location"),
        F.col("_last.movement_id").alias("last_movement_id"), "first_seen", "n_moves",
    ).withColumn("available", F.col("location").isNotNull())
    w = Window.partitionBy("product_id", "available").orderBy("first_seen", "serial")
    return per.withColumn("avail_rank", F.when(F.col("available"), F.row_number().over(w)).cast("int"))


def _end_of_day(as_of):
    return F.to_timestamp_ntz(F.date_add(lit_date(as_of), 1).cast("string"))


def stock_turnover(moves: DataFrame, as_of) -> DataFrame:
    """Daily use, cover in days, safety margin against lead time and share consumed per
    product as of the end of ``as_of``.  The replay is causal, so the statuses of movements up
    to ``as_of`` are those of the full replay."""
    cutoff = _end_of_day(as_of)
    rep = replay(moves).where(F.col("moved_at") < cutoff)
    legs = accepted_legs(rep)
    stock = legs.groupBy("product_id").agg(F.sum("delta").alias("stock"))
    m0 = F.trunc(lit_date(as_of), "month")
    sales = rep.where(
        (F.col("status") == "ACCEPTED") & (F.col("kind_norm") == "VENDA") & (F.col("moved_at") >= m0.cast("timestamp_ntz"))
    ).groupBy("product_id").agg(F.sum("quantity").alias("sales"))
    lead = rep.groupBy("product_id").agg(F.max("lead_days").alias("lead"))
    out = lead.join(stock, "product_id", "left").join(sales, "product_id", "left")
    dim = F.dayofmonth(F.last_day(lit_date(as_of)))
    stock_c = F.coalesce(F.col("stock"), F.lit(0)).cast("long")
    sales_c = F.coalesce(F.col("sales"), F.lit(0)).cast("long")
    daily_use = sales_c / dim
    cover = F.when(daily_use != 0, F.bround(stock_c / daily_use, 0)).cast("long")
    return out.select(
        "product_id", stock_c.alias("stock"), sales_c.alias("sales"), daily_use.alias("daily_use"),
        cover.alias("cover_days"), F.col("lead").cast("int").alias("lead"),
        (cover - F.col("lead")).cast("long").alias("safety_days"),
        F.when(sales_c + stock_c != 0, 100.0 * sales_c / (sales_c + stock_c)).alias("pct_consumed"),
    )


def stock_curve(moves: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Zero-filled daily receipts, sales and balance per product over the ``days`` ending on
    ``as_of``, worked back from the stock after ``as_of``."""
    cutoff = _end_of_day(as_of)
    rep = replay(moves).where(F.col("moved_at") < cutoff)
    stock_now = accepted_legs(rep).groupBy("product_id").agg(F.sum("delta").alias("stock_now"))
    start = F.date_sub(lit_date(as_of), days - 1)
    acc = rep.where((F.col("status") == "ACCEPTED") & (F.to_date("moved_at") >= start))
    flows = acc.groupBy("product_id", F.to_date("moved_at").alias("day")).agg(
        F.sum(F.when(F.col("kind_norm").isin(*INBOUND), F.col("quantity")).otherwise(0)).alias("receipts"),
        F.sum(F.when(F.col("kind_norm") == "VENDA", F.col("quantity")).otherwise(0)).alias("sales"),
    ).where((F.col("receipts") != 0) | (F.col("sales") != 0))
    products = flows.select("product_id").distinct()
    spine = products.withColumn("day", F.explode(F.sequence(start, lit_date(as_of))))
    grid = spine.join(flows, ["product_id", "day"], "left").select(
        "product_id", "day", F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"),
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
    ).join(stock_now, "product_id", "left")
    wp = Window.partitionBy("product_id")
    wc = wp.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    net = F.col("receipts") - F.col("sales")
    opening = F.coalesce(F.col("stock_now"), F.lit(0)) - F.sum(net).over(wp)
    return grid.select("product_id", "day", "receipts", "sales", (opening + F.sum(net).over(wc)).cast("long").alias("balance"))


def order_summary(moves: DataFrame) -> DataFrame:
    """Per sales or return order: lines, net quantity sold and the distinct lots and serials."""
    rep = replay(moves).where((F.col("status") != "INVALID") & F.col("order_id").isNotNull())
    lot = F.when(F.trim("lot") != "", F.trim("lot"))
    serial = F.when(F.trim("serial") != "", F.trim("serial"))
    qty = F.when(F.col("kind_norm") == "VENDA", F.col("quantity")).when(
        F.col("kind_norm") == "DEVOLUCAO", -F.col("quantity")).otherwise(0)
    return rep.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(qty).cast("long").alias("total_quantity"),
        F.sort_array(F.collect_set(lot)).alias("lots"),
        F.sort_array(F.collect_set(serial)).alias("serials"),
        F.min("moved_at").alias("first_moved_at"),
    )


def product_search(moves: DataFrame, term: str) -> DataFrame:
    """Products whose code, or else one of whose serial numbers, contains ``term`` (trimmed,
    case-insensitive)."""
    t = term.strip().upper()
    per = moves.groupBy("product_id").agg(
        F.min("product_code").alias("product_code"),
        F.max(upper_trim("product_code").contains(t)).alias("_code"),
        F.max(F.coalesce(upper_trim("serial").contains(t), F.lit(False))).alias("_serial"),
    )
    return per.where(F.col("_code") | F.col("_serial")).select(
        "product_id", "product_code", F.when(F.col("_code"), "CODE").otherwise("SERIAL").alias("matched_by")
    )


def product_ranked_search(moves: DataFrame, term: str, k: int = 20) -> DataFrame:
    """Top ``k`` products for a typed term: exact code, then code prefix, then code containing
    the term; terms under 2 characters return nothing."""
    t = term.strip().upper()
    products = moves.select("product_id", "product_code").distinct()
    code = upper_trim("product_code")
    rank = F.when(code == t, 1).when(code.startswith(t), 2).when(code.contains(t), 3)
    ranked = products.withColumn("match_rank", rank).where(F.col("match_rank").isNotNull())
    if len(t) < 2:
        ranked = ranked.where(F.lit(False))
    top = ranked.orderBy("match_rank", "product_code", "product_id").limit(k)
    w = Window.orderBy("match_rank", "product_code", "product_id")  # at most k rows
    return top.select(F.row_number().over(w).alias("position"), "product_id", "product_code",
                      F.col("match_rank").cast("int"))


def expand_kits(lines: DataFrame, edges: DataFrame, max_depth: int = 1) -> DataFrame:
    """Kit lines expanded into their components at line quantity times kit quantity, keeping
    the parent line (level 0).  Each further level expands the previous one; a component that
    is already an ancestor of the line is not expanded again (cycle guard).

    ``lines``: line_id, order_id, product_id, quantity; ``edges``: parent_id, component_id,
    quantity.
    """
    e = edges.select(F.col("parent_id").alias("product_id"), F.col("component_id"), F.col("quantity").alias("kit_qty"))
    level = lines.select("line_id", "order_id", "product_id", F.col("quantity").cast("long").alias("quantity"),
                         F.lit(0).alias("level"), F.lit(None).cast("long").alias("parent_product_id"),
                         F.array(F.col("product_id")).alias("_path"))
    out = level
    for depth in range(1, max_depth + 1):
        nxt = level.join(e, "product_id").where(~F.array_contains("_path", F.col("component_id"))).select(
            "line_id", "order_id", F.col("component_id").alias("product_id"),
            (F.col("quantity") * F.col("kit_qty")).cast("long").alias("quantity"), F.lit(depth).alias("level"),
            F.col("product_id").alias("parent_product_id"), F.array_union("_path", F.array("component_id")).alias("_path"),
        )
        out = out.unionByName(nxt)
        level = nxt
    return out.drop("_path")


def asset_parts(assets: DataFrame, asset_orders: DataFrame, moves: DataFrame) -> DataFrame:
    """Parts supplied to each installed asset through its linked orders: product, quantity, lot,
    serial and source stock of every accepted sale line, with the asset's owner and project.

    ``assets``: asset_id, owner_id, project; ``asset_orders``: asset_id, order_id.
    """
    sales = replay(moves).where((F.col("status") == "ACCEPTED") & (F.col("kind_norm") == "VENDA") & F.col("order_id").isNotNull())
    lines = sales.select("order_id", "movement_id", "product_id", "product_code", "quantity", "lot", "serial",
                         F.col("from_location").alias("source_stock"), "moved_at")
    linked = asset_orders.join(lines, "order_id")
    parts = linked.groupBy("asset_id").agg(
        F.sort_array(F.collect_list(F.struct("moved_at", "movement_id", "order_id", "product_id", "product_code", "quantity",
                                             "lot", "serial", "source_stock"))).alias("parts"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.countDistinct("product_id").alias("n_products"),
    )
    return assets.join(parts, "asset_id", "left").select(
        "asset_id", "owner_id", "project", F.coalesce("n_products", F.lit(0)).alias("n_products"),
        F.coalesce("total_quantity", F.lit(0)).alias("total_quantity"), F.coalesce("parts", F.array()).alias("parts"),
    )
