"""Contract-control ETL: workbook rows to typed rows, business keys, shared and sliced booking
groups, contract headers, merged items, consolidated bookings, bridges, checks and statuses.

Rows arrive as text exactly as exported from the workbooks.  Every cleaning step is a column
expression; only two steps run Python inside tasks: the base-36 form of a 256-bit hash (Spark's
``conv`` is limited to 64 bits) and the proper-subset components of shared bookings, which are
computed per face-and-period group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siteledger.functions.dates import parse_sheet_date
from siteledger.functions.numbers import parse_decimal, parse_int_truncated
from siteledger.functions.text import clean_text, digits_only, norm_key_part, upper_trim

RAW_COLUMNS = (
    "file_name", "sheet_row", "entry_date", "quota", "site_code", "face", "city", "origin", "document_type",
    "contract_no", "proposal_no", "company", "tax_id", "brand", "seller", "signed_date", "start_date", "end_date",
    "gross_monthly", "net_monthly", "net_total", "commission_pct", "status", "cancel_date", "notes", "notes_2",
)
REQUIRED_COLUMNS = (
    "file_name", "sheet_row", "entry_date", "quota", "site_code", "face", "origin", "document_type", "contract_no",
    "proposal_no", "company", "tax_id", "brand", "signed_date", "start_date", "end_date", "net_monthly", "net_total",
    "status",
)
DATE_COLUMNS = ("entry_date", "signed_date", "start_date", "end_date", "cancel_date")
SHARED_IDENTITY = ("entry_date", "site_code", "face", "quota", "start_date", "end_date")
SLICE_IDENTITY = ("entry_date", "quota", "site_code", "face", "document_type", "proposal_no", "company", "tax_id", "brand")
BASE36 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEP = "\u0001"
_CELL_SEP = "\u00a0"  # cleaned cells never hold a no-break space


# ---------------------------------------------------------------------------------------------
# Columns and cleaning
# ---------------------------------------------------------------------------------------------


def _header_key(name: str) -> str:
    import re

    cleaned = name.replace("\u00a0", " ")
    cleaned = re.sub("[\u200b-\u200d\ufeff]", "", cleaned)
    return re.sub(r"[\s_]+", "_", cleaned.strip().lower())


def conform_columns(df: DataFrame, columns: Sequence[str] = RAW_COLUMNS,
                    required: Sequence[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Matches headers ignoring case, spacing and invisible characters.  Columns that collapse
    to the same name take the first non-blank value; missing optional columns become null and a
    missing required column is an error (raised before any data is read)."""
    by_key: dict[str, list[str]] = {}
    for c in df.columns:
        by_key.setdefault(_header_key(c), []).append(c)
    missing = [c for c in required if _header_key(c) not in by_key]
    if missing:
        raise ValueError(f"required columns missing: {', '.join(missing)}")
    out = []
    for c in columns:
        found = by_key.get(_header_key(c))
        if not found:
            out.append(F.lit(None).cast("string").alias(c))
        elif len(found) == 1:
            out.append(F.col(f"`{found[0]}`").alias(c))
        else:
            out.append(F.coalesce(*[F.when(F.trim(F.col(f"`{x}`").cast("string")) != "", F.col(f"`{x}`")) for x in found]).alias(c))
    return df.select(*out)


def clean_rows(raw: DataFrame) -> DataFrame:
    """Types every workbook row; one output row per input row, repeats kept.  Besides the
    published columns it keeps cleaned ``origin``, ``document_type`` and ``company`` and the
    original date and money text for the checks."""
    r = conform_columns(raw)
    text_cols = [c for c in RAW_COLUMNS if c not in ("file_name", "sheet_row")]
    # Clean every cell once; parsing then reads the cleaned text (keeps generated code small).
    t = r.select("file_name", F.col("sheet_row").cast("int").alias("sheet_row"),
                 *[clean_text(c).alias(c) for c in text_cols])
    return t.select(
        "file_name",
        "sheet_row",
        parse_sheet_date("entry_date", cleaned=True).alias("entry_date"),
        parse_int_truncated("quota", cleaned=True).alias("quota"),
        F.upper(F.regexp_replace("site_code", r"\s+", " ")).alias("site_code"),
        F.upper(F.regexp_replace("face", r"\s+", " ")).alias("face"),
        "contract_no",
        "proposal_no",
        digits_only("tax_id").alias("tax_id"),
        F.upper(F.regexp_replace("brand", r"\s+", " ")).alias("brand"),
        parse_sheet_date("signed_date", cleaned=True).alias("signed_date"),
        parse_sheet_date("start_date", cleaned=True).alias("start_date"),
        parse_sheet_date("end_date", cleaned=True).alias("end_date"),
        parse_decimal("net_monthly", cleaned=True).alias("net_monthly"),
        parse_decimal("net_total", cleaned=True).alias("net_total"),
        F.upper(F.regexp_replace("status", r"\s+", " ")).alias("status"),
        parse_sheet_date("cancel_date", cleaned=True).alias("cancel_date"),
        F.coalesce("notes", "notes_2").alias("notes"),
        "origin",
        "document_type",
        "company",
        F.col("net_total").alias("_net_total_text"),
        F.col("start_date").alias("_start_text"),
        F.col("end_date").alias("_end_text"),
    )


CLEAN_OUTPUT = (
    "file_name", "sheet_row", "entry_date", "quota", "site_code", "face", "contract_no", "proposal_no", "tax_id",
    "brand", "signed_date", "start_date", "end_date", "net_monthly", "net_total", "status", "cancel_date", "notes",
)


def clean_contract_rows(raw: DataFrame) -> DataFrame:
    return clean_rows(raw).select(*CLEAN_OUTPUT)


# ---------------------------------------------------------------------------------------------
# Business keys
# ---------------------------------------------------------------------------------------------


@F.pandas_udf(StringType())
def base36_prefix(hex_digest: pd.Series) -> pd.Series:
    """First 16 base-36 digits (0-9A-Z, most significant first) of a hex number."""

    def convert(h):
        if h is None or (isinstance(h, float) and pd.isna(h)):
            return None
        n = int(h, 16)
        digits = []
        while n:
            n, r = divmod(n, 36)
            digits.append(BASE36[r])
        return ("".join(reversed(digits)) or "0")[:16]

    return hex_digest.map(convert)


def _norm_date(c: Column) -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM-dd"), F.lit(""))


def _join_parts(*parts: Column) -> Column:
    return F.concat_ws("|", *parts)


def with_keys(clean: DataFrame) -> DataFrame:
    """Adds the filled contract and proposal numbers and the contract and item keys.

    A blank number becomes ``HASHC-``/``HASHP-`` plus the first 16 base-36 digits of SHA-256
    over the row's dates, origin, tax id and brand; the hash is only computed for blank rows.
    """
    tax = F.coalesce(F.col("tax_id"), F.lit(""))
    c_text = _join_parts(_norm_date(F.col("entry_date")), norm_key_part("origin"), tax, norm_key_part("brand"),
                         _norm_date(F.col("signed_date")), _norm_date(F.col("end_date")))
    p_text = _join_parts(_norm_date(F.col("entry_date")), tax, norm_key_part("brand"),
                         _norm_date(F.col("signed_date")), _norm_date(F.col("end_date")))
    blank_c, blank_p = F.col("contract_no").isNull(), F.col("proposal_no").isNull()
    df = clean.withColumn("_hc", F.when(blank_c, F.sha2(c_text, 256))).withColumn(
        "_hp", F.when(blank_p, F.sha2(p_text, 256))
    )
    df = df.withColumn(
        "contract_no_filled",
        F.when(blank_c, F.concat(F.lit("HASHC-"), base36_prefix("_hc"))).otherwise(F.col("contract_no")),
    ).withColumn(
        "proposal_no_filled",
        F.when(blank_p, F.concat(F.lit("HASHP-"), base36_prefix("_hp"))).otherwise(F.col("proposal_no")),
    ).drop("_hc", "_hp")
    ck = _join_parts(norm_key_part("contract_no_filled"), norm_key_part("proposal_no_filled"), tax)
    ik = _join_parts(ck, norm_key_part("site_code"), norm_key_part("face"), _norm_date(F.col("start_date")),
                     _norm_date(F.col("end_date")))
    return df.withColumn("contract_key", F.upper(F.sha2(ck, 256))).withColumn("item_key", F.upper(F.sha2(ik, 256)))


def contract_keys(raw: DataFrame) -> DataFrame:
    return with_keys(clean_rows(raw)).select(
        "file_name", "sheet_row", "contract_no_filled", "proposal_no_filled", "contract_key", "item_key"
    )


def identity_hash(cols: Iterable[str]) -> Column:
    """A null-safe hash of several cleaned columns (cleaned text is never empty, so null and
    empty cannot collide), as 32 bytes: half the size of its hex digits in every shuffle."""
    return F.unhex(F.sha2(F.concat_ws(_SEP, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols]), 256))


# ---------------------------------------------------------------------------------------------
# Shared bookings
# ---------------------------------------------------------------------------------------------


def reference_set(c: Column) -> Column:
    """Contract references of a row: split on dashes, ``;``, ``|`` and line breaks, trimmed,
    blanks dropped; a hash-filled number stays whole."""
    parts = F.split(c, r"[-;|\r\n]")
    cleaned = F.filter(F.transform(parts, lambda x: F.trim(x)), lambda x: x != "")
    return F.when(c.startswith("HASHC-"), F.array(c)).otherwise(F.array_sort(F.array_distinct(cleaned)))


LINKED_SCHEMA = "gid string, refs array<string>, group_key string, group_size int"


def _linked_sets(ident: str, counted: dict[tuple[str, ...], int]) -> list[tuple]:
    """Proper-subset components of one face-and-period group, from its distinct reference sets and the rows
    that have each; rows with equal sets link only through another set."""
    distinct = sorted(counted, key=lambda s: (len(s), s))
    parent = list(range(len(distinct)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    as_sets = [frozenset(s) for s in distinct]
    for i, a in enumerate(as_sets):
        for j in range(i + 1, len(as_sets)):
            b = as_sets[j]
            if len(a) < len(b) and a < b:
                ri, rj = find(i), find(j)
                if ri != rj:
                    parent[rj] = ri
    members: dict[int, list[int]] = {}
    for i in range(len(distinct)):
        members.setdefault(find(i), []).append(i)
    out = []
    for idx in members.values():
        if len(idx) < 2:
            continue
        digest = hashlib.sha256(f"{ident}|{','.join(distinct[min(idx)])}".encode("utf-8")).hexdigest().upper()
        size = sum(counted[distinct[i]] for i in idx)
        out += [(distinct[i], "OCUP-" + digest[:40], size) for i in idx]
    return out


def _shared_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = [
            (g.gid, list(refs), key, size)
            for g in pdf.itertuples(index=False)
            for refs, key, size in _linked_sets(g.ident_text, {tuple(s): int(n) for s, n in zip(g.sets, g.counts)})
        ]
        yield pd.DataFrame(rows, columns=["gid", "refs", "group_key", "group_size"])


def shared_groups(keyed: DataFrame) -> DataFrame:
    """Rows of shared bookings with their ``OCUP-`` group key and group size."""
    # The identity is short text that compresses well, so it is the key itself rather than its hash.
    gid = F.concat_ws(_CELL_SEP, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in SHARED_IDENTITY])
    rows = keyed.select("file_name", "sheet_row", gid.alias("gid"), reference_set(F.col("contract_no_filled")).alias("refs"))
    # Equal sets never link, so only groups holding two or more distinct reference sets can form a component.
    # Python gets one row per such group, with each set once, however many rows have it.
    sets = rows.groupBy("gid", "refs").agg(F.count(F.lit(1)).alias("n"))
    groups = sets.groupBy("gid").agg(F.collect_list(F.struct("refs", "n")).alias("s")).where(F.size("s") >= 2)
    linked = groups.select(
        "gid", F.translate("gid", _CELL_SEP, "|").alias("ident_text"), F.col("s.refs").alias("sets"), F.col("s.n").alias("counts")
    ).mapInPandas(_shared_components, LINKED_SCHEMA)
    return rows.join(linked, ["gid", "refs"]).select("file_name", "sheet_row", "group_key", "group_size")


# ---------------------------------------------------------------------------------------------
# Sliced bookings
# ---------------------------------------------------------------------------------------------


def _outside_shared(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows that are in no shared booking.  An outer join and a filter, as an anti join would be
    moved below the columns and joins that ``rows`` comes from and shuffle all that they need."""
    in_shared = shared.select("file_name", "sheet_row").distinct().withColumn("_shared", F.lit(True))
    return rows.join(in_shared, ["file_name", "sheet_row"], "left").where(F.col("_shared").isNull()).drop("_shared")


def slice_periods(keyed: DataFrame, shared: DataFrame) -> DataFrame:
    """Gaps and islands over distinct periods of each slice identity among non-shared rows: a
    period continues the island when it starts the day after the previous one ends.  Returns
    one row per distinct period of islands with 2 or more periods."""
    rows = keyed.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull()).select(
        "file_name", "sheet_row", identity_hash(SLICE_IDENTITY).alias("sid"), "site_code", "face", "start_date", "end_date"
    )
    periods = _outside_shared(rows, shared).drop("file_name", "sheet_row").dropDuplicates(["sid", "start_date", "end_date"])
    w = Window.partitionBy("sid").orderBy("start_date", "end_date")
    prev_end = F.lag("end_date").over(w)
    brk = F.when(prev_end.isNotNull() & (F.col("start_date") == F.date_add(prev_end, 1)), 0).otherwise(1)
    isl = periods.withColumn("_brk", brk).withColumn(
        "_isl", F.sum("_brk").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    wi = Window.partitionBy("sid", "_isl")
    wo = wi.orderBy("start_date", "end_date")
    grouped = isl.select(
        "*",
        F.count(F.lit(1)).over(wi).alias("n_periods"),
        F.row_number().over(wo).alias("seq"),
        F.min("start_date").over(wi).alias("total_start"),
        F.last("end_date").over(wo.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total_end"),
    ).where(F.col("n_periods") >= 2)
    whole_month = (F.dayofmonth("start_date") == 1) & (F.col("end_date") == F.last_day("start_date"))
    return grouped.select(
        F.concat(F.lit("FAT-"), F.upper(F.sha2(F.concat_ws("|", F.lower(F.hex("sid")), F.date_format("total_start", "yyyy-MM-dd")), 256)).substr(1, 40)).alias("group_key"),
        "sid",
        F.col("seq").cast("int"),
        F.col("n_periods").cast("int"),
        "site_code", "face", "start_date", "end_date", "total_start", "total_end",
        F.when(whole_month, "MENSAL").otherwise("RESTANTE").alias("slice_type"),
    )


def check_slice_sequences(slices: DataFrame) -> DataFrame:
    """Fails the job when a slice group's sequence is not exactly 1..n or does not follow its
    periods in order."""
    w = Window.partitionBy("group_key")
    wo = w.orderBy("start_date", "end_date")
    ok = (
        (F.max("seq").over(w) == F.col("n_periods"))
        & (F.count(F.lit(1)).over(w) == F.col("n_periods"))
        & (F.min("seq").over(w) == 1)
        & (F.row_number().over(wo) == F.col("seq"))
    )
    return slices.withColumn(
        "n_periods", F.when(ok, F.col("n_periods")).otherwise(F.raise_error(F.lit("slice sequence does not run 1..n")))
    )


def sliced_bookings(keyed: DataFrame, shared: DataFrame) -> DataFrame:
    slices = check_slice_sequences(slice_periods(keyed, shared))
    return slices.select("group_key", "seq", "n_periods", "site_code", "face", "start_date", "end_date",
                         "total_start", "total_end", "slice_type")


def row_slices(keyed: DataFrame, shared: DataFrame, slices: DataFrame) -> DataFrame:
    """Each non-shared workbook row with the slice group and sequence of its period."""
    rows = keyed.withColumn("sid", identity_hash(SLICE_IDENTITY))
    sliced = rows.join(
        slices.select("sid", "start_date", "end_date", "group_key", "seq", "total_start", "total_end"),
        ["sid", "start_date", "end_date"],
    ).select("file_name", "sheet_row", "group_key", "seq", "start_date", "end_date", "total_start", "total_end")
    return _outside_shared(sliced, shared)


# ---------------------------------------------------------------------------------------------
# Headers and items
# ---------------------------------------------------------------------------------------------

VALUE_COLUMNS = (
    "file_name", "sheet_row", "entry_date", "quota", "site_code", "face", "contract_no", "proposal_no", "tax_id",
    "brand", "signed_date", "start_date", "end_date", "net_monthly", "net_total", "status", "cancel_date", "notes",
    "origin", "document_type", "company", "contract_no_filled", "proposal_no_filled", "contract_key", "item_key",
)


def contract_headers(keyed: DataFrame) -> DataFrame:
    """One header per contract key: attributes as maxima, distinct sites and faces, money sums
    (null as 0).  Exact repeats of a row count once."""
    # The item key follows from the other values, so repeats are found without it.
    rows = keyed.select(*[c for c in VALUE_COLUMNS if c not in ("file_name", "sheet_row", "item_key")]).distinct()
    zero = F.lit(0).cast("decimal(19,2)")
    return rows.groupBy("contract_key").agg(
        F.max("contract_no_filled").alias("contract_no"),
        F.max("proposal_no_filled").alias("proposal_no"),
        F.max("tax_id").alias("tax_id"),
        F.max("brand").alias("brand"),
        F.max("entry_date").alias("entry_date"),
        F.max("signed_date").alias("signed_date"),
        # Counted as sets, each row is sent on once; two distinct counts would send it three times.
        # A set holds no more than the different sites or faces of one contract.
        F.size(F.collect_set("site_code")).cast("long").alias("n_sites"),
        F.size(F.collect_set("face")).cast("long").alias("n_faces"),
        F.sum(F.coalesce("net_monthly", zero)).cast("decimal(19,2)").alias("net_monthly_sum"),
        F.sum(F.coalesce("net_total", zero)).cast("decimal(19,2)").alias("net_total_sum"),
    )


def status_letter(c: Column) -> Column:
    s = upper_trim(c)
    return F.when(s.isin("ATIVO", "A"), "A").when(s.isin("CANCELADO", "C"), "C")


def item_source(keyed: DataFrame, panels: DataFrame) -> DataFrame:
    """One row per item key, every column the maximum over its rows (duplicates blend, never
    add up), with the panel site resolved by site code."""
    items = keyed.groupBy("item_key").agg(
        F.max("contract_no_filled").alias("contract_no"),
        F.max("site_code").alias("site_code"),
        F.max("face").alias("face"),
        F.max("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.max("cancel_date").alias("cancel_date"),
        F.max("quota").alias("quota"),
        F.max("net_total").alias("net_total"),
        F.max("net_monthly").alias("net_monthly"),
        F.max("status").alias("status"),
        F.max("brand").alias("brand"),
    )
    sites = panels.select(F.trim("site_code").alias("site_code"), "site_id").dropDuplicates(["site_code"])
    return items.join(sites, "site_code", "left").withColumn("status", status_letter(F.col("status")))


ITEM_KEY = ("contract_no", "site_id", "face", "start_date", "end_date")
ITEM_MATCH = ("_cno", "site_id", "face", "start_date", "end_date")
ITEM_VALUES = ("status", "cancel_date", "quota", "net_total", "net_monthly")


def merge_items(source: DataFrame, target: DataFrame) -> DataFrame:
    """Full outer merge of the workbook items into the item table by (contract number, site,
    face, start, end).  Each key gets ``insert``, ``update``, ``unchanged`` or ``keep``; of target
    rows that repeat a key the newest counts.  What only the target knows of an item (ids, seller,
    company, signature document) is carried over; a new item has none of it but the brand."""
    src = source.select("item_key", F.trim("contract_no").alias("_cno"), "site_id", "face", "start_date", "end_date",
                        *ITEM_VALUES, "brand")
    carried = [c for c in target.columns if c not in (*ITEM_KEY, *ITEM_VALUES, "item_key", "action", "_action")]
    src = src.groupBy(*ITEM_MATCH).agg(F.max_by(F.struct(*[c for c in src.columns if c not in ITEM_MATCH]), "item_key").alias("_s")).select(
        *ITEM_MATCH, "_s.*"
    )
    tgt = target.select(F.trim("contract_no").alias("_cno"), "site_id", F.col("face"), "start_date", "end_date",
                        status_letter(F.col("status")).alias("status"), "cancel_date", "quota", "net_total", "net_monthly", *carried,
                        F.struct(*[c for c in ("updated_at", "item_id", "item_key") if c in target.columns]).alias("_age"))
    held = [c for c in tgt.columns if c not in (*ITEM_MATCH, "_age")]
    tgt = tgt.groupBy(*ITEM_MATCH).agg(F.max_by(F.struct(*held), "_age").alias("_t")).select(*ITEM_MATCH, "_t.*")
    s, t = src.withColumn("_here", F.lit(True)).alias("s"), tgt.withColumn("_here", F.lit(True)).alias("t")
    cond = [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in ITEM_MATCH]
    joined = s.join(t, cond, "full_outer")
    in_s, in_t = F.col("s._here").isNotNull(), F.col("t._here").isNotNull()
    changed = F.lit(False)
    for c in ITEM_VALUES:
        changed = changed | ~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}"))
    action = F.when(in_s & ~in_t, "insert").when(in_s & changed, "update").when(in_s, "unchanged").otherwise("keep")

    def pick(c: str) -> Column:
        return F.when(in_s, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}"))

    return joined.select(
        F.col("s.item_key").alias("item_key"),
        pick("_cno").alias("contract_no"),
        pick("site_id").alias("site_id"),
        pick("face").alias("face"),
        pick("start_date").alias("start_date"),
        pick("end_date").alias("end_date"),
        pick("status").alias("status"),
        pick("net_total").cast("decimal(19,2)").alias("net_total"),
        action.alias("action"),
        pick("cancel_date").alias("cancel_date"),
        pick("quota").alias("quota"),
        pick("net_monthly").cast("decimal(19,2)").alias("net_monthly"),
        *[(F.coalesce("t.brand", "s.brand") if c == "brand" else F.col(f"t.{c}")).alias(c) for c in carried],
    )


# ---------------------------------------------------------------------------------------------
# Bookings and bridges
# ---------------------------------------------------------------------------------------------


def booking_rows(keyed: DataFrame, shared: DataFrame, row_slice: DataFrame) -> DataFrame:
    """Every workbook row with its booking key: shared group, else slice group, else item key."""
    sh = shared.select("file_name", "sheet_row", F.col("group_key").alias("_shared")).dropDuplicates(["file_name", "sheet_row"])
    sl = row_slice.select("file_name", "sheet_row", F.col("group_key").alias("_slice"), "seq", "total_start", "total_end").dropDuplicates(
        ["file_name", "sheet_row"]
    )
    r = keyed.join(sh, ["file_name", "sheet_row"], "left").join(sl, ["file_name", "sheet_row"], "left")
    return r.withColumn("booking_key", F.coalesce("_shared", "_slice", "item_key"))


def consolidate_bookings(rows: DataFrame, as_of) -> DataFrame:
    """One booking per booking key with its period, status and representative row."""
    from siteledger.operators.intervals import lit_date

    d = lit_date(as_of)
    is_slice = F.col("_slice").isNotNull()
    covering = is_slice & (F.col("start_date") <= d) & (F.col("end_date") >= d)
    rep_order = F.struct(
        F.when(covering, 0).otherwise(1).alias("c"), F.col("start_date").alias("s"),
        F.col("file_name").alias("f"), F.col("sheet_row").alias("r"),
    )
    agg = rows.groupBy("booking_key").agg(
        F.min_by(F.struct("site_code", "face", "quota", "file_name", "sheet_row"), rep_order).alias("_rep"),
        F.min("start_date").alias("_start"),
        F.max(F.coalesce("cancel_date", "end_date")).alias("_end"),
        F.max("total_start").alias("_ts"),
        F.max("total_end").alias("_te"),
        F.max(is_slice).alias("_is_slice"),
        F.min(F.coalesce(F.col("status") == "CANCELADO", F.lit(False))).alias("_all_cancelled"),
    )
    return agg.select(
        "booking_key",
        F.col("_rep.site_code").alias("site_code"),
        F.col("_rep.face").alias("face"),
        F.col("_rep.quota").alias("quota"),
        F.when(F.col("_is_slice"), F.col("_ts")).otherwise(F.col("_start")).alias("start_date"),
        F.when(F.col("_is_slice"), F.col("_te")).otherwise(F.col("_end")).alias("end_date"),
        F.when(F.col("_all_cancelled"), "CANCELADA").otherwise("ATIVA").alias("status"),
        F.col("_rep.file_name").alias("rep_file"),
        F.col("_rep.sheet_row").alias("rep_sheet_row"),
    )


def sync_bookings(bookings: DataFrame, current: DataFrame, panels: DataFrame, as_of) -> DataFrame:
    """The next state of the bookings table, with ``_action``: new booking keys are inserted with the
    next free ids, changed ones updated, and active contract bookings whose key left the source
    cancelled.  Holds are never touched."""
    from siteledger.functions.ranking import global_rank
    from siteledger.sources.merge import merge_upsert

    sites = panels.select(F.trim("site_code").alias("site_code"), "site_id").dropDuplicates(["site_code"])
    source = bookings.join(sites, "site_code", "left").select(
        F.col("booking_key").alias("reference"), "site_id", "face", F.lit("CONTRATO").alias("origin"), "status",
        "start_date", "end_date", "quota",
    )
    left_source = (F.col("t.origin") == "CONTRATO") & (F.col("t.status") == "ATIVA")
    merged = merge_upsert(current, source, ["reference"], on_missing="cancel", scope=F.coalesce(left_source, F.lit(False)))
    now = F.lit(str(as_of))
    merged = merged.withColumns({
        "created_at": F.when(F.col("_action") == "insert", now.cast(current.schema["created_at"].dataType)).otherwise(F.col("created_at")),
        "cancelled_at": F.when(F.col("_action") == "cancel", now.cast(current.schema["cancelled_at"].dataType)).otherwise(F.col("cancelled_at")),
    })
    last_id = current.agg(F.max("booking_id")).first()[0] or 0
    new = global_rank(merged.where("_action = 'insert'"), [F.col("reference")], "_n")
    new = new.withColumn("booking_id", F.col("_n") + F.lit(last_id)).drop("_n")
    return merged.where("_action != 'insert'").unionByName(new)


def booking_bridges(keyed: DataFrame, shared: DataFrame, slices: DataFrame) -> DataFrame:
    """Brand links of shared bookings and schedule rows of sliced bookings."""
    brands = keyed.join(shared.select("file_name", "sheet_row", "group_key"), ["file_name", "sheet_row"]).where(
        F.col("brand").isNotNull()
    ).select(
        F.col("group_key").alias("booking_key"), F.lit("BRAND").alias("link_type"), "brand",
        F.lit(None).cast("int").alias("seq"), F.lit(None).cast("date").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
    )
    sched = slices.select(
        F.col("group_key").alias("booking_key"), F.lit("SLICE").alias("link_type"), F.lit(None).cast("string").alias("brand"),
        "seq", "start_date", "end_date",
    )
    return brands.unionByName(sched).distinct()


# ---------------------------------------------------------------------------------------------
# Checks and statuses
# ---------------------------------------------------------------------------------------------


def contract_row_checks(clean: DataFrame, shared: DataFrame, row_slice: DataFrame, slices: DataFrame) -> DataFrame:
    """Rule violations of the staged rows: rows both shared and sliced, slice groups whose
    sequence is not 1..n, unparsable money or dates, and reversed periods."""
    row_cols = [F.col("file_name"), F.col("sheet_row").cast("int"), F.lit(None).cast("string").alias("group_key")]
    both = shared.select("file_name", "sheet_row").join(row_slice.select("file_name", "sheet_row"), ["file_name", "sheet_row"]).select(
        F.lit("BOTH_SHARED_SLICED").alias("rule"), *row_cols
    )
    gaps = slices.groupBy("group_key").agg(
        F.min("seq").alias("lo"), F.max("seq").alias("hi"), F.count(F.lit(1)).alias("n"), F.max("n_periods").alias("np"),
        F.countDistinct("seq").alias("nd"),
    ).where(~((F.col("lo") == 1) & (F.col("hi") == F.col("n")) & (F.col("nd") == F.col("n")) & (F.col("np") == F.col("n")))).select(
        F.lit("SEQ_GAP").alias("rule"), F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("int").alias("sheet_row"),
        "group_key",
    )
    bad_money = clean.where(
        F.col("_net_total_text").isNotNull() & (F.col("_net_total_text") != "-") & F.col("net_total").isNull()
    ).select(F.lit("BAD_MONEY").alias("rule"), *row_cols)
    bad_date = clean.where(
        (F.col("_start_text").isNotNull() & F.col("start_date").isNull())
        | (F.col("_end_text").isNotNull() & F.col("end_date").isNull())
    ).select(F.lit("BAD_DATE").alias("rule"), *row_cols)
    reversed_ = clean.where(F.col("end_date") < F.col("start_date")).select(F.lit("REVERSED").alias("rule"), *row_cols)
    return both.unionByName(gaps).unionByName(bad_money).unionByName(bad_date).unionByName(reversed_)


BLOCKING_RULES = ("BOTH_SHARED_SLICED", "SEQ_GAP", "REVERSED")


def assert_loadable(checks: DataFrame) -> None:
    """Aborts a load when a blocking rule is violated; unparsable money and dates are only
    reported."""
    blocking = checks.where(F.col("rule").isin(*BLOCKING_RULES)).limit(5).collect()
    if blocking:
        raise ValueError(f"contract rows violate load rules, e.g. {[r.asDict() for r in blocking]}")


def contract_status(items: DataFrame, as_of, prior: DataFrame | None = None, key: str = "contract_id") -> DataFrame:
    """Item activity and contract status codes as of a date: 7 when an item covers the date,
    8 when every item has ended, else the prior code (1 by default).  Codes 9 and 10 are final.
    ``key`` names the column that tells contracts apart."""
    from siteledger.operators.intervals import lit_date

    d = lit_date(as_of)
    stop = F.coalesce("cancel_date", "end_date")
    active = (upper_trim("status") == "A") & (F.col("start_date") <= d) & (stop.isNull() | (stop >= d))
    per = items.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count_if(F.coalesce(active, F.lit(False))).alias("n_active"),
        F.min(F.coalesce(stop < d, F.lit(False))).alias("_all_ended"),
    )
    if prior is None:
        per = per.withColumn("_prior", F.lit(1))
    else:
        per = per.join(prior.select(key, F.col("status_code").alias("_prior")), key, "left").withColumn(
            "_prior", F.coalesce("_prior", F.lit(1))
        )
    code = (
        F.when(F.col("_prior").isin(9, 10), F.col("_prior"))
        .when(F.col("n_active") > 0, 7)
        .when(F.col("_all_ended"), 8)
        .otherwise(F.col("_prior"))
    )
    return per.select(key, "n_items", "n_active", code.cast("int").alias("status_code"))


def item_active_flags(items: DataFrame, as_of, keys: Sequence[str] = ("item_id", "contract_id")) -> DataFrame:
    from siteledger.operators.intervals import lit_date

    d = lit_date(as_of)
    stop = F.coalesce("cancel_date", "end_date")
    active = (upper_trim("status") == "A") & (F.col("start_date") <= d) & (stop.isNull() | (stop >= d))
    return items.select(*keys, F.coalesce(active, F.lit(False)).alias("active"))


# ---------------------------------------------------------------------------------------------
# Column type inference
# ---------------------------------------------------------------------------------------------

NUMERIC_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"


def infer_column_types(df: DataFrame, skip: Sequence[str] = ("file_name", "sheet_row")) -> DataFrame:
    """Per text column: ``numeric`` when every non-blank value is a plain number, else
    ``timestamp`` when every one is an ISO date with optional time, else ``text``.  One pass
    over the data computes all counts."""
    cols = [c for c in df.columns if c not in skip]
    aggs = []
    for i, c in enumerate(cols):
        # Trimmed of any Unicode white space at the edges (a no-break space included).
        v = F.regexp_replace(F.col(f"`{c}`").cast("string"), r"^(?U)\s+|(?U)\s+$", "")
        v = F.when(v != "", v)
        is_ts = v.rlike(TIMESTAMP_PATTERN) & F.try_to_timestamp(v).isNotNull()
        aggs += [F.count(v).alias(f"v{i}"), F.count_if(v.rlike(NUMERIC_PATTERN)).alias(f"n{i}"),
                 F.count_if(is_ts).alias(f"t{i}")]
    counts = df.agg(*aggs)
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"v{i}").alias("n_values"), F.col(f"n{i}").alias("n_numeric"),
                 F.col(f"t{i}").alias("n_timestamp"))
        for i, c in enumerate(cols)
    ])).alias("s")).select("s.*")
    inferred = (
        F.when(F.col("n_values") == 0, "text")
        .when(F.col("n_numeric") == F.col("n_values"), "numeric")
        .when(F.col("n_timestamp") == F.col("n_values"), "timestamp")
        .otherwise("text")
    )
    return stacked.select("column_name", inferred.alias("inferred"), "n_values", "n_numeric", "n_timestamp")
