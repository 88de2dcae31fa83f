"""E-signature callbacks: parse payloads of varying shape, fold contract statuses, keep a
status history and per-signer state, and reconcile local statuses with polled ones.

Document ids and event codes sit at different depths under different key spellings.  Scalar
keys are found with a case-insensitive pattern over the JSON text, whose first match is the
first key in depth-first document order; the signer arrays are walked by a small Arrow-batched
Python function because they are objects nested at any depth.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# Provider event codes: 1 finished, 2 viewed, 3 cancelled, 4 signed, 5 sent, 6 error; the three
# that move a contract map to concluded (8), cancelled (9) and signed (6).
STATUS_BY_CODE = {1: 8, 3: 9, 4: 6}
ERROR_CODE = 6
CANCELLED, CONCLUDED = 9, 8

_SCALAR = r'\s*:\s*(?:"(?!\s*")((?:[^"\\]|\\.)++)"|(-?[0-9]+(?:\.[0-9]+)?))'


def first_key_value(text: Column, keys: str) -> Column:
    """First non-empty scalar value of a key matching ``keys`` (a regex alternation, any case)
    at any depth of a JSON text."""
    pattern = r'(?i)"(?:' + keys + r')"' + _SCALAR
    as_text = F.regexp_extract(text, pattern, 1)
    as_num = F.regexp_extract(text, pattern, 2)
    unescaped = F.when(as_text.contains("\\"), F.from_json(F.concat(F.lit('["'), as_text, F.lit('"]')), "array<string>")[0]).otherwise(as_text)
    return F.when(as_text != "", F.trim(unescaped)).when(as_num != "", as_num)


def parse_event_time(c: Column) -> Column:
    v = F.trim(c)
    return F.coalesce(
        F.try_to_timestamp(v, F.lit("dd/MM/yyyy HH:mm:ss")),
        F.try_to_timestamp(v, F.lit("yyyy-MM-dd'T'HH:mm:ss")),
        F.try_to_timestamp(v, F.lit("yyyy-MM-dd HH:mm:ss")),
        F.try_to_timestamp(v),
    ).cast("timestamp_ntz")


def parse_events(events: DataFrame, items: DataFrame) -> DataFrame:
    """Document, event code, status class, event time and state of every callback, row by row
    (usable on a stream).  Callbacks without a known document go to the ``ERROR`` state."""
    parses = F.try_parse_json("payload").isNotNull()
    payload = F.when(parses, F.col("payload"))
    doc_id = F.trim("document_id")
    doc = F.coalesce(F.when(doc_id != "", doc_id), first_key_value(payload, "uuid"))
    code = first_key_value(payload, "type_post|tipo").try_cast("decimal(20,2)").try_cast("int")
    status = F.lit(None).cast("int")
    for event_code, status_code in STATUS_BY_CODE.items():
        status = F.when(code == event_code, F.lit(status_code)).otherwise(status)
    base = events.select(
        "event_id", doc.alias("doc"), code.alias("code"), status.alias("status_code"),
        F.coalesce(parse_event_time(F.col("event_time")), F.col("received_at")).alias("event_ts"),
        "received_at", payload.alias("_payload"),
    )
    known = items.where(F.col("sign_document_id").isNotNull()).select(
        F.upper(F.trim("sign_document_id")).alias("_doc_key"), F.lit(True).alias("_known")
    ).distinct()
    joined = base.join(known, F.upper("doc") == F.col("_doc_key"), "left")
    state = F.when(F.col("doc").isNotNull() & F.col("_known").isNotNull(), "OK").otherwise("ERROR")
    return joined.select(
        "event_id", "doc", F.col("code").cast("int"), F.col("status_code").cast("int"), "event_ts", state.alias("state"),
        "received_at", "_payload",
    )


def parse_webhooks(events: DataFrame, items: DataFrame) -> DataFrame:
    """``parse_events`` plus ``seq``: the order within the document by event time, receipt time
    and id, from 1 (null without a document)."""
    w = Window.partitionBy("doc").orderBy("event_ts", "received_at", "event_id")
    parsed = parse_events(events, items)
    return parsed.withColumn("seq", F.when(F.col("doc").isNotNull(), F.row_number().over(w)).cast("int"))


PARSE_COLUMNS = ("event_id", "doc", "code", "status_code", "event_ts", "state", "seq")


def running_status(parsed: DataFrame) -> DataFrame:
    """Adds ``running_status`` after each event of an ``OK`` document.  With the codes in use
    (6 signed, 8 concluded, 9 cancelled) the fold equals a running maximum, so it is a window
    expression and, for the stream, an order-independent aggregate."""
    ok = parsed.where(F.col("state") == "OK")
    w = Window.partitionBy("doc").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    return ok.withColumn("running_status", F.max("status_code").over(w))


def contract_status_batch(parsed: DataFrame) -> DataFrame:
    """Final status per document (null when no event had a code), event count, last event."""
    return parsed.where(F.col("state") == "OK").groupBy("doc").agg(
        F.max("status_code").alias("final_status"), F.count(F.lit(1)).alias("n_events"), F.max("event_ts").alias("last_event_ts")
    )


def status_history(parsed: DataFrame) -> DataFrame:
    """Appends an event when its (status code, running status) pair differs from the previous
    appended pair of the document; the first event always appends."""
    rs = running_status(parsed)
    w = Window.partitionBy("doc").orderBy("seq")
    prev_code, prev_run = F.lag("status_code").over(w), F.lag("running_status").over(w)
    first = F.row_number().over(w) == 1
    changed = first | ~(F.col("status_code").eqNullSafe(prev_code) & F.col("running_status").eqNullSafe(prev_run))
    appended = rs.withColumn("_append", changed).where(F.col("_append"))
    wh = Window.partitionBy("doc").orderBy("seq")
    return appended.select("doc", F.row_number().over(wh).cast("int").alias("hist_seq"), "event_id",
                           "status_code", F.col("running_status").cast("int"))


SIGNER_SCHEMA = ArrayType(StructType([
    StructField("email", StringType()), StructField("enviado_em", StringType()),
    StructField("visualizado_em", StringType()), StructField("assinado_em", StringType()),
]))
_SIGNER_KEYS = ("signers", "assinantes")


def _signer_arrays(node, found: list) -> None:
    if isinstance(node, dict):
        for k, v in node.items():
            if isinstance(k, str) and k.lower() in _SIGNER_KEYS and isinstance(v, list):
                found.extend(x for x in v if isinstance(x, dict))
            _signer_arrays(v, found)
    elif isinstance(node, list):
        for v in node:
            _signer_arrays(v, found)


def _field(d: dict, name: str):
    for k, v in d.items():
        if isinstance(k, str) and k.lower() == name and v is not None:
            return str(v)
    return None


@F.pandas_udf(SIGNER_SCHEMA)
def extract_signers(payload: pd.Series) -> pd.Series:
    """Every element of any array named ``signers`` or ``assinantes`` at any depth."""

    def one(text):
        if text is None or (isinstance(text, float) and pd.isna(text)):
            return []
        try:
            doc = json.loads(text)
        except (ValueError, TypeError):
            return []
        found: list = []
        _signer_arrays(doc, found)
        return [
            {"email": _field(s, "email"), "enviado_em": _field(s, "enviado_em"),
             "visualizado_em": _field(s, "visualizado_em"), "assinado_em": _field(s, "assinado_em")}
            for s in found
        ]

    return payload.map(one)


def _signer_time(c: Column) -> Column:
    return F.try_to_timestamp(F.trim(c), F.lit("yyyy-MM-dd HH:mm:ss")).cast("timestamp_ntz")


def _seconds_between(later: str, earlier: str) -> Column:
    return (F.unix_micros(F.col(later).cast("timestamp")) - F.unix_micros(F.col(earlier).cast("timestamp"))) / 1_000_000


def signer_state(parsed: DataFrame) -> DataFrame:
    """One row per document and signer e-mail with sticky flags, first send and view, last
    signature, seconds to view and sign, and a status."""
    rows = parsed.where(F.col("doc").isNotNull()).select(
        "doc", "code", F.explode(extract_signers("_payload")).alias("s")
    )
    signers = rows.select(
        "doc", "code", F.lower(F.trim("s.email")).alias("email"), _signer_time(F.col("s.enviado_em")).alias("sent"),
        _signer_time(F.col("s.visualizado_em")).alias("viewed"), _signer_time(F.col("s.assinado_em")).alias("signed"),
        F.col("s.visualizado_em").isNotNull().alias("_v"), F.col("s.assinado_em").isNotNull().alias("_s"),
    ).where(F.col("email").isNotNull() & (F.col("email") != ""))
    per = signers.groupBy("doc", "email").agg(
        F.min("sent").alias("sent_at"), F.min("viewed").alias("viewed_at"), F.max("signed").alias("signed_at"),
        F.max("_v").alias("viewed"), F.max("_s").alias("signed"), F.max(F.coalesce(F.col("code") == ERROR_CODE, F.lit(False))).alias("error"),
    )
    status = F.when(F.col("signed"), "signed").when(F.col("viewed"), "viewed").when(F.col("error"), "error").otherwise("pending")
    return per.select(
        "doc", "email", "sent_at", "viewed_at", "signed_at", "viewed", "signed", "error",
        F.floor(_seconds_between("viewed_at", "sent_at")).cast("long").alias("secs_to_view"),
        F.floor(_seconds_between("signed_at", "sent_at")).cast("long").alias("secs_to_sign"),
        status.alias("status"),
    )


# Provider status codes polled from the signature service, mapped to local contract codes; code 7
# keeps the local value.
POLLED_TO_LOCAL = {1: 3, 2: 5, 3: 6, 4: 8, 5: 8, 6: 9}
FINAL_LOCAL = (8, 9)


def reconcile_status(local: DataFrame, polled: DataFrame, key: str = "contract_id") -> DataFrame:
    """Polled statuses are authoritative and may move a status back, except from concluded (8)
    or cancelled (9); an unmapped code or a null keeps the local value."""
    mapped = F.lit(None).cast("int")
    for code, value in POLLED_TO_LOCAL.items():
        mapped = F.when(F.col("provider_code") == code, F.lit(value)).otherwise(mapped)
    p = polled.select(key, mapped.alias("_polled"))
    j = local.join(p, key, "left")
    new = F.when(F.col("status_code").isin(*FINAL_LOCAL), F.col("status_code")).otherwise(
        F.coalesce(F.col("_polled"), F.col("status_code"))
    )
    return j.select(
        key, F.col("status_code").alias("local_status"), F.col("_polled").alias("polled_status"), new.alias("status_code"),
        (~new.eqNullSafe(F.col("status_code"))).alias("changed"),
    )
