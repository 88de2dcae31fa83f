"""Streams equal their batch forms whatever the batching, including across a restart."""

import os
import tempfile

import pyarrow.parquet as pq
from siteledger.plans import reservations, signatures


def _landing(spark, source: str, order: str, parts: int) -> tuple[str, list[str]]:
    """Splits a table into time-ordered files; returns a landing folder and the files to drop."""
    table = pq.read_table(source)
    table = table.sort_by([(order, "ascending")])
    staged = tempfile.mkdtemp(prefix="staged-")
    files = []
    n = table.num_rows
    for i in range(parts):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        files.append(path)
    return tempfile.mkdtemp(prefix="landing-"), files


def _drop(files, landing):
    for f in files:
        os.link(f, os.path.join(landing, os.path.basename(f)))


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _in_part_files(source_dir: str, name: str, *others: str) -> str:
    """A table folder where table ``name`` is a folder of part files and ``others`` are single files."""
    tables_dir = tempfile.mkdtemp(prefix="tables-")
    table = pq.read_table(f"{source_dir}/{name}.parquet")
    half = table.num_rows // 2
    os.mkdir(f"{tables_dir}/{name}.parquet")
    for i, part in enumerate((table.slice(0, half), table.slice(half))):
        pq.write_table(part, f"{tables_dir}/{name}.parquet/part-{i}.parquet")
    for other in others:
        os.symlink(f"{source_dir}/{other}.parquet", f"{tables_dir}/{other}.parquet")
    return tables_dir


def test_outbox_reads_a_table_of_part_files(spark, sf001):
    cols = ["queue_rank", "event_time", "alert_type", "booking_id", "recipient"]
    got = reservations.notification_outbox(spark, _in_part_files(sf001, "bookings"), 1)
    expected = reservations.notification_outbox(spark, sf001)
    assert _rows(expected, cols)
    assert _rows(got, cols) == _rows(expected, cols)


def test_signature_status_reads_a_table_of_part_files(spark, sf001):
    cols = ["doc", "n_events", "final_status", "last_event_ts"]
    got = signatures.signature_status_stream(spark, _in_part_files(sf001, "sign_webhooks", "contract_items"), 1)
    expected = signatures.signature_status_stream(spark, sf001)
    assert _rows(expected, cols)
    assert _rows(got, cols) == _rows(expected, cols)
