"""Incremental loads: what later runs read, write and leave alone."""

import datetime as dt
import tempfile
from collections import defaultdict
from siteledger.plans import markets
from siteledger.sources.merge import latest_version
from siteledger.sources.tables import Tables


def months_before(day, n):
    at = day.year * 12 + day.month - 1 - n
    return dt.date(at // 12, at % 12 + 1, 1)


def test_macro_refresh_leaves_older_months_alone(spark, sf0001):
    target = tempfile.mkdtemp(prefix="macro-")
    got = {(r.series_id, r.month): r for r in markets.macro_series_refresh(spark, sf0001, target_dir=target).collect()}
    series, kept = defaultdict(list), {}
    for r in Tables(spark, sf0001).econ_series.collect():
        if r.series_id in ("433", "189", "24364", "24363", "21082", "21083"):
            series[r.series_id].append(r)
    for run in (dt.date(2024, 6, 15), dt.date(2026, 12, 15)):
        for name, rows in series.items():
            held = [m for s, m in kept if s == name]
            start = max(filter(None, [dt.date(run.year - 6, 1, 1), held and months_before(max(held), 13)]))
            newest = {}
            for r in rows:
                if r.loaded_at < dt.datetime.combine(run, dt.time()) and r.day >= months_before(start, 12):
                    # Of loads at the same time the greater value counts.
                    rank = (r.loaded_at, r.value is not None, r.value or 0)
                    newest[r.day] = max(newest.get(r.day, rank), rank)
            values = [(day, float(v)) for day, (_, known, v) in sorted(newest.items()) if known]
            for i, (day, value) in enumerate(values):
                if day >= start:
                    last = [v for _, v in values[i - 11 : i + 1]] if i >= 11 else None
                    before = values[i - 12][1] if i >= 12 else None
                    if name in ("433", "189"):
                        change = last and 1.0
                        for v in last or ():
                            change *= 1 + v / 100
                        change = last and (change - 1) * 100
                    else:
                        change = before and ((value / before - 1) * 100 if name.startswith("24") else value - before)
                    kept[name, day] = (value, last and sum(last) / 12, change, run)
    assert got.keys() == kept.keys()
    for key, (value, mean, change, run) in kept.items():
        r = got[key]
        assert float(r.value) == value and r.written_on == run
        for a, b in ((r.mean_12, mean), (r.change_12, change)):
            assert (a is None) == (b is None) and (a is None or abs(a - b) < 1e-6), key
    assert latest_version(spark, f"{target}/refreshes").count() == 12
