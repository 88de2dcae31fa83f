from siteledger.operators.permissions import effective_permissions
from siteledger.sources.merge import insert_if_absent, merge_upsert


def test_merge_keeps_rows_whose_first_key_is_null(spark):
    schema = "a string, b string, v int"
    target = spark.createDataFrame([(None, "x", 1), ("k", "x", 1)], schema)
    source = spark.createDataFrame([(None, "x", 2), (None, "y", 3)], schema)
    got = {(r.a, r.b): (r.v, r._action) for r in merge_upsert(target, source, ["a", "b"]).collect()}
    assert got == {(None, "x"): (2, "update"), (None, "y"): (3, "insert"), ("k", "x"): (1, "keep")}
    assert [r.b for r in insert_if_absent(target, source, ["a", "b"]).collect()] == ["y"]


def test_revoked_full_admin_gives_nothing(spark):
    # Made-up users and grants.
    users = spark.createDataFrame([(1, "boss", True), (2, "boss", True)], "user_id long, role string, active boolean")
    roles = spark.createDataFrame([("boss", "ADMIN_TUDO")], "role string, permission string")
    revoked = spark.createDataFrame([(2, "ADMIN_TUDO", "revoke", None, True)], "user_id long, permission string, kind string, expires_at timestamp_ntz, active boolean")
    catalog = spark.createDataFrame([("read",), ("write",)], "permission string")
    got = effective_permissions(users, roles, revoked, catalog, "2026-01-01")
    assert {(r.user_id, r.permission) for r in got.collect()} == {(1, "ADMIN_TUDO"), (1, "read"), (1, "write")}
