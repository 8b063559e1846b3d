"""User dimension on small hand-built rows: roster role precedence and duplicates."""

from __future__ import annotations

from leadspark.plans import marts


def test_dim_users_roster_role_and_duplicates(spark):
    users = spark.createDataFrame(
        [("u1", "Ann", "a@x.com", True), ("u2", "Bo", None, False), ("u3", None, None, None)],
        "user_id string, name string, email string, is_active boolean",
    )
    roster = spark.createDataFrame(
        [("u1", "Setter"), ("u1", "setter"), ("u2", " "), (None, "closer"), ("u9", "closer")], "user_id string, role string"
    )
    got = {r["user_id"]: (r["role"], r["is_active"]) for r in marts.dim_users(users, roster).collect()}
    assert got == {"u1": ("setter", True), "u2": ("unknown", False), "u3": ("unknown", False)}
