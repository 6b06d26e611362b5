"""Governed reads: grants, masks and tag-based column hiding."""

import pytest

from quayside.operators import governance
from quayside.plans import governance_reports as gr
from quayside.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_rows


@pytest.mark.parametrize("func,sql", [
    (gr.governed_customer_read_report, gr.GOVERNED_CUSTOMER_READ_SQL),
    (gr.governed_customer_preview_report, gr.GOVERNED_CUSTOMER_PREVIEW_SQL),
])
def test_matches_duckdb(spark, mid_dir, func, sql):
    assert_same_rows(func(spark, mid_dir), duck_rows(mid_dir, sql))


def test_user_without_grants_is_refused(spark, small_dir):
    grants = read_table(spark, small_dir, "access_grants")
    masks = read_table(spark, small_dir, "mask_policies")
    nobody = governance.UserPolicy("nobody")
    dim = read_table(spark, small_dir, "raw_customers")
    with pytest.raises(governance.AccessDenied):
        governance.governed_read(dim, "retail_star", "dim_customer", nobody, masks)
    policies = governance.resolve_policies(grants)
    assert all(p.user in governance.users(grants) for p in policies.values())


def test_mask_applies_before_caller_filter(spark, small_dir):
    grants = read_table(spark, small_dir, "access_grants")
    masks = read_table(spark, small_dir, "mask_policies")
    dim = read_table(spark, small_dir, "raw_customers").select("customer_id", "email")
    analyst = next(p for p in governance.resolve_policies(grants).values()
                   if governance.column_masks(governance.table_masks(masks, "dim_customer"),
                                              p.roles))
    view = governance.governed_read(dim, "retail_star", "dim_customer", analyst, masks)
    real = dim.where("email IS NOT NULL").first()["email"]
    assert view.where(view.email == real).count() == 0
    assert view.select("email").distinct().count() == 1


def test_visible_columns_follow_tags(spark, mid_dir):
    rows = gr.governed_visible_columns_report(spark, mid_dir).collect()
    seen = {(r.user_name, r.table_name, r.column_name): r.position for r in rows}
    grants = read_table(spark, mid_dir, "access_grants")
    tags = read_table(spark, mid_dir, "column_tags")
    for user, policy in governance.resolve_policies(grants).items():
        for table, raw in gr.TAGGED_SOURCES.items():
            cols = read_table(spark, mid_dir, raw).columns
            want = governance.visible_columns(cols, governance.effective_tags(tags)[table],
                                              policy.tags)
            got = [c for c in cols if (user, table, c) in seen]
            assert got == want
            for c in got:
                assert seen[(user, table, c)] == cols.index(c) + 1
    # an analyst-style user sees customers but not the email column
    assert any(t == "customers" for (_, t, _) in seen)
    for (user, table, col) in seen:
        if table in ("customers", "dim_customer") and col == "email":
            assert "data_sensitivity=PII" in governance.resolve_policies(grants)[user].tags


def test_one_pass_reads_equal_per_user_reads(spark, mid_dir):
    grants = read_table(spark, mid_dir, "access_grants")
    masks = read_table(spark, mid_dir, "mask_policies")
    dim = gr._dim_customer(spark, mid_dir)
    policies = list(governance.resolve_policies(grants).values())
    together = governance.governed_reads(dim, "retail_star", "dim_customer", policies, masks)
    one_by_one = []
    for p in policies:
        try:
            view = governance.governed_read(dim, "retail_star", "dim_customer", p, masks)
        except governance.AccessDenied:
            continue
        one_by_one += [(p.user, *r) for r in view.collect()]
    assert sorted(map(tuple, together.collect()), key=str) == sorted(one_by_one, key=str)
    nobody = governance.governed_reads(dim, "retail_star", "dim_customer",
                                       [governance.UserPolicy("nobody")], masks)
    assert nobody.count() == 0 and nobody.columns[0] == "user_name"
