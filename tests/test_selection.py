"""Choosing block targets from a normalised recommendations table."""

from __future__ import annotations

from bastion.operators import selection

FIELDS = selection.NORMALIZED_FIELDS


def recs(spark, rows):
    """Rows of (ip, recommendation, final_score, already_blacklisted); other fields blank."""
    data = []
    for i, (ip, tier, score, listed) in enumerate(rows, start=1):
        values = {f: "" for f in FIELDS}
        values.update(ip=ip, recommendation=tier, final_score=str(score),
                      already_blacklisted=listed, blocked_this_run="false")
        data.append((i, *[values[f] for f in FIELDS]))
    schema = "row_no bigint, " + ", ".join(f"{f} string" for f in FIELDS)
    return spark.createDataFrame(data, schema)


def allow(spark, ips):
    return spark.createDataFrame([(ip,) for ip in ips], "ip string")


def reasons(df):
    return {(r.ip, r.skip_reason) for r in df.collect()}


def test_skip_reasons(spark):
    df = recs(spark, [("1.1.1.1", "立即封禁", 90, "false"), ("2.2.2.2", "建议封禁", 60, "false"),
                      ("3.3.3.3", "持续监控", 80, "false"), ("4.4.4.4", "立即封禁", 95, "false"),
                      ("5.5.5.5", "立即封禁", 95, "true")])
    got = reasons(selection.select_targets(df, allow(spark, ["4.4.4.4"])))
    assert got == {("1.1.1.1", ""), ("2.2.2.2", ""), ("3.3.3.3", "recommendation_not_blocked"),
                   ("4.4.4.4", "whitelisted"), ("5.5.5.5", "already_blacklisted")}


def test_score_boundary(spark):
    df = recs(spark, [("1.1.1.1", "立即封禁", 44, "false"), ("2.2.2.2", "建议封禁", 45, "false")])
    got = reasons(selection.select_targets(df, allow(spark, [])))
    assert got == {("1.1.1.1", "below_min_final_score"), ("2.2.2.2", "")}


def test_target_cap_keeps_first_rows(spark):
    df = recs(spark, [(f"9.9.9.{i}", "立即封禁", 90, "false") for i in range(1, 8)])
    sel = selection.select_targets(df, allow(spark, []), max_targets=3)
    chosen = sorted(r.row_no for r in sel.filter("selected").collect())
    assert chosen == [1, 2, 3]
    assert {r.skip_reason for r in sel.filter("not selected").collect()} == {"max_targets_exceeded"}
    plan = selection.block_plan(sel).collect()[0]
    assert plan.n_targets == 3 and plan.targets == ["9.9.9.1", "9.9.9.2", "9.9.9.3"]


def test_empty_selection_is_refused(spark):
    df = recs(spark, [("3.3.3.3", "持续监控", 80, "false")])
    plan = selection.block_plan(selection.select_targets(df, allow(spark, []))).collect()[0]
    assert (plan.n_targets, plan.status, plan.reason) == (0, "refused", "no_targets")


def test_block_entries_trim_drop_blanks_and_repeats(spark):
    plan = spark.createDataFrame([([" 1.2.3.4 ", "", "bad.example.com", "1.2.3.4"],)],
                                 "targets array<string>")
    rows = selection.block_entries(plan).orderBy("seq").collect()
    assert [(r.seq, r.url) for r in rows] == [(1, "1.2.3.4"), (2, "bad.example.com")]
