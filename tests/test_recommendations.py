"""Recommendation normalisation and verdict merging equal plain-Python versions."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from bastion.plans import jobs

ALIASES = {"ip": ["ip", "src_ip"], "recommendation": ["recommendation", "advice_zh"],
           "final_score": ["final_score", "score_zh"], "base_score": ["base_score"],
           "history_score": ["history_score"], "attack_count": ["attack_count_zh"],
           "threat_types": ["main_threats_zh", "threat_types_zh"], "severity": ["max_severity_zh"],
           "attack_chain": ["attack_chain_zh"], "sample_urls": ["sample_url_zh"],
           "historical_occurrences": ["history_count_zh"],
           "recommendation_reasons": ["recommendation_reasons"], "source_report": ["source_report"],
           "already_blacklisted": ["in_blacklist_zh"], "blocked_this_run": ["blocked_this_run"]}


def first_filled(row, names):
    for name in names:
        value = row.get(name)
        if value is not None and value.strip():
            return value.strip()
    return None


def clip(value):
    return value[:500] + "..." if len(value) > 500 else value


def normalized(row):
    f = {field: first_filled(row, names) for field, names in ALIASES.items()}
    if f["base_score"] is None:
        f["base_score"] = f["final_score"]
    f["already_blacklisted"] = (f["already_blacklisted"] or "false").lower()
    f["blocked_this_run"] = (f["blocked_this_run"] or "false").lower()
    parts = [row[c].strip() for c in ("sample_desc_zh", "payload_risk_zh")
             if row.get(c) is not None and row[c].strip()]
    f["evidence_summary"] = clip(" | ".join(parts))
    if f["sample_urls"] is not None:
        f["sample_urls"] = clip(f["sample_urls"])
    return {k: "" if v is None else v for k, v in f.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_normalized_fields(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = pq.read_table(os.path.join(tables_dir, "advice_export.parquet")).to_pylist()
    want = {r["row_no"]: normalized(r) for r in rows}
    got = {r.row_no: {k: r[k] for k in ALIASES.keys() | {"evidence_summary"}}
           for r in jobs.normalize_recommendations(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_last_high_verdict_wins_else_existing_else_first(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    entries = {r.ip: ("blacklist", None) for r in jobs.blacklist_scan(spark, tables_dir).collect()}
    for v in sorted(jobs.resolve_verdicts(spark, tables_dir).collect(), key=lambda r: r.verdict_no):
        if v.ip is None or not v.ip.strip() or v.ip.startswith("unknown("):
            continue
        if v.ip not in entries or v.risk == "high":
            entries[v.ip] = ("verdict", v)
    got = {r.ip: r for r in jobs.merge_verdicts(spark, tables_dir).collect()}
    assert got.keys() == entries.keys()
    for ip, (origin, v) in entries.items():
        assert got[ip].origin == origin
        if v is not None:
            assert v.reason in got[ip].reason and v.risk in got[ip].reason
            assert f"{int(round(v.confidence * 100))}%" in got[ip].reason
