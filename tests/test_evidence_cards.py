"""Evidence cards equal a brute-force pandas computation over the kept alerts."""

from __future__ import annotations

import pandas as pd
import pytest
from bastion.plans import jobs


def top(group: pd.DataFrame, col: str, k: int, first_seen: bool = False):
    g = group[group[col].notna()].groupby(col).agg(n=("row_ord", "size"), first=("row_ord", "min"))
    g = g.reset_index()
    g = g.sort_values(["first"]) if first_seen else g.sort_values(["n", "first"], ascending=[False, True])
    return list(zip(g[col], g["n"]))[:k]


def brute_force_cards(spark, tables_dir):
    kept = jobs.kept_alerts(jobs.Tables(spark, tables_dir)).select(
        "row_ord", "src_ip", "threat_type", "description", "url", "severity").toPandas()
    kept = kept[kept["src_ip"].notna()]
    out = {}
    for ip, g in kept.groupby("src_ip"):
        sev = g.assign(severity=g["severity"].fillna("?"))
        out[ip] = {
            "attack_count": len(g),
            "unique_threats": g["threat_type"].dropna().nunique(),
            "threat_types": top(g, "threat_type", 8),
            "severity_levels": top(sev, "severity", 1_000),
            "sample_descriptions": [v for v, _ in top(g, "description", 5, first_seen=True)],
            "top_urls": top(g, "url", 5),
        }
    return out


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_cards_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    want = brute_force_cards(spark, tables_dir)
    got = {}
    for r in jobs.evidence_cards(spark, tables_dir).collect():
        got[r.src_ip] = {
            "attack_count": r.attack_count,
            "unique_threats": r.unique_threats,
            "threat_types": [(v.value, v.n) for v in r.threat_types],
            "severity_levels": [(v.value, v.n) for v in r.severity_levels],
            "sample_descriptions": list(r.sample_descriptions),
            "top_urls": [(v.value, v.n) for v in r.top_urls],
        }
    assert got.keys() == want.keys()
    for ip in want:
        assert got[ip] == want[ip], ip
