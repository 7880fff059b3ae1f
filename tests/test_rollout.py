"""The projected price rollout equals its formula applied to the live base and the test's own reports."""

import pytest

from meterline.plans import expansion, pricing
from tests.conftest import data_dir


def test_rollout_applies_the_tested_changes(spark):
    location = data_dir("sf0.01")
    rows = {r["contract_tier"]: r for r in pricing.price_rollout_impact(spark, location).collect()}
    changes = {r["contract_tier"]: r for r in pricing.elasticity_intervals(spark, location).collect()}
    total = rows.pop("PORTFOLIO")
    assert set(rows) == {"Starter", "Growth", "Enterprise"}
    for tier, r in rows.items():
        price, seats = 1 + changes[tier]["price_change"], 1 + changes[tier]["quantity_change"]
        acv, cost = float(r["live_acv"]), float(r["live_acv"] - r["live_margin"])
        assert r["blanket_acv"] == pytest.approx(acv * price * seats)
        assert r["blanket_margin"] == pytest.approx(acv * price * seats - cost * seats)
        adopted = r["recommendation"].startswith("ADOPT")
        assert r["selective_acv"] == pytest.approx(r["blanket_acv"] if adopted else acv)
    for c in ("live_acv", "live_margin", "blanket_acv", "blanket_margin", "selective_acv", "selective_margin"):
        assert float(total[c]) == pytest.approx(float(sum(r[c] for r in rows.values())))
    assert (total["price_change"], total["recommendation"]) == (None, "see per-tier rows")
    live = expansion.live_contracts(spark, location).agg({"current_acv": "sum"}).first()[0]
    assert 0 < total["live_acv"] <= live
