"""The JSON pricing rulebook: rate card per tier and the scalar business rules.

The rulebook table holds one JSON document per version. The tier table is
flattened on the Spark side with ``from_json`` and ``explode``; the scalar rules
(experiment window, approval bands, margin floor, expansion weights) are read once
from the single latest document into a frozen :class:`Rules` object, since they
parameterise expressions rather than being data to join.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIER_JSON = T.StructType(
    [
        T.StructField("rank", T.ShortType()),
        T.StructField("annual_list_price_per_seat", T.DecimalType(12, 2)),
        T.StructField("annual_cost_to_serve_per_seat", T.DecimalType(12, 2)),
        T.StructField(
            "entitlements",
            T.StructType(
                [
                    T.StructField("included_seats", T.IntegerType()),
                    T.StructField("included_api_calls", T.LongType()),
                    T.StructField("included_storage_gb", T.DecimalType(12, 2)),
                ]
            ),
        ),
        T.StructField("elasticity_coefficient", T.DecimalType(6, 3)),
        T.StructField("test_list_uplift_pct", T.DecimalType(6, 4)),
        T.StructField(
            "discount",
            T.StructType(
                [
                    T.StructField("control_mean_pct", T.DecimalType(6, 4)),
                    T.StructField("test_mean_pct", T.DecimalType(6, 4)),
                    T.StructField("cap_pct", T.DecimalType(6, 4)),
                ]
            ),
        ),
        T.StructField("expansion_win_rate", T.DecimalType(6, 4)),
        T.StructField("annual_churn_rate", T.DecimalType(6, 4)),
    ]
)

BAND_JSON = T.StructType([T.StructField("min", T.LongType()), T.StructField("max", T.LongType())])

DOC_JSON = T.StructType(
    [
        T.StructField("tiers", T.MapType(T.StringType(), TIER_JSON)),
        T.StructField(
            "expansion_rules",
            T.StructType([T.StructField("capacity_threshold_pct", T.DecimalType(6, 4))]),
        ),
        T.StructField(
            "segmentation",
            T.StructType([T.StructField("employee_bands", T.MapType(T.StringType(), BAND_JSON))]),
        ),
    ]
)

# Columns of the published rate card, in their documented order.
TIER_ENTITLEMENT_COLUMNS = [
    "contract_tier",
    "tier_rank",
    "annual_list_price_per_seat",
    "annual_cost_per_seat",
    "included_seats",
    "included_api_calls",
    "included_storage_gb",
    "elasticity_coefficient",
    "test_list_uplift_pct",
    "capacity_threshold_pct",
    "target_gross_margin_pct",
]

DEFAULT_CAPACITY_THRESHOLD = Decimal("0.85")


def latest_document(rulebook: DataFrame) -> DataFrame:
    """The one rulebook row with the latest ``effective_from`` (ties: highest version)."""
    return rulebook.groupBy().agg(F.expr("max_by(doc, struct(effective_from, version)) AS doc"))


def tier_table(rulebook: DataFrame) -> DataFrame:
    """Every per-tier rulebook value, one row per tier.

    Its size is bounded by a single JSON document, so joins may broadcast it.
    """
    doc = latest_document(rulebook).select(F.from_json("doc", DOC_JSON).alias("d"))
    tiers = doc.selectExpr(
        "explode(d.tiers) AS (contract_tier, t)",
        "d.expansion_rules.capacity_threshold_pct AS threshold",
        "d.segmentation.employee_bands AS bands",
    )
    return tiers.selectExpr(
        "contract_tier",
        "t.rank AS tier_rank",
        "t.annual_list_price_per_seat AS annual_list_price_per_seat",
        "t.annual_cost_to_serve_per_seat AS annual_cost_per_seat",
        "t.entitlements.included_seats AS included_seats",
        "t.entitlements.included_api_calls AS included_api_calls",
        "t.entitlements.included_storage_gb AS included_storage_gb",
        "t.elasticity_coefficient AS elasticity_coefficient",
        "t.test_list_uplift_pct AS test_list_uplift_pct",
        f"coalesce(threshold, CAST({DEFAULT_CAPACITY_THRESHOLD} AS DECIMAL(6,4))) AS capacity_threshold_pct",
        "CAST(round(1 - try_divide(t.annual_cost_to_serve_per_seat, t.annual_list_price_per_seat), 4) AS DECIMAL(6,4))"
        " AS target_gross_margin_pct",
        "t.discount.control_mean_pct AS control_discount_pct",
        "t.discount.test_mean_pct AS test_discount_pct",
        "t.discount.cap_pct AS discount_cap_pct",
        "t.expansion_win_rate AS expansion_win_rate",
        "t.annual_churn_rate AS annual_churn_rate",
        "element_at(bands, contract_tier).min AS band_min",
        "element_at(bands, contract_tier).max AS band_max",
    )


def tier_entitlements(rulebook: DataFrame) -> DataFrame:
    """The rate card: one row per rulebook tier with pools, elasticity and target margin."""
    return tier_table(rulebook).select(*TIER_ENTITLEMENT_COLUMNS)


@dataclass(frozen=True)
class ApprovalBand:
    max_discount: Decimal
    approver: str


@dataclass(frozen=True)
class Rules:
    """Scalar business rules of one rulebook version."""

    experiment_start: str
    experiment_end: str
    eligible_deal_types: tuple[str, ...]
    approval_bands: tuple[ApprovalBand, ...]
    floor_margin: Decimal
    capacity_threshold: Decimal
    sustained_months: int
    seat_weight: Decimal
    api_weight: Decimal
    storage_weight: Decimal
    data_window_start: str
    tier_names: tuple[str, ...]


def parse_rules(doc: str) -> Rules:
    d = json.loads(doc, parse_float=Decimal)
    exp = d.get("experiment", {})
    gov = d.get("discount_governance", {})
    rules = d.get("expansion_rules", {})
    weights = rules.get("readiness_index_weights", {})
    bands = sorted(
        (ApprovalBand(Decimal(str(b["max_discount_pct"])), b["approver"]) for b in gov.get("approval_bands", [])),
        key=lambda b: b.max_discount,
    )
    tiers = d.get("tiers", {})
    return Rules(
        experiment_start=exp.get("window_start"),
        experiment_end=exp.get("window_end"),
        eligible_deal_types=tuple(exp.get("eligible_deal_types", [])),
        approval_bands=tuple(bands),
        floor_margin=Decimal(str(gov.get("floor_margin_pct", "0.45"))),
        capacity_threshold=Decimal(str(rules.get("capacity_threshold_pct", DEFAULT_CAPACITY_THRESHOLD))),
        sustained_months=int(rules.get("sustained_months_required", 2)),
        seat_weight=Decimal(str(weights.get("seat_utilization", "0.45"))),
        api_weight=Decimal(str(weights.get("api_utilization", "0.30"))),
        storage_weight=Decimal(str(weights.get("storage_utilization", "0.25"))),
        data_window_start=d.get("calendar", {}).get("data_window_start"),
        tier_names=tuple(sorted(tiers, key=lambda k: tiers[k].get("rank", 0))),
    )


def read_rules(rulebook: DataFrame) -> Rules:
    """Parse the latest rulebook document; one small row is brought to the Spark driver."""
    row = latest_document(rulebook).first()
    if row is None or row["doc"] is None:
        raise ValueError("the rulebook table holds no document")
    return parse_rules(row["doc"])
