"""Column vocabularies and declared types of the four sources and the model."""

from __future__ import annotations

# Prescriber-by-drug lines: source column -> declared type.
PRESCRIPTION_COLUMNS = {
    "npi": "bigint",
    "nppes_provider_last_org_name": "string",
    "nppes_provider_first_name": "string",
    "nppes_provider_city": "string",
    "nppes_provider_state": "string",
    "specialty_description": "string",
    "drug_name": "string",
    "generic_name": "string",
    "total_claim_count": "bigint",
    "total_day_supply": "bigint",
    "total_drug_cost": "decimal(18,2)",
}

# Industry payments: source column -> (canonical name, declared type).
PAYMENT_COLUMNS = {
    "Physician_First_Name": ("first_name", "string"),
    "Physician_Last_Name": ("last_name", "string"),
    "Recipient_City": ("city", "string"),
    "Recipient_State": ("state", "string"),
    "Total_Amount_of_Payment_USDollars": ("total_payment", "decimal(18,2)"),
}

# Payments with what they were for.
PAYMENTS_BY_NATURE = PAYMENT_COLUMNS | {"Nature_of_Payment_or_Transfer_of_Value": ("nature", "string")}

# Payments with who paid and when.
PAYMENTS_BY_PAYER = PAYMENT_COLUMNS | {
    "Applicable_Manufacturer_or_Applicable_GPO_Making_Payment_Name": ("payer", "string"),
    "Date_of_Payment": ("paid_at", "timestamp"),
}

# Exclusion list: source column -> (canonical name, declared type).
EXCLUSION_COLUMNS = {
    "NPI": ("npi", "bigint"),
    "EXCLTYPE": ("excltype", "string"),
}

# Exclusion list with names and dates: source column -> (canonical name, declared type).
EXCLUSION_DETAILS = {
    "NPI": ("npi", "bigint"),
    "LASTNAME": ("last_name", "string"),
    "FIRSTNAME": ("first_name", "string"),
    "BUSNAME": ("business_name", "string"),
    "STATE": ("state", "string"),
    "EXCLDATE": ("excluded_on", "timestamp"),
    "REINDATE": ("reinstated_on", "timestamp"),
}

# What a withheld count (1 to 10) is taken for.
SUPPRESSED_COUNT = 7

# The three published measures of a prescription line.
MEASURES = ("total_drug_cost", "total_claim_count", "total_day_supply")
STATS = ("sum", "mean", "max")
STAT_COLUMNS = tuple(f"{m}_{s}" for m in MEASURES for s in STATS)

# Profile fields in the order used to choose one profile per provider.
PROFILE_SOURCE = (
    "nppes_provider_city",
    "nppes_provider_state",
    "nppes_provider_last_org_name",
    "nppes_provider_first_name",
    "specialty_description",
)
PROFILE_NAMES = ("city", "state", "last_name", "first_name", "specialty")
NAME_KEYS = ("first_name", "last_name", "city", "state")

# Columns that are logged as log10(x + 1) to form base features.
LOGGED_COLUMNS = (
    "total_drug_cost_sum",
    "total_drug_cost_mean",
    "total_payment_sum",
    "total_drug_cost_max",
    "total_claim_count_sum",
    "total_claim_count_mean",
    "total_claim_count_max",
    "total_day_supply_sum",
    "total_day_supply_mean",
    "total_day_supply_max",
)
SPREAD_COLUMNS = ("claim_max_mean", "supply_max_mean", "drug_max_mean")
TEXT_COLUMNS = ("last_name", "specialty", "first_name", "city", "state")

# The fifteen model features, in model order.
MODEL_FEATURES = LOGGED_COLUMNS + SPREAD_COLUMNS + ("drug_sum", "spec_weight")

# Provider summary: the eleven clustering measures, in model order.
CLUSTER_FEATURES = (
    "total_claim_count",
    "total_drug_cost",
    "bene_count",
    "brand_claim_count",
    "generic_claim_count",
    "lis_claim_count",
    "opioid_claim_count",
    "la_opioid_claim_count",
    "antibiotic_claim_count",
    "antipsych_claim_count_ge65",
    "beneficiary_average_risk_score",
)
