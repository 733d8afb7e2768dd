"""Shared DuckDB fragments for the reference SQL of the plans.

The reference SQL restates what a query returns over the source tables
(registered as views named prescriptions, payments, exclusions and
provider_summary) in plain SQL, so tests can compare the Spark plans with an
independent engine. Each fragment is a named common table expression.
"""

# The chosen profile per provider: the smallest (city, state, last, first,
# specialty), nulls first, strings by code point.
PROFILE = """
profile AS (
  SELECT npi, city, state, last_name, first_name, specialty FROM (
    SELECT npi, nppes_provider_city AS city, nppes_provider_state AS state,
           nppes_provider_last_org_name AS last_name, nppes_provider_first_name AS first_name,
           specialty_description AS specialty,
           row_number() OVER (PARTITION BY npi ORDER BY nppes_provider_city ASC NULLS FIRST,
             nppes_provider_state ASC NULLS FIRST, nppes_provider_last_org_name ASC NULLS FIRST,
             nppes_provider_first_name ASC NULLS FIRST, specialty_description ASC NULLS FIRST) AS rn
    FROM prescriptions) p
  WHERE rn = 1)"""


def measure_stats(group: str) -> str:
    """Sum (0 when empty), mean and max of the three measures, as doubles."""
    parts = []
    for m in ("total_drug_cost", "total_claim_count", "total_day_supply"):
        parts.append(f"coalesce(sum({m})::DOUBLE, 0) AS {m}_sum")
        parts.append(f"CASE WHEN count({m}) > 0 THEN sum({m})::DOUBLE / count({m}) END AS {m}_mean")
        parts.append(f"max({m})::DOUBLE AS {m}_max")
    return ",\n    ".join(parts)


STATS = f"""
stats AS (
  SELECT npi,
    {measure_stats('npi')}
  FROM prescriptions GROUP BY npi)"""

KEYED = ("Physician_First_Name IS NOT NULL AND Physician_Last_Name IS NOT NULL "
         "AND Recipient_City IS NOT NULL AND Recipient_State IS NOT NULL")

TOTALS = f"""
totals AS (
  SELECT Physician_First_Name AS first_name, Physician_Last_Name AS last_name,
         Recipient_City AS city, Recipient_State AS state,
         sum(Total_Amount_of_Payment_USDollars)::DOUBLE AS total_payment_sum,
         count(*) AS payment_count
  FROM payments WHERE {KEYED} GROUP BY 1, 2, 3, 4)"""

UPPER_TOTALS = f"""
utotals AS (
  SELECT upper(Physician_First_Name) AS first_name, upper(Physician_Last_Name) AS last_name,
         upper(Recipient_City) AS city, upper(Recipient_State) AS state,
         sum(Total_Amount_of_Payment_USDollars)::DOUBLE AS total_payment_sum,
         count(*) AS payment_count
  FROM payments WHERE {KEYED} GROUP BY 1, 2, 3, 4)"""

LABELS = """
labels AS (SELECT DISTINCT NPI AS npi, 1 AS is_fraud FROM exclusions WHERE NPI <> 0)"""

SPLIT = "CASE WHEN substr(md5('42:' || CAST(npi AS VARCHAR)), 1, 8) < '4ccccccd' THEN 'valid' ELSE 'train' END"

STAT_NAMES = [f"{m}_{s}" for m in ("total_drug_cost", "total_claim_count", "total_day_supply")
              for s in ("sum", "mean", "max")]

LABELED = f"""
labeled AS (
  SELECT s.npi, {', '.join(f'coalesce(s.{c}, 0) AS {c}' for c in STAT_NAMES)},
         p.first_name, p.last_name, p.city, p.state, p.specialty,
         coalesce(t.total_payment_sum, 0) AS total_payment_sum, coalesce(l.is_fraud, 0) AS is_fraud
  FROM stats s JOIN profile p ON p.npi = s.npi
  LEFT JOIN totals t ON t.first_name = p.first_name AND t.last_name = p.last_name
                     AND t.city = p.city AND t.state = p.state
  LEFT JOIN labels l ON l.npi = s.npi)"""

FACTS = """
facts AS (
  SELECT f.npi, f.drug_name, f.generic_name, f.total_drug_cost, f.total_claim_count,
         f.total_day_supply, f.specialty_description AS specialty, coalesce(l.is_fraud, 0) AS is_fraud
  FROM prescriptions f LEFT JOIN labels l ON l.npi = f.npi)"""

TRAIN_FACTS = f"""
train_facts AS (SELECT * FROM facts WHERE {SPLIT} = 'train')"""

# Two-sided Student t p-value for integer degrees of freedom (Abramowitz and
# Stegun 26.7.3-26.7.4), theta = atan(|t| / sqrt(nu)).
T_TEST_P = """least(greatest(1 - (nu % 2) * 2 * atan(abs(t_stat) / sqrt(nu)) / pi()
  - sin(atan(abs(t_stat) / sqrt(nu))) / sqrt(pi()) * coalesce(list_sum(list_transform(
      range(nu % 2, nu - 1, 2),
      lambda j: exp(lgamma((j + 1) / 2) - lgamma(j / 2 + 1) + j * ln(cos(atan(abs(t_stat) / sqrt(nu))))))), 0),
  0), 1)"""

TTESTS = f"""
long AS (
  SELECT drug_name, is_fraud, 'total_drug_cost' AS measure, total_drug_cost::DOUBLE AS v FROM train_facts WHERE drug_name IS NOT NULL
  UNION ALL SELECT drug_name, is_fraud, 'total_claim_count', total_claim_count::DOUBLE FROM train_facts WHERE drug_name IS NOT NULL
  UNION ALL SELECT drug_name, is_fraud, 'total_day_supply', total_day_supply::DOUBLE FROM train_facts WHERE drug_name IS NOT NULL),
g AS (
  SELECT drug_name, measure,
    count(*) FILTER (WHERE is_fraud = 0) AS n0, count(*) FILTER (WHERE is_fraud = 1) AS n1,
    count(v) FILTER (WHERE is_fraud = 0) AS c0, count(v) FILTER (WHERE is_fraud = 1) AS c1,
    avg(v) FILTER (WHERE is_fraud = 0) AS mean0, avg(v) FILTER (WHERE is_fraud = 1) AS mean1,
    var_samp(v) FILTER (WHERE is_fraud = 0) AS v0, var_samp(v) FILTER (WHERE is_fraud = 1) AS v1
  FROM long GROUP BY 1, 2),
t AS (
  SELECT *, n0 + n1 - 2 AS nu, ((n0 - 1) * v0 + (n1 - 1) * v1) / (n0 + n1 - 2) AS s2,
         (c0 = n0 AND c1 = n1) AS complete
  FROM g WHERE n0 > 2 AND n1 > 2),
t2 AS (
  SELECT *, CASE WHEN complete AND s2 > 0 THEN (mean0 - mean1) / sqrt(s2 * (1.0 / n0 + 1.0 / n1)) END AS t_stat
  FROM t),
ttests AS (
  SELECT drug_name, measure, n0, n1, mean0, mean1, t_stat,
    CASE WHEN NOT complete THEN NULL
         WHEN s2 = 0 THEN CASE WHEN mean0 = mean1 THEN NULL ELSE 0.0 END
         ELSE {T_TEST_P} END AS p_value
  FROM t2)"""

SIGNIFICANT = """
significant AS (
  SELECT drug_name, measure, p_value, drug_name || '_' || measure AS feature
  FROM ttests WHERE p_value IS NOT NULL AND p_value <= 0.05)"""

FIRST_VALUE = """
first_value AS (
  SELECT npi, drug_name, generic_name, total_drug_cost, total_claim_count, total_day_supply FROM (
    SELECT *, row_number() OVER (PARTITION BY npi, drug_name ORDER BY generic_name ASC NULLS FIRST,
      total_drug_cost ASC NULLS FIRST, total_claim_count ASC NULLS FIRST, total_day_supply ASC NULLS FIRST) AS rn
    FROM prescriptions WHERE drug_name IS NOT NULL) x
  WHERE rn = 1)"""

SELECTED = """
selected AS (
  SELECT f.npi, s.feature,
    CASE s.measure WHEN 'total_drug_cost' THEN f.total_drug_cost::DOUBLE
                   WHEN 'total_claim_count' THEN f.total_claim_count::DOUBLE
                   ELSE f.total_day_supply::DOUBLE END AS value
  FROM first_value f JOIN significant s ON s.drug_name = f.drug_name)"""

DRUG_SUMMARY = """
drug_summary AS (
  SELECT n.npi,
    CASE WHEN a.m > -1 THEN log10(a.m + 1) END AS drug_mean,
    coalesce(CASE WHEN a.s > -1 THEN log10(a.s + 1) END, 0) AS drug_sum,
    a.v AS drug_variance
  FROM (SELECT DISTINCT npi FROM prescriptions) n
  LEFT JOIN (SELECT npi, avg(value) AS m, sum(value) AS s, var_samp(value) AS v
             FROM selected WHERE value IS NOT NULL GROUP BY npi) a ON a.npi = n.npi)"""

SPEC_COUNTS = f"""
spec_counts AS (
  SELECT specialty, count(*) AS n_positive FROM labeled
  WHERE is_fraud = 1 AND {SPLIT} = 'train' GROUP BY specialty)"""

SPEC_WEIGHT = """
spec_weight AS (
  SELECT l.npi, coalesce(c.n_positive, 0) AS spec_weight
  FROM labeled l LEFT JOIN spec_counts c ON c.specialty IS NOT DISTINCT FROM l.specialty)"""


def log1p10(expr: str) -> str:
    return f"CASE WHEN ({expr}) > -1 THEN log10(({expr}) + 1) END"


LOGGED = ["total_drug_cost_sum", "total_drug_cost_mean", "total_payment_sum", "total_drug_cost_max",
          "total_claim_count_sum", "total_claim_count_mean", "total_claim_count_max",
          "total_day_supply_sum", "total_day_supply_mean", "total_day_supply_max"]
SPREADS = [("claim_max_mean", "total_claim_count_max", "total_claim_count_mean"),
           ("supply_max_mean", "total_day_supply_max", "total_day_supply_mean"),
           ("drug_max_mean", "total_drug_cost_max", "total_drug_cost_mean")]

FEATURES = f"""
features AS (
  SELECT l.npi, {SPLIT.replace('npi', 'l.npi')} AS split, l.is_fraud,
    {', '.join(f'coalesce({log1p10("l." + c)}, 0) AS {c}' for c in LOGGED)},
    {', '.join(f'coalesce({log1p10("l." + mx)} - {log1p10("l." + mn)}, 0) AS {name}' for name, mx, mn in SPREADS)},
    coalesce(d.drug_sum, 0) AS drug_sum, coalesce(w.spec_weight, 0)::DOUBLE AS spec_weight
  FROM labeled l LEFT JOIN drug_summary d ON d.npi = l.npi LEFT JOIN spec_weight w ON w.npi = l.npi)"""

MODEL_FEATURES = LOGGED + [name for name, _, _ in SPREADS] + ["drug_sum", "spec_weight"]

FEATURE_CHAIN = ",".join([PROFILE, STATS, TOTALS, LABELS, LABELED, FACTS, TRAIN_FACTS, TTESTS,
                          SIGNIFICANT, FIRST_VALUE, SELECTED, DRUG_SUMMARY, SPEC_COUNTS, SPEC_WEIGHT,
                          FEATURES])
