"""Plans for provider roll-ups, payment linkage and exclusion labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxwatch.operators import exclusions as excl_ops
from rxwatch.operators import labels as label_ops
from rxwatch.operators import ordering
from rxwatch.operators import payments as pay_ops
from rxwatch.operators import providers as prov_ops
from rxwatch.plans import inputs
from rxwatch.plans import sql_fragments as sqlf
from rxwatch.session import work_path
from rxwatch.sources.tables import write_table


def drug_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prov_ops.drug_facts(inputs.prescriptions(spark, data_dir))


def provider_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prov_ops.provider_profiles(inputs.prescriptions(spark, data_dir))


def provider_drug_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prov_ops.provider_drug_stats(inputs.prescriptions(spark, data_dir))


def providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return prov_ops.providers(inputs.prescriptions(spark, data_dir))


def specialty_drug_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return prov_ops.specialty_drug_stats(inputs.prescriptions(spark, data_dir))


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return prov_ops.profile_conflicts(inputs.prescriptions(spark, data_dir))


def payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_ops.payment_totals(inputs.payments(spark, data_dir))


def normalized_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_ops.payment_totals(inputs.payments(spark, data_dir), normalize_keys=True)


def ranked_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return pay_ops.ranked_payments(pay_ops.payment_totals(inputs.payments(spark, data_dir)))


def _linked(spark: SparkSession, data_dir: str, normalize: bool) -> DataFrame:
    profiles = prov_ops.chosen_profiles(inputs.prescriptions(spark, data_dir))
    totals = pay_ops.payment_totals(inputs.payments(spark, data_dir), normalize_keys=normalize)
    return (pay_ops.link_payments(profiles, totals, normalize_keys=normalize)
            .select("npi", "first_name", "last_name", "city", "state", "specialty",
                    "total_payment_sum"))


def link_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _linked(spark, data_dir, normalize=False)


def link_payments_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return _linked(spark, data_dir, normalize=True)


def namesake_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = prov_ops.chosen_profiles(inputs.prescriptions(spark, data_dir))
    return pay_ops.namesake_collisions(profiles, pay_ops.payment_totals(inputs.payments(spark, data_dir)))


def payment_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = prov_ops.chosen_profiles(inputs.prescriptions(spark, data_dir))
    return pay_ops.payment_match_report(profiles, inputs.payments(spark, data_dir))


def valid_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return excl_ops.valid_exclusions(inputs.exclusions(spark, data_dir))


def exclusion_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return excl_ops.exclusion_labels(inputs.exclusions(spark, data_dir))


def repeated_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return excl_ops.repeated_exclusions(inputs.exclusions(spark, data_dir),
                                        inputs.prescriptions(spark, data_dir))


def build_labeled_providers(spark: SparkSession, data_dir: str, output_path: str,
                            normalize_keys: bool = False, fmt: str | None = None) -> DataFrame:
    """Compute the labeled provider table from sources of format ``fmt`` (found out if not given), overwrite ``output_path`` with it, read it back."""
    table = label_ops.labeled_providers(inputs.prescriptions(spark, data_dir, fmt),
                                        inputs.payments(spark, data_dir, fmt),
                                        inputs.exclusions(spark, data_dir, fmt),
                                        normalize_keys=normalize_keys)
    write_table(table, output_path)
    return spark.read.parquet(output_path)


def labeled_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_labeled_providers(spark, data_dir, work_path(spark, "labeled_providers"))


def labeled_providers_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_ops.labeled_providers_fanout(inputs.prescriptions(spark, data_dir),
                                              inputs.payments(spark, data_dir),
                                              inputs.exclusions(spark, data_dir))


def preview(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first five labeled providers by id: a quick look at the final table."""
    return ordering.preview(labeled_providers(spark, data_dir), ["npi"], n)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    unfilled = label_ops.labeled_providers(inputs.prescriptions(spark, data_dir),
                                           inputs.payments(spark, data_dir),
                                           inputs.exclusions(spark, data_dir), fill=False)
    return label_ops.null_profile(unfilled)


# Reference SQL (DuckDB, over views named like the source tables).
_W = "WITH "
DRUG_FACTS_SQL = """SELECT npi, drug_name, generic_name, total_drug_cost, total_claim_count, total_day_supply,
  specialty_description AS specialty FROM prescriptions"""
PROVIDER_PROFILES_SQL = """SELECT DISTINCT npi, nppes_provider_city AS city, nppes_provider_state AS state,
  nppes_provider_last_org_name AS last_name, nppes_provider_first_name AS first_name,
  specialty_description AS specialty FROM prescriptions"""
PROVIDER_DRUG_STATS_SQL = _W + sqlf.STATS + " SELECT * FROM stats"
PROVIDERS_SQL = (_W + sqlf.STATS + "," + sqlf.PROFILE +
                 " SELECT s.*, p.first_name, p.last_name, p.city, p.state, p.specialty"
                 " FROM stats s JOIN profile p ON p.npi = s.npi")
SPECIALTY_DRUG_STATS_SQL = f"""SELECT specialty_description AS specialty, {sqlf.measure_stats('s')}
  FROM prescriptions WHERE specialty_description IS NOT NULL GROUP BY specialty_description"""
PROFILE_CONFLICTS_SQL = """SELECT npi, count(*) AS n_profiles, sum(n) AS n_rows FROM (
  SELECT npi, count(*) AS n FROM prescriptions
  GROUP BY npi, nppes_provider_city, nppes_provider_state, nppes_provider_last_org_name,
           nppes_provider_first_name, specialty_description) x
  GROUP BY npi HAVING count(*) > 1"""
PAYMENT_TOTALS_SQL = _W + sqlf.TOTALS + " SELECT * FROM totals"
NORMALIZED_PAYMENT_TOTALS_SQL = _W + sqlf.UPPER_TOTALS + " SELECT * FROM utotals"
RANKED_PAYMENTS_SQL = _W + sqlf.TOTALS + """ SELECT * FROM (
  SELECT row_number() OVER (ORDER BY total_payment_sum DESC, last_name, first_name, city, state) AS rank,
         first_name, last_name, city, state, total_payment_sum FROM totals) r WHERE rank <= 100"""
LINK_PAYMENTS_SQL = (_W + sqlf.PROFILE + "," + sqlf.TOTALS + """
  SELECT p.npi, p.first_name, p.last_name, p.city, p.state, p.specialty, t.total_payment_sum
  FROM profile p LEFT JOIN totals t ON t.first_name = p.first_name AND t.last_name = p.last_name
    AND t.city = p.city AND t.state = p.state""")
LINK_PAYMENTS_NORMALIZED_SQL = (_W + sqlf.PROFILE + "," + sqlf.UPPER_TOTALS + """
  SELECT p.npi, p.first_name, p.last_name, p.city, p.state, p.specialty, t.total_payment_sum
  FROM profile p LEFT JOIN utotals t ON t.first_name = upper(p.first_name) AND t.last_name = upper(p.last_name)
    AND t.city = upper(p.city) AND t.state = upper(p.state)""")
NAMESAKE_COLLISIONS_SQL = (_W + sqlf.PROFILE + "," + sqlf.TOTALS + """
  SELECT k.first_name, k.last_name, k.city, k.state, k.n_providers, t.total_payment_sum FROM (
    SELECT first_name, last_name, city, state, count(*) AS n_providers FROM profile
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
    GROUP BY 1, 2, 3, 4 HAVING count(*) >= 2) k
  LEFT JOIN totals t ON t.first_name = k.first_name AND t.last_name = k.last_name
    AND t.city = k.city AND t.state = k.state""")
PAYMENT_MATCH_REPORT_SQL = (_W + sqlf.PROFILE + "," + sqlf.TOTALS + "," + sqlf.UPPER_TOTALS + """,
  pk AS (SELECT DISTINCT first_name, last_name, city, state FROM profile),
  upk AS (SELECT DISTINCT upper(first_name) AS first_name, upper(last_name) AS last_name,
          upper(city) AS city, upper(state) AS state FROM profile),
  e AS (SELECT t.*, pk.first_name IS NOT NULL AS hit FROM totals t LEFT JOIN pk
        ON pk.first_name = t.first_name AND pk.last_name = t.last_name AND pk.city = t.city AND pk.state = t.state),
  u AS (SELECT t.*, upk.first_name IS NOT NULL AS hit FROM utotals t LEFT JOIN upk
        ON upk.first_name = t.first_name AND upk.last_name = t.last_name AND upk.city = t.city AND upk.state = t.state)
  SELECT (SELECT count(*) FROM payments) AS payment_rows,
         (SELECT count(*) FROM payments WHERE """ + sqlf.KEYED + """) AS keyed_rows,
         (SELECT count(*) FROM e) AS exact_keys,
         (SELECT count(*) FROM e WHERE hit) AS exact_keys_matched,
         (SELECT coalesce(sum(total_payment_sum), 0) FROM e WHERE hit) AS exact_amount_matched,
         (SELECT count(*) FROM u) AS upper_keys,
         (SELECT count(*) FROM u WHERE hit) AS upper_keys_matched,
         (SELECT coalesce(sum(total_payment_sum), 0) FROM u WHERE hit) AS upper_amount_matched""")
VALID_EXCLUSIONS_SQL = "SELECT NPI AS npi, EXCLTYPE AS excltype FROM exclusions WHERE NPI <> 0"
EXCLUSION_LABELS_SQL = _W + sqlf.LABELS + " SELECT npi, is_fraud FROM labels"
REPEATED_EXCLUSIONS_SQL = """SELECT NPI AS npi, count(*) AS n_rows, count(DISTINCT EXCLTYPE) AS n_types,
  NPI IN (SELECT npi FROM prescriptions) AS prescriber
  FROM exclusions WHERE NPI <> 0 GROUP BY NPI HAVING count(*) > 1"""
LABELED_PROVIDERS_SQL = (_W + ",".join([sqlf.PROFILE, sqlf.STATS, sqlf.TOTALS, sqlf.LABELS, sqlf.LABELED])
                         + " SELECT * FROM labeled")
LABELED_PROVIDERS_FANOUT_SQL = (_W + ",".join([sqlf.STATS, sqlf.TOTALS]) + """,
  profiles AS (SELECT DISTINCT npi, nppes_provider_city AS city, nppes_provider_state AS state,
    nppes_provider_last_org_name AS last_name, nppes_provider_first_name AS first_name,
    specialty_description AS specialty FROM prescriptions),
  listed AS (SELECT NPI AS npi FROM exclusions WHERE NPI <> 0)
  SELECT s.npi, """ + ", ".join(f"coalesce(s.{c}, 0) AS {c}" for c in sqlf.STAT_NAMES) + """,
    p.first_name, p.last_name, p.city, p.state, p.specialty,
    coalesce(t.total_payment_sum, 0) AS total_payment_sum, CASE WHEN x.npi IS NULL THEN 0 ELSE 1 END AS is_fraud
  FROM stats s JOIN profiles p ON p.npi = s.npi
  LEFT JOIN totals t ON t.first_name = p.first_name AND t.last_name = p.last_name AND t.city = p.city AND t.state = p.state
  LEFT JOIN listed x ON x.npi = s.npi""")
PREVIEW_SQL = LABELED_PROVIDERS_SQL + " ORDER BY npi NULLS FIRST LIMIT 5"
NULL_PROFILE_SQL = (_W + ",".join([sqlf.PROFILE, sqlf.STATS, sqlf.TOTALS, sqlf.LABELS]) + """,
  raw AS (SELECT s.*, p.first_name, p.last_name, p.city, p.state, p.specialty, t.total_payment_sum, l.is_fraud
    FROM stats s JOIN profile p ON p.npi = s.npi
    LEFT JOIN totals t ON t.first_name = p.first_name AND t.last_name = p.last_name AND t.city = p.city AND t.state = p.state
    LEFT JOIN labels l ON l.npi = s.npi)
  SELECT * FROM (UNPIVOT (SELECT """ + ", ".join(
    f"count(*) - count({c}) AS {c}" for c in ["npi", *sqlf.STAT_NAMES, "first_name", "last_name", "city",
                                               "state", "specialty", "total_payment_sum", "is_fraud"])
    + """ FROM raw) ON COLUMNS(*) INTO NAME "column" VALUE null_count)""")
