"""Plans that set prescribers beside the exclusion list, their payers and their peers."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from rxwatch.operators import oversight
from rxwatch.operators.providers import chosen_profiles
from rxwatch.plans import inputs
from rxwatch.plans import sql_fragments as sqlf

#: The year that the prescription lines cover.
YEAR = datetime(2017, 1, 1, tzinfo=UTC), datetime(2018, 1, 1, tzinfo=UTC)


def specialty_exclusion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return oversight.specialty_exclusion_rates(chosen_profiles(inputs.prescriptions(spark, data_dir)),
                                               inputs.exclusions(spark, data_dir))


def payment_nature_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return oversight.payment_nature_totals(chosen_profiles(inputs.prescriptions(spark, data_dir)),
                                           inputs.payments_by_nature(spark, data_dir), inputs.exclusions(spark, data_dir))


def prescribed_while_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    return oversight.prescribed_while_excluded(inputs.prescriptions(spark, data_dir),
                                               inputs.exclusion_details(spark, data_dir), *YEAR)


def recover_exclusion_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return oversight.recover_exclusion_ids(inputs.exclusion_details(spark, data_dir), inputs.provider_summary(spark, data_dir))


def opioid_peer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return oversight.opioid_peer_ranking(inputs.provider_summary(spark, data_dir), inputs.exclusions(spark, data_dir))


# Reference SQL (DuckDB, over views named like the source tables).
SPECIALTY_EXCLUSION_RATES_SQL = f"""WITH {sqlf.PROFILE}, {sqlf.LABELS}
  SELECT specialty, count(*) AS n_providers, count(l.npi) AS n_excluded, count(l.npi) / count(*) AS exclusion_rate
  FROM profile p LEFT JOIN labels l ON l.npi = p.npi GROUP BY specialty"""
PAYMENT_NATURE_TOTALS_SQL = f"""WITH {sqlf.PROFILE}, {sqlf.LABELS}
  SELECT p.npi, Nature_of_Payment_or_Transfer_of_Value AS nature,
    sum(Total_Amount_of_Payment_USDollars)::DOUBLE AS total_payment_sum, count(*) AS payment_count,
    coalesce(max(l.is_fraud), 0) AS is_fraud
  FROM profile p JOIN payments y ON Physician_First_Name = p.first_name AND Physician_Last_Name = p.last_name
    AND Recipient_City = p.city AND Recipient_State = p.state
  LEFT JOIN labels l ON l.npi = p.npi GROUP BY 1, 2"""
PRESCRIBED_WHILE_EXCLUDED_SQL = """WITH barred AS (
    SELECT NPI AS npi, min(EXCLDATE) AS excluded_since FROM exclusions
    WHERE NPI <> 0 AND EXCLDATE <= TIMESTAMPTZ '2017-01-01 00:00:00+00'
      AND (REINDATE IS NULL OR REINDATE >= TIMESTAMPTZ '2018-01-01 00:00:00+00') GROUP BY NPI)
  SELECT npi, any_value(excluded_since) AS excluded_since, coalesce(sum(total_drug_cost), 0)::DOUBLE AS total_drug_cost,
    coalesce(sum(total_claim_count), 0) AS total_claim_count
  FROM prescriptions JOIN barred USING (npi) GROUP BY npi"""
_PART = "nullif(upper(trim(regexp_replace({}, ' +', ' ', 'g'), ' ')), '')"
RECOVER_EXCLUSION_IDS_SQL = f"""WITH named AS (
    SELECT {_PART.format('coalesce(LASTNAME, BUSNAME)')} AS last_name, {_PART.format('FIRSTNAME')} AS first_name,
      {_PART.format('STATE')} AS state, count(*) AS exclusion_rows FROM exclusions WHERE NPI = 0 GROUP BY 1, 2, 3),
  bearers AS (
    SELECT {_PART.format('nppes_provider_last_org_name')} AS l, {_PART.format('nppes_provider_first_name')} AS f,
      {_PART.format('nppes_provider_state')} AS s, npi FROM provider_summary)
  SELECT last_name, first_name, state, any_value(exclusion_rows) AS exclusion_rows, count(l) AS candidates,
    CASE WHEN count(l) = 1 THEN min(npi) END AS npi
  FROM named LEFT JOIN bearers ON l = last_name AND s = state AND f IS NOT DISTINCT FROM first_name
  WHERE last_name IS NOT NULL AND state IS NOT NULL GROUP BY 1, 2, 3"""
OPIOID_PEER_RANKING_SQL = f"""WITH {sqlf.LABELS}, shares AS (
    SELECT npi, specialty_description AS specialty, coalesce(opioid_claim_count, 7) AS o, total_claim_count AS t,
      coalesce(opioid_claim_count, 7) / total_claim_count AS opioid_share
    FROM provider_summary WHERE total_claim_count > 0)
  SELECT s.npi, specialty, opioid_share, sum(o) OVER p / sum(t) OVER p AS specialty_share,
    100 * (rank() OVER (PARTITION BY specialty ORDER BY opioid_share) - 1) / count(*) OVER p AS peer_percentile,
    coalesce(l.is_fraud, 0) AS is_fraud
  FROM shares s LEFT JOIN labels l ON l.npi = s.npi WINDOW p AS (PARTITION BY specialty)"""
