"""Plans for the split, drug tests, drug features and the model feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxwatch.operators import drugs as drug_ops
from rxwatch.operators import features as feat_ops
from rxwatch.operators import labels as label_ops
from rxwatch.operators import providers as prov_ops
from rxwatch.operators.exclusions import exclusion_labels
from rxwatch.operators.feature_tables import build_feature_tables
from rxwatch.plans import inputs
from rxwatch.plans import sql_fragments as sqlf


def _sources(spark: SparkSession, data_dir: str):
    return (inputs.prescriptions(spark, data_dir), inputs.payments(spark, data_dir),
            inputs.exclusions(spark, data_dir))


def feature_tables(spark: SparkSession, data_dir: str):
    return build_feature_tables(*_sources(spark, data_dir))


def train_valid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = feat_ops.provider_labels(inputs.prescriptions(spark, data_dir),
                                      inputs.exclusions(spark, data_dir))
    return feat_ops.train_valid_split(labels)


def split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.split_counts(inputs.prescriptions(spark, data_dir), inputs.exclusions(spark, data_dir))


def train_drug_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.train_drug_facts(inputs.prescriptions(spark, data_dir), inputs.exclusions(spark, data_dir))


def labeled_drug_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.labeled_drug_facts(inputs.prescriptions(spark, data_dir),
                                       inputs.exclusions(spark, data_dir))


def distinct_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_ops.distinct_drugs(train_drug_facts(spark, data_dir))


def drug_label_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_ops.drug_label_groups(train_drug_facts(spark, data_dir))


def drugs_in_both_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_ops.drugs_in_both_classes(train_drug_facts(spark, data_dir))


def drug_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_ops.drug_ttests(train_drug_facts(spark, data_dir))


def significant_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_ops.significant_drugs(drug_ttests(spark, data_dir))


def drug_drilldown(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    return drug_ops.drug_drilldown(significant_drugs(spark, data_dir),
                                   labeled_drug_facts(spark, data_dir), n)


def first_drug_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_ops.first_drug_value(prov_ops.drug_facts(inputs.prescriptions(spark, data_dir)))


def selected_drug_values(spark: SparkSession, data_dir: str) -> DataFrame:
    # The pair table is small and read twice (line filter, value join); compute it once.
    significant = significant_drugs(spark, data_dir).checkpoint()
    facts = drug_ops.facts_of_selected_drugs(prov_ops.drug_facts(inputs.prescriptions(spark, data_dir)),
                                             significant)
    return drug_ops.selected_drug_values(drug_ops.first_drug_value(facts), significant)


def _provider_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.prescriptions(spark, data_dir).select("npi").distinct()


def drug_feature_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_ops.drug_feature_pivot(selected_drug_values(spark, data_dir), _provider_ids(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    # The quartile search scans the selected values several times; cut their lineage once.
    return drug_ops.describe_features(selected_drug_values(spark, data_dir).checkpoint())


def drug_summary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return drug_ops.drug_summary_features(selected_drug_values(spark, data_dir),
                                          _provider_ids(spark, data_dir))


def _profiles_with_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    profiles = prov_ops.chosen_profiles(inputs.prescriptions(spark, data_dir))
    return (profiles.join(exclusion_labels(inputs.exclusions(spark, data_dir)), "npi", "left")
            .withColumn("is_fraud", F.coalesce(F.col("is_fraud"), F.lit(0))))


def specialty_fraud_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.specialty_fraud_counts(_profiles_with_labels(spark, data_dir))


def specialty_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    labeled = _profiles_with_labels(spark, data_dir)
    return feat_ops.specialty_weight(labeled, feat_ops.specialty_fraud_counts(labeled))


def _labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_ops.labeled_providers(*_sources(spark, data_dir))


def log_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.log_features(_labeled(spark, data_dir))


def spread_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.spread_features(_labeled(spark, data_dir))


def model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.model_frame(_labeled(spark, data_dir))


def provider_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_tables(spark, data_dir).features


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return feat_ops.class_weights(provider_features(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    # Two passes (means, then centred sums) read the checkpointed feature table.
    return feat_ops.correlation_matrix(provider_features(spark, data_dir).checkpoint())


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    feats = provider_features(spark, data_dir).checkpoint()
    return feat_ops.standard_scale(feats)


# Reference SQL (DuckDB, over views named like the source tables).
_W = "WITH "
_BASE = ",".join([sqlf.LABELS, sqlf.FACTS, sqlf.TRAIN_FACTS])
TRAIN_VALID_SPLIT_SQL = (_W + sqlf.LABELS + f""" SELECT n.npi, {sqlf.SPLIT.replace('npi', 'n.npi')} AS split,
  coalesce(l.is_fraud, 0) AS is_fraud FROM (SELECT DISTINCT npi FROM prescriptions) n
  LEFT JOIN labels l ON l.npi = n.npi""")
SPLIT_COUNTS_SQL = (_W + sqlf.LABELS + f""", per AS (SELECT npi, count(*) AS lines FROM prescriptions GROUP BY npi)
  SELECT {sqlf.SPLIT.replace('npi', 'p.npi')} AS split, count(*) AS providers,
    count(*) FILTER (WHERE l.is_fraud = 1) AS positives, sum(p.lines) AS fact_rows,
    coalesce(sum(p.lines) FILTER (WHERE l.is_fraud = 1), 0) AS positive_fact_rows
  FROM per p LEFT JOIN labels l ON l.npi = p.npi GROUP BY 1""")
TRAIN_DRUG_FACTS_SQL = _W + _BASE + " SELECT * FROM train_facts"
LABELED_DRUG_FACTS_SQL = _W + sqlf.LABELS + "," + sqlf.FACTS + " SELECT * FROM facts"
DISTINCT_DRUGS_SQL = (_W + _BASE + " SELECT drug_name, count(*) AS n_rows FROM train_facts"
                      " WHERE drug_name IS NOT NULL GROUP BY drug_name")
DRUG_LABEL_GROUPS_SQL = (_W + _BASE + " SELECT drug_name, is_fraud, count(*) AS n_rows FROM train_facts"
                         " WHERE drug_name IS NOT NULL GROUP BY 1, 2")
DRUGS_IN_BOTH_CLASSES_SQL = (_W + _BASE + """ SELECT drug_name, count(*) FILTER (WHERE is_fraud = 0) AS n0,
  count(*) FILTER (WHERE is_fraud = 1) AS n1 FROM train_facts WHERE drug_name IS NOT NULL
  GROUP BY drug_name HAVING n0 > 0 AND n1 > 0""")
DRUG_TTESTS_SQL = _W + _BASE + "," + sqlf.TTESTS + " SELECT * FROM ttests"
SIGNIFICANT_DRUGS_SQL = _W + _BASE + "," + sqlf.TTESTS + "," + sqlf.SIGNIFICANT + " SELECT * FROM significant"
DRUG_DRILLDOWN_SQL = (_W + _BASE + "," + sqlf.TTESTS + "," + sqlf.SIGNIFICANT + """,
  pick AS (SELECT drug_name FROM (SELECT drug_name, row_number() OVER (ORDER BY drug_name, measure) - 1 AS pos
           FROM significant) x WHERE pos = 100)
  SELECT f.* FROM facts f WHERE f.drug_name IN (SELECT drug_name FROM pick)""")
FIRST_DRUG_VALUE_SQL = _W + sqlf.FIRST_VALUE + " SELECT * FROM first_value"
SELECTED_DRUG_VALUES_SQL = (_W + ",".join([_BASE, sqlf.TTESTS, sqlf.SIGNIFICANT, sqlf.FIRST_VALUE, sqlf.SELECTED])
                            + " SELECT * FROM selected")
DRUG_SUMMARY_FEATURES_SQL = (_W + ",".join([_BASE, sqlf.TTESTS, sqlf.SIGNIFICANT, sqlf.FIRST_VALUE,
                                            sqlf.SELECTED, sqlf.DRUG_SUMMARY]) + " SELECT * FROM drug_summary")
DESCRIBE_FEATURES_SQL = (_W + ",".join([_BASE, sqlf.TTESTS, sqlf.SIGNIFICANT, sqlf.FIRST_VALUE, sqlf.SELECTED])
                         + """ SELECT feature, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std,
    min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50,
    quantile_cont(value, 0.75) AS q75, max(value) AS max
  FROM selected WHERE value IS NOT NULL GROUP BY feature""")
_LABELED = ",".join([sqlf.PROFILE, sqlf.STATS, sqlf.TOTALS, sqlf.LABELS, sqlf.LABELED])
SPECIALTY_FRAUD_COUNTS_SQL = _W + _LABELED + "," + sqlf.SPEC_COUNTS + " SELECT * FROM spec_counts"
SPECIALTY_WEIGHT_SQL = (_W + _LABELED + "," + sqlf.SPEC_COUNTS + "," + sqlf.SPEC_WEIGHT
                        + " SELECT * FROM spec_weight")
LOG_FEATURES_SQL = (_W + _LABELED + " SELECT npi, "
                    + ", ".join(f"{sqlf.log1p10(c)} AS {c}" for c in sqlf.LOGGED) + " FROM labeled")
SPREAD_FEATURES_SQL = (_W + _LABELED + " SELECT npi, "
                       + ", ".join(f"{sqlf.log1p10(mx)} - {sqlf.log1p10(mn)} AS {name}"
                                   for name, mx, mn in sqlf.SPREADS) + " FROM labeled")
MODEL_FRAME_SQL = (_W + _LABELED + " SELECT npi, "
                   + ", ".join(f"coalesce({c}, 'NA') AS {c}" for c in
                               ("last_name", "specialty", "first_name", "city", "state")) + ", "
                   + ", ".join(f"coalesce({sqlf.log1p10(c)}, 0) AS {c}" for c in sqlf.LOGGED) + ", "
                   + ", ".join(f"coalesce({sqlf.log1p10(mx)} - {sqlf.log1p10(mn)}, 0) AS {name}"
                               for name, mx, mn in sqlf.SPREADS) + ", is_fraud FROM labeled")
PROVIDER_FEATURES_SQL = _W + sqlf.FEATURE_CHAIN + " SELECT * FROM features"
CLASS_WEIGHTS_SQL = (_W + sqlf.FEATURE_CHAIN + """ SELECT npi, is_fraud,
  CASE WHEN is_fraud = 1 THEN 2000.0 ELSE 1.0 END AS weight FROM features WHERE split = 'train'""")
_CORR_COLUMNS = [*sqlf.MODEL_FEATURES, "is_fraud"]
CORRELATION_MATRIX_SQL = (_W + sqlf.FEATURE_CHAIN + ", corr_train AS (SELECT * FROM features WHERE split = 'train') "
                          + " UNION ALL ".join(
                              f"SELECT '{a}' AS column_a, '{b}' AS column_b, CASE WHEN var_pop({a}) > 0 AND "
                              f"var_pop({b}) > 0 THEN greatest(-1.0, least(1.0, corr({a}, {b}))) END AS r "
                              f"FROM corr_train WHERE {a} IS NOT NULL AND {b} IS NOT NULL"
                              for a in _CORR_COLUMNS for b in _CORR_COLUMNS))
STANDARD_SCALE_SQL = (_W + sqlf.FEATURE_CHAIN + ", st AS (SELECT "
                      + ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in sqlf.MODEL_FEATURES)
                      + " FROM features WHERE split = 'train') SELECT f.npi, f.split, f.is_fraud, "
                      + ", ".join(f"(f.{c} - st.m_{c}) / CASE WHEN st.s_{c} = 0 OR st.s_{c} IS NULL THEN 1 ELSE st.s_{c} END AS {c}"
                                  for c in sqlf.MODEL_FEATURES) + " FROM features f, st")
