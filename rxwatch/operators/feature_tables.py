"""Composition of the provider feature table from the three sources.

The labeled provider table feeds the specialty counts and the final join. It
is one row per provider, far smaller than the prescription lines it is
aggregated from, so it is checkpointed once (written to the shared checkpoint
folder) and every branch reads that copy instead of re-aggregating the lines.
The remaining steps stay lazy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from rxwatch.operators import drugs, features, labels, providers


@dataclass
class FeatureTables:
    labeled: DataFrame
    train_facts: DataFrame
    ttests: DataFrame
    significant: DataFrame
    selected_values: DataFrame
    drug_summary: DataFrame  # providers with at least one selected drug value
    specialty_counts: DataFrame
    specialty_weights: DataFrame
    features: DataFrame


def build_feature_tables(prescriptions: DataFrame, payments: DataFrame, exclusions: DataFrame,
                         alpha: float = drugs.ALPHA, materialize: bool = True) -> FeatureTables:
    labeled = labels.labeled_providers(prescriptions, payments, exclusions)
    if materialize:
        labeled = labeled.checkpoint()
    train_facts = features.train_drug_facts(prescriptions, exclusions)
    ttests = drugs.drug_ttests(train_facts)
    significant = drugs.significant_drugs(ttests, alpha)
    if materialize:
        # At most three rows per drug, read twice (line filter, value join).
        significant = significant.checkpoint()
    first_values = drugs.first_drug_value(
        drugs.facts_of_selected_drugs(providers.drug_facts(prescriptions), significant))
    selected = drugs.selected_drug_values(first_values, significant)
    summary = drugs.drug_value_summary(selected)
    counts = features.specialty_fraud_counts(labeled)
    weights = features.specialty_weight(labeled, counts)
    table = features.assemble_features(labeled, summary, counts)
    return FeatureTables(labeled, train_facts, ttests, significant, selected, summary, counts,
                         weights, table)
