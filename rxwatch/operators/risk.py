"""Risk models that are fitted once, saved, and later used on providers they have never seen.

A classifier alone cannot score a new provider: its features rest on drug pairs,
specialty counts and scaling that were learned from labels and training rows.
``RiskModel`` keeps these with the classifier. Scoring reads the saved state and
the new providers' own lines and payments; no provider's score depends on the
others scored with it.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxwatch.functions.columns import split_of
from rxwatch.operators import drugs, features, labels, models
from rxwatch.operators.boosting import BoostedTrees
from rxwatch.operators.forest import Forest
from rxwatch.operators.payments import link_payments, payment_totals
from rxwatch.operators.providers import drug_facts, providers
from rxwatch.schemas import MODEL_FEATURES


@dataclass(frozen=True)
class LearnedFeatures:
    """What the features need besides a provider's own rows."""

    drug_pairs: DataFrame  # drug_name, measure, feature: at most three rows per drug
    specialty_counts: DataFrame  # specialty, n_positive
    scaling: features.StandardScaleModel

    def transform(self, prescriptions: DataFrame, profiles: DataFrame) -> DataFrame:
        """The fifteen scaled features of the providers in ``profiles`` (labeled provider columns)."""
        return self.scaling.transform(unscaled(prescriptions, profiles, self.drug_pairs, self.specialty_counts))


def unscaled(prescriptions: DataFrame, profiles: DataFrame, drug_pairs: DataFrame, specialty_counts: DataFrame) -> DataFrame:
    lines = drugs.facts_of_selected_drugs(drug_facts(prescriptions), drug_pairs)
    values = drugs.selected_drug_values(drugs.first_drug_value(lines), drug_pairs)
    return features.assemble_features(profiles, drugs.drug_value_summary(values), specialty_counts)


def learn_features(prescriptions: DataFrame, labeled: DataFrame, exclusions: DataFrame,
                   fitting: Column) -> tuple[LearnedFeatures, DataFrame]:
    """Features learned from the providers for which ``fitting`` (a condition on npi) holds, and the scaled table.

    The table has all providers of ``labeled``; its ``split`` is 'train' for fitting providers and 'valid' for
    the others, so every fitting function of ``rxwatch.operators.models`` reads the former only.
    """
    facts = features.labeled_drug_facts(prescriptions.where(fitting), exclusions)
    pairs = drugs.significant_drugs(drugs.drug_ttests(facts)).select("drug_name", "measure", "feature").checkpoint()
    counts = features.excluded_per_specialty(labeled.where(fitting)).checkpoint()
    table = unscaled(prescriptions, labeled, pairs, counts).withColumn(
        "split", F.when(fitting, "train").otherwise("valid")).checkpoint()
    learned = LearnedFeatures(pairs, counts, features.fit_standard_scale(table))
    return learned, learned.scaling.transform(table)


#: Settings to compare, by model and name of the setting.
CANDIDATES = {
    ("logistic_regression", "C=100000"): {"lr_inverse_regularization": 1e5},
    ("logistic_regression", "C=1"): {"lr_inverse_regularization": 1.0},
    ("gaussian_nb", "default"): {},
    ("random_forest", "depth=10"): {"forest_depth": 10},
    ("random_forest", "depth=5"): {"forest_depth": 5},
    ("gradient_boosting", "depth=6"): {"boosting_depth": 6},
    ("gradient_boosting", "depth=3"): {"boosting_depth": 3},
}


def fit_classifier(name: str, scaled: DataFrame, train: DataFrame, settings: models.ModelSettings):
    """The classifier called ``name``, fitted on the rows of ``scaled`` in split 'train'; ``train`` has them as vectors."""
    if name == "gaussian_nb":
        return models.fit_gaussian_nb(scaled, settings=settings)
    fit = {"logistic_regression": models.fit_logistic_regression, "random_forest": models.fit_random_forest,
           "gradient_boosting": models.fit_gradient_boosting}[name]
    return fit(train, settings)


def score_table(classifier, scaled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """npi, is_fraud, score and prediction for every row of a scaled feature table."""
    if isinstance(classifier, models.GaussianNBModel):
        return classifier.score(scaled, threshold)
    rows = models.assemble(scaled).select("npi", models.LABEL, "features")
    return models.score_mllib(classifier, rows, threshold)


@dataclass(frozen=True)
class RiskModel:
    name: str
    classifier: object
    learned: LearnedFeatures

    def score(self, prescriptions: DataFrame, payments: DataFrame) -> DataFrame:
        """npi, score and prediction of every provider in ``prescriptions``."""
        linked = link_payments(providers(prescriptions), payment_totals(payments))
        profiles = labels.fill_numeric(linked.withColumn("is_fraud", F.lit(0)))
        return score_table(self.classifier, self.learned.transform(prescriptions, profiles)).select("npi", "score", "prediction")

    def save(self, path: str) -> None:
        """Write the model to ``path``, which must not exist yet: a model that is in use is never overwritten."""
        spark = self.learned.drug_pairs.sparkSession
        scaling = self.learned.scaling
        tables = {
            "drug_pairs": self.learned.drug_pairs,
            "specialty_counts": self.learned.specialty_counts,
            "scaling": spark.createDataFrame([(f, scaling.means[f], scaling.scales[f]) for f in scaling.means],
                                             "feature string, mean double, scale double"),
        }
        if isinstance(self.classifier, models.GaussianNBModel):
            tables["classifier"] = spark.createDataFrame(self.classifier.rows(), models.GaussianNBModel.ROWS)
        elif isinstance(self.classifier, Forest | BoostedTrees):
            tables["classifier"] = spark.createDataFrame(self.classifier.table(), self.classifier.ROWS)
        else:
            PipelineModel([self.classifier]).save(f"{path}/classifier")
        for name, table in tables.items():
            table.coalesce(1).write.parquet(f"{path}/{name}")
        spark.createDataFrame([(self.name,)], "name string").coalesce(1).write.parquet(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """The model saved at ``path``; fails where saving did not finish, because ``model`` is written last."""
        table = lambda name: spark.read.parquet(f"{path}/{name}")
        name = table("model").first()["name"]
        rows = {r["feature"]: r for r in table("scaling").collect()}
        scaling = features.StandardScaleModel({f: rows[f]["mean"] for f in MODEL_FEATURES}, {f: rows[f]["scale"] for f in MODEL_FEATURES})
        if name == "gaussian_nb":
            classifier = models.GaussianNBModel.from_rows(table("classifier").collect())
        elif name == "random_forest":
            classifier = Forest.from_table(table("classifier").toArrow(), len(MODEL_FEATURES))
        elif name == "gradient_boosting":
            classifier = BoostedTrees.from_table(table("classifier").toArrow())
        else:
            classifier = PipelineModel.load(f"{path}/classifier").stages[0]
        return cls(name, classifier, LearnedFeatures(table("drug_pairs"), table("specialty_counts"), scaling))


def fit_risk_model(prescriptions: DataFrame, payments: DataFrame, exclusions: DataFrame, name: str = "random_forest",
                   settings: models.ModelSettings = models.ModelSettings()) -> RiskModel:
    """A model fitted on the training providers, with all it learned from them."""
    training = split_of(F.col("npi")) == "train"
    lines = prescriptions.where(training)
    labeled = labels.labeled_providers(lines, payments, exclusions).checkpoint()
    learned, scaled = learn_features(lines, labeled, exclusions, training)
    with models.training_rows(scaled, settings) as train:
        return RiskModel(name, fit_classifier(name, scaled, train, settings), learned)


def candidate_settings(name: str, setting: str, settings: models.ModelSettings) -> models.ModelSettings:
    return replace(settings, **CANDIDATES[name, setting])
