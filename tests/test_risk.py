"""Saved risk models, model selection, calibration and permutation importance; fitted models against their definitions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from rxwatch.operators import  risk
from rxwatch.plans import inputs
from rxwatch.schemas import MODEL_FEATURES
from rxwatch.sources.csv_export import write_csv_folder
from rxwatch.sources.tables import MissingColumnsError


@pytest.fixture(scope="module")
def tables(spark, sf_dir):
    return inputs.prescriptions(spark, sf_dir), inputs.payments(spark, sf_dir), inputs.exclusions(spark, sf_dir)


def test_csv_files_may_differ_in_their_headers(spark, tmp_path):
    rows = [(k, k % 3, f'a "{k}",\nb' if k % 2 else None, "X") for k in range(1, 21)]
    whole = spark.createDataFrame(rows, "NPI long, other int, EXCLTYPE string, STATE string")
    folder = tmp_path / "exclusions.csv"
    folder.mkdir()
    for k, columns in enumerate((["NPI", "EXCLTYPE"], ["EXCLTYPE", "STATE", "NPI"], ["other", "NPI", "EXCLTYPE"])):
        write_csv_folder(whole.where(F.col("other") == k).select(*columns).coalesce(1), f"{tmp_path}/{k}")
        part = next((tmp_path / str(k)).glob("part-*"))
        (folder / f"year {k}.csv").write_bytes(part.read_bytes())
    assert sorted(map(tuple, inputs.exclusions(spark, str(tmp_path)).collect())) == [(r[0], r[2]) for r in rows]
    (folder / "short.csv").write_text("NPI,STATE\n5,TX\n")
    with pytest.raises(MissingColumnsError):
        inputs.exclusions(spark, str(tmp_path))
