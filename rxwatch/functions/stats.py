"""Statistical column expressions.

The Student t tail probability uses the regularised incomplete beta function
of Apache Commons Math, which ships with Spark, through ``reflect``: the
expression runs in the JVM on the (small) table of aggregated test rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def regularized_beta(x: Column, a: Column, b: Column) -> Column:
    """I_x(a, b) as a double column."""
    return F.reflect(F.lit("org.apache.commons.math3.special.Beta"), F.lit("regularizedBeta"),
                     x.cast("double"), a.cast("double"), b.cast("double")).cast("double")


def student_t_two_sided_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of Student's t with ``dof`` degrees of freedom.

    p = I_x(dof / 2, 1 / 2) with x = dof / (dof + t^2). Null when t or dof is null
    or dof is not positive.
    """
    x = dof / (dof + t * t)
    return F.when(t.isNotNull() & (dof > 0),
                  F.least(F.greatest(regularized_beta(x, dof / 2.0, F.lit(0.5)), F.lit(0.0)),
                          F.lit(1.0)))
