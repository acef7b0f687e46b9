"""Additive model of popularity by department, gender and name translation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, count, exp, get, lit, log

from castmart.plans.people import GENDERS, SCORE
from castmart.runtime.scratch import pin

_TOLERANCE = 1e-12


def fit_additive_effects(people: DataFrame) -> DataFrame:
    """Fit the log score by least squares, with one effect per department, gender and translation.

    Returns the observed and fitted geometric mean of each combination, using positive scores only.

    People with the same combination share a fitted value, so the fit uses groups weighted by size.
    Subtracting each department's means removes the department effects (Frisch-Waugh-Lovell),
    which leaves four coefficients regardless of the number of departments.
    """
    is_translated = coalesce("has_translated_name", lit(False)).alias("is_translated")
    group_stats = pin(
        people.filter(col(SCORE) > 0)
        .groupBy("department", "gender", is_translated)
        .agg(count("*").alias("n_people"), avg(log(SCORE)).alias("log_score"))
    )
    weight = col("n_people")
    log_score = col("log_score")
    department_window = Window.partitionBy(
        "department"
    )  # At most eight rows per partition.

    def department_mean(value: Column) -> Column:
        return F.sum(value * weight).over(department_window) / F.sum(weight).over(
            department_window
        )

    indicators = [
        *(col("gender") == gender for gender in GENDERS[1:]),
        col("is_translated"),
    ]
    terms = [*(indicator.cast("int") for indicator in indicators), log_score]
    centred = group_stats.withColumns(
        {
            "base": department_mean(log_score),
            "terms": array(*(term - department_mean(term) for term in terms)),
        }
    )
    centred_terms = [get("terms", i) for i in range(len(terms))]
    cross_products = [
        array(*(F.sum(weight * row * column) for column in centred_terms))
        for row in centred_terms[:-1]
    ]
    effects = _solve_normal_equations(
        np.nan_to_num(np.array(centred.agg(*cross_products).first(), float))
    )

    fitted = sum(
        (float(effect) * value for effect, value in zip(effects, centred_terms)),
        col("base"),
    )
    return centred.select(
        "department",
        "gender",
        "is_translated",
        "n_people",
        exp(log_score).alias("observed_score"),
        exp(fitted).alias("fitted_score"),
    )


def _solve_normal_equations(equations: np.ndarray) -> np.ndarray:
    """Solve the normal equations. If the system is singular, all solutions give the same fit."""
    gram, target = equations[:, :-1], equations[:, -1]
    norms = np.sqrt(np.diag(gram))
    norms[norms == 0] = 1
    scaled_gram = gram / np.outer(norms, norms)
    return np.linalg.lstsq(scaled_gram, target / norms, rcond=_TOLERANCE)[0] / norms
