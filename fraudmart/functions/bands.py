"""Band and class rules of the warehouse, as CASE expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fraudmart import domain
from fraudmart.functions.text import lookup_label


def below_bands(col: Column, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose upper bound the value is below; otherwise (null too) the default."""
    expr = None
    for bound, label in bands:
        cond = col < F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def at_least_bands(col: Column, bands: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose lower bound the value reaches, checked in the given
    order; otherwise (null too) the default."""
    expr = None
    for bound, label in bands:
        cond = col >= F.lit(bound)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(default)


def card_age_band(col: Column) -> Column:
    return below_bands(col, domain.CARD_AGE_BANDS, domain.CARD_AGE_DEFAULT)


def balance_band(col: Column) -> Column:
    return below_bands(col, domain.BALANCE_BANDS, domain.BALANCE_DEFAULT)


def population_band(col: Column) -> Column:
    return at_least_bands(col, domain.POPULATION_BANDS, domain.POPULATION_DEFAULT)


def authentication_class(title_cased: Column) -> Column:
    return lookup_label(title_cased, domain.AUTHENTICATION_CLASSES, domain.UNKNOWN)


def merchant_type(title_cased: Column) -> Column:
    return lookup_label(title_cased, domain.MERCHANT_TYPES, domain.UNKNOWN)
